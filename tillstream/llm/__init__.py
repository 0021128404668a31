"""Prepare text corpora and embeddings for language-model training."""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship its code with tasks, so executors need only third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
