"""Tokenization of product names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def terms(text: Column) -> Column:
    """Split text into distinct, lowercase alphanumeric tokens."""
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.array_distinct(F.transform(tokens, lambda token: F.lower(token)))
