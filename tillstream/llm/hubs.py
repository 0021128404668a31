"""Detect dense clusters of vectors that are guaranteed to be similar without pairwise comparison.

Two unit vectors that are each within half the threshold angle of a centroid, their *hub*, are within the
threshold angle of each other. The vectors around a hub thus form a clique, whose size gives its link counts.
"""

import math

import numpy as np

SAMPLE_ROWS = 2048
_MIN_SAMPLED_MEMBERS = 8
# Far larger than a cosine's floating-point error, so rounding never admits a pair below the threshold.
_MARGIN = 1e-9


class Hubs:
    """Centroids of the dense clusters in a sample of unit vectors, at most one per eight sampled vectors."""

    def __init__(self, sample: np.ndarray, min_cosine: float):
        self._min_closeness = math.sqrt((1 + min_cosine) / 2) + _MARGIN
        is_similar = sample @ sample.T >= min_cosine
        centroids = []
        while (cluster_sizes := is_similar.sum(axis=1)).max(
            initial=0
        ) >= _MIN_SAMPLED_MEMBERS:
            cluster = np.flatnonzero(is_similar[cluster_sizes.argmax()])
            centroid = sample[cluster].sum(axis=0)
            centroids.append(centroid / np.linalg.norm(centroid))
            is_similar[cluster] = is_similar[:, cluster] = False
        self._centres = np.reshape(centroids, (len(centroids), sample.shape[1]))

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the 1-based hub id of each unit vector, or 0 if it belongs to no hub's clique."""
        return np.insert(
            unit_vectors @ self._centres.T, 0, self._min_closeness, axis=1
        ).argmax(axis=1)
