"""Exact nearest-centroid search for integer vectors using the threshold algorithm.

Based on Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2001). The centroids are
sorted along each dimension, and each list is scanned outward from the query vector's value. The sum of
squared gaps at the current scan positions is a lower bound on the squared distance to any unseen centroid.
"""

from __future__ import annotations

import math

import numpy as np

UNSEEN = np.iinfo(np.int64).max
# The lists are concatenated into one sorted array, offset by this spacing and padded with unreachable sentinels.
LIST_SPACING = 2**34
CHUNK_VALUES = 2**19


class CentroidLists:
    """Index of ``centroids`` with one sorted list per dimension."""

    def __init__(self, centroids: np.ndarray):
        self._centroids = _validate_vectors(centroids)
        self._shifts = np.arange(centroids.shape[1]) * LIST_SPACING
        pad_width = ((0, 0), (1, 1))
        sentinel = LIST_SPACING // 2
        values = np.pad(
            np.sort(centroids.T, axis=1),
            pad_width,
            constant_values=(-sentinel, sentinel),
        )
        self._values = (values + self._shifts[:, None]).ravel()
        self._numbers = np.pad(
            np.argsort(centroids.T, axis=1, kind="stable"), pad_width
        ).ravel()

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid ID and squared distance, breaking ties by smaller ID."""
        centroid_ids = np.empty(len(vectors), np.int32)
        distances = np.empty(len(vectors), np.int64)
        chunk_size = max(1, CHUNK_VALUES // self._centroids.size)
        for start in range(0, len(vectors), chunk_size):
            chunk_distances = self.walk(vectors[start : start + chunk_size])
            centroid_ids[start : start + chunk_size] = chunk_distances.argmin(axis=1)
            distances[start : start + chunk_size] = chunk_distances.min(axis=1)
        return centroid_ids, distances

    def walk(self, vectors: np.ndarray) -> np.ndarray:
        """Return the squared distance from each vector to each visited centroid, and ``UNSEEN`` for the rest.

        Each step visits the nearer neighbour in every list. A vector's scan stops once all centroids are visited
        or the sum of squared gaps exceeds its best distance. The comparison is strict so that no tie is missed.
        """
        distances = np.full((len(vectors), len(self._centroids)), UNSEEN)
        active_rows = np.arange(len(vectors))
        shifted_vectors = _validate_vectors(vectors) + self._shifts
        upper_idx = np.searchsorted(self._values, shifted_vectors)
        for step in range(len(self._centroids)):
            lower_idx = upper_idx - (step + 1)
            lower_gaps = shifted_vectors - self._values[lower_idx]
            upper_gaps = self._values[upper_idx] - shifted_vectors
            known_distances = distances[active_rows]
            gaps = np.minimum(lower_gaps, upper_gaps)
            use_upper = upper_gaps < lower_gaps
            is_active = (
                np.einsum("ij,ij->i", gaps, gaps) <= known_distances.min(axis=1)
            ) & (known_distances.max(axis=1) == UNSEEN)
            candidate_ids = self._numbers[
                np.where(use_upper, upper_idx, lower_idx)[is_active]
            ]
            active_rows = active_rows[is_active]
            shifted_vectors = shifted_vectors[is_active]
            upper_idx = (upper_idx + use_upper)[is_active]
            if not len(active_rows):
                break
            is_candidate = np.zeros((len(active_rows), len(self._centroids)), bool)
            np.put_along_axis(is_candidate, candidate_ids, True, axis=1)
            row_indices, centroid_ids = np.nonzero(
                is_candidate & (known_distances[is_active] == UNSEEN)
            )
            differences = (
                vectors[active_rows[row_indices]] - self._centroids[centroid_ids]
            )
            distances[active_rows[row_indices], centroid_ids] = np.einsum(
                "ij,ij->i", differences, differences
            )
        return distances


def _validate_vectors(vectors: np.ndarray) -> np.ndarray:
    limit = math.isqrt((UNSEEN - 1) // vectors.shape[1]) // 2
    if vectors.size and not -limit <= vectors.min() <= vectors.max() <= limit:
        raise ValueError(
            f"Components must lie within {limit} of zero, or squared distances would pass 64 bits"
        )
    return vectors
