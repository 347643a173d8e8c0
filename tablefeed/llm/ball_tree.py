"""Ball tree for maximum inner product search over one shard of vectors.

Uses the bound from Ram and Gray, "Maximum Inner-Product Search using Tree Data-structures" (2012):
the score of any point in a ball is at most ``dot(query, centre) + radius * norm(query)``.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 128
# Relative tolerance added to the bounds so that rounding errors never prune a true match.
TOLERANCE = 1e-9
NO_ID = np.iinfo(np.int64).max


@dataclass
class TopKResults:
    """Running top-k results per query, best first. Unfilled slots hold the minimum score and ``NO_ID``."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def above(cls, min_scores: np.ndarray, k: int) -> TopKResults:
        return cls(
            np.repeat(min_scores[:, None], k, axis=1),
            np.full((len(min_scores), k), NO_ID),
        )

    def admit(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidate ``ids`` and their ``scores`` into the given queries' top k, breaking ties by smaller ID."""
        has_candidate = (scores >= self.scores[query_indices, -1:]).any(axis=1)
        query_indices = query_indices[has_candidate]
        k = self.scores.shape[1]
        scores = np.hstack([self.scores[query_indices], scores[has_candidate]])
        ids = np.hstack(
            [
                self.ids[query_indices],
                np.broadcast_to(ids, (len(query_indices), len(ids))),
            ]
        )
        top_indices = np.lexsort((ids, -scores))[:, :k]
        self.scores[query_indices] = np.take_along_axis(scores, top_indices, axis=1)
        self.ids[query_indices] = np.take_along_axis(ids, top_indices, axis=1)


@dataclass
class BallTree:
    """Array-backed complete binary tree. Node n has children 2n + 1 and 2n + 2 and covers a range of points."""

    ids: np.ndarray
    points: np.ndarray
    runs: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> BallTree:
        """Build the tree by splitting each node at the median along the axis between two distant points."""
        depth = max(0, -(-len(ids) // max(leaf_size, 2)) - 1).bit_length()
        order = np.arange(len(ids))
        node_ranges = [(0, len(ids))]
        centres = []
        radii = []
        for node in range(2 ** (depth + 1) - 1):
            start, end = node_ranges[node]
            node_points = points[order[start:end]]
            centres.append(node_points.mean(axis=0))
            distances = np.linalg.norm(node_points - centres[-1], axis=1)
            radii.append(
                distances.max()
                + TOLERANCE * (distances.max() + np.linalg.norm(centres[-1]))
            )
            if node < 2**depth - 1:
                pivot = node_points[distances.argmax()]
                split_axis = (
                    node_points[np.linalg.norm(node_points - pivot, axis=1).argmax()]
                    - pivot
                )
                order[start:end] = order[start:end][
                    np.argsort(node_points @ split_axis, kind="stable")
                ]
                node_ranges += [(start, (start + end) // 2), ((start + end) // 2, end)]
        return cls(
            ids[order],
            _downcast_lossless(points[order]),
            np.array(node_ranges),
            np.array(centres),
            np.array(radii),
        )

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray | None, top_k: TopKResults
    ) -> int:
        """Update ``top_k`` for a batch of queries and return the number of query-point inner products computed.

        Each query first descends greedily to one leaf, following the higher bound, to seed its kth score.
        All queries then share a best-first traversal, in which a subtree is pruned for a query once its
        bound falls below that query's kth score. If ``query_ids`` is given, self-matches are excluded.
        """
        query_norms = np.linalg.norm(queries, axis=1)
        first_leaf = len(self.runs) // 2
        all_indices = np.arange(len(queries))

        def compute_bounds(
            nodes: np.ndarray | int, query_indices: np.ndarray
        ) -> np.ndarray:
            return (queries[query_indices] * self.centres[nodes]).sum(
                axis=1
            ) + query_norms[query_indices] * self.radii[nodes]

        def scan_leaf(leaf: int, query_indices: np.ndarray) -> int:
            leaf_slice = slice(*self.runs[leaf])
            scores = queries[query_indices] @ self.points[leaf_slice].T.astype(
                np.float64
            )
            if query_ids is not None:
                scores[query_ids[query_indices, None] == self.ids[leaf_slice]] = np.nan
            top_k.admit(query_indices, scores, self.ids[leaf_slice])
            return scores.size

        seed_nodes = np.zeros(len(queries), np.int64)
        for _ in range(first_leaf.bit_length()):
            seed_nodes = (
                2 * seed_nodes
                + 1
                + (
                    compute_bounds(2 * seed_nodes + 2, all_indices)
                    > compute_bounds(2 * seed_nodes + 1, all_indices)
                )
            )
        num_products = sum(
            scan_leaf(leaf, np.flatnonzero(seed_nodes == leaf))
            for leaf in np.unique(seed_nodes)
        )

        frontier = [(0.0, 0, all_indices, compute_bounds(0, all_indices))]
        while frontier:
            _, node, query_indices, bounds = heapq.heappop(frontier)
            query_indices = query_indices[
                (bounds >= top_k.scores[query_indices, -1])
                & (seed_nodes[query_indices] != node)
            ]
            if len(query_indices) and node >= first_leaf:
                num_products += scan_leaf(node, query_indices)
            elif len(query_indices):
                for child in (2 * node + 1, 2 * node + 2):
                    bounds = compute_bounds(child, query_indices)
                    heapq.heappush(
                        frontier, (-bounds.max(), child, query_indices, bounds)
                    )
        return num_products


def _downcast_lossless(points: np.ndarray) -> np.ndarray:
    """Downcast ``points`` to the smallest of int8, int16 and float32 that preserves every value, if any does."""
    with np.errstate(invalid="ignore", over="ignore"):
        candidates = (points.astype(dtype) for dtype in (np.int8, np.int16, np.float32))
        return next(
            (
                candidate
                for candidate in candidates
                if np.array_equal(candidate, points)
            ),
            points,
        )
