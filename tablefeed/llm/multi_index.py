"""An inverted multi-index over unit vectors, tuned to find pairs above a cosine similarity threshold.

Based on Babenko and Lempitsky, "The Inverted Multi-Index" (2012). Each half of a vector has its own
codebook, and a cell is a pair of codewords, so two codebooks of K codewords define a grid of K**2 cells.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_ROUNDS = 10
TRIAL_VECTORS, TRIAL_PAIRS = 1024, 8192
# Number of vectors compared against a codebook per chunk.
CHUNK_ROWS = 1024


@dataclass(frozen=True)
class MultiIndex:
    """An index where each vector probes the cells whose squared distance is within ``slack`` of its nearest cell's."""

    codebooks: tuple[np.ndarray, ...]
    slack: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        max_codewords: int,
        threshold: float,
        target_recall: float,
    ) -> MultiIndex:
        """Fit codebooks of up to ``max_codewords`` on unit vectors and find the minimum slack for ``target_recall``.

        Recall is tuned on worst-case pairs with cosine similarity exactly ``threshold``, generated by rotating one
        sampled vector toward another, so the sample need not contain near-duplicates. These vectors are held out
        from training and near-deduplicated; otherwise they would lie too far from cell boundaries and inflate recall.
        """
        rng = np.random.default_rng(0)
        sample, num_held_out = rng.permutation(sample), min(
            len(sample) // 2, TRIAL_VECTORS
        )
        tuning_vectors = _select_spaced_points(
            sample[: num_held_out + 1], TRIAL_VECTORS, 2 - 2 * threshold
        )
        halves = np.array_split(sample[num_held_out:], 2, axis=1)
        index = cls(
            tuple(_fit_codebook(half, max_codewords, 1 - threshold) for half in halves),
            0.0,
        )
        slacks = []
        for _ in range(TRIAL_PAIRS // CHUNK_ROWS):
            anchors, targets = tuning_vectors[
                rng.integers(len(tuning_vectors), size=(2, CHUNK_ROWS))
            ]
            targets = targets + rng.normal(scale=1e-3, size=targets.shape)
            orthogonal = normalize(
                targets - anchors * (anchors * targets).sum(axis=1, keepdims=True)
            )
            slacks.append(
                index._slack_to_meet(
                    anchors,
                    threshold * anchors + np.sqrt(1 - threshold**2) * orthogonal,
                )
            )
        return cls(
            index.codebooks, float(np.quantile(slacks, target_recall, method="higher"))
        )

    def visits(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and cell id of every probe, sorted by row with each row's assigned cell first.

        Apart from its assigned cell, a vector probes only cells with a higher id, so no pair is compared twice.
        """
        probes = self.traverse(unit_vectors)
        all_rows, assigned_cells = next(probes)
        rows, cells = [all_rows], [assigned_cells]
        for probe_rows, probe_cells in probes:
            is_higher = probe_cells > assigned_cells[probe_rows]
            rows.append(probe_rows[is_higher])
            cells.append(probe_cells[is_higher])
        order = np.argsort(np.concatenate(rows), kind="stable")
        return np.concatenate(rows)[order], np.concatenate(cells)[order]

    def traverse(
        self, unit_vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run the multi-sequence algorithm on all rows at once, yielding the active rows and their next nearest cells.

        With both codebooks sorted by distance, the probed cells form a prefix of each grid row. ``cursors`` holds
        the length of each prefix, and the next cell is the nearest one immediately after a prefix.
        """
        distances = self._distances(unit_vectors)
        first_codes, second_codes = (
            np.argsort(half, axis=1, kind="stable") for half in distances
        )
        first_dists, second_dists = (np.sort(half, axis=1) for half in distances)
        second_dists = np.pad(second_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        cursors = np.zeros(first_dists.shape, np.int64)
        rows = np.arange(len(unit_vectors))
        for step in itertools.count(1):
            frontier = (
                first_dists[rows, :step]
                + second_dists[rows[:, None], cursors[rows, :step]]
            )
            is_active = frontier.min(axis=1) <= self.slack
            rows = rows[is_active]
            grid_row = frontier.argmin(axis=1)[is_active]
            if not len(rows):
                return
            yield rows, self._cell(
                first_codes[rows, grid_row], second_codes[rows, cursors[rows, grid_row]]
            )
            cursors[rows, grid_row] += 1

    def _cell(self, first_codes: np.ndarray, second_codes: np.ndarray) -> np.ndarray:
        return first_codes * len(self.codebooks[1]) + second_codes

    def _distances(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Return each half's squared distance to every codeword, minus that to its nearest codeword.

        Vectors of a different dimension are truncated or zero-padded, which never increases pairwise distances.
        """
        dim = sum(codebook.shape[1] for codebook in self.codebooks)
        resized = np.pad(
            unit_vectors[:, :dim], ((0, 0), (0, max(0, dim - unit_vectors.shape[1])))
        )
        distances = map(
            _codeword_distances, np.array_split(resized, 2, axis=1), self.codebooks
        )
        return [half - half.min(axis=1, keepdims=True) for half in distances]

    def _slack_to_meet(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rows = np.arange(len(left))
        distances = [self._distances(left), self._distances(right)]
        nearest = [[half.argmin(axis=1) for half in side] for side in distances]
        slacks = [
            sum(half[rows, codes] for half, codes in zip(side, cell))
            for side, cell in zip(distances, nearest[::-1])
        ]
        return np.where(self._cell(*nearest[0]) < self._cell(*nearest[1]), *slacks)


def normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, avoiding overflow and underflow. Zero rows stay zero."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)


def _codeword_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to every codeword, minus the point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _fit_codebook(
    points: np.ndarray, max_codewords: int, min_sq_distance: float
) -> np.ndarray:
    """Fit a codebook with Lloyd's algorithm, keeping codewords more than ``min_sq_distance`` apart.

    Otherwise a dense cluster of near-duplicates would get many codewords, and each member would probe all of them.
    """
    codebook = _select_spaced_points(points, max_codewords, min_sq_distance)
    for _ in range(LLOYD_ROUNDS):
        chunks = np.array_split(points, -(-len(points) // CHUNK_ROWS))
        nearest = np.concatenate(
            [_codeword_distances(chunk, codebook).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(nearest, minlength=len(codebook))
        np.add.at(sums, nearest, points)
        codebook = sums[counts > 0] / counts[counts > 0, None]
    return _select_spaced_points(codebook, max_codewords, min_sq_distance)


def _select_spaced_points(
    points: np.ndarray, max_points: int, min_sq_distance: float
) -> np.ndarray:
    """Greedily select, in order, up to ``max_points`` points whose squared distances all exceed ``min_sq_distance``."""
    selected = np.empty((max_points, points.shape[1]))
    count = 0
    for point in points:
        if count == max_points:
            break
        if (((selected[:count] - point) ** 2).sum(axis=1) > min_sq_distance).all():
            selected[count], count = point, count + 1
    return selected[:count]
