"""Test clustering against a brute-force k-means reference."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefeed.llm import jobs
from tablefeed.llm.centroid_lists import UNSEEN, CentroidLists
from tablefeed.llm.clustering import cluster_vectors, quantize_to_grid
from tablefeed.statements import load_sql
from tests.support import assert_matches, to_multiset, data_dir

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def compute_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


@pytest.mark.parametrize(
    "width, count, reach",
    [(1, 9, 4), (2, 30, 3), (3, 1, 9), (64, 40, 64), (64, 5, 2**27)],
)
def test_finds_nearest_centroid_and_breaks_ties_by_lowest_index(width, count, reach):
    rng = np.random.default_rng(width)
    centroids, points = (
        rng.integers(-reach, reach, size=(num_rows, width)) for num_rows in (count, 700)
    )
    indices, distances = CentroidLists(centroids).nearest(points)
    np.testing.assert_array_equal(
        indices, compute_squared_distances(points, centroids).argmin(axis=1)
    )
    np.testing.assert_array_equal(
        distances, compute_squared_distances(points, centroids).min(axis=1)
    )


def test_search_continues_at_threshold_and_stops_above_it():
    distances = CentroidLists(np.array([[2], [-2], [3], [2]])).walk(np.array([[0]]))
    assert distances.tolist() == [[4, 4, UNSEEN, 4]]


def test_search_prunes_most_centroids_in_low_dimensions():
    centroids, points = np.random.default_rng(1).integers(0, 10_000, size=(2, 1000, 2))
    assert (CentroidLists(centroids).walk(points) != UNSEEN).mean() < 0.1


def test_rejects_components_that_would_overflow():
    with pytest.raises(ValueError, match="64 bits"):
        CentroidLists(np.zeros((1, 4), int)).nearest(np.array([[0, 0, 0, -(2**63)]]))


def test_matches_reference_kmeans_with_ties_duplicates_and_empty_clusters(spark):
    points = np.random.default_rng(2).integers(-4, 4, size=(600, 3))
    points[::2] = points[0]
    initial_ids = sorted(
        range(600),
        key=lambda vec_id: hashlib.sha256(f"7:{vec_id}".encode()).hexdigest(),
    )[:12]
    centroids = points[initial_ids]
    for _ in range(3):
        assignments = compute_squared_distances(points, centroids).argmin(axis=1)
        for cluster_id in set(assignments):
            centroids[cluster_id] = (
                points[assignments == cluster_id].sum(axis=0)
                // (assignments == cluster_id).sum()
            )
    assignments = compute_squared_distances(points, centroids).argmin(axis=1)
    distances = compute_squared_distances(points, centroids).min(axis=1)

    members_df, clusters_df = cluster_vectors(
        spark.createDataFrame(enumerate(points.tolist()), VECTORS_SCHEMA),
        3,
        12,
        3,
        seed=7,
    )
    assert sorted(members_df.collect()) == list(zip(range(600), assignments, distances))
    sizes = np.bincount(assignments, minlength=12)
    inertias = np.bincount(assignments, distances, 12)
    assert sorted(clusters_df.collect()) == list(
        zip(range(12), centroids.tolist(), sizes, inertias, [inertias.sum()] * 12)
    )
    assert 0 in sizes


def test_excludes_invalid_vectors_and_counts_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [0.0] * 50_000,
    ]
    rows = [
        *enumerate(invalid_vectors),
        (20, [-0.1, 0.5]),
        (20, [-0.1, 0.5]),
        (None, [2.0, 2.0]),
    ]
    conflicting_columns = dict.fromkeys(
        ["point", "cluster", "distance", "size"], F.lit("extra")
    )
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).withColumns(conflicting_columns)
    vectors_df = vectors_df.withColumn(
        "embedding", quantize_to_grid(F.col("embedding"), 4)
    )
    members_df, clusters_df = cluster_vectors(vectors_df, 2, 5, 1)
    assert to_multiset(members_df) == {(20, 0, 0): 2, (None, 2, 0): 1}
    assert [row.centroid for row in sorted(clusters_df.collect())] == [
        [-1, 2],
        [-1, 2],
        [8, 8],
    ]
    assert cluster_vectors(vectors_df, 2, 1, 1)[1].first().centroid == [2, 4]


@pytest.mark.parametrize("rows", [[], [(1, [1, None])]])
def test_returns_no_clusters_without_valid_vectors(spark, rows):
    members_df, clusters_df = cluster_vectors(
        spark.createDataFrame(rows, VECTORS_SCHEMA), 2, 3, 2
    )
    assert members_df.collect() == clusters_df.collect() == []


def test_job_matches_reference_sql(spark):
    input_dir = data_dir("sf0.001")
    assert_matches(
        jobs.embedding_clusters(spark, input_dir),
        load_sql("llm", "embedding_clusters"),
        input_dir,
    )
