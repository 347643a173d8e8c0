"""Test near-duplicate embedding detection against a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablefeed.llm import embedding_duplicates, jobs
from tablefeed.llm.embedding_duplicates import cluster_duplicate_embeddings
from tablefeed.llm.multi_index import MultiIndex, normalize
from tests.support import to_multiset, data_dir

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def compute_expected_components(
    points: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's link count and connected component, using its row index as its id."""
    unit_vectors = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = np.arange(len(points))
    while (
        (next_components := np.where(adjacency, components, len(points)).min(axis=1))
        != components
    ).any():
        components = next_components
    return adjacency.sum(axis=1) - 1, components


def compute_actual_components(
    spark, points: np.ndarray, labels: np.ndarray, **options
) -> tuple[np.ndarray, np.ndarray]:
    vectors_df = spark.createDataFrame(
        list(zip(range(len(points)), points.tolist(), labels.tolist())), VECTORS_SCHEMA
    )
    rows = sorted(cluster_duplicate_embeddings(vectors_df, **options).collect())
    assert [row.vec_id for row in rows] == list(range(len(points)))
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    return np.array([row.n_links for row in rows]), np.array(
        [row.component_id for row in rows]
    )


def rotate_vectors(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize(
        noise - unit_vectors * (unit_vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_traversal_visits_exactly_the_cells_within_slack_in_distance_order():
    unit_vectors = normalize(np.random.default_rng(1).normal(size=(300, 16)))
    index = MultiIndex(MultiIndex.fit(unit_vectors, 9, 0.98, 0.9).codebooks, slack=0.3)
    codebook_a, codebook_b = index.codebooks
    grid = np.hstack(
        [
            np.repeat(codebook_a, len(codebook_b), axis=0),
            np.tile(codebook_b, (len(codebook_a), 1)),
        ]
    )
    visited = [[] for _ in unit_vectors]
    for rows, cells in index.traverse(unit_vectors):
        for row, cell in zip(rows, cells):
            visited[row].append(cell)
    for vector, cells in zip(unit_vectors, visited):
        distances = ((grid - vector) ** 2).sum(axis=1)
        assert cells == [
            cell
            for cell in np.argsort(distances)
            if distances[cell] <= distances.min() + 0.3
        ]


@pytest.mark.parametrize("target", [0.9, 0.99])
def test_fine_grid_reaches_target_recall_with_few_probes_despite_dense_cluster(target):
    rng = np.random.default_rng(2)
    training, holdout = normalize(rng.normal(size=(6000, 64))).reshape(2, 3000, 64)
    dense_cluster = rotate_vectors(rng, np.repeat(training[:1], 1500, axis=0), 0.997)
    index = MultiIndex.fit(np.vstack([training, dense_cluster]), 64, 0.98, target)
    probes = [
        set(zip(*index.visits(unit_vectors)))
        for unit_vectors in (holdout, rotate_vectors(rng, holdout, 0.98))
    ]
    primary_cells = [dict(sorted(side, reverse=True)).items() for side in probes]
    assert (
        len((probes[0] & primary_cells[1]) | (probes[1] & primary_cells[0]))
        / len(holdout)
        > target - 0.02
    )
    assert len(probes[0]) < 20 * len(holdout) and len(
        index.visits(dense_cluster)[0]
    ) < 5 * len(dense_cluster)


def test_finds_pairs_just_above_threshold_and_none_below(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "CELL_ROWS", 2)
    rng = np.random.default_rng(3)
    unit_vectors = normalize(rng.normal(size=(1000, 64)))
    points = np.vstack(
        [
            unit_vectors,
            rotate_vectors(rng, unit_vectors, 0.9801),
            rotate_vectors(rng, unit_vectors, 0.9799),
        ]
    ).astype("f4")
    labels = np.arange(3000) % 2
    (links, components), (expected_links, expected_components) = (
        compute_actual_components(spark, points, labels),
        compute_expected_components(points, labels),
    )
    assert expected_links.sum() == 2000 and links.sum() >= 0.97 * 2000
    assert (links <= expected_links).all() and (
        components == np.where(links, expected_components, range(3000))
    ).all()


@pytest.mark.parametrize("block_rows", [4096, 60])
def test_finds_all_links_in_dense_clusters_duplicates_and_chains_for_any_block_size(
    spark, configure, block_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    rng = np.random.default_rng(4)
    background = normalize(rng.normal(size=(300, 64)))
    dense_cluster = rotate_vectors(rng, np.repeat(background[:1], 400, axis=0), 0.99)
    chain = np.pad(
        [(math.cos(step / 7), math.sin(step / 7)) for step in range(30)],
        ((0, 0), (31, 31)),
    )
    points = np.vstack(
        [
            background,
            dense_cluster,
            dense_cluster[:50],
            np.repeat(dense_cluster[:1], 300, axis=0),
            8 * background[:9],
            chain,
        ]
    )
    points, labels = rng.permutation(points).astype("f4"), np.zeros(len(points), int)
    actual = compute_actual_components(
        spark, points, labels, block_rows=block_rows, target_recall=1
    )
    np.testing.assert_array_equal(actual, compute_expected_components(points, labels))


def test_assigns_expected_components_to_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        (vec_id, vector, "a")
        for vec_id, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], "b"),
        (None, [1.0, 0.0], "a"),
    ]
    rows += [
        (30, [1.0, 0.0], "a"),
        (30, [1.0, 0.0], "a"),
        (-31, [1e300, 1.0], "a"),
        (32, [1e-300, 0.0], "a"),
    ]
    rows += [
        (40, [1.0, 0.0, 0.0], "a"),
        (41, [2.0, 0.0, 0.0], "a"),
        (50, [1.0] * 50_000, "a"),
        (51, [3.0], "a"),
    ]
    conflicting_columns = dict.fromkeys(
        ["digest", "space", "node", "cells", "kept"], F.lit("extra")
    )
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label string"
    ).withColumns(conflicting_columns)
    expected = {
        (vec_id, 0, vec_id, True): 1
        for vec_id in [*range(14), 20, 21, 22, None, 50, 51]
    }
    expected |= {(30, 3, -31, False): 2, (-31, 3, -31, True): 1, (32, 3, -31, False): 1}
    assert to_multiset(cluster_duplicate_embeddings(vectors_df)) == expected | {
        (40, 1, 40, True): 1,
        (41, 1, 40, False): 1,
    }
    unlabelled_df = cluster_duplicate_embeddings(
        vectors_df.filter("vec_id BETWEEN 20 AND 22").drop("label"), within=None
    )
    assert to_multiset(unlabelled_df.select("n_links", "component_id")) == {(2, 20): 3}


def test_empty_input_returns_no_components(spark):
    assert (
        cluster_duplicate_embeddings(
            spark.createDataFrame([], VECTORS_SCHEMA)
        ).collect()
        == []
    )


def test_job_matches_all_pairs_reference_on_sample_table(spark):
    embeddings = pq.read_table(f"{data_dir('sf0.001')}/embeddings.parquet").sort_by(
        "vec_id"
    )
    links, components = compute_expected_components(
        np.array(embeddings["embedding"].to_pylist()), embeddings["label"].to_numpy()
    )
    ids = embeddings["vec_id"].to_numpy()
    expected = list(zip(ids, links, ids[components], ids == ids[components]))
    assert (
        sorted(jobs.embedding_duplicates(spark, data_dir("sf0.001")).collect())
        == expected
    )
