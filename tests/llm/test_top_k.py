from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefeed.llm import jobs, top_k
from tablefeed.llm.arrays import deserialize_arrays, serialize_arrays
from tablefeed.llm.ball_tree import BallTree, TopKResults
from tablefeed.llm.top_k import quantize, top_k_inner_products
from tablefeed.statements import load_sql
from tests.support import assert_matches, data_dir

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_expected_top_k(points: dict[int, list], query_ids, k: int) -> list[tuple]:
    rows = []
    for query in query_ids:
        scored = sorted(
            (-float(np.dot(points[query], point)), key)
            for key, point in points.items()
            if key != query
        )
        rows += [
            (query, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(scored[:k], 1)
        ]
    return rows


def test_job_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    assert_matches(
        jobs.top_inner_products(spark, input_dir),
        load_sql("llm", "top_inner_products"),
        input_dir,
    )


@pytest.mark.parametrize("count", [1, 2, 5, 33, 400])
def test_tree_search_returns_top_k_and_breaks_ties_by_smaller_id(count):
    rng = np.random.default_rng(count)
    points = rng.integers(-2, 3, (count, 3)).astype(float)
    ids = rng.permutation(count)
    results = TopKResults.above(np.full(count, -np.inf), 4)
    BallTree.build(ids, points, leaf_size=2).search(points, ids, results)
    actual = [
        (query, rank + 1, results.ids[row, rank], results.scores[row, rank])
        for row, query in enumerate(ids)
        for rank in range(min(4, count - 1))
    ]
    assert actual == compute_expected_top_k(dict(zip(ids, points)), ids, 4)


def test_bounds_prune_search_and_shared_threshold_improves_pruning():
    points = np.random.default_rng(0).normal(size=(4000, 3))
    tree = BallTree.build(np.arange(4000), points, leaf_size=16)
    queries = points[:50]
    baseline_cost = tree.search(
        queries, None, TopKResults.above(np.full(50, -np.inf), 5)
    )
    cost_with_threshold = tree.search(
        queries, None, TopKResults.above((queries @ points.T).max(axis=1), 5)
    )
    assert cost_with_threshold < baseline_cost < 0.1 * len(points) * len(queries)


@pytest.mark.parametrize(
    "largest, kind",
    [(127, np.int8), (128, np.int16), (0.5, np.float32), (1e100, np.float64)],
)
def test_serialized_tree_is_downcast_losslessly_and_searched_zero_copy(largest, kind):
    points = np.array([[largest, 0.0], [-128.0, 1.0], [3.0, 2.0]])
    tree = BallTree(
        **deserialize_arrays(
            serialize_arrays(vars(BallTree.build(np.arange(3), points)))
        )
    )
    results = TopKResults.above(np.full(3, -np.inf), 1)
    tree.search(points, None, results)
    assert tree.points.dtype == kind and not tree.points.flags.writeable
    assert results.scores[:, 0].tolist() == (points @ points.T).max(axis=1).tolist()


@pytest.mark.parametrize("run_shards", [top_k.RUN_SHARDS, 3])
def test_top_k_across_shards_blocks_and_rounds_with_duplicate_vectors(
    spark, monkeypatch, run_shards
):
    monkeypatch.setattr(top_k, "RUN_SHARDS", run_shards)
    rng = np.random.default_rng(1)
    points = {
        key: (
            [3.0] * 4 if key % 3 == 0 else rng.integers(-4, 5, 4).astype(float).tolist()
        )
        for key in range(300)
    }
    vectors_df = spark.createDataFrame(points.items(), VECTORS_SCHEMA)
    top_k_df = top_k_inner_products(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        5,
        shard_values=60,
        block_values=60,
    )
    assert sorted(map(tuple, top_k_df.collect())) == compute_expected_top_k(
        points, range(0, 300, 10), 5
    )


def test_handles_invalid_duplicate_and_ragged_vectors(spark):
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan")]),
        (7, [float("-inf")]),
        (None, [9.0, 9.0]),
    ]
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [-1.0]), (3, []), *invalid_rows]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(
        {"shard": F.lit("extra"), "score": F.lit("extra")}
    )
    top_k_df = top_k_inner_products(vectors_df, vectors_df, 5)
    padded = {1: [1, 2], 2: [-1, 0], 3: [0, 0]}
    assert sorted(map(tuple, top_k_df.collect())) == compute_expected_top_k(
        padded, padded, 5
    )


def test_empty_table(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert top_k_inner_products(empty_df, empty_df, 3).collect() == []


def test_quantize_rounds_down_and_preserves_null_and_infinity(spark):
    vector = F.array(F.lit(-0.001), F.lit(0.999), F.lit(None), F.lit(float("inf")))
    assert spark.range(1).select(quantize(vector, 256)).first()[0] == [
        -1,
        255,
        None,
        float("inf"),
    ]
