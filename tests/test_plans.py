"""Tests that compare query plan helpers with brute-force results, using hot keys that span many chunks."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablefeed.plans import expand, join_ranges, lookup, with_position, with_preceding
from tests.support import to_multiset

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def get_max_task_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("chunk_bits", [(), (2,), (1, 3)])
def test_running_aggregates_carry_across_chunks(spark, chunk_bits):
    rng = random.Random(7)
    positions = [LOWEST, HIGHEST, *rng.sample(range(-200, 200), 150)]
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), pos, rng.choice([None, 1, -3, 8]))
        for pos in positions
    ]
    df = spark.createDataFrame(rows, "key STRING, place BIGINT, value BIGINT")
    aggregations = {
        "total": (F.sum, F.col("value")),
        "previous": (F.max, F.col("place")),
    }

    expected = Counter()
    for key, pos, value in rows:
        preceding = [row for row in rows if row[0] == key and row[1] < pos]
        values = [row[2] for row in preceding if row[2] is not None]
        expected[
            key,
            pos,
            value,
            sum(values) if values else None,
            max((row[1] for row in preceding), default=None),
        ] += 1
    assert (
        to_multiset(
            with_preceding(df, ["key"], F.col("place"), aggregations, chunk_bits)
        )
        == expected
    )


def test_running_aggregates_distribute_a_single_key_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1_000_000).withColumn("key", F.lit(1))
    ranked_df = with_preceding(df, ["key"], F.col("id"), {"rank": (F.sum, F.lit(1))})
    assert (
        get_max_task_fraction(
            ranked_df.filter(F.coalesce("rank", F.lit(0)) == F.col("id"))
        )
        < 0.3
    )
    assert ranked_df.filter(F.col("rank") != F.col("id")).count() == 0


def test_row_numbers_are_consecutive_across_partitions_with_ties(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        ("hot" if i % 3 else f"key {i % 7}", i % 2, f"name {i}") for i in range(600)
    ]
    df = spark.createDataFrame(rows, "key STRING, tie INT, name STRING")
    numbered_df = with_position(df, ["key"], ["tie", "name"], "place")
    expected = Counter(
        (*row, sum(other[0] == row[0] and other < row for other in rows))
        for row in rows
    )
    assert to_multiset(numbered_df) == expected


def test_range_join_matches_brute_force_at_every_width(spark):
    rng = random.Random(11)

    def random_offset():
        return rng.choice([-1, 1]) * 2 ** rng.randrange(62) + rng.randint(-3, 3)

    rows = [
        (rng.choice("ab"), offset)
        for offset in [LOWEST, HIGHEST, *[random_offset() for _ in range(300)]]
    ]
    ranges = [(rng.choice("abc"), random_offset(), random_offset()) for _ in range(150)]
    ranges += [
        ("a", LOWEST, HIGHEST),
        ("b", LOWEST, HIGHEST),
        ("a", HIGHEST, HIGHEST),
        ranges[0],
    ]
    joined_df = join_ranges(
        spark.createDataFrame(
            ranges, "key STRING, range_start BIGINT, range_end BIGINT"
        ),
        spark.createDataFrame(rows + rows[:20], "key STRING, row_offset BIGINT"),
        ["key"],
    )
    expected = Counter(
        (key, start, end, offset)
        for key, start, end in ranges
        for row_key, offset in set(rows)
        if row_key == key and start < offset <= end
    )
    assert (
        to_multiset(joined_df.select("key", "range_start", "range_end", "row_offset"))
        == expected
    )


def test_range_join_is_not_quadratic_for_a_single_join_key(spark):
    num_ranges = 300_000
    ranges_df = spark.range(num_ranges).selectExpr(
        "sign(id + 1) AS key", "id AS range_start", "id + 2 AS range_end"
    )
    records_df = spark.range(1, num_ranges + 2).selectExpr(
        "sign(id) AS key", "id AS row_offset"
    )
    assert join_ranges(ranges_df, records_df, ["key"]).count() == 2 * num_ranges


def test_expand_indexes_repeated_rows_across_slices(spark):
    counts = [None, -1, 0, 1, 4, 5, 16, 17, 70]
    df = spark.createDataFrame([(count,) for count in counts], "times BIGINT")
    expected = Counter(
        (count, index) for count in counts for index in range(count or 0)
    )
    assert to_multiset(expand(df, F.col("times"), "index", slice_bits=2)) == expected


def test_expand_distributes_a_single_row_across_partitions(spark):
    assert (
        get_max_task_fraction(expand(spark.range(1), F.lit(1_000_000), "index")) < 0.2
    )


def test_lookup_allows_skew_join_optimization_between_aggregations(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 100_000, 1, 8).withColumn(
        "key", F.when(F.col("id") < 90_000, 0).otherwise(F.col("id") % 50)
    )
    lookup_df = (
        spark.range(100)
        .groupBy((F.col("id") % 50).cast("int").alias("key"))
        .agg(F.max("id").alias("weight"))
    )
    totals_df = (
        lookup(skewed_df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.count_if(F.col("id") + F.col("weight") > 0))
    )
    assert sum(row[1] for row in totals_df.collect()) == 100_000
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out
