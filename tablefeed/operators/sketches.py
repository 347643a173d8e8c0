"""Approximate statistics for sizing jobs, computed from mergeable sketches to avoid shuffling rows.

Each scan task builds sketches of its own rows. A two-stage aggregation merges them, so no single task
has to merge a sketch from every other task, even for a feed that appears in every partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.times import micros_between
from tablefeed.plans import lookup, materialize

MERGE_GROUPS = 512
# 2**14 registers give a standard error of 0.8%. Low-cardinality sketches are stored as a short list.
HLL_BITS = 14
# Quantiles are exact up to this many values; beyond that, the rank error is about 0.1%.
KLL_SIZE = 3200
# The count error is at most 3.5 / 16384 of all rows, about a tenth of the default hot key threshold.
MAX_TRACKED_KEYS = 10_000


def estimate_distinct_keys(records: DataFrame) -> DataFrame:
    """Return the exact row count and approximate count of distinct non-null keys for each feed.

    Keys are hashed first because the HLL sketch ignores empty strings.
    """
    key_hash = F.when(F.col("record_key").isNotNull(), F.xxhash64("record_key"))
    return (
        records.groupBy("feed_id", _merge_group())
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(key_hash, HLL_BITS).alias("sketch"),
        )
        .groupBy("feed_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("key_count"),
        )
    )


def estimate_feed_quantiles(
    records: DataFrame, value: Column, probabilities: list[float]
) -> DataFrame:
    """Return the row count, minimum, maximum and approximate quantiles of an integer ``value`` per feed.

    Each quantile is an actual input value, with full 64-bit precision. Rows with a null value are excluded.
    """
    merged_sketch = F.kll_merge_agg_bigint("sketch", KLL_SIZE)
    return (
        records.filter(value.isNotNull())
        .groupBy("feed_id", _merge_group())
        .agg(
            F.count("*").alias("rows"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            F.kll_sketch_agg_bigint(value, KLL_SIZE).alias("sketch"),
        )
        .groupBy("feed_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            F.kll_sketch_get_quantile_bigint(
                merged_sketch, F.array(*map(F.lit, probabilities))
            ).alias("quantiles"),
        )
    )


def estimate_delay_quantiles(records: DataFrame) -> DataFrame:
    """Return the approximate p50, p95 and p99 and the exact maximum of each feed's producer-to-log delay."""
    probabilities = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    feed_stats = estimate_feed_quantiles(
        records,
        micros_between("event_time", "appended_at"),
        list(probabilities.values()),
    )
    quantiles = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(probabilities)
    ]
    return feed_stats.select(
        "feed_id", "row_count", *quantiles, F.col("highest").alias("max_us")
    )


def find_hot_keys(records: DataFrame, threshold: float = 0.002) -> DataFrame:
    """Return the keys that account for at least a ``threshold`` fraction of the rows with a non-null key.

    Counts are approximate, so less frequent keys may be included, but none below half the threshold.
    """
    num_candidates = int(2 / threshold)
    max_tracked = F.lit(max(MAX_TRACKED_KEYS, 10 * num_candidates))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("record_key"), max_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    top_keys = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(num_candidates)
    )
    return (
        records.filter(F.col("record_key").isNotNull())
        .groupBy(_merge_group())
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Group by a constant to exclude empty partitions, which the sketch merge cannot handle.
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(F.inline(top_keys).alias("record_key", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= 0.75 * threshold * F.col("total_rows"))
    )


def plan_offset_splits(records: DataFrame, num_splits: int = 8) -> DataFrame:
    """Split each feed into ``num_splits`` offset ranges with similar row counts, and count each range exactly.

    The boundaries are materialized before counting because the sketch is non-deterministic.
    """
    offset = F.col("row_offset")
    bounds = F.col("bounds")
    index = F.col("index")
    feed_stats = estimate_feed_quantiles(
        records, offset, [i / num_splits for i in range(1, num_splits + 1)]
    )
    upper_bounds = F.concat(F.slice("quantiles", 1, num_splits - 1), F.array("highest"))
    split_bounds = materialize(
        feed_stats.select(
            "feed_id",
            F.concat(F.array(F.col("lowest") - 1), upper_bounds).alias("bounds"),
        )
    )
    counts = F.array(
        *[
            F.count_if((offset > bounds[i]) & (offset <= bounds[i + 1]))
            for i in range(num_splits)
        ]
    )
    return (
        lookup(records, split_bounds, ["feed_id"])
        .groupBy("feed_id")
        .agg(counts.alias("counts"))
        .join(split_bounds, "feed_id")
        .select("feed_id", bounds, F.posexplode("counts").alias("index", "row_count"))
        .select(
            "feed_id",
            (index + 1).alias("split_no"),
            bounds[index].alias("range_start"),
            bounds[index + 1].alias("range_end"),
            "row_count",
        )
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
