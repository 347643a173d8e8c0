"""Skew-tolerant joins that split hot keys across tasks."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.names import quoted
from tablefeed.plans.stages import materialize_observing

# Range join bin sizes: a block is 64 offsets, a page is 64 blocks, and a level-n cell is 64**n pages.
STEP_BITS = 6
PAGE_BITS = 2 * STEP_BITS
LISTED_VALUES = 64


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. Grouping by ``keys`` immediately before or after the join
    silently disables that optimization. Adding a hash of the keys as an extra join key gives the join its
    own partitioning. Spark still broadcasts ``lookup_df`` if it is small enough.
    """
    schema = df.schema.toNullable()
    key_hash = F.xxhash64(*[F.col(key).cast(schema[key].dataType) for key in keys])
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup_df.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def narrowed(keys_df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a pushdown predicate that keeps every row matching a row of ``keys_df`` on ``columns``.

    Each column is bounded by its minimum and maximum, and may be null if it has nulls in ``keys_df``. The first
    column also gets an IN filter if its cardinality is low. The predicate only prunes the scan and can keep
    non-matching rows, so it must be followed by a join.
    """
    key_cols = [quoted(name) for name in columns]
    column_stats = [
        F.struct(F.min(col), F.max(col), F.bool_or(col.isNull())) for col in key_cols
    ]
    *column_stats, distinct_count = keys_df.agg(
        *column_stats, F.approx_count_distinct(key_cols[0])
    ).first()
    predicates = [
        col.between(low, high) for col, (low, high, _) in zip(key_cols, column_stats)
    ]
    if 1 < distinct_count <= LISTED_VALUES:
        distinct_rows = (
            keys_df.select(key_cols[0])
            .filter(key_cols[0].isNotNull())
            .distinct()
            .collect()
        )
        predicates[0] &= key_cols[0].isin([row[0] for row in distinct_rows])
    column_filters = zip(predicates, key_cols, column_stats)
    return reduce(
        operator.and_,
        [
            pred | col.isNull() if stats[2] else pred
            for pred, col, stats in column_filters
        ],
    )


def build_page_index(
    df: DataFrame, keys: Sequence[str], offset_col: str = "row_offset"
) -> DataFrame:
    """Return one row per key and non-empty page, with its min offset as _low and max offset as ``offset_col``."""
    return df.groupBy(*keys, F.shiftright(offset_col, PAGE_BITS).alias("_page")).agg(
        F.min(offset_col).alias("_low"), F.max(offset_col).alias(offset_col)
    )


def join_ranges(
    ranges: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    offset_col: str = "row_offset",
) -> DataFrame:
    """Join each range to the distinct rows with matching ``keys`` and range_start < offset <= range_end.

    An equi-join on ``keys`` followed by a filter would compare every range of a hot key with all of its
    rows. Instead, each range is pruned to non-empty pages and joined only to the rows in the blocks it
    overlaps, so the cost scales with the output size even if a range spans billions of unused offsets.
    The two sides must not share column names other than ``keys``.

    ``df`` is scanned twice, filtered to the ranges' overall key and offset bounds: once for
    ``build_page_index`` and once for the rows themselves.
    """
    ranges, in_bounds = materialize_with_bounds(
        ranges.filter(_is_nonempty_range()), keys, offset_col
    )
    blocks = find_overlapping_blocks(
        ranges,
        build_page_index(df.filter(in_bounds), keys, offset_col),
        keys,
        offset_col,
    )
    range_blocks, in_bounds = materialize_with_bounds(
        blocks.select(*ranges.columns, "_block"), keys, offset_col
    )
    return join_rows_by_block(range_blocks, df.filter(in_bounds), keys, offset_col)


def find_overlapping_blocks(
    ranges: DataFrame,
    pages: DataFrame,
    keys: Sequence[str],
    offset_col: str = "row_offset",
) -> DataFrame:
    """Join each range to the ``pages`` it overlaps, returning one row per overlapping _block.

    A page is replicated only to the levels at which it overlaps the bounds of its key's ranges, so pages below
    a key's lowest range are pruned early. ``ranges`` is read twice.
    """
    start = F.col("range_start")
    end = F.col("range_end")
    ranges_with_level = _with_level(
        ranges.filter(_is_nonempty_range()), start + 1, end, "_level"
    )
    level_bounds = ranges_with_level.groupBy(*keys, "_level").agg(
        F.min(start).alias("_floor"), F.max(end).alias("_ceiling")
    )
    overlaps_bounds = (F.col("_high") > F.col("_floor")) & (
        F.col("_low") <= F.col("_ceiling")
    )
    pages_by_level = lookup(
        pages.withColumnRenamed(offset_col, "_high"), level_bounds, keys
    ).filter(overlaps_bounds)
    candidates = lookup(
        _explode_cells(ranges_with_level),
        pages_by_level.withColumn("_cell", _cell(F.col("_page"))),
        [*keys, "_level", "_cell"],
    )
    first_block = F.shiftright(F.greatest(start + 1, "_low"), STEP_BITS)
    last_block = F.shiftright(F.least(end, "_high"), STEP_BITS)
    overlapping = candidates.filter((F.col("_high") > start) & (F.col("_low") <= end))
    return overlapping.withColumn(
        "_block", F.explode(F.sequence(first_block, last_block))
    )


def join_rows_by_block(
    range_blocks: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    offset_col: str = "row_offset",
) -> DataFrame:
    """Join ranges exploded by _block to their rows, after pruning ``df`` to those blocks and then deduplicating it."""
    block_keys = [*keys, "_block"]
    binned_df = df.withColumn("_block", F.shiftright(offset_col, STEP_BITS))
    candidates = lookup(
        binned_df, range_blocks.select(*block_keys).distinct(), block_keys, "left_semi"
    ).distinct()
    in_range = (F.col(offset_col) > F.col("range_start")) & (
        F.col(offset_col) <= F.col("range_end")
    )
    return lookup(candidates, range_blocks, block_keys).filter(in_range).drop("_block")


def materialize_with_bounds(
    ranges: DataFrame, keys: Sequence[str], offset_col: str = "row_offset"
) -> tuple[DataFrame, Column]:
    """Materialize ``ranges`` and, in the same pass, derive a min/max predicate that covers all of them."""
    bound_cols = {
        **{key: (F.col(key), F.col(key)) for key in keys},
        offset_col: (F.col("range_start") + 1, F.col("range_end")),
    }
    aggregates = [
        agg
        for lower, upper in bound_cols.values()
        for agg in (F.min(lower), F.max(upper))
    ]
    materialized_df, bounds = materialize_observing(ranges, *aggregates)
    predicates = [
        F.col(name).between(low, high)
        for name, low, high in zip(bound_cols, bounds[::2], bounds[1::2])
    ]
    return materialized_df, reduce(operator.and_, predicates)


def join_overlaps(
    ranges: DataFrame, spans: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each (range_start, range_end] exactly once to every overlapping span with matching ``keys``.

    A span is the closed interval [low_offset, high_offset]. Two intervals are joined on cells at the longer one's
    level, which avoids both a cross product and a single-task bottleneck for hot keys. An interval is replicated
    only to the levels the other side has for its key, usually just one. Both sides are read twice.
    """
    start, end, low, high = map(
        F.col, ("range_start", "range_end", "low_offset", "high_offset")
    )
    left = _with_level(
        ranges.filter(_is_nonempty_range()), start + 1, end, "_range_level"
    )
    right = _with_level(spans, low, high, "_span_level")

    def bin_intervals(
        df: DataFrame, other_df: DataFrame, other_level_col: str
    ) -> DataFrame:
        with_levels = lookup(
            df, other_df.select(*keys, other_level_col).distinct(), keys
        )
        return _explode_cells(
            with_levels.withColumn("_level", F.greatest("_range_level", "_span_level"))
        )

    cell_keys = ["_range_level", "_span_level", "_level", "_cell"]
    candidates = lookup(
        bin_intervals(left, right, "_span_level"),
        bin_intervals(right, left, "_range_level"),
        [*keys, *cell_keys],
    )
    is_first_common_cell = F.col("_cell") == _cell(
        F.shiftright(F.greatest(start + 1, low), PAGE_BITS)
    )
    return candidates.filter((high > start) & (low <= end) & is_first_common_cell).drop(
        *cell_keys
    )


def _is_nonempty_range() -> Column:
    return F.col("range_start") < F.col("range_end")


def _with_level(
    intervals: DataFrame, first: Column, last: Column, level_col: str
) -> DataFrame:
    """Add each interval's _first and _last page, and the level at which it covers at most 65 cells."""
    first = F.shiftright(first, PAGE_BITS)
    last = F.shiftright(last, PAGE_BITS)
    level = F.floor((F.length(F.bin(last - first)) - 1) / STEP_BITS).cast("int")
    return intervals.withColumns({"_first": first, "_last": last, level_col: level})


def _explode_cells(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per _cell that it covers at its _level."""
    cells = F.sequence(_cell(F.col("_first")), _cell(F.col("_last")))
    return intervals.withColumn("_cell", F.explode(cells)).drop("_first", "_last")


def _cell(page: Column) -> Column:
    return F.call_function("shiftright", page, F.col("_level") * STEP_BITS)
