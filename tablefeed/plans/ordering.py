"""Running aggregates and row numbers per key, without shuffling all rows of a key to a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefeed.plans.joins import lookup
from tablefeed.plans.stages import materialize

AggregateFn = Callable[[str], Column]

# A window partition holds at most 2**14 rows, or the partial aggregates of at most 2**20 such chunks.
CHUNK_BITS = (14, 20)


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    aggregates: Mapping[str, tuple[AggregateFn, Column]],
    chunk_bits: Sequence[int] = CHUNK_BITS,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, excluding the current row.

    ``order_by`` must be a non-null integer that is unique within a key, such as an offset or an epoch; pass
    its ``bitwise_not`` to aggregate the following rows instead. ``aggregates`` maps each output column name
    to a function (``F.sum``, ``F.min`` or ``F.max``) and its input. The maximum of a struct whose first field
    is ``order_by`` gives the previous row. The result is null if there are no preceding rows. Null keys are
    grouped like any other value.

    Each key is split into chunks of consecutive order values. Chunks are pre-aggregated before the shuffle,
    and the aggregates of all earlier chunks are prepended to each chunk's window as a single row. Both the
    pre-aggregation and the windows read the input, so it is materialized first to avoid recomputation.
    """
    values = {name: value for name, (_, value) in aggregates.items()}
    agg_fns = {name: agg_fn for name, (agg_fn, _) in aggregates.items()}
    materialized_df = materialize(
        df.withColumns({"_order": order_by.cast("long"), **values})
    )
    return _compute_running_aggregates(materialized_df, keys, agg_fns, chunk_bits).drop(
        "_order"
    )


def _compute_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    agg_fns: Mapping[str, AggregateFn],
    chunk_bits: Sequence[int],
) -> DataFrame:
    partition_cols = list(keys)
    if chunk_bits:
        chunk_id = F.shiftright("_order", chunk_bits[0])
        chunk_aggregates = df.groupBy(*keys, chunk_id.alias("_order")).agg(
            *[agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]
        )
        prefix_aggregates = (
            _compute_running_aggregates(chunk_aggregates, keys, agg_fns, chunk_bits[1:])
            .dropna(how="all", subset=list(agg_fns))
            .withColumnRenamed("_order", "_chunk")
        )
        df = df.withColumn("_chunk", chunk_id).unionByName(
            prefix_aggregates, allowMissingColumns=True
        )
        partition_cols.append("_chunk")
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.asc_nulls_first("_order"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_aggregates = {
        name: agg_fn(name).over(window) for name, agg_fn in agg_fns.items()
    }
    return (
        df.withColumns(running_aggregates)
        .filter(F.col("_order").isNotNull())
        .drop("_chunk")
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number per non-null key, ascending by ``order_by``, which may be any columns.

    Range partitioning splits the sorted rows evenly, regardless of key boundaries. The result is
    materialized because the partition bounds come from sampling. A key's row numbers within each
    partition are then offset by its row count in the preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_slice")
    partition_offsets = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_size"), F.max("_serial").alias("_last"))
        .select(
            *keys,
            "_slice",
            (F.sum("_size").over(cumulative_window) - 1 - F.col("_last")).alias(
                "_shift"
            ),
        )
    )
    joined = lookup(partitioned_df, partition_offsets, [*keys, "_slice"])
    return joined.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )
