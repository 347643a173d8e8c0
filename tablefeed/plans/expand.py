"""Row replication that distributes a large explode across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.session import task_count

SLICE_BITS = 13


def expand(
    df: DataFrame, count: Column, index_col: str, slice_bits: int = SLICE_BITS
) -> DataFrame:
    """Repeat each row ``count`` times, adding a zero-based index in the column ``index_col``.

    Each row is first exploded into slices of its index range, and only the slices are shuffled. This
    spreads a row with billions of repeats across the cluster and keeps the intermediate arrays small.
    """
    last_index = F.col("_last")

    def explode_children(parent_col: str, shift: int) -> Column:
        first_child = F.shiftleft(parent_col, slice_bits)
        return F.explode(
            F.sequence(
                first_child,
                F.least(
                    first_child + ((1 << slice_bits) - 1),
                    F.shiftright(last_index, shift),
                ),
            )
        )

    return (
        df.withColumn("_last", count.cast("long") - 1)
        .filter(last_index >= 0)
        .withColumn(
            "_span",
            F.explode(F.sequence(F.lit(0), F.shiftright(last_index, 2 * slice_bits))),
        )
        .withColumn("_slice", explode_children("_span", slice_bits))
        .repartition(task_count(df.sparkSession))
        .withColumn(index_col, explode_children("_slice", 0))
        .drop("_last", "_span", "_slice")
    )
