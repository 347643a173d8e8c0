"""Track the highest contiguous offset per partition of a streamed log, with exact results in any arrival order.

Runs of consecutive offsets are kept in Spark's state store, keyed by segment so that a whole partition is not
a single group. Each epoch upserts the changed runs, then recomputes and upserts the high-water marks of only
the affected partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablefeed.operators.offsets import with_start_offset
from tablefeed.sinks.reading import read_committed, read_epoch, read_groups
from tablefeed.sinks.writing import for_each_epoch, upsert_epoch
from tablefeed.streaming.runs import SEGMENT_KEYS, track_runs
from tablefeed.tables import PARTITION_COLUMNS


def start_contiguous_marks(
    records: DataFrame, feeds: DataFrame, folder: str, **trigger
) -> StreamingQuery:
    """Start a query that tracks each partition's highest offset and highest contiguous offset.

    Offsets are summarized as runs, so duplicates have no effect and contiguous offsets need no extra storage.
    ``folder`` holds the checkpoint, the offset runs (``summaries``) and the results (``findings``).
    """
    spark = records.sparkSession
    summaries_path = f"{folder}/summaries"

    def update_safe_offsets(changes: DataFrame, job_id: str, epoch_id: int) -> None:
        upsert_epoch(changes, summaries_path, SEGMENT_KEYS, job_id, epoch_id)
        runs = read_groups(
            spark,
            summaries_path,
            read_epoch(spark, summaries_path, job_id, epoch_id).select(
                *PARTITION_COLUMNS
            ),
        )
        upsert_epoch(
            compute_safe_offsets(runs, feeds),
            f"{folder}/findings",
            PARTITION_COLUMNS,
            job_id,
            epoch_id,
        )

    return for_each_epoch(
        track_runs(records, patience_us=None),
        f"{folder}/checkpoint",
        update_safe_offsets,
        "update",
        **trigger,
    )


def read_contiguous_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each partition's high_offset, safe_offset and waiting_records (the count above safe_offset)."""
    return read_committed(spark, f"{folder}/findings")


def compute_safe_offsets(runs: DataFrame, feeds: DataFrame) -> DataFrame:
    """Compute each partition's last offset before the first gap, starting from its feed's start offset.

    The safe offset is a minimum over run boundaries: the lowest run end, or the start offset itself, that is
    not immediately followed by another run.
    """
    start_offset = F.col("start_offset")
    boundary = F.col("edge")
    lower_exclusive = F.greatest(F.try_subtract("first_offset", F.lit(1)), start_offset)
    upper_inclusive = F.greatest("last_offset", start_offset)
    boundaries = F.stack(
        F.lit(3),
        lower_exclusive,
        F.lit(-1),
        upper_inclusive,
        F.lit(1),
        start_offset,
        F.lit(0),
    ).alias("edge", "ends")
    safe_offset = F.min(
        F.when(F.col("ends") + (boundary == start_offset).cast("int") > 0, boundary)
    )
    return (
        with_start_offset(runs, feeds)
        .select(
            *PARTITION_COLUMNS,
            start_offset,
            "last_offset",
            (upper_inclusive - lower_exclusive).alias("size"),
            boundaries,
        )
        .groupBy(*PARTITION_COLUMNS, start_offset, boundary)
        .agg(
            F.max("last_offset").alias("last_offset"),
            F.sum(F.when(F.col("ends") > 0, F.col("size"))).alias("size"),
            F.sum("ends").alias("ends"),
        )
        .groupBy(*PARTITION_COLUMNS, start_offset)
        .agg(
            F.max("last_offset").alias("high_offset"),
            safe_offset.alias("safe_offset"),
            (F.sum("size") - (safe_offset - start_offset)).alias("waiting_records"),
        )
        .drop("start_offset")
    )
