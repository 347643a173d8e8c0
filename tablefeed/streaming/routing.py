"""Streaming queries that route rows between tables exactly once, even after a crash between two commits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablefeed.operators.commits import get_effective_commits, get_committed_rows
from tablefeed.operators.marks import read_after_marks
from tablefeed.operators.offsets import last_offsets
from tablefeed.plans import lookup, narrowed
from tablefeed.sinks.reading import open_ledger, read_committed, read_epoch
from tablefeed.sinks.writing import (
    for_each_epoch,
    write_audited,
    write_epoch,
    write_stream_audited,
)
from tablefeed.streaming.aggregates import is_late
from tablefeed.streaming.runs import deduplicate_stream
from tablefeed.tables import EPOCH_COLUMNS, PARTITION_COLUMNS, build_payload_aggregates

BACKFILL_JOB_ID = "backfill"


def start_deduplication(records: DataFrame, folder: str, **options) -> StreamingQuery:
    """Append the first occurrence of each record to ``<folder>/table``, no matter how late duplicates arrive.

    Seen offsets are kept as contiguous runs in Spark's state store, so each epoch reads only its own rows and
    writes no intermediate table. ``options`` are passed to ``write_stream_audited``.
    """
    return write_stream_audited(
        deduplicate_stream(records),
        f"{folder}/table",
        f"{folder}/checkpoint",
        **options,
    )


def start_late_data_routing(
    records: DataFrame,
    main_path: str,
    late_path: str,
    checkpoint: str,
    late_sink: str = "audit",
    **trigger,
) -> StreamingQuery:
    """Route on-time rows to ``main_path``, and rows that are late or have a null event_time to ``late_path``.

    Each sink tracks its own last committed epoch, so a replayed epoch is written only to the sink that missed it.
    """
    late_condition = F.coalesce(is_late(), F.lit(True))

    def route_batch(batch_df: DataFrame, job_id: str, epoch_id: int) -> None:
        batch_df.persist()
        try:
            write_epoch(batch_df.filter(~late_condition), main_path, job_id, epoch_id)
            write_epoch(
                batch_df.filter(late_condition),
                late_path,
                job_id,
                epoch_id,
                sink=late_sink,
            )
        finally:
            batch_df.unpersist()

    return for_each_epoch(records, checkpoint, route_batch, **trigger)


def backfill(
    records: DataFrame, is_historical: Column, table_path: str, marks_path: str
) -> None:
    """Save each partition's last historical offset as its high-water mark and write all records at or below it.

    The cutoff is an offset rather than a timestamp so that a stream can resume from exactly that point.
    """
    high_water_marks = last_offsets(records.filter(is_historical), "mark_offset")
    write_audited(high_water_marks, marks_path, job_id=BACKFILL_JOB_ID)
    records_with_marks = lookup(
        records, read_committed(records.sparkSession, marks_path), PARTITION_COLUMNS
    )
    backfill_df = (
        records_with_marks.filter(F.col("row_offset") <= F.col("mark_offset"))
        .select(*records.columns)
        .distinct()
    )
    write_audited(
        backfill_df.withColumn("loaded_by", F.lit("batch")),
        table_path,
        job_id=BACKFILL_JOB_ID,
    )


def start_handover(
    records: DataFrame, table_path: str, marks_path: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Deduplicate streamed records above the backfill's high-water marks and append them to the backfilled table.

    The backfill contains nothing above those marks, so the stream only needs state for the offsets it loads.
    """
    spark = records.sparkSession
    if open_ledger(spark, table_path).last_epoch(BACKFILL_JOB_ID) < 0:
        raise ValueError(f"{table_path} has no committed backfill to take over from")
    new_records = deduplicate_stream(
        read_after_marks(records, read_committed(spark, marks_path))
    )
    return write_stream_audited(
        new_records.withColumn("loaded_by", F.lit("stream")),
        table_path,
        checkpoint,
        **trigger,
    )


def start_commit_tail(
    decisions: DataFrame, staged: DataFrame, folder: str, **trigger
) -> StreamingQuery:
    """Tail a stream of sink decisions, publishing each epoch's committed rows when its first commit appears.

    The epochs to publish are committed to ``<folder>/releases`` before their rows are written to
    ``<folder>/rows``, so a replay publishes the same epochs. A filter on the batch's job and epoch IDs is pushed
    down to the scans of both the earlier releases and ``staged``, so files from other epochs are skipped.
    """
    spark = decisions.sparkSession
    releases_path = f"{folder}/releases"

    def publish_commits(batch_df: DataFrame, job_id: str, epoch_id: int) -> None:
        commits = get_effective_commits(batch_df)
        pruning_filter = narrowed(commits, EPOCH_COLUMNS)
        if open_ledger(spark, releases_path).has_commits():
            commits = commits.join(
                read_committed(spark, releases_path)
                .filter(pruning_filter)
                .select(*EPOCH_COLUMNS),
                EPOCH_COLUMNS,
                "left_anti",
            )
        write_epoch(commits, releases_path, job_id, epoch_id)
        committed_df = get_committed_rows(
            read_epoch(spark, releases_path, job_id, epoch_id),
            staged.filter(pruning_filter),
        )
        write_epoch(
            committed_df.select(*staged.columns, "commit_id"),
            f"{folder}/rows",
            job_id,
            epoch_id,
        )

    return for_each_epoch(decisions, f"{folder}/checkpoint", publish_commits, **trigger)


def read_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Return each epoch published by ``start_commit_tail`` with its row count and payload bytes."""
    commit_stats = (
        read_committed(spark, f"{folder}/rows")
        .groupBy("commit_id")
        .agg(*build_payload_aggregates())
    )
    releases = (
        read_committed(spark, f"{folder}/releases")
        .join(commit_stats, "commit_id", "left")
        .fillna(0)
    )
    return releases.select(*EPOCH_COLUMNS, "commit_id", "row_count", "value_bytes")
