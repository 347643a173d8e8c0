"""Reader offset tracking: incremental reads, lag reporting and advancing marks.

A mark is the last offset that a reader has consumed in a partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.bitmaps import count_bits_after, word_index
from tablefeed.operators.file_index import Log, as_log
from tablefeed.operators.offsets import (
    DEFAULT_STEP,
    build_rank_index,
    last_offsets,
    build_offset_bitmaps,
    with_offset_at_rank,
    with_records_above,
    with_start_offset,
)
from tablefeed.plans import join_ranges, lookup, materialize, union_all, with_preceding
from tablefeed.sinks.reading import open_ledger, read_committed, read_epoch
from tablefeed.sinks.writing import upsert_epoch, write_audited
from tablefeed.tables import PARTITION_COLUMNS

READER_PARTITION_KEYS = ["reader_id", *PARTITION_COLUMNS]
FETCH_JOB_ID = "fetch"


def get_latest_marks(saved_marks: DataFrame) -> DataFrame:
    """Return each reader's latest saved offset per partition as mark_offset, honoring resets to a lower offset."""
    latest_offset = F.max(F.struct("saved_at", "row_offset"))["row_offset"]
    return saved_marks.groupBy(*READER_PARTITION_KEYS).agg(
        latest_offset.alias("mark_offset")
    )


def get_reader_positions(
    marks: DataFrame, feeds: DataFrame, records: DataFrame
) -> DataFrame:
    """Return each reader's mark_offset and high_offset for every non-empty partition of its subscribed feeds.

    Any mark in a feed counts as a subscription. Partitions without a mark default to the feed's start offset.
    """
    subscriptions = marks.select("reader_id", "feed_id").distinct()
    partitions = lookup(
        subscriptions, with_start_offset(last_offsets(records), feeds), ["feed_id"]
    )
    return partitions.join(marks, READER_PARTITION_KEYS, "left").select(
        *READER_PARTITION_KEYS,
        F.coalesce("mark_offset", "start_offset").alias("mark_offset"),
        "high_offset",
    )


def read_after_marks(records: DataFrame, marks: DataFrame) -> DataFrame:
    """Return the rows after a single reader's mark_offset in each partition, or all rows for partitions with no mark."""
    records_with_marks = lookup(
        records,
        marks.select(*PARTITION_COLUMNS, "mark_offset"),
        PARTITION_COLUMNS,
        "left",
    )
    is_unread = F.col("mark_offset").isNull() | (
        F.col("row_offset") > F.col("mark_offset")
    )
    return records_with_marks.filter(is_unread).select(*records.columns)


def get_unread_ranges(marks: DataFrame, feeds: DataFrame, records: Log) -> DataFrame:
    """Return the offset range from each reader's position to the end of every partition in its subscribed feeds."""
    positions = get_reader_positions(marks, feeds, as_log(records).last_offsets())
    return positions.withColumnsRenamed(
        {"mark_offset": "range_start", "high_offset": "range_end"}
    )


def read_since_marks(
    saved_marks: DataFrame, feeds: DataFrame, records: Log
) -> DataFrame:
    """Return each reader's unread records from its subscribed feeds."""
    ranges = get_unread_ranges(get_latest_marks(saved_marks), feeds, records)
    columns = ["record_key", "string_value"]
    return (
        as_log(records)
        .read_ranges(ranges, PARTITION_COLUMNS, *columns)
        .select(*READER_PARTITION_KEYS, "row_offset", *columns)
    )


def compute_reader_lag(
    saved_marks: DataFrame, feeds: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the offset lag, pending record count and oldest pending timestamp per reader and partition.

    To avoid joining readers to individual records, records are bucketed into words of 64 offsets. Each
    mark's backlog combines the aggregates of all later words with the remaining records in its own word.
    """
    mark = F.col("mark_offset")
    positions = materialize(
        get_reader_positions(get_latest_marks(saved_marks), feeds, records)
    )
    positions = positions.withColumn("word", word_index(mark))
    bucketed_records = records.withColumns(
        {
            "word": word_index("row_offset"),
            "record": F.struct("appended_at", "row_offset"),
        }
    )
    words = (
        union_all(
            [
                bucketed_records.select(*PARTITION_COLUMNS, "word", "record"),
                positions.select(*PARTITION_COLUMNS, "word"),
            ]
        )
        .groupBy(*PARTITION_COLUMNS, "word")
        .agg(F.collect_set("record").alias("records"))
    )
    suffix_aggs = {
        "later_records": (F.sum, F.size("records").cast("long")),
        "later_oldest": (F.min, F.array_min("records")["appended_at"]),
    }
    index = with_preceding(words, PARTITION_COLUMNS, F.bitwise_not("word"), suffix_aggs)
    pending_in_word = F.filter("records", lambda record: record["row_offset"] > mark)
    return lookup(positions, index, [*PARTITION_COLUMNS, "word"]).select(
        *READER_PARTITION_KEYS,
        mark,
        "high_offset",
        (F.col("high_offset") - mark).alias("offset_lag"),
        (F.coalesce("later_records", F.lit(0)) + F.size(pending_in_word)).alias(
            "pending_records"
        ),
        F.least("later_oldest", F.array_min(pending_in_word)["appended_at"]).alias(
            "oldest_pending_at"
        ),
    )


def get_next_batches(
    positions: DataFrame, feeds: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the next records after each position's mark_offset, up to the feed's batch size per trigger.

    The number of records after a mark, minus the batch size, gives the descending rank of the batch's last
    record. That record is then located with an equi-join, regardless of any offset gaps.
    """
    probes = positions.select(
        *READER_PARTITION_KEYS, F.col("mark_offset").alias("row_offset")
    )
    index = build_rank_index(records, probes)
    batch_sizes = feeds.filter(F.col("rows_per_partition") > 0).select(
        "feed_id", "rows_per_partition"
    )
    remaining_count = F.col("records_above") - F.coalesce(
        "rows_per_partition", F.lit(DEFAULT_STEP)
    )
    end_ranks = lookup(
        with_records_above(probes, index), batch_sizes, ["feed_id"], "left"
    ).select(
        *READER_PARTITION_KEYS,
        F.col("row_offset").alias("range_start"),
        F.greatest(remaining_count, F.lit(0)).alias("records_above"),
    )
    ranges = with_offset_at_rank(end_ranks, index).select(
        *READER_PARTITION_KEYS, "range_start", F.col("row_offset").alias("range_end")
    )
    return join_ranges(ranges, records, PARTITION_COLUMNS).select(
        "reader_id", *records.columns
    )


def fetch_and_advance(
    saved_marks: DataFrame,
    feeds: DataFrame,
    records: DataFrame,
    fetched_path: str,
    marks_path: str,
) -> DataFrame:
    """Append each reader's next batch to ``fetched_path``, then upsert its new marks into ``marks_path``.

    Marks in ``marks_path`` take precedence over ``saved_marks``, so each call fetches the next batch.
    New marks are derived from the committed batch: if a call fails between its two commits, the next
    call completes it without skipping or duplicating records. Returns the updated marks.
    """
    spark = records.sparkSession
    epoch = open_ledger(spark, marks_path).last_epoch(FETCH_JOB_ID) + 1
    marks = get_latest_marks(saved_marks)
    if epoch:
        committed_marks = read_committed(spark, marks_path).select(
            *READER_PARTITION_KEYS, F.col("new_mark").alias("mark_offset")
        )
        marks = committed_marks.unionByName(
            marks.join(committed_marks, READER_PARTITION_KEYS, "left_anti")
        )
    log_positions = get_reader_positions(marks, feeds, records).drop("high_offset")
    positions = materialize(
        log_positions.union(marks.select(*log_positions.columns)).distinct()
    )

    write_audited(
        get_next_batches(positions, feeds, records),
        fetched_path,
        "append",
        job_id=FETCH_JOB_ID,
        epoch_id=epoch,
    )
    batch_stats = (
        read_epoch(spark, fetched_path, FETCH_JOB_ID, epoch)
        .groupBy(*READER_PARTITION_KEYS)
        .agg(F.max("row_offset").alias("last_served"), F.count("*").alias("served"))
    )
    updated_marks = positions.join(batch_stats, READER_PARTITION_KEYS, "left").select(
        *READER_PARTITION_KEYS,
        F.col("mark_offset").alias("old_mark"),
        F.greatest("last_served", "mark_offset").alias("new_mark"),
        F.coalesce("served", F.lit(0)).alias("fetched_count"),
    )
    upsert_epoch(updated_marks, marks_path, READER_PARTITION_KEYS, FETCH_JOB_ID, epoch)
    return read_epoch(spark, marks_path, FETCH_JOB_ID, epoch)


def compute_trim_offsets(saved_marks: DataFrame) -> DataFrame:
    """Return the minimum mark_offset for each partition in which every reader of the feed has a mark."""
    marks = get_latest_marks(saved_marks)
    reader_counts = saved_marks.groupBy("feed_id").agg(
        F.count_distinct("reader_id").alias("readers")
    )
    min_marks = marks.groupBy(*PARTITION_COLUMNS).agg(
        F.min("mark_offset").alias("mark_offset"), F.count("*").alias("readers")
    )
    return lookup(min_marks, reader_counts, ["feed_id", "readers"], "left_semi").drop(
        "readers"
    )


def trim_feeds(saved_marks: DataFrame, records: DataFrame, path: str) -> DataFrame:
    """Write records not yet consumed by all readers to ``path``, and return removed and retained counts per partition."""
    trim_offsets = materialize(compute_trim_offsets(saved_marks))
    write_audited(read_after_marks(records, trim_offsets).distinct(), path)
    mark = F.col("mark_offset")
    total_count = F.bit_count("bits")
    retained_count = F.when(mark.isNull(), total_count).otherwise(
        count_bits_after(F.col("word"), F.col("bits"), mark)
    )
    return (
        lookup(build_offset_bitmaps(records), trim_offsets, PARTITION_COLUMNS, "left")
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.max(mark).alias("trim_offset"),
            F.sum(total_count - retained_count).alias("removed_count"),
            F.sum(retained_count).alias("kept_count"),
        )
    )
