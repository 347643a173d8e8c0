"""Jobs that write source tables through the audited batch sink and report the resulting folder state.

Each job takes a SparkSession and the source data directory, and writes under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.functions.times import is_before
from tablefeed.operators.console import match_task_lines
from tablefeed.plans import lookup, union_all
from tablefeed.registry import register
from tablefeed.session import new_scratch_path
from tablefeed.sinks.drills import (
    Fault,
    register_faulty_sink,
    planned_failure,
    write_concurrently,
)
from tablefeed.sinks.formats import FolderExistsError, SchemaConflictError
from tablefeed.sinks.key_filters import find_keys
from tablefeed.sinks.reading import (
    read_committed,
    read_decisions,
    read_receipts,
    read_task_aborts,
    unreferenced_files,
)
from tablefeed.sinks.summaries import Summaries
from tablefeed.sinks.writing import (
    assign_writers,
    compact,
    write_audited,
    write_text_lines,
)
from tablefeed.tables import (
    KEY_COLUMNS,
    RECORD_ID_COLUMNS,
    load,
    split_by_offset,
    build_payload_aggregates,
    get_task_count,
)

MIN_WRITERS = 4
SCHEMA_CHANGES_AT = (
    datetime(2025, 3, 7, tzinfo=timezone.utc),
    datetime(2025, 3, 12, tzinfo=timezone.utc),
)
FIRST_LOAD_AT = datetime(2025, 3, 10, tzinfo=timezone.utc)
SAVE_MODE_WRITES = (
    ("errorifexists", "click"),
    ("append", "view"),
    ("ignore", "error"),
    ("overwrite", "purchase"),
    ("errorifexists", "signup"),
)
MIXED_MODES = ("append", "update", "overwrite", "update", "append", "update")
# Records with a null producer key never match in an upsert, so they neither replace other rows nor get replaced.
RECORD_KEY_OPTIONS = {"keys": KEY_COLUMNS, "match_nulls": False}


def batch_table_to_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events and read them back with each row's partition ID, job ID and attempt number."""
    events = load(spark, data_dir, "events")
    path = new_scratch_path(spark, "events")
    write_audited(_distribute_to_writers(events, "event_id"), path)
    committed_df = read_committed(spark, path, provenance=True)
    return committed_df.select(
        *events.columns, "partition_id", "job_id", "attempt_number"
    )


def batch_sink_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed records with DataFrameWriter (one task per input split, no shuffle) and read them back."""
    register(spark)
    path = new_scratch_path(spark, "records")
    load(spark, data_dir, "feed_records").write.format("audit").mode("append").save(
        path
    )
    return read_committed(spark, path, provenance=True).drop("epoch_id")


def batch_sink_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all line items and return the task receipts from the job's commit."""
    path = new_scratch_path(spark, "lineitem")
    write_audited(
        _distribute_to_writers(load(spark, data_dir, "lineitem"), "l_orderkey"),
        path,
        "append",
    )
    return read_receipts(spark, path).select(
        "partition_id",
        "row_count",
        "write_mode",
        "decision",
        F.col("task_count").alias("receipt_count"),
        "job_id",
        "attempt_number",
    )


def batch_sink_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed records as tagged text lines and parse them back."""
    path = new_scratch_path(spark, "lines")
    records = load(spark, data_dir, "feed_records").select(
        *RECORD_ID_COLUMNS, "record_key", "string_value"
    )
    write_text_lines(_distribute_to_writers(records, "feed_id", "row_offset"), path)
    bracketed_text = F.concat(F.lit("["), "row_text", F.lit("]")).alias("row_text")
    return match_task_lines(read_committed(spark, path)).select(
        "partition_id", bracketed_text, "line_text"
    )


def batch_sink_save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise every save mode on one folder, one event type per write, and report each outcome and resulting row count."""
    events = load(spark, data_dir, "events")
    path = new_scratch_path(spark, "save-modes")
    reports = []
    for write_no, (mode, event_type) in enumerate(SAVE_MODE_WRITES, start=1):
        batch_df = events.filter(F.col("event_type") == event_type)
        try:
            outcome = "written" if write_audited(batch_df, path, mode) else "skipped"
        except FolderExistsError:
            outcome = "refused"
        labels = (
            F.lit(write_no).alias("write_no"),
            F.lit(mode).alias("write_mode"),
            F.lit(outcome).alias("outcome"),
        )
        reports.append(
            read_committed(spark, path).agg(*labels, F.count("*").alias("row_count"))
        )
    return union_all(reports)


def batch_sink_abort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append clicks, inject a failure into an append of all events, retry it, and count visible rows after each write."""
    events = load(spark, data_dir, "events")
    path = new_scratch_path(spark, "abort-drill")
    num_writers = get_task_count(events.count(), MIN_WRITERS)
    partitioned_df = assign_writers(events, num_writers, "event_id")

    write_audited(events.filter(F.col("event_type") == "click"), path, "append")
    snapshots = [read_committed(spark, path)]
    faulty_sink = register_faulty_sink(
        spark, Fault(partition_id=num_writers - 1, delay=0.3)
    )
    with planned_failure():
        write_audited(partitioned_df, path, "append", sink=faulty_sink)
    snapshots.append(read_committed(spark, path))
    write_audited(partitioned_df, path, "append")
    snapshots.append(read_committed(spark, path))

    snapshots_df = union_all(
        df.withColumn("write_no", F.lit(index + 1))
        for index, df in enumerate(snapshots)
    )
    counts = snapshots_df.groupBy("write_no", "event_type").agg(
        F.count("*").alias("row_count")
    )
    write_no = (F.col("commit_id") + 1).cast("int").alias("write_no")
    return counts.join(
        read_decisions(spark, path).select(write_no, "decision"), "write_no"
    )


def batch_sink_task_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail one task's first attempt mid-write and report per-partition stats showing that only the retry is committed.

    Spark retries the task if the cluster allows task retries. Otherwise the job aborts and is rerun.
    """
    path = new_scratch_path(spark, "retry-drill")
    records = _distribute_to_writers(
        load(spark, data_dir, "feed_records"), "feed_id", "row_offset"
    )
    write_audited(
        records,
        path,
        tries=2,
        sink=register_faulty_sink(spark, Fault(partition_id=3, attempts=1)),
    )
    payload_stats = (
        read_committed(spark, path, provenance=True)
        .groupBy("partition_id")
        .agg(*build_payload_aggregates())
    )
    abort_counts = (
        read_task_aborts(spark, path)
        .groupBy("partition_id")
        .agg(F.count("*").alias("aborted_attempts"))
    )
    partitions = (
        read_receipts(spark, path)
        .filter(F.col("decision") == "committed")
        .select("partition_id")
    )
    return (
        partitions.join(payload_stats, "partition_id", "left")
        .join(abort_counts, "partition_id", "left")
        .fillna(0)
    )


def sink_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append feed records with added, dropped and reordered columns and read them back. A type change is rejected."""
    records = load(spark, data_dir, "feed_records")
    path = new_scratch_path(spark, "evolving")
    before_first_change, before_second_change = (
        is_before("appended_at", cutoff) for cutoff in SCHEMA_CHANGES_AT
    )
    common_columns = [*RECORD_ID_COLUMNS, "string_value"]
    last_batch_df = records.filter(~before_second_change)

    write_audited(
        records.filter(before_first_change).select(*common_columns, "event_time"),
        path,
        "append",
        job_id="1",
    )
    reordered = reversed([*common_columns, "event_time", "record_key"])
    write_audited(
        records.filter(~before_first_change & before_second_change).select(*reordered),
        path,
        "append",
        job_id="2",
    )
    with suppress(SchemaConflictError):
        incompatible_df = last_batch_df.select(*common_columns).withColumn(
            "row_offset", F.col("row_offset").cast("string")
        )
        write_audited(incompatible_df, path, "append", job_id="3")
    write_audited(
        last_batch_df.select(*common_columns, "record_key"), path, "append", job_id="4"
    )
    committed_df = read_committed(spark, path, provenance=True)
    return committed_df.select(
        *RECORD_ID_COLUMNS, "event_time", "record_key", "string_value", _write_number()
    )


def sink_unreferenced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate overwritten, superseded, aborted and uncommitted output, and list those files for retention cleanup."""
    records = load(spark, data_dir, "feed_records")
    path = new_scratch_path(spark, "littered")
    num_writers = get_task_count(records.count(), MIN_WRITERS)
    is_initial_load = is_before("appended_at", FIRST_LOAD_AT)

    def write(write_no: int, df: DataFrame, mode: str, sink: str = "audit") -> None:
        partitioned_df = assign_writers(df, num_writers, "feed_id", "row_offset")
        write_audited(partitioned_df, path, mode, job_id=str(write_no), sink=sink)

    write(1, records.filter(is_initial_load), "append")
    write(2, records, "overwrite", register_faulty_sink(spark, Fault(twin=True)))
    for write_no, fault in ((3, Fault(before_commit=True)), (4, Fault(undecided=True))):
        with planned_failure():
            write(
                write_no,
                records.filter(~is_initial_load),
                "append",
                register_faulty_sink(spark, fault),
            )

    files = unreferenced_files(spark, path).withColumn(
        "name", F.substring_index("path", "/", -1)
    )
    # Count rows from the Parquet footers, since a write that neither committed nor aborted has no recorded receipts.
    data_paths = [f"{path}/data"] if files.head() else []
    raw_df = (
        spark.read.schema("feed_id BIGINT")
        .option("recursiveFileLookup", True)
        .parquet(*data_paths)
    )
    row_counts = raw_df.groupBy(F.col("_metadata.file_name").alias("name")).count()
    return (
        files.join(row_counts, "name")
        .groupBy(_write_number(), "partition_id", "reason")
        .agg(
            F.sum("count").alias("row_count"),
            F.sort_array(F.collect_list("path")).alias("file_paths"),
            F.sum("bytes").alias("file_bytes"),
        )
    )


def sink_mixed_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same appends, upserts and overwrite to two folders, compacting one, and read both with provenance."""
    records = load(spark, data_dir, "feed_records")
    snapshots = []
    num_writers = get_task_count(records.count(), MIN_WRITERS)
    paths = {name: new_scratch_path(spark, name) for name in ("plain", "compacted")}
    for write_no, (mode, batch_df) in enumerate(
        zip(MIXED_MODES, split_by_offset(records, len(MIXED_MODES))), start=1
    ):
        # Both folders get the same rows and partitioning, so cache each batch to repartition it only once.
        partitioned_df = assign_writers(
            batch_df, num_writers, "feed_id", "row_offset"
        ).persist()
        options = RECORD_KEY_OPTIONS if mode == "update" else {}
        try:
            for name, path in paths.items():
                write_audited(
                    partitioned_df, path, mode, job_id=f"{name}-{write_no}", **options
                )
        finally:
            partitioned_df.unpersist()
        if write_no in (2, 4):
            compact(spark, paths["compacted"])
        if write_no in (2, len(MIXED_MODES)):
            for name, path in paths.items():
                labels = {"folder_name": F.lit(name), "after_write": F.lit(write_no)}
                snapshots.append(
                    read_committed(spark, path, provenance=True).withColumns(labels)
                )
    return union_all(snapshots).select(
        "folder_name",
        "after_write",
        *RECORD_ID_COLUMNS,
        "record_key",
        "string_value",
        _write_number(),
        "partition_id",
        "job_id",
    )


def sink_rival_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two concurrent appends, then two concurrent upserts, retry the rejected one, and report visible data per write."""
    batches = split_by_offset(load(spark, data_dir, "feed_records"), 4)
    path = new_scratch_path(spark, "rivals")
    rounds = [
        ({"1": batches[0], "2": batches[1]}, "append", {}),
        ({"3": batches[2], "4": batches[3]}, "update", RECORD_KEY_OPTIONS),
        ({"5": batches[3]}, "update", RECORD_KEY_OPTIONS),
    ]
    attempted_writes, snapshots = [], []
    for round_no, (jobs, mode, options) in enumerate(rounds, start=1):
        rejected_job_ids = write_concurrently(spark, jobs, path, mode, **options)
        snapshots.append(
            read_committed(spark, path, provenance=True).withColumn(
                "round_no", F.lit(round_no)
            )
        )
        remaining_rounds = F.explode(
            F.sequence(F.lit(round_no), F.lit(len(rounds)))
        ).alias("round_no")
        for job_id, batch_df in jobs.items():
            outcome = F.lit(
                "refused" if job_id in rejected_job_ids else "committed"
            ).alias("outcome")
            feeds = batch_df.select(F.lit(job_id).alias("job_id"), "feed_id").distinct()
            attempted_writes.append(feeds.select("*", remaining_rounds, outcome))
    join_keys = ["round_no", "job_id", "feed_id"]
    stats = (
        union_all(attempted_writes)
        .join(
            union_all(snapshots).groupBy(*join_keys).agg(*build_payload_aggregates()),
            join_keys,
            "left",
        )
        .fillna(0)
    )
    return stats.select(
        "round_no", _write_number(), "feed_id", "outcome", "row_count", "value_bytes"
    )


def sink_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up provenance for the 20 keys with the largest payloads, using Bloom filters to skip files."""
    records = load(spark, data_dir, "feed_records")
    path = new_scratch_path(spark, "filtered")
    num_writers = get_task_count(records.count(), MIN_WRITERS)
    for write_no, batch_df in enumerate(split_by_offset(records, 3), start=1):
        partitioned_df = assign_writers(batch_df, num_writers, "feed_id", "row_offset")
        write_audited(
            partitioned_df,
            path,
            "append",
            job_id=str(write_no),
            summaries=Summaries(key_filter=KEY_COLUMNS),
        )

    max_bytes = F.max(F.octet_length("string_value")).alias("longest")
    top_keys = (
        records.dropna(subset="record_key")
        .groupBy(*KEY_COLUMNS)
        .agg(max_bytes)
        .orderBy(F.desc("longest"), *KEY_COLUMNS)
        .limit(20)
    )
    result = find_keys(spark, path, top_keys.select(*KEY_COLUMNS))
    audit_columns = ["partition_id", "job_id", "attempt_number"]
    matched_df = result.rows.groupBy(
        *RECORD_ID_COLUMNS, "record_key", *audit_columns
    ).agg(F.count("*").alias("row_count"))
    matched_file_counts = matched_df.groupBy(*KEY_COLUMNS).agg(
        F.count_distinct("job_id", "partition_id").alias("holding_files")
    )
    file_counts = matched_file_counts.join(
        result.candidates.groupBy(*KEY_COLUMNS).agg(
            F.count("*").alias("candidate_files")
        ),
        KEY_COLUMNS,
    )
    return lookup(matched_df, file_counts, KEY_COLUMNS).select(
        *RECORD_ID_COLUMNS,
        "record_key",
        "row_count",
        _write_number(),
        *audit_columns,
        "holding_files",
        "candidate_files",
    )


def _write_number() -> Column:
    return F.substring_index("job_id", "-", -1).cast("int").alias("write_no")


def _distribute_to_writers(df: DataFrame, *columns: str) -> DataFrame:
    return assign_writers(df, get_task_count(df.count(), MIN_WRITERS), *columns)
