"""Batch jobs over the stored logs. Each takes a SparkSession and the directory containing the tables.

Jobs write their output to a new directory under ``spark.checkpoint.dir``; call the underlying operator
to use other paths. Jobs that read offset ranges share one log file index, also stored under that location.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefeed.functions.times import is_before
from tablefeed.operators import (
    checkpoints,
    commits,
    console,
    delivery,
    feeds,
    forecasts,
    health,
    lineage,
    marks,
    offsets,
    sketches,
    targets,
)
from tablefeed.operators.file_index import (
    IndexedLog,
    append_by_day,
    estimate_read_costs,
)
from tablefeed.plans import lookup, materialize, union_all
from tablefeed.session import new_scratch_path
from tablefeed.sinks.reading import read_committed
from tablefeed.sinks.writing import write_audited
from tablefeed.tables import PARTITION_COLUMNS, RECORD_ID_COLUMNS, load, load_all

PAYLOAD_SCHEMA = (
    StructType().add("metric", "string").add("reading", "double").add("note", "string")
)
TARGET_PARTITIONS = 5
LOAD_CUTOFFS = (
    datetime(2025, 3, 7, tzinfo=timezone.utc),
    datetime(2025, 3, 12, tzinfo=timezone.utc),
    None,
    None,
)
SECOND_LOAD_AT = datetime(2025, 3, 12, tzinfo=timezone.utc)
TRAINING_CUTOFF = datetime(2025, 3, 12, tzinfo=timezone.utc)


def offset_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records in each replay request's offset range."""
    return offsets.replay_ranges(
        load(spark, data_dir, "replay_requests"), IndexedLog.of_table(spark, data_dir)
    )


def replay_range_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each feed's overlapping or adjacent replay ranges to avoid duplicate reads."""
    return offsets.merge_ranges(load(spark, data_dir, "replay_requests"))


def partition_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's lowest and highest offsets, record count and duplicate count."""
    return offsets.compute_high_water_marks(load(spark, data_dir, "feed_records"))


def offset_vector_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each feed's end offsets as a JSON offset vector in checkpoint format."""
    return offsets.build_offset_vectors(
        *load_all(spark, data_dir, "feeds", "feed_records")
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing offset ranges that need to be refetched."""
    return offsets.find_missing_ranges(
        *load_all(spark, data_dir, "feed_records", "feeds")
    )


def offsets_for_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each date to the start offset for a replay from that date."""
    return offsets.build_date_index(load(spark, data_dir, "feed_records"))


def read_since_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records after each reader's saved marks."""
    tables = load_all(spark, data_dir, "saved_marks", "feeds")
    return marks.read_since_marks(*tables, IndexedLog.of_table(spark, data_dir))


def feed_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and index the logs in two loads, then report the file scan cost of each replay and reader."""
    records, requests, feed_configs = load_all(
        spark, data_dir, "feed_records", "replay_requests", "feeds"
    )
    output_dir = new_scratch_path(spark, "indexed")
    is_first_load = is_before("appended_at", SECOND_LOAD_AT)
    log = IndexedLog(spark, f"{output_dir}/log", f"{output_dir}/index")
    for batch in (records.filter(is_first_load), records.filter(~is_first_load)):
        append_by_day(batch, log.path)
        log.refresh()

    def build_cost_report(
        kind: str,
        id_column: str,
        reads: DataFrame,
        ranges: DataFrame,
        join_keys: list[str],
    ) -> DataFrame:
        read_keys = [id_column, "feed_id"]
        costs = (
            reads.select(*read_keys)
            .distinct()
            .join(
                estimate_read_costs(log, ranges, join_keys, read_keys),
                read_keys,
                "left",
            )
            .fillna(0)
        )
        return costs.select(F.lit(kind).alias("read_kind"), "*").withColumnRenamed(
            id_column, "read_id"
        )

    latest_marks = marks.get_latest_marks(load(spark, data_dir, "saved_marks"))
    unread_ranges = materialize(
        marks.get_unread_ranges(latest_marks, feed_configs, log)
    )
    replay_costs = build_cost_report(
        "range",
        "replay_id",
        requests,
        offsets.get_requested_ranges(requests),
        ["feed_id"],
    )
    return union_all(
        [
            replay_costs,
            build_cost_report(
                "marks", "reader_id", latest_marks, unread_ranges, PARTITION_COLUMNS
            ),
        ]
    )


def reader_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each reader's lag and oldest pending record timestamp per partition."""
    return marks.compute_reader_lag(
        *load_all(spark, data_dir, "saved_marks", "feeds", "feed_records")
    )


def fetch_and_advance_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the next batch for each reader and partition, then advance the readers' marks."""
    output_dir = new_scratch_path(spark, "fetch")
    tables = load_all(spark, data_dir, "saved_marks", "feeds", "feed_records")
    return marks.fetch_and_advance(
        *tables, f"{output_dir}/fetched", f"{output_dir}/marks"
    )


def feed_trim_committed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the logs without the records consumed by all readers, and count the removed records."""
    return marks.trim_feeds(
        *load_all(spark, data_dir, "saved_marks", "feed_records"),
        new_scratch_path(spark, "trimmed"),
    )


def checkpoint_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the checkpoint log's JSON offsets into rows and quarantine unreadable entries."""
    checkpoint_log = load(spark, data_dir, "checkpoint_log")
    checkpoints.quarantine_unreadable(
        checkpoint_log, new_scratch_path(spark, "unreadable-entries")
    )
    return checkpoints.decode_entries(checkpoint_log)


def checkpoint_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each partition will resume and what it will replay when its stream restarts."""
    return checkpoints.get_resume_offsets(
        *load_all(spark, data_dir, "write_jobs", "feeds", "checkpoint_log")
    )


def checkpoint_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect offset regressions that caused streams to silently reprocess rows."""
    return checkpoints.find_offset_regressions(load(spark, data_dir, "checkpoint_log"))


def read_since_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each stream's backlog: the records after its last committed offset."""
    tables = load_all(spark, data_dir, "write_jobs", "checkpoint_log", "feeds")
    return checkpoints.read_since_checkpoint(
        *tables, IndexedLog.of_table(spark, data_dir)
    )


def epoch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the input of each logged micro-batch epoch."""
    tables = load_all(spark, data_dir, "write_jobs", "checkpoint_log", "feeds")
    return checkpoints.replay_epochs(*tables, IndexedLog.of_table(spark, data_dir))


def feed_read_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse payloads into metric, reading and note, and quarantine those that do not match the schema."""
    return feeds.read_with_schema(
        load(spark, data_dir, "feed_records"),
        PAYLOAD_SCHEMA,
        new_scratch_path(spark, "invalid-payloads"),
    )


def feed_to_microbatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the record count per trigger if the stored feeds were streamed."""
    return feeds.plan_microbatches(*load_all(spark, data_dir, "feeds", "feed_records"))


def feed_ingest_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records, validate them against their feed's config, and write each to a clean table or quarantine."""
    output_dir = new_scratch_path(spark, "ingest")
    tables = load_all(spark, data_dir, "feed_records", "feeds")
    paths = (f"{output_dir}/table", f"{output_dir}/quarantine")
    feeds.ingest(*tables, *paths)
    return feeds.build_ingest_report(*tables, *paths)


def feed_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each feed as five balanced partitions with contiguous offsets, and map old positions to new ones."""
    output_dir = new_scratch_path(spark, "repartitioned")
    write_audited(
        feeds.repartition_feeds(
            load(spark, data_dir, "feed_records"), TARGET_PARTITIONS
        ),
        output_dir,
    )
    return read_committed(spark, output_dir).select(
        *RECORD_ID_COLUMNS, "new_partition", "new_offset"
    )


def incremental_load_with_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the logs as of successive cutoffs, reading only records after the marks on each run."""
    output_dir = new_scratch_path(spark, "incremental")
    records = load(spark, data_dir, "feed_records")
    for cutoff in LOAD_CUTOFFS:
        snapshot = (
            records.filter(is_before("appended_at", cutoff)) if cutoff else records
        )
        feeds.load_increment(snapshot, f"{output_dir}/table", f"{output_dir}/marks")
    return read_committed(spark, f"{output_dir}/table").select(
        *RECORD_ID_COLUMNS, "string_value", "run_no"
    )


def committed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that were accepted by a commit."""
    return commits.committed_rows(
        *load_all(spark, data_dir, "staged_rows", "commit_log")
    )


def orphan_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List uncommitted staged output and its size for cleanup."""
    return commits.find_orphan_attempts(
        *load_all(spark, data_dir, "staged_rows", "commit_log")
    )


def receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each accepted receipt's row count with the actual staged row count."""
    return commits.reconcile_row_counts(
        *load_all(spark, data_dir, "commit_log", "staged_rows")
    )


def commit_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag commits that do not have exactly one receipt from each planned writer."""
    return commits.check_commit_completeness(load(spark, data_dir, "commit_log"))


def replayed_epoch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether epochs that were committed twice contain the same rows in both commits."""
    return commits.compare_replays(
        *load_all(spark, data_dir, "commit_log", "staged_rows")
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each job's output for exactly-once delivery violations and altered records."""
    tables = load_all(
        spark, data_dir, "write_jobs", "commit_log", "staged_rows", "feed_records"
    )
    return delivery.audit_delivery(*tables)


def delivery_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild exactly-once output for each job from its log, quarantining rows with no source record."""
    output_dir = new_scratch_path(spark, "repaired")
    tables = load_all(
        spark, data_dir, "write_jobs", "commit_log", "staged_rows", "feed_records"
    )
    delivery.repair_delivery(*tables, f"{output_dir}/table", f"{output_dir}/quarantine")
    return read_committed(spark, f"{output_dir}/table")


def job_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per write job with its latest decision and retry statistics."""
    return health.summarize_job_status(
        *load_all(spark, data_dir, "write_jobs", "commit_log", "task_attempts")
    )


def abort_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each job's outages: consecutive aborts and the time until the next commit."""
    return health.find_abort_streaks(load(spark, data_dir, "commit_log"))


def epoch_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each committed epoch's throughput and skew, and whether it exceeded its trigger interval."""
    return health.compute_epoch_throughput(
        *load_all(spark, data_dir, "checkpoint_log", "commit_log", "write_jobs")
    )


def target_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each target directory's current rows from its commits and their write modes."""
    return targets.get_current_rows(
        *load_all(spark, data_dir, "write_jobs", "commit_log", "staged_rows")
    )


def target_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema changes between consecutive writers to a directory."""
    return targets.detect_schema_drift(load(spark, data_dir, "write_jobs"))


def overlapping_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect jobs that violated the single-writer rule by writing to a directory concurrently."""
    return targets.find_concurrent_writers(
        *load_all(spark, data_dir, "write_jobs", "commit_log")
    )


def job_restart_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group resubmitted jobs by the root job of their restart chain."""
    return lineage.resolve_restart_chains(load(spark, data_dir, "write_jobs"))


def target_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the downstream directories that a bad write to each directory would affect."""
    return lineage.find_downstream_folders(load(spark, data_dir, "write_jobs"))


def console_row_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse rows and task aborts from console sink output, and quarantine malformed lines."""
    lines = load(spark, data_dir, "console_lines")
    console.quarantine_malformed_lines(lines, new_scratch_path(spark, "damaged-lines"))
    return console.parse_task_lines(lines)


def console_commit_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse commits and aborts from console sink output, including their receipt counts."""
    return console.parse_decisions(load(spark, data_dir, "console_lines"))


def console_commit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the logged decisions of known jobs as console sink output, for tools that parse that format."""
    jobs, commit_log = load_all(spark, data_dir, "write_jobs", "commit_log")
    is_stream = F.col("job_kind") != "batch"
    modes = jobs.select(
        "job_id",
        targets.effective_write_mode().alias("write_mode"),
        is_stream.alias("is_stream"),
    )
    return console.format_decisions(lookup(commit_log, modes, ["job_id"]))


def console_committed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the committed output of batch jobs using only their console logs."""
    return console.recover_committed_rows(load(spark, data_dir, "console_lines"))


def label_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse console labels into numeric fields and flag rows outside their declared range."""
    return console.decode_labels(load(spark, data_dir, "console_lines"))


def label_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each job's skipped and duplicate offsets from its console labels."""
    return console.audit_label_sequences(load(spark, data_dir, "console_lines"))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys that an upsert of each feed would store."""
    return sketches.estimate_distinct_keys(load(spark, data_dir, "feed_records"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's arrival delay quantiles to help choose its watermark."""
    return sketches.estimate_delay_quantiles(load(spark, data_dir, "feed_records"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys (at least 0.2% of rows) that would overload a writer."""
    return sketches.find_hot_keys(load(spark, data_dir, "feed_records"))


def approx_offset_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a backfill of each feed as eight offset ranges of similar size."""
    return sketches.plan_offset_splits(load(spark, data_dir, "feed_records"))


def task_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on write attempts before the cutoff and predict the duration of the remaining attempts."""
    train_df, test_df = _split_attempts_by_time(spark, data_dir)
    return forecasts.predict_duration(forecasts.fit_duration(train_df), test_df)


def task_abort_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on write attempts before the cutoff and predict the failure probability of the remaining attempts."""
    train_df, test_df = _split_attempts_by_time(spark, data_dir)
    return forecasts.predict_failure(forecasts.fit_failure(train_df), test_df)


def _split_attempts_by_time(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    attempts = load(spark, data_dir, "task_attempts")
    is_training = is_before("started_at", TRAINING_CUTOFF)
    return attempts.filter(is_training), attempts.filter(~is_training)
