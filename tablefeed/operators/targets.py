"""Operators on the target folders of jobs: current contents, schema drift and concurrent writers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.arrays import max_struct_per_key
from tablefeed.operators.commits import (
    STAGED_VALUE_COLUMNS,
    get_effective_commits,
    get_committed_rows,
)
from tablefeed.plans import join_ranges, lookup, materialize, with_position
from tablefeed.sinks.ledger import CREATING_MODES, REPLACING_MODES
from tablefeed.tables import EPOCH_COLUMNS


def effective_write_mode() -> Column:
    """Return a job's lowercase write mode, defaulting to errorifexists for batch and append for streaming."""
    return F.coalesce(
        F.lower("write_mode"),
        F.when(F.col("job_kind") == "batch", "errorifexists").otherwise("append"),
    )


def live_commits(jobs: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Return the effective commits that still contribute rows, with their target path and write mode.

    These are the commits from each folder's last overwrite onward, excluding errorifexists and ignore
    commits to a folder that had already been written.
    """
    commit_id = F.col("commit_id")
    mode = F.col("write_mode")
    writers = jobs.select(
        "job_id", "target_path", effective_write_mode().alias("write_mode")
    )
    commits = lookup(get_effective_commits(commit_log), writers, ["job_id"])
    commit_bounds = commits.groupBy("target_path").agg(
        F.min(commit_id).alias("first_id"),
        F.max(F.when(mode.isin(*REPLACING_MODES), commit_id)).alias("replaced_id"),
    )
    return (
        lookup(commits, commit_bounds, ["target_path"])
        .filter(commit_id >= F.coalesce("replaced_id", "first_id"))
        .filter(~mode.isin(*CREATING_MODES) | (commit_id == F.col("first_id")))
        .select("target_path", commit_id, mode, *EPOCH_COLUMNS, "receipts")
    )


def get_current_rows(
    jobs: DataFrame, commit_log: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return the current snapshot of each target folder, with the ID of the commit that wrote each row.

    Instead of replaying commits in order, this keeps a row if its commit is live and no later update
    wrote the same record_key.
    """
    join_keys = ["target_path", "record_key"]
    commits = materialize(live_commits(jobs, commit_log))
    latest_updates = (
        get_committed_rows(
            commits.filter(F.col("write_mode") == "update"),
            staged.filter(F.col("record_key").isNotNull()),
        )
        .groupBy(*join_keys)
        .agg(F.max("commit_id").alias("updated_id"))
    )
    return (
        lookup(get_committed_rows(commits, staged), latest_updates, join_keys, "left")
        .filter(
            F.col("updated_id").isNull() | (F.col("commit_id") >= F.col("updated_id"))
        )
        .select("target_path", "commit_id", *STAGED_VALUE_COLUMNS)
    )


def detect_schema_drift(jobs: DataFrame) -> DataFrame:
    """Return the columns each job added, dropped or retyped relative to the previous job with the same target."""
    job_schemas = jobs.filter(F.col("declared_columns").isNotNull()).select(
        "job_id",
        "target_path",
        "submitted_at",
        _column_entries(F.col("declared_columns")).alias("columns"),
    )
    numbered_schemas = with_position(
        job_schemas, ["target_path"], ["submitted_at", "job_id"], "position"
    )
    previous_schemas = numbered_schemas.select(
        "target_path",
        (F.col("position") + 1).alias("position"),
        F.col("job_id").alias("previous_job_id"),
        F.col("columns").alias("previous_columns"),
    )
    column_pairs = F.map_zip_with(
        F.map_from_entries("previous_columns"),
        F.map_from_entries("columns"),
        lambda _, old, new: F.struct(old.alias("old"), new.alias("new")),
    )
    old, new = F.col("sides.old"), F.col("sides.new")
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(~old["col_type"].eqNullSafe(new["col_type"]), "retyped")
    )
    return (
        numbered_schemas.join(previous_schemas, ["target_path", "position"])
        .select(
            "job_id",
            "target_path",
            "previous_job_id",
            F.explode(column_pairs).alias("col_name", "sides"),
        )
        .filter(change_kind.isNotNull())
        .select(
            "job_id",
            "col_name",
            "target_path",
            "previous_job_id",
            change_kind.alias("change_kind"),
            old["col_type"].alias("old_type"),
            new["col_type"].alias("new_type"),
        )
    )


def find_concurrent_writers(jobs: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Return the pairs of jobs that were active in the same target folder at the same time.

    A job is active from its submission to its last decision. Two jobs overlap if one starts while the
    other is active, so this is a range join on start time. Sequential jobs are never paired, even in a
    folder with many writers.
    """
    start = F.unix_micros("submitted_at")
    end = F.unix_micros("ended_at")
    end_times = commit_log.groupBy("job_id").agg(F.max("decided_at").alias("ended_at"))
    job_intervals = (
        jobs.select("job_id", "target_path", "submitted_at")
        .join(end_times, "job_id")
        .filter(start < end)
    )
    job = F.struct("submitted_at", "job_id", "ended_at")
    bounds = (start - 1).alias("range_start"), (end - 1).alias("range_end")
    first_jobs = job_intervals.select("target_path", job.alias("first"), *bounds)
    second_jobs = job_intervals.select(
        "target_path", job.alias("second"), start.alias("start")
    )
    return (
        join_ranges(first_jobs, second_jobs, ["target_path"], "start")
        .filter(F.col("first") < F.col("second"))
        .select(
            F.col("first.job_id").alias("first_job_id"),
            F.col("second.job_id").alias("second_job_id"),
            "target_path",
            F.col("second.submitted_at").alias("overlap_start"),
            F.least("first.ended_at", "second.ended_at").alias("overlap_end"),
        )
    )


def _column_entries(columns: Column) -> Column:
    """Build map entries from lowercase name to a struct with the lowercase type, keeping the first per name."""

    def to_entry(column: Column, index: Column) -> Column:
        details = F.struct(
            (-index).alias("precedence"), F.lower(column["col_type"]).alias("col_type")
        )
        return F.struct(
            F.lower(column["col_name"]).alias("col_name"), details.alias("details")
        )

    named_columns = F.filter(columns, lambda column: column["col_name"].isNotNull())
    return max_struct_per_key(F.transform(named_columns, to_entry), "col_name")
