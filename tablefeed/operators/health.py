"""Health reports for write jobs: status, outages and throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.arrays import max_struct_per_key, select_struct_fields
from tablefeed.functions.times import SECOND_US, micros_between
from tablefeed.operators.commits import get_effective_commits, is_commit
from tablefeed.plans import lookup, with_preceding
from tablefeed.tables import ATTEMPT_COLUMNS, EPOCH_COLUMNS


def summarize_job_status(
    jobs: DataFrame, commit_log: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return each job's latest decision and its counts of committed epochs, aborts, tasks and attempts.

    An attempt with a null outcome is considered lost and counts as failed.
    """
    decision_stats = commit_log.groupBy("job_id").agg(
        F.max_by("decision", "commit_id").alias("last_decision"),
        F.count_distinct(F.when(is_commit(), F.col("epoch_id"))).alias(
            "committed_epochs"
        ),
        F.count_if(~is_commit()).alias("abort_count"),
    )
    failed = F.col("failed")
    task_stats = (
        attempts.select(
            *ATTEMPT_COLUMNS,
            "input_rows",
            (~F.col("outcome").eqNullSafe("committed")).alias("failed"),
        )
        .distinct()
        .groupBy("job_id")
        .agg(
            F.count_distinct("epoch_id", "partition_id").alias("task_count"),
            F.count("*").alias("attempt_count"),
            F.count_if(failed).alias("failed_attempts"),
            F.sum(F.when(failed, F.col("input_rows"))).alias("failed_input_rows"),
        )
    )
    return (
        jobs.select("job_id")
        .join(decision_stats, "job_id", "left")
        .join(task_stats, "job_id", "left")
        .fillna(0)
    )


def find_abort_streaks(commit_log: DataFrame) -> DataFrame:
    """Return each job's streaks of consecutive aborts, with the time from the first abort to the next commit.

    Aborts belong to the same streak if they have the same next commit.
    """
    decisions = commit_log.select(
        "commit_id", *EPOCH_COLUMNS, "decided_at", is_commit().alias("is_commit")
    )
    next_commit = {
        "recovery": (
            F.min,
            F.when(F.col("is_commit"), F.struct("commit_id", "decided_at")),
        )
    }
    return (
        with_preceding(decisions, ["job_id"], F.bitwise_not("commit_id"), next_commit)
        .filter(~F.col("is_commit"))
        .groupBy(
            "job_id",
            "recovery.commit_id",
            F.col("recovery.decided_at").alias("recovered_at"),
        )
        .agg(
            F.min("commit_id").alias("first_commit_id"),
            F.min_by("epoch_id", "commit_id").alias("epoch_id"),
            F.count("*").alias("abort_count"),
            F.min_by("decided_at", "commit_id").alias("first_abort_at"),
        )
        .select(
            "first_commit_id",
            *EPOCH_COLUMNS,
            "abort_count",
            "first_abort_at",
            "recovered_at",
            micros_between("first_abort_at", "recovered_at").alias("outage_us"),
        )
    )


def compute_epoch_throughput(
    checkpoints: DataFrame, commit_log: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Return each committed epoch's row count, max rows per writer, duration, throughput and trigger overrun flag."""
    receipts = select_struct_fields(
        F.col("receipts"), "partition_id", "row_count", required=2
    )
    writer_rows = F.coalesce(
        max_struct_per_key(receipts, "partition_id")["row_count"], F.array()
    )
    epoch_starts = checkpoints.groupBy(*EPOCH_COLUMNS).agg(
        F.min("logged_at").alias("logged_at")
    )
    epochs = (
        get_effective_commits(commit_log)
        .join(epoch_starts, EPOCH_COLUMNS)
        .withColumn("writer_rows", writer_rows)
        .select(
            *EPOCH_COLUMNS,
            F.aggregate(
                "writer_rows", F.lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("row_count"),
            F.coalesce(F.array_max("writer_rows"), F.lit(0)).alias(
                "largest_writer_rows"
            ),
            micros_between("logged_at", "decided_at").alias("duration_us"),
        )
    )
    duration = F.col("duration_us")
    return lookup(
        epochs, jobs.select("job_id", "trigger_ms"), ["job_id"], "left"
    ).select(
        *epochs.columns,
        F.when(duration > 0, F.col("row_count") / (duration / SECOND_US)).alias(
            "rows_per_second"
        ),
        (duration > F.col("trigger_ms").cast("long") * 1000).alias("overran"),
    )
