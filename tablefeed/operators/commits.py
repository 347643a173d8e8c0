"""Commit log analysis: identify committed rows and validate commit messages (the receipts column).

An epoch may be committed twice after a crash. Its effective commit is the first one, and only the
attempts listed in that commit's messages are accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.arrays import max_struct_per_key, select_struct_fields
from tablefeed.functions.once import evaluate_once
from tablefeed.plans import lookup, materialize
from tablefeed.tables import ATTEMPT_COLUMNS, EPOCH_COLUMNS, build_payload_aggregates

STAGED_VALUE_COLUMNS = ["source_partition", "row_offset", "record_key", "string_value"]


def is_commit() -> Column:
    """Return whether a decision is a commit. Any other decision is an abort."""
    return F.col("decision") == "committed"


def get_effective_commits(commit_log: DataFrame) -> DataFrame:
    """Return the first commit of each committed epoch."""
    first_values = [
        F.min_by(name, "commit_id").alias(name) for name in ("decided_at", "receipts")
    ]
    return (
        commit_log.filter(is_commit())
        .groupBy(*EPOCH_COLUMNS)
        .agg(F.min("commit_id").alias("commit_id"), *first_values)
    )


def get_listed_attempts(commits: DataFrame) -> DataFrame:
    """Explode commit messages into one row per commit and attempt, keeping the highest reported row_count."""
    messages = select_struct_fields(
        F.col("receipts"), "partition_id", "attempt_number", "row_count", required=2
    )
    other_columns = [name for name in commits.columns if name != "receipts"]
    return commits.select(
        *other_columns,
        F.inline(max_struct_per_key(messages, "partition_id", "attempt_number")),
    )


def get_committed_rows(commits: DataFrame, staged_rows: DataFrame) -> DataFrame:
    """Join staged rows to the ``commits`` that list their attempt. Duplicate rows are preserved."""
    return lookup(
        staged_rows, get_listed_attempts(commits).drop("row_count"), ATTEMPT_COLUMNS
    )


def committed_rows(staged_rows: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Return the staged rows that should be visible to consumers, with their effective commit_id."""
    return get_committed_rows(get_effective_commits(commit_log), staged_rows).select(
        *staged_rows.columns, "commit_id"
    )


def compute_attempt_sizes(staged_rows: DataFrame) -> DataFrame:
    """Return the number of rows and payload bytes staged by each attempt."""
    return staged_rows.groupBy(*ATTEMPT_COLUMNS).agg(*build_payload_aggregates())


def find_orphan_attempts(staged_rows: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Return attempts whose output is in no effective commit, with the reason: superseded, aborted or undecided."""
    orphans = compute_attempt_sizes(staged_rows).join(
        get_listed_attempts(get_effective_commits(commit_log)).select(*ATTEMPT_COLUMNS),
        ATTEMPT_COLUMNS,
        "left_anti",
    )
    epoch_status = commit_log.groupBy(*EPOCH_COLUMNS).agg(
        F.bool_or(is_commit()).alias("committed")
    )
    reason = (
        F.when(F.col("committed"), "superseded")
        .when(~F.col("committed"), "aborted")
        .otherwise("undecided")
    )
    return lookup(orphans, epoch_status, EPOCH_COLUMNS, "left").select(
        *ATTEMPT_COLUMNS, reason.alias("reason"), "row_count", "value_bytes"
    )


def reconcile_row_counts(commit_log: DataFrame, staged_rows: DataFrame) -> DataFrame:
    """Compare each accepted attempt's reported row count with the number of rows it staged."""
    accepted_attempts = get_listed_attempts(
        get_effective_commits(commit_log)
    ).withColumnRenamed("row_count", "claimed_rows")
    expected = F.col("claimed_rows")
    actual = F.coalesce("row_count", F.lit(0))
    status = (
        F.when(expected.isNull(), "unclaimed")
        .when(actual == expected, "match")
        .when(actual < expected, "short")
    )
    return accepted_attempts.join(
        compute_attempt_sizes(staged_rows), ATTEMPT_COLUMNS, "left"
    ).select(
        "commit_id",
        "partition_id",
        "attempt_number",
        expected,
        actual.alias("found_rows"),
        status.otherwise("excess").alias("verdict"),
    )


def check_commit_completeness(commit_log: DataFrame) -> DataFrame:
    """Count each commit's missing, duplicate, null and unexpected commit messages without a shuffle."""

    def count_duplicated_ids(sorted_ids: Column) -> Column:
        return F.size(
            F.array_distinct(
                F.filter(
                    sorted_ids,
                    lambda writer_id, i: writer_id == F.get(sorted_ids, i - 1),
                )
            )
        )

    writer_ids = F.coalesce("receipts.partition_id", F.array())
    valid_ids = F.filter(
        writer_ids,
        lambda writer_id: (writer_id >= 0) & (writer_id < F.col("task_count")),
    )
    non_null_count = F.size(F.array_compact(writer_ids))
    counts = {
        "missing_writers": F.greatest("task_count", F.lit(0))
        - F.size(F.array_distinct(valid_ids)),
        "repeated_writers": evaluate_once(
            F.sort_array(valid_ids), count_duplicated_ids
        ),
        "null_receipts": F.size(writer_ids) - non_null_count,
        "stray_receipts": non_null_count - F.size(valid_ids),
    }
    commit_stats = commit_log.filter(is_commit()).select(
        "commit_id",
        *EPOCH_COLUMNS,
        *[count.alias(name) for name, count in counts.items()],
    )
    return commit_stats.withColumn("is_complete", F.greatest(*counts) == 0)


def compare_replays(commit_log: DataFrame, staged_rows: DataFrame) -> DataFrame:
    """Compare the distinct rows of each replayed commit with those of its epoch's first commit.

    Only replayed epochs are read. Differences are derived from the sizes of the two sets and their
    intersection, which avoids duplicating the first commit's rows for each replay.
    """
    commit_id = F.col("commit_id")
    first_id = F.col("first_commit_id")
    commits = commit_log.filter(is_commit()).select(
        "commit_id", *EPOCH_COLUMNS, "receipts"
    )
    replayed_epochs = (
        commits.groupBy(*EPOCH_COLUMNS)
        .agg(F.min(commit_id).alias("first_commit_id"), F.count("*").alias("commits"))
        .filter(F.col("commits") > 1)
    )
    commits = materialize(
        lookup(commits, replayed_epochs.drop("commits"), EPOCH_COLUMNS)
    )
    distinct_rows = (
        get_committed_rows(commits, staged_rows)
        .select(commit_id, first_id, F.struct(*STAGED_VALUE_COLUMNS).alias("row"))
        .distinct()
    )
    original_rows = distinct_rows.filter(commit_id == first_id).select(
        first_id, "row", F.lit(True).alias("is_shared")
    )
    row_counts = (
        lookup(distinct_rows, original_rows, ["first_commit_id", "row"], "left")
        .groupBy(commit_id)
        .agg(F.count("*").alias("size"), F.count("is_shared").alias("shared"))
    )
    original_counts = (
        distinct_rows.filter(commit_id == first_id)
        .groupBy(first_id)
        .agg(F.count("*").alias("first_size"))
    )
    replays = commits.filter(commit_id != first_id).join(
        row_counts, "commit_id", "left"
    )
    comparison = lookup(replays, original_counts, ["first_commit_id"], "left").fillna(
        0, ["size", "shared", "first_size"]
    )
    missing = F.col("first_size") - F.col("shared")
    extra = F.col("size") - F.col("shared")
    return comparison.select(
        commit_id,
        first_id,
        *EPOCH_COLUMNS,
        missing.alias("missing_rows"),
        extra.alias("extra_rows"),
        ((missing == 0) & (extra == 0)).alias("is_identical"),
    )
