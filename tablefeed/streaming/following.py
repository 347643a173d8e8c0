"""Consuming an audited folder as a stream: its new rows, its changes, or a summary that follows them.

A follower knows only the folder. It meets the commits in their order and once each, across restarts, and
passes over aborts and compactions, which change no row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablefeed.registry import register
from tablefeed.session import qualify
from tablefeed.sinks.changes import ADDITION, read_changes
from tablefeed.sinks.ledger import COMMITTED, COMPACT, REPLACING_MODES, Entry
from tablefeed.sinks.reading import (
    open_ledger,
    read_commits,
    read_committed,
    read_epoch,
    read_epochs,
    read_groups,
)
from tablefeed.sinks.writing import for_each_epoch, upsert_epoch, write_audited

# Consumers write under this job ID with the source commit ID as the epoch ID, which makes their writes idempotent.
FOLLOWER_JOB_ID = "follower"


def follow_commits(
    spark: SparkSession,
    path: str,
    checkpoint: str,
    handle: Callable[[list[Entry], str, int], None],
    **trigger,
) -> StreamingQuery:
    """Start a query that calls ``handle(commits, query id, epoch id)`` with up to 1,000 new commits at a time."""
    register(spark)
    decisions_df = spark.readStream.format("audit_log").load(qualify(spark, path))

    def process_batch(batch_df: DataFrame, job_id: str, epoch_id: int) -> None:
        if entries := sorted(Entry(*row) for row in batch_df.collect()):
            handle(entries, job_id, epoch_id)

    commits_df = decisions_df.filter(
        (F.col("decision") == COMMITTED) & (F.col("write_mode") != COMPACT)
    )
    return for_each_epoch(commits_df, checkpoint, process_batch, **trigger)


def follow_folder(
    spark: SparkSession,
    path: str,
    checkpoint: str,
    handle: Callable[[DataFrame, str, int], None],
    *,
    provenance: bool = False,
    **trigger,
) -> StreamingQuery:
    """Start a query that calls ``handle(rows, query id, epoch id)`` with the table's newly appended rows.

    Rows are scanned directly from the new commits' files. A commit that replaces rows fails the stream, because
    rows already emitted cannot be retracted; use ``start_change_feed`` for such tables.
    """
    ledger = open_ledger(spark, path)

    def emit_appended_rows(entries: list[Entry], job_id: str, epoch_id: int) -> None:
        replacing_commits = [
            entry
            for entry in entries
            if entry.write_mode in (*REPLACING_MODES, "update")
        ]
        if replacing_commits and replacing_commits != [min(ledger.commits())]:
            raise ValueError(
                f"Rows of {path} were replaced, so it can only be followed as a change feed"
            )
        handle(
            read_commits(spark, path, entries, provenance=provenance), job_id, epoch_id
        )

    return follow_commits(spark, path, checkpoint, emit_appended_rows, **trigger)


def start_change_feed(
    spark: SparkSession,
    path: str,
    folder: str,
    apply: Callable[[DataFrame, int], None] | None = None,
    **trigger,
) -> StreamingQuery:
    """Start appending each commit's additions and retractions, in any write mode, to ``<folder>/changes``.

    ``apply(changes, commit id)`` is then called with the stored changes. It may be called again for the same
    commit after a crash.
    """
    changes_path = f"{folder}/changes"

    def write_changes(entries: list[Entry], job_id: str, epoch_id: int) -> None:
        for commit_id in (entry.commit_id for entry in entries):
            if not open_ledger(spark, changes_path).commit_of(
                FOLLOWER_JOB_ID, commit_id
            ):
                changes_df = read_changes(spark, path, commit_id)
                write_audited(
                    changes_df,
                    changes_path,
                    "append",
                    job_id=FOLLOWER_JOB_ID,
                    epoch_id=commit_id,
                )
            if apply:
                apply(
                    read_epoch(spark, changes_path, FOLLOWER_JOB_ID, commit_id),
                    commit_id,
                )

    return follow_commits(spark, path, f"{folder}/checkpoint", write_changes, **trigger)


def start_view(
    spark: SparkSession,
    path: str,
    folder: str,
    group: Sequence[str],
    measures: Mapping[str, Column],
    **trigger,
) -> StreamingQuery:
    """Maintain a materialized view of the table's row_count and sums of integer ``measures`` per ``group``.

    The view is updated from the change feed alone, and each commit reads and rewrites only the affected groups.
    """
    view_path = f"{folder}/view"
    is_addition = F.col("change_kind") == ADDITION
    sign = F.when(is_addition, 1).otherwise(-1).cast("long")
    change_counts = {
        "added_rows": is_addition.cast("long"),
        "retracted_rows": (~is_addition).cast("long"),
    }
    deltas = {
        "row_count": sign,
        **{
            name: sign * F.coalesce(value, F.lit(0)) for name, value in measures.items()
        },
    }

    def update_view(changes_df: DataFrame, commit_id: int) -> None:
        ledger = open_ledger(spark, view_path)
        if ledger.commit_of(FOLLOWER_JOB_ID, commit_id):
            return
        agg_input_df = changes_df.select(
            *group,
            *[value.alias(name) for name, value in (change_counts | deltas).items()],
        )
        if ledger.has_commits():
            previous_df = read_groups(
                spark, view_path, changes_df.select(*group)
            ).select(*group, *deltas)
            agg_input_df = agg_input_df.unionByName(
                previous_df, allowMissingColumns=True
            )
        sums = [F.sum(name).alias(name) for name in change_counts | deltas]
        updated_df = agg_input_df.groupBy(*group).agg(
            *sums, F.lit(commit_id).cast("long").alias("change_commit")
        )
        upsert_epoch(updated_df, view_path, group, FOLLOWER_JOB_ID, commit_id)

    return start_change_feed(spark, path, folder, update_view, **trigger)


def read_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the view's non-empty groups as of the last processed commit."""
    current_df = read_committed(spark, f"{folder}/view").filter(F.col("row_count") > 0)
    return current_df.drop("added_rows", "retracted_rows", "change_commit")


def read_view_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each group's state after every change_commit that affected it, with added_rows and retracted_rows."""
    return read_epochs(spark, f"{folder}/view", FOLLOWER_JOB_ID, 0)
