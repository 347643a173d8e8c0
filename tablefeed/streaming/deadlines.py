"""Detect epochs that no sink committed by the deadline, with exact results regardless of arrival order.

The status table doubles as the state: one row per started epoch, updated as soon as both the epoch's start and a
decision are known. Only decisions that arrive before their epoch's start are buffered, and they are reread once,
when that start arrives. Using only joins and partial aggregation distributes the work across tasks, even for an
epoch with many decisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablefeed.functions.times import SECOND_US, micros_between
from tablefeed.operators.commits import is_commit
from tablefeed.plans import lookup, temporary_table
from tablefeed.sinks.reading import open_ledger, read_committed, read_groups
from tablefeed.sinks.writing import (
    compact_if_needed,
    for_each_epoch,
    upsert_epoch,
    write_audited,
)
from tablefeed.tables import EPOCH_COLUMNS

COMMIT_DEADLINE_US = 30 * SECOND_US
EPOCH_START_COLUMNS = [*EPOCH_COLUMNS, "logged_at"]
EPOCH_STATUS_SCHEMA = "job_id STRING, epoch_id BIGINT, logged_at TIMESTAMP, abort_count BIGINT, is_stuck BOOLEAN"
DECISION_SCHEMA = (
    "job_id STRING, epoch_id BIGINT, decided_at TIMESTAMP, is_commit BOOLEAN"
)


def start_stuck_epoch_monitor(
    entries_df: DataFrame,
    decisions_df: DataFrame,
    folder: str,
    deadline_us: int = COMMIT_DEADLINE_US,
    sink: str = "audit",
    **trigger,
) -> StreamingQuery:
    """Join streams of checkpoint entries and sink decisions to find epochs not committed by the deadline.

    Either side may arrive first, and an alert is cleared if an on-time commit is received later. Checkpoint entries
    are deduplicated. ``folder`` holds the checkpoint, the status table (written by ``sink``) and buffered decisions.
    """
    spark = entries_df.sparkSession
    status_path = f"{folder}/findings"
    buffer_path = f"{folder}/early"
    outcomes_df = decisions_df.select(
        *EPOCH_COLUMNS, "decided_at", is_commit().eqNullSafe(True).alias("is_commit")
    )

    def process_batch(batch_df: DataFrame, job_id: str, epoch_id: int) -> None:
        # The status table commits last, so a replayed batch is either already complete or sees the same state as before.
        if open_ledger(spark, status_path).commit_of(job_id, epoch_id):
            return
        epoch_starts_df = batch_df.filter(F.col("logged_at").isNotNull()).select(
            *EPOCH_START_COLUMNS
        )
        new_decisions_df = batch_df.filter(F.col("decided_at").isNotNull()).select(
            *outcomes_df.columns
        )
        with temporary_table(
            _add_new_epochs(
                _stored(status_path, EPOCH_STATUS_SCHEMA, batch_df), epoch_starts_df
            )
        ) as status_df:
            buffered_df = _stored(
                buffer_path, DECISION_SCHEMA, status_df.filter("is_new")
            )
            unmatched_df = lookup(
                new_decisions_df,
                status_df.select(*EPOCH_COLUMNS),
                EPOCH_COLUMNS,
                "left_anti",
            )
            write_audited(
                unmatched_df, buffer_path, "append", job_id=job_id, epoch_id=epoch_id
            )
            changes_df = _apply_decisions(
                status_df, new_decisions_df.unionByName(buffered_df), deadline_us
            )
            upsert_epoch(
                changes_df, status_path, EPOCH_COLUMNS, job_id, epoch_id, sink=sink
            )
        compact_if_needed(spark, buffer_path)

    events_df = entries_df.select(*EPOCH_START_COLUMNS).unionByName(
        outcomes_df, allowMissingColumns=True
    )
    return for_each_epoch(events_df, f"{folder}/checkpoint", process_batch, **trigger)


def read_stuck_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Return epochs with no on-time commit so far, with their start time and number of aborts within the deadline."""
    return (
        read_committed(spark, f"{folder}/findings").filter("is_stuck").drop("is_stuck")
    )


def _stored(path: str, schema: str, epochs_df: DataFrame) -> DataFrame:
    """Read the table's rows for the epochs in ``epochs_df``. The result is empty before the table's first commit."""
    spark = epochs_df.sparkSession
    if not open_ledger(spark, path).has_commits():
        return spark.createDataFrame([], schema).limit(0)
    return read_groups(spark, path, epochs_df.select(*EPOCH_COLUMNS))


def _add_new_epochs(status_df: DataFrame, epoch_starts_df: DataFrame) -> DataFrame:
    """Add an initial status row, flagged is_new, for each started epoch that is not yet in ``status_df``."""
    return (
        status_df.unionByName(epoch_starts_df, allowMissingColumns=True)
        .groupBy(*EPOCH_COLUMNS)
        .agg(
            F.min("logged_at").alias("logged_at"),
            F.coalesce(F.max("abort_count"), F.lit(0)).alias("abort_count"),
            F.coalesce(F.max("is_stuck"), F.lit(True)).alias("is_stuck"),
            (F.count("is_stuck") == 0).alias("is_new"),
        )
    )


def _apply_decisions(
    status_df: DataFrame, decisions_df: DataFrame, deadline_us: int
) -> DataFrame:
    """Apply decisions and return the new or changed status rows. An epoch's status is final after an on-time commit."""
    stuck_df = status_df.filter("is_stuck")
    on_time_df = (
        lookup(decisions_df, stuck_df.select(*EPOCH_START_COLUMNS), EPOCH_COLUMNS)
        .filter(micros_between("logged_at", "decided_at").between(0, deadline_us))
        .select(
            *EPOCH_START_COLUMNS,
            (~F.col("is_commit")).cast("long"),
            ~F.col("is_commit"),
            F.lit(True),
        )
    )
    return (
        stuck_df.union(on_time_df)
        .groupBy(*EPOCH_START_COLUMNS)
        .agg(
            F.sum("abort_count").alias("abort_count"),
            F.bool_and("is_stuck").alias("is_stuck"),
            F.bool_or("is_new").alias("is_changed"),
        )
        .filter("is_changed")
        .drop("is_changed")
    )
