"""Reconcile each epoch's input row count with the sink's committed row count to detect data loss.

Metrics are collected with ``DataFrame.observe``, so the input is read only once. A listener writes each epoch's
report to a small file that persists after the run and is not overwritten when the epoch is replayed.
"""

from __future__ import annotations

import json
import threading
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from tablefeed.operators.commits import is_commit
from tablefeed.session import qualify
from tablefeed.sinks.reading import read_decisions
from tablefeed.sinks.storage import Folder
from tablefeed.tables import EPOCH_COLUMNS

REPORT_SCHEMA = """
    job_id STRING, epoch_id BIGINT, run_id STRING, duration_ms BIGINT, input_rows BIGINT, figures MAP<STRING, BIGINT>,
    source_start STRING, source_end STRING"""
DELIVERY_TIMEOUT_SECONDS = 60


class ProgressRecorder(StreamingQueryListener):
    """Context manager that writes a progress report to ``folder`` for each epoch of the observed streams.

    Spark delivers progress events asynchronously. Exiting the context waits for the reports of all terminated
    runs and raises if any could not be written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(qualify(spark, folder))
        self._name = f"input_{uuid.uuid4().hex}"
        self._changed = threading.Condition()
        self._open_runs = set()
        self._errors = []

    def observe(self, stream: DataFrame, **metrics: Column) -> DataFrame:
        """Observe the row count of ``stream`` at this point in the plan, plus any integer aggregates in ``metrics``."""
        metric_columns = [
            metric.cast("long").alias(name) for name, metric in metrics.items()
        ]
        return stream.observe(
            self._name, F.count("*").alias("input_rows"), *metric_columns
        )

    def __enter__(self) -> ProgressRecorder:
        self._spark.streams.addListener(self)
        return self

    def __exit__(self, *exc_info) -> None:
        active_run_ids = {str(query.runId) for query in self._spark.streams.active}
        with self._changed:
            is_complete = self._changed.wait_for(
                lambda: self._open_runs <= active_run_ids, DELIVERY_TIMEOUT_SECONDS
            )
        self._spark.streams.removeListener(self)
        if self._errors or not is_complete:
            raise RuntimeError(
                f"Not every report reached {self._folder.uri}"
            ) from next(iter(self._errors), None)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        with self._changed:
            self._open_runs.add(str(event.runId))

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = json.loads(event.progress.json)
        metrics = progress.get("observedMetrics", {}).get(self._name)
        if metrics is None:
            return
        report = {
            "job_id": progress["id"],
            "epoch_id": progress["batchId"],
            "run_id": progress["runId"],
            "duration_ms": progress["batchDuration"],
            "input_rows": metrics.pop("input_rows"),
            "figures": metrics,
            "source_start": json.dumps(
                [source["startOffset"] for source in progress["sources"]],
                sort_keys=True,
            ),
            "source_end": json.dumps(
                [source["endOffset"] for source in progress["sources"]], sort_keys=True
            ),
        }
        try:
            self._folder.claim_json(
                f"{report['job_id']}/{report['epoch_id']}.json", report
            )
        except OSError as error:
            # Spark only logs listener exceptions, so save the error to raise in __exit__.
            self._errors.append(error)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._open_runs.discard(str(event.runId))
            self._changed.notify_all()


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per recorded epoch. source_start and source_end hold the source offsets as JSON arrays."""
    reports_folder = Folder(qualify(spark, folder))
    reader = spark.read.schema(REPORT_SCHEMA).options(
        recursiveFileLookup=True, mode="FAILFAST"
    )
    return reader.json([reports_folder.uri] if reports_folder.names("") else [])


def audit_epochs(spark: SparkSession, folder: str, sink_path: str) -> DataFrame:
    """Reconcile the reports in ``folder`` with the receipts at ``sink_path``, adding committed_rows and verdict.

    The verdict is ``match``, ``short`` or ``excess`` when the committed count is equal to, below or above the
    input count. A committed epoch with no report is ``unreported``, which happens if it has yet to be replayed
    or the process died before reporting it. Jobs with no reports are excluded. Only reports and receipts are
    read, not data files.
    """
    reports = read_reports(spark, folder)
    committed_rows = F.col("committed_rows")
    input_rows = F.col("input_rows")
    receipt_row_count = F.aggregate(
        "receipts.row_count", F.lit(0).cast("long"), lambda total, count: total + count
    )
    commits = (
        read_decisions(spark, sink_path)
        .filter(is_commit())
        .join(reports.select("job_id").distinct(), "job_id")
    )
    committed_counts = commits.groupBy(*EPOCH_COLUMNS).agg(
        F.min_by(receipt_row_count, "commit_id").alias("committed_rows")
    )
    verdict = (
        F.when(committed_rows == input_rows, "match")
        .when(committed_rows < input_rows, "short")
        .when(committed_rows > input_rows, "excess")
    )
    joined_df = reports.join(committed_counts, EPOCH_COLUMNS, "full").fillna(
        {"committed_rows": 0}
    )
    return joined_df.withColumn("verdict", verdict.otherwise("unreported"))
