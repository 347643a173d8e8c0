"""Fault injection for verifying write recovery guarantees on your own cluster and storage."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import WriterCommitMessage

from tablefeed.registry import register
from tablefeed.session import new_scratch_path
from tablefeed.sinks.formats import (
    AuditSink,
    Batches,
    ConcurrentWriteError,
    FolderWriter,
    Messages,
)
from tablefeed.sinks.ledger import Attempt
from tablefeed.sinks.storage import Folder
from tablefeed.sinks.writing import write_audited

INJECTED_FAILURE_MESSAGE = "Planned failure"
POLL_SECONDS = 0.02


@dataclass(frozen=True)
class Fault:
    """Configuration for a failure to inject into a write.

    By default, task ``partition_id`` in epoch ``epoch_id`` fails after its first record batch, on its first
    ``attempts`` attempts (every attempt if None). It sleeps for ``delay`` seconds before failing so other
    tasks can finish. Setting any of these flags replaces the task failure with another scenario:

    - ``after_commit``: the job crashes between the sink commit and Spark's checkpoint;
    - ``before_commit``: all tasks finish, then the job aborts;
    - ``undecided``: all tasks finish, then the job crashes without recording a commit or abort;
    - ``twin``: the task completes two attempts, simulating speculative execution, and reports the first.
    """

    partition_id: int = 0
    epoch_id: int = 0
    attempts: int | None = None
    delay: float = 0
    after_commit: bool = False
    before_commit: bool = False
    undecided: bool = False
    twin: bool = False

    def aims_at(self, attempt: Attempt) -> bool:
        return (attempt.epoch_id, attempt.partition_id) == (
            self.epoch_id,
            self.partition_id,
        )

    def hits(self, attempt: Attempt) -> bool:
        if (
            self.after_commit
            or self.before_commit
            or self.undecided
            or self.twin
            or not self.aims_at(attempt)
        ):
            return False
        return self.attempts is None or attempt.attempt_number < self.attempts


def register_faulty_sink(
    spark: SparkSession, fault: Fault, sink: type[AuditSink] = AuditSink
) -> str:
    """Register a variant of ``sink`` that injects ``fault``, and return its format name."""

    def fail_after_first_batch(batches: Batches) -> Batches:
        yield from islice(batches, 1)
        time.sleep(fault.delay)
        raise RuntimeError(
            f"{INJECTED_FAILURE_MESSAGE} of writer {fault.partition_id} in epoch {fault.epoch_id}"
        )

    class FaultyWriter(sink.folder_writer):
        def write_task(self, attempt: Attempt, batches: Batches) -> WriterCommitMessage:
            message = super().write_task(
                attempt,
                fail_after_first_batch(batches) if fault.hits(attempt) else batches,
            )
            if fault.twin and fault.aims_at(attempt) and "file" in message.receipt:
                parquet_file = pq.ParquetFile(
                    pa.BufferReader(self.ledger.folder.map(message.receipt["file"]))
                )
                speculative_attempt = attempt._replace(
                    attempt_number=attempt.attempt_number + 1
                )
                super().write_task(
                    speculative_attempt,
                    parquet_file.iter_batches(columns=self.schema.names),
                )
            return message

        def commit_epoch(self, job_id: str, epoch_id: int, messages: Messages) -> None:
            if (fault.before_commit or fault.undecided) and epoch_id == fault.epoch_id:
                raise RuntimeError(
                    f"{INJECTED_FAILURE_MESSAGE} before the commit of epoch {epoch_id}"
                )
            super().commit_epoch(job_id, epoch_id, messages)
            if fault.after_commit and epoch_id == fault.epoch_id:
                raise RuntimeError(
                    f"{INJECTED_FAILURE_MESSAGE} after the commit of epoch {epoch_id}"
                )

        def abort_epoch(self, job_id: str, epoch_id: int, messages: Messages) -> None:
            if not fault.undecided:
                super().abort_epoch(job_id, epoch_id, messages)

    return _register_sink_variant(spark, sink, FaultyWriter)


def write_concurrently(
    spark: SparkSession, jobs: Mapping[str, DataFrame], path: str, mode: str, **options
) -> set[str]:
    """Write ``jobs`` concurrently, then commit them in the given order once all have written their data files.

    The jobs share no state other than the output folder. Returns the IDs of jobs rejected due to a write conflict.
    """
    barrier = Folder(new_scratch_path(spark, "gate"))

    class BlockingWriter(FolderWriter):
        def commit_epoch(self, job_id: str, epoch_id: int, messages: Messages) -> None:
            barrier.publish(f"waiting/{job_id}", b"")
            while not barrier.exists(f"released/{job_id}"):
                time.sleep(POLL_SECONDS)
            super().commit_epoch(job_id, epoch_id, messages)

    def write(job_id: str) -> None:
        # Spark resolves Python data sources through the calling thread's active session.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        write_audited(
            jobs[job_id], path, mode, job_id=job_id, sink=blocking_sink, **options
        )

    register(spark)
    blocking_sink = _register_sink_variant(spark, AuditSink, BlockingWriter)
    rejected_job_ids = set()
    with ThreadPoolExecutor(len(jobs)) as pool:
        try:
            futures = {job_id: pool.submit(write, job_id) for job_id in jobs}
            while not all(
                barrier.exists(f"waiting/{job_id}") or future.done()
                for job_id, future in futures.items()
            ):
                time.sleep(POLL_SECONDS)
            for job_id, future in futures.items():
                barrier.publish(f"released/{job_id}", b"")
                try:
                    future.result()
                except ConcurrentWriteError:
                    rejected_job_ids.add(job_id)
        finally:
            for job_id in jobs:
                barrier.publish(f"released/{job_id}", b"")
    return rejected_job_ids


@contextmanager
def planned_failure(required: bool = True) -> Iterator[None]:
    """Suppress an injected failure and propagate any other error. If ``required``, raise when the block succeeds."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if INJECTED_FAILURE_MESSAGE not in str(error):
            raise
    else:
        if required:
            raise RuntimeError("The write was meant to fail, but it succeeded")


def _register_sink_variant(
    spark: SparkSession, sink: type[AuditSink], writer_cls: type[FolderWriter]
) -> str:
    format_name = f"audit_drill_{uuid.uuid4().hex}"

    class SinkVariant(sink):
        folder_writer = writer_cls

        @classmethod
        def name(cls) -> str:
            return format_name

    spark.dataSource.register(SinkVariant)
    return format_name
