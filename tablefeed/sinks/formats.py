"""Spark data source implementations of the audited sinks.

Each task writes its own file and returns a receipt in its commit message. The job or streaming epoch then
records a single commit or abort with all receipts. Readers scan only files listed in committed receipts, so
output from failed, speculative or duplicate attempts is never visible and no renames or deletes are needed.
"""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceStreamArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from tablefeed.functions.text import ABORTED_BODY, TASK_LINE
from tablefeed.sinks.ledger import (
    ABORTED,
    COMMITTED,
    COMPACT,
    CREATING_MODES,
    JOB_ID,
    REPLACING_MODES,
    Attempt,
    Ledger,
)
from tablefeed.sinks.storage import Folder, resolve_path
from tablefeed.sinks.summaries import AUDIT_PREFIX, Summaries

Batches = Iterator[pa.RecordBatch]
Messages = list[WriterCommitMessage | None]

WRITE_MODES = (*CREATING_MODES, *REPLACING_MODES, "append", "update", COMPACT)
QUERY_ID_PROPERTY = "sql.streaming.queryId"
EPOCH_ID_PROPERTY = "streaming.sql.batchId"
# Every concurrent task buffers a full row group outside the executor heap until it is encoded.
ROW_GROUP_BYTES = 8 << 20

# Audit columns stored with every row. Compaction preserves the original writer's values and sets only the order.
AUDIT_COLUMN_NAMES = [AUDIT_PREFIX + name for name in Attempt._fields]
AUDIT_SCHEMA = (
    StructType()
    .add(f"{AUDIT_PREFIX}job_id", "string")
    .add(f"{AUDIT_PREFIX}epoch_id", "long")
    .add(f"{AUDIT_PREFIX}partition_id", "integer")
    .add(f"{AUDIT_PREFIX}attempt_number", "integer")
    .add(f"{AUDIT_PREFIX}order", "long")
)


class FolderExistsError(FileExistsError):
    """Raised when an errorifexists write targets a folder that already has a commit."""


class SchemaConflictError(ValueError):
    """Raised when a write's column types or file format conflict with the folder's existing data."""


class ConcurrentWriteError(RuntimeError):
    """Raised when an update overlaps with another write, making their order ambiguous. Retry the write."""


def merge_column_types(
    ledger: Ledger, schema: StructType, write_mode: str, file_format: str | None = None
) -> dict[str, str]:
    """Return the folder's column types after writing ``schema``. Columns may be added or omitted, but not change type."""
    incoming_types = {
        field.name.lower(): field.dataType.simpleString() for field in schema
    }
    layout = (
        None
        if write_mode in (*CREATING_MODES, *REPLACING_MODES, COMPACT)
        else ledger.layout()
    )
    if not layout:
        return incoming_types
    if file_format and file_format != layout["file_format"]:
        raise SchemaConflictError(
            f"{ledger.folder.uri} holds {layout['file_format']} files, not {file_format}"
        )
    stored_types = layout.get("column_types", {})
    for name in sorted(incoming_types.keys() & stored_types.keys()):
        if incoming_types[name] != stored_types[name]:
            raise SchemaConflictError(
                f"Column {name} of {ledger.folder.uri} is {stored_types[name]}, not {incoming_types[name]}"
            )
    return stored_types | incoming_types


class FolderWriter:
    """Shared batch and streaming write logic: one file per task, one commit or abort per epoch."""

    file_format = "parquet"

    def __init__(self, options: dict[str, str], schema: StructType, write_mode: str):
        if "path" not in options:
            raise ValueError("An audited sink needs a path")
        if write_mode not in WRITE_MODES:
            raise ValueError(
                f"The write mode must be one of {WRITE_MODES}, not {write_mode!r}"
            )
        self.ledger = Ledger(options["path"])
        self.write_mode = write_mode
        self.keys = json.loads(options.get("keys", "[]"))
        self.match_nulls = options.get("matchNulls", "true").lower() == "true"
        self.summaries = Summaries(**json.loads(options.get("summaries", "{}")))
        internal_columns = self.summaries.hash_columns() + AUDIT_COLUMN_NAMES * (
            write_mode == COMPACT
        )
        if missing := set(internal_columns) - set(schema.names):
            raise ValueError(
                f"This write needs the columns {sorted(missing)}, which the library's writers add"
            )
        self.schema = StructType(
            [field for field in schema if field.name not in internal_columns]
        )
        self.check_schema()
        merge_column_types(self.ledger, self.schema, write_mode, self.file_format)
        latest_entry = next(self.ledger.entries(), None)
        # This write's position in the commit order. Compacted rows sort before those of any live commit.
        self.order = (
            -1
            if write_mode == COMPACT
            else latest_entry.commit_id + 1 if latest_entry else 0
        )
        self.next_attempts = {}
        if latest_entry and latest_entry.decision == ABORTED:
            self.next_attempts[latest_entry.job_id, latest_entry.epoch_id] = (
                self.ledger.read([latest_entry])[0]["next_attempt"]
            )

    def check_schema(self) -> None:
        """Reject schemas that cannot be read back or merged, before any task runs."""
        names = [name.lower() for name in self.schema.names]
        if len(set(names)) < len(names) or any(
            name.startswith(AUDIT_PREFIX) for name in names
        ):
            raise ValueError(
                f"Column names must differ and not start with {AUDIT_PREFIX}: {self.schema.names}"
            )
        if (self.write_mode == "update") != bool(self.keys) or not set(
            self.keys
        ) <= set(self.schema.names):
            raise ValueError(
                f"Mode update, and no other, takes key columns out of {self.schema.names}: {self.keys}"
            )
        if not {*self.summaries.checksums, *self.summaries.key_filter} <= set(
            self.schema.names
        ):
            raise ValueError(
                f"Summaries take columns out of {self.schema.names}: {self.summaries.chosen()}"
            )

    def begin_attempt(self, job_id: str, epoch_id: int) -> Attempt:
        """Identify the current task attempt. Attempt numbers keep increasing when an aborted epoch is rerun."""
        task_context = TaskContext.get()
        attempt_number = (
            self.next_attempts.get((job_id, epoch_id), 0) + task_context.attemptNumber()
        )
        return Attempt(job_id, epoch_id, task_context.partitionId(), attempt_number)

    def write_task(self, attempt: Attempt, batches: Batches) -> WriterCommitMessage:
        """Write a task attempt's rows and return its commit message. On failure, record the abort and re-raise."""
        file_id = uuid.uuid4().hex
        receipt = {
            "partition_id": attempt.partition_id,
            "attempt_number": attempt.attempt_number,
            "row_count": 0,
        }
        builders = []

        def track_batch_stats(input_batches: Batches) -> Batches:
            for batch in input_batches:
                receipt["row_count"] += batch.num_rows
                for builder in builders:
                    builder.add(batch)
                yield batch

        try:
            first_batch = next(batches, None)
            if first_batch is not None:
                with ExitStack() as stack:
                    receipt["file"] = attempt.file(
                        "data", f"{file_id}.{self.file_format}"
                    )
                    for kind in self.summaries.chosen():
                        receipt[kind] = attempt.file(kind, f"{file_id}.parquet")
                        stream = stack.enter_context(
                            self.ledger.folder.create(receipt[kind])
                        )
                        builders.append(
                            stack.enter_context(
                                closing(self.summaries.builder(kind, stream))
                            )
                        )
                    with self.ledger.folder.create(receipt["file"]) as stream:
                        self.encode(
                            attempt,
                            track_batch_stats(itertools.chain([first_batch], batches)),
                            stream,
                        )
                    for builder in builders:
                        receipt.update(builder.finish())
        except Exception as error:
            self.abort_task(attempt, file_id, receipt["row_count"], error)
            raise
        finally:
            # Spark reuses Python workers, so release the freed buffers that Arrow's pool would otherwise retain.
            pa.default_memory_pool().release_unused()
        message = WriterCommitMessage()
        message.job_id, message.order, message.receipt = (
            attempt.job_id,
            self.order,
            receipt,
        )
        return message

    def abort_task(
        self, attempt: Attempt, file_id: str, row_count: int, error: Exception
    ) -> None:
        self.ledger.record_task_abort(attempt, file_id, row_count, repr(error))

    def encode(self, attempt: Attempt, batches: Batches, stream: pa.NativeFile) -> None:
        """Write the rows and their audit columns as Parquet, in row groups of bounded size."""
        input_schema = to_arrow_schema(self.schema.toNullable())
        audit_schema = to_arrow_schema(AUDIT_SCHEMA)
        audit_values = [
            pa.scalar(value, field.type)
            for value, field in zip((*attempt, self.order), audit_schema)
        ]
        output_schema = pa.unify_schemas([input_schema, audit_schema])
        if self.write_mode == COMPACT:
            input_schema, audit_values = (
                output_schema.remove(len(output_schema) - 1),
                audit_values[-1:],
            )
        pending, pending_bytes, audit_arrays = [], 0, []
        with pq.ParquetWriter(
            stream, output_schema, store_schema=False, write_page_index=True
        ) as writer:
            try:
                for batch in batches:
                    # Reuse the audit arrays across batches, since they are often as large as the data itself.
                    if not audit_arrays or len(audit_arrays[0]) < batch.num_rows:
                        audit_arrays = [
                            pa.repeat(value, batch.num_rows) for value in audit_values
                        ]
                    columns = (
                        batch.select(input_schema.names).cast(input_schema).columns
                    )
                    columns += [array[: batch.num_rows] for array in audit_arrays]
                    pending.append(pa.record_batch(columns, schema=output_schema))
                    pending_bytes += batch.nbytes
                    if pending_bytes >= ROW_GROUP_BYTES:
                        writer.write_table(pa.Table.from_batches(pending))
                        pending, pending_bytes = [], 0
            finally:
                if pending:
                    writer.write_table(pa.Table.from_batches(pending))

    def commit_epoch(self, job_id: str, epoch_id: int, messages: Messages) -> None:
        """Commit the files listed in the receipts. No-op if the job has already committed this epoch."""
        if None in messages:
            raise RuntimeError(
                "A writer handed in no receipt; Python sinks cannot run under a continuous trigger"
            )

        def prepare_commit() -> dict | None:
            if self.ledger.commit_of(job_id, epoch_id):
                return None
            if self.write_mode in CREATING_MODES and self.ledger.has_commits():
                if self.write_mode == "ignore":
                    return None
                raise FolderExistsError(
                    f"{self.ledger.folder.uri} already holds a committed write"
                )
            self.check_overlap(
                min((message.order for message in messages), default=self.order)
            )
            column_types = merge_column_types(
                self.ledger, self.schema, self.write_mode, self.file_format
            )
            return {**self.details(messages), "column_types": column_types}

        self.ledger.record(COMMITTED, self.write_mode, job_id, epoch_id, prepare_commit)

    def check_overlap(self, start_commit_id: int) -> None:
        """Reject the write if its rows would be ordered incorrectly relative to a commit made since it started."""
        if self.write_mode in (*REPLACING_MODES, COMPACT):
            return
        for entry in self.ledger.commits_from(start_commit_id):
            if entry.write_mode != COMPACT and "update" in (
                entry.write_mode,
                self.write_mode,
            ):
                raise ConcurrentWriteError(
                    f"Job {entry.job_id} committed to {self.ledger.folder.uri} meanwhile"
                )

    def abort_epoch(self, job_id: str, epoch_id: int, messages: Messages) -> None:
        """Record the abort with the available receipts, using null for tasks that did not finish."""
        attempt_numbers = [
            message.receipt["attempt_number"] for message in messages if message
        ]
        attempt_numbers += self.ledger.aborted_attempt_numbers(job_id, epoch_id)
        next_attempt = (
            max([self.next_attempts.get((job_id, epoch_id), 0), *attempt_numbers]) + 1
        )

        def prepare_abort() -> dict | None:
            if self.ledger.commit_of(job_id, epoch_id):
                return None
            return {**self.details(messages), "next_attempt": next_attempt}

        self.ledger.record(ABORTED, self.write_mode, job_id, epoch_id, prepare_abort)

    def details(self, messages: Messages) -> dict:
        """Return the ledger entry metadata that is not encoded in the entry's name."""
        return {
            "task_count": len(messages),
            "receipts": [message and message.receipt for message in messages],
            "file_format": self.file_format,
            "schema_json": self.schema.json(),
            "keys": self.keys,
            "match_nulls": self.match_nulls,
            "summaries": self.summaries.chosen(),
        }


class TextFolderWriter(FolderWriter):
    """Writes a single string column as UTF-8 lines, each tagged with its job, partition and attempt.

    A failed task also writes an abort line to a separate file under ``abort-lines``.
    """

    file_format = "text"

    def __init__(self, options: dict[str, str], schema: StructType, write_mode: str):
        super().__init__(options, schema, write_mode)
        self.printed_schema = options.get("printedSchema", schema.json())

    def details(self, messages: Messages) -> dict:
        return {**super().details(messages), "schema_json": self.printed_schema}

    def check_schema(self) -> None:
        if [field.dataType for field in self.schema] != [
            StringType()
        ] or self.write_mode == "update":
            raise ValueError(
                "The text sink takes a single string column and cannot update rows"
            )
        if self.summaries.chosen():
            raise ValueError("The text sink stores no summaries")

    @staticmethod
    def wrapping(attempt: Attempt) -> list[str]:
        """Return the line prefix and suffix for an attempt."""
        fields = {
            "job": attempt.job_id,
            "writer": attempt.partition_id,
            "attempt": attempt.attempt_number,
        }
        return [part.format(**fields) for part in TASK_LINE.split("{body}")]

    def abort_task(
        self, attempt: Attempt, file_id: str, row_count: int, error: Exception
    ) -> None:
        line = ABORTED_BODY.join(self.wrapping(attempt))
        self.ledger.folder.publish(
            attempt.file("abort-lines", f"{file_id}.text"), f"{line}\n".encode()
        )
        super().abort_task(attempt, file_id, row_count, error)

    def encode(self, attempt: Attempt, batches: Batches, stream: pa.NativeFile) -> None:
        prefix, suffix = self.wrapping(attempt)
        for batch in batches:
            bodies = batch.column(0).cast(pa.string()).fill_null("null")
            lines = pc.binary_join_element_wise(prefix, bodies, suffix + "\n", "")
            text = pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "")
            stream.write(text[0].as_buffer())


class BatchWriter(DataSourceArrowWriter):
    """Writes a batch as a single epoch of a job whose ID is known up front."""

    def __init__(self, folder_writer: FolderWriter, job_id: str, epoch_id: int):
        if not JOB_ID.fullmatch(job_id):
            raise ValueError(
                f"A job id is made of ASCII letters, digits and hyphens, unlike {job_id!r}"
            )
        if epoch_id < 0:
            raise ValueError(f"Epochs count from 0, so there is no epoch {epoch_id}")
        self.folder = folder_writer
        self.job_id = job_id
        self.epoch_id = epoch_id

    def write(self, iterator: Batches) -> WriterCommitMessage:
        return self.folder.write_task(
            self.folder.begin_attempt(self.job_id, self.epoch_id), iterator
        )

    def commit(self, messages: Messages) -> None:
        self.folder.commit_epoch(self.job_id, self.epoch_id, messages)

    def abort(self, messages: Messages) -> None:
        self.folder.abort_epoch(self.job_id, self.epoch_id, messages)


class StreamWriter(DataSourceStreamArrowWriter):
    """Writes micro-batches. Spark recreates the writer for each call, so the query ID is passed in commit messages."""

    def __init__(self, folder_writer: FolderWriter, checkpoint: str | None):
        self.folder = folder_writer
        self.checkpoint = checkpoint

    def write(self, iterator: Batches) -> WriterCommitMessage:
        task_context = TaskContext.get()
        job_id = task_context.getLocalProperty(QUERY_ID_PROPERTY)
        epoch_id = int(task_context.getLocalProperty(EPOCH_ID_PROPERTY))
        return self.folder.write_task(
            self.folder.begin_attempt(job_id, epoch_id), iterator
        )

    def commit(self, messages: Messages, batchId: int) -> None:
        self.folder.commit_epoch(self.query_id(messages), batchId, messages)

    def abort(self, messages: Messages, batchId: int) -> None:
        self.folder.abort_epoch(self.query_id(messages), batchId, messages)

    def query_id(self, messages: Messages) -> str:
        for message in messages:
            if message:
                return message.job_id
        return (
            Folder(self.checkpoint).read_json("metadata")["id"]
            if self.checkpoint
            else "unknown"
        )


class AuditSink(DataSource):
    """``format("audit")``: writes rows of any schema as Parquet, with audit columns identifying the task attempt.

    Requires the ``path`` option. Batch writes also accept ``jobId`` and ``epochId``, which make the write
    idempotent, and ``writeMode`` with ``keys`` and ``matchNulls`` for modes that Spark does not pass to Python
    sinks. Paths without a scheme are resolved against ``working_directory``, which is set at registration.
    """

    folder_writer = FolderWriter
    working_directory: str | None = None

    def __init__(self, options: dict[str, str]):
        super().__init__(options)
        for name in ("path", "checkpointLocation"):
            if name in options:
                self.options[name] = resolve_path(options[name], self.working_directory)

    @classmethod
    def name(cls) -> str:
        return "audit"

    def writer(self, schema: StructType, overwrite: bool) -> BatchWriter:
        write_mode = self.options.get(
            "writeMode", "overwrite" if overwrite else "append"
        ).lower()
        if overwrite and write_mode not in REPLACING_MODES:
            raise ValueError(
                f"Mode overwrite contradicts the option writeMode {write_mode!r}"
            )
        job_id = self.options.get("jobId", str(uuid.uuid4()))
        epoch_id = int(self.options.get("epochId", 0))
        return BatchWriter(
            self.folder_writer(self.options, schema, write_mode), job_id, epoch_id
        )

    def streamWriter(self, schema: StructType, overwrite: bool) -> StreamWriter:
        folder_writer = self.folder_writer(
            self.options, schema, "complete" if overwrite else "append"
        )
        return StreamWriter(folder_writer, self.options.get("checkpointLocation"))


class AuditTextSink(AuditSink):
    """``format("audit_text")``: writes one string column as tagged lines, with the same guarantees as ``AuditSink``.

    The ``printedSchema`` option is the JSON schema of the rows that were serialized into that column.
    """

    folder_writer = TextFolderWriter

    @classmethod
    def name(cls) -> str:
        return "audit_text"
