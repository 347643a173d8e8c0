"""Writing batches and streams to audited folders."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablefeed.functions.names import quoted
from tablefeed.functions.text import row_text
from tablefeed.registry import register
from tablefeed.session import use_default_settings, qualify, task_count
from tablefeed.sinks.formats import (
    QUERY_ID_PROPERTY,
    AUDIT_COLUMN_NAMES,
    ConcurrentWriteError,
    FolderExistsError,
    merge_column_types,
)
from tablefeed.sinks.ledger import COMPACT, CREATING_MODES, Ledger
from tablefeed.sinks.reading import merge_commits, open_ledger, select_output_columns
from tablefeed.sinks.summaries import Summaries

logger = logging.getLogger(__name__)

COMPACT_AFTER = 50
NO_SUMMARIES = Summaries()

# State can grow with the stream, so keep it on disk in RocksDB and upload only the changelog each epoch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local file system, both checkpoint managers rename atomically, but the default shells out for each rename.
MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def write_audited(
    rows: DataFrame,
    path: str,
    mode: str = "errorifexists",
    *,
    keys: Sequence[str] = (),
    match_nulls: bool = True,
    summaries: Summaries = NO_SUMMARIES,
    job_id: str | None = None,
    epoch_id: int = 0,
    tries: int = 1,
    sink: str = "audit",
    **options: str,
) -> str | None:
    """Write ``rows`` to the audited folder at ``path``, all or nothing, with one writer per partition.

    ``mode`` is errorifexists, ignore, append, overwrite, complete or update. An update removes the
    earlier rows whose ``keys`` it brings, and adds all its own. Null is a key like any other, unless
    ``match_nulls`` is off: then a row with a null in its key removes none. An append or update may add and
    omit columns, but raises SchemaConflictError if it changes a type, and ConcurrentWriteError if it
    overlapped another write and either is an update. ``summaries`` are stored with each file.
    If this very ``job_id`` and ``epoch_id`` have committed before, the write is a no-op, so a rerun is
    safe; epochs may come in any order. On top of Spark's task retries, a write that aborts is run again
    until ``tries`` are used up. ``sink`` names the format, which gets any further ``options``.

    Returns the job id, or None if nothing was committed because of mode ignore or a rerun.
    """
    spark, mode = rows.sparkSession, mode.lower()
    register(spark)
    path = qualify(spark, path)
    ledger = Ledger(path)
    if job_id and ledger.commit_of(job_id, epoch_id):
        return None
    if mode in CREATING_MODES and ledger.has_commits():
        if mode == "ignore":
            return None
        raise FolderExistsError(f"{path} already holds a committed write")
    merge_column_types(ledger, rows.schema, mode)
    job_id = job_id or str(uuid.uuid4())
    writer = summaries.with_hashes(rows).write.format(sink).mode("append")
    writer.options(
        writeMode=mode,
        keys=json.dumps(list(keys)),
        matchNulls=match_nulls,
        jobId=job_id,
        epochId=epoch_id,
    )
    writer.options(summaries=json.dumps(summaries.chosen()), **options)
    for retries_left in reversed(range(max(tries, 1))):
        try:
            writer.save(path)
            break
        except (PySparkException, Py4JJavaError) as error:
            # The commit runs in a Python worker, so its exceptions propagate only as message text.
            if not retries_left and f"{ConcurrentWriteError.__name__}: " in str(error):
                raise ConcurrentWriteError(
                    f"Write {job_id} to {path} overlapped with another write"
                ) from error
            if not retries_left:
                raise
            logger.warning(
                "Write %s to %s failed and is run again: %s",
                job_id,
                path,
                type(error).__name__,
            )
    return job_id


def write_text_lines(
    rows: DataFrame, path: str, mode: str = "errorifexists"
) -> str | None:
    """Export ``rows`` of any schema as text lines, each tagged with its job, writer and attempt."""
    return write_audited(
        _format_rows_as_text(rows),
        path,
        mode,
        sink="audit_text",
        printedSchema=rows.schema.json(),
    )


def write_stream_text_lines(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    *,
    sink: str = "audit_text",
    **trigger,
) -> StreamingQuery:
    """Start appending ``stream`` as tagged text lines, committing each epoch exactly once."""
    options = {
        "path": qualify(stream.sparkSession, path),
        "printedSchema": stream.schema.json(),
    }
    writer = _format_rows_as_text(stream).writeStream.format(sink).options(**options)
    return _start_query(stream.sparkSession, writer, checkpoint, trigger)


def assign_writers(
    rows: DataFrame, num_writers: int, *columns: Column | str
) -> DataFrame:
    """Repartition ``rows`` so each row's partition id is the sum of ``columns`` modulo ``num_writers``."""
    remainder_sum = sum(F.pmod(column, F.lit(num_writers)) for column in columns)
    return rows.repartitionById(
        num_writers, F.pmod(remainder_sum, F.lit(num_writers)).cast("int")
    )


def write_stream_audited(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "append",
    *,
    keys: Sequence[str] = (),
    summaries: Summaries = NO_SUMMARIES,
    sink: str = "audit",
    **trigger,
) -> StreamingQuery:
    """Start writing ``stream`` to the audited folder at ``path``, committing each epoch exactly once.

    ``output_mode`` is append, complete or update; an update needs the ``keys`` of the stream's
    aggregation. ``trigger`` takes the keywords of ``DataStreamWriter.trigger``, except continuous.
    """
    output_mode = output_mode.lower()
    if output_mode == "update":

        def upsert(changes: DataFrame, job_id: str, epoch_id: int) -> None:
            upsert_epoch(
                changes, path, keys, job_id, epoch_id, sink=sink, summaries=summaries
            )

        return for_each_epoch(stream, checkpoint, upsert, output_mode, **trigger)
    options = {
        "path": qualify(stream.sparkSession, path),
        "summaries": json.dumps(summaries.chosen()),
    }
    writer = summaries.with_hashes(stream).writeStream.format(sink).options(**options)
    return _start_query(
        stream.sparkSession, writer.outputMode(output_mode), checkpoint, trigger
    )


def for_each_epoch(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, str, int], None],
    output_mode: str = "append",
    **trigger,
) -> StreamingQuery:
    """Start a query that calls ``handle(rows, query_id, epoch_id)`` for every epoch of ``stream``.

    Pass both ids to ``write_epoch`` for exactly-once output to any number of folders.
    """
    spark = stream.sparkSession

    def process_batch(rows: DataFrame, epoch_id: int) -> None:
        handle(rows, spark.sparkContext.getLocalProperty(QUERY_ID_PROPERTY), epoch_id)

    return _start_query(
        spark,
        stream.writeStream.foreachBatch(process_batch).outputMode(output_mode),
        checkpoint,
        trigger,
    )


def write_epoch(
    rows: DataFrame,
    path: str,
    job_id: str,
    epoch_id: int,
    mode: str = "append",
    **options,
) -> None:
    """Write an epoch's rows, or evaluate them with the noop sink if the epoch is already committed.

    A replayed epoch must still be evaluated so that Spark can restore its streaming state.
    """
    if (
        write_audited(rows, path, mode, job_id=job_id, epoch_id=epoch_id, **options)
        is None
    ):
        rows.write.format("noop").mode("append").save()


def upsert_epoch(
    changes: DataFrame,
    path: str,
    keys: Sequence[str],
    job_id: str,
    epoch_id: int,
    **options,
) -> None:
    """Upsert an epoch's changed rows into a keyed folder.

    Uses merge-on-read: only the changes are written, and readers select the latest row for each key. The folder
    is compacted periodically so that read performance does not degrade as the stream runs.
    """
    write_epoch(changes, path, job_id, epoch_id, "update", keys=keys, **options)
    compact_if_needed(changes.sparkSession, path)


def compact_if_needed(spark: SparkSession, path: str) -> None:
    """Compact the folder if it has more than ``COMPACT_AFTER`` live commits. Read results are unaffected."""
    if len(open_ledger(spark, path).live_commits()) > COMPACT_AFTER:
        compact(spark, path)


def compact(spark: SparkSession, path: str, summaries: Summaries | None = None) -> None:
    """Rewrite the current rows of a Parquet folder as one commit of well-sized files.

    Readers can then skip the earlier commits. Compaction does not change the rows or provenance they see, even
    with concurrent or later writes. A keyed folder is sorted by its keys to enable data skipping on key lookups.
    The new files are written with ``summaries``, which defaults to those configured by the compacted commits.
    """
    ledger = open_ledger(spark, path)
    commits = ledger.read(ledger.live_commits())
    if any(commit["file_format"] == "text" for commit in commits):
        raise ValueError(
            f"{path} holds text lines, which cannot be rewritten without losing their tags"
        )
    merged_df = merge_commits(spark, ledger, commits)
    df = merged_df.select(
        *map(quoted, select_output_columns(merged_df).columns), *AUDIT_COLUMN_NAMES
    )
    keys = [quoted(key) for key in commits[-1]["keys"]]
    df = (
        df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        if keys
        else df.hint("rebalance")
    )
    last_compacted_id = commits[-1][
        "epoch_id" if commits[-1]["write_mode"] == COMPACT else "commit_id"
    ]
    write_audited(
        df,
        path,
        COMPACT,
        epoch_id=last_compacted_id,
        summaries=summaries or Summaries.of(commits),
    )


def _format_rows_as_text(rows: DataFrame) -> DataFrame:
    return rows.select(
        row_text(*[rows[index] for index in range(len(rows.columns))]).alias("row_text")
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger: dict
) -> StreamingQuery:
    if "continuous" in trigger:
        raise ValueError(
            "Spark gives Python sinks no rows under a continuous trigger; use processingTime"
        )
    register(spark)
    checkpoint = qualify(spark, checkpoint)
    writer = writer.option("checkpointLocation", checkpoint)
    settings = {
        **STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(task_count(spark)),
    }
    if checkpoint.startswith("file:"):
        settings.update(MOUNTED_DISK_SETTINGS)
    with use_default_settings(spark, settings):
        return (writer.trigger(**trigger) if trigger else writer).start()
