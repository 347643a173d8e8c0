"""Replay a stored table as a stream, to test a streaming job on historical data and stop it at a known point.

To stream a table's files in place, use ``tables.load_stream``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablefeed.functions.integers import integer_divide
from tablefeed.plans.stages import write_working_table
from tablefeed.session import hadoop_path, new_scratch_path
from tablefeed.sinks.storage import Folder
from tablefeed.tables import EPOCH_BYTES, load

SLICES = 3
SLICE_COLUMN = "replay_slice"
# The lower 33 bits of monotonically_increasing_id hold the row index within a task.
TASK_ROW_MASK = (1 << 33) - 1


class ControlledInput(Protocol):
    """A streaming source that delivers data on demand."""

    def deliver(self) -> bool:
        """Make more input available. Return False if none remains."""


class Replay:
    """A file stream that delivers ``table`` one slice at a time, in ascending order of integer ``slice_number``.

    All slices are staged in one pass without a shuffle, and ``deliver`` moves the next one into the directory
    monitored by Spark's file source. The source limits each epoch to roughly ``epoch_bytes`` on disk, or reads
    all available files in one epoch if that is None.
    """

    def __init__(
        self, table: DataFrame, slice_number: Column, epoch_bytes: int | None = None
    ):
        self._spark = table.sparkSession
        self._folder = Folder(new_scratch_path(table.sparkSession, "replay"))
        staging_path = f"{self._folder.uri}/waiting"
        write_working_table(
            table.withColumn(SLICE_COLUMN, slice_number), staging_path, SLICE_COLUMN
        )
        if not self._folder.names("waiting"):
            # Write one empty file for an empty table so that sinks still receive the schema.
            write_working_table(table, f"{staging_path}/{SLICE_COLUMN}=0")
        self.slices = sorted(
            int(name.partition("=")[2]) for name in self._folder.names("waiting")
        )
        self._due = iter(self.slices)

        self._folder.make_directory("arrived")
        options = {"recursiveFileLookup": True} | (
            {"maxBytesPerTrigger": epoch_bytes} if epoch_bytes else {}
        )
        reader = self._spark.readStream.schema(table.schema).options(**options)
        self.stream = reader.parquet(f"{self._folder.uri}/arrived")

    def deliver(self) -> bool:
        """Move the next slice into the monitored directory. Return False if none remains."""
        slice_number = next(self._due, None)
        if slice_number is None:
            return False
        file_system, source = hadoop_path(
            self._spark, f"{self._folder.uri}/waiting/{SLICE_COLUMN}={slice_number}"
        )
        _, target = hadoop_path(
            self._spark, f"{self._folder.uri}/arrived/{slice_number}"
        )
        if not file_system.rename(source, target):
            raise OSError(
                f"Slice {slice_number} of {self._folder.uri} could not be moved"
            )
        return True


def slice_out_of_order(slices: int = SLICES) -> Column:
    """Assign blocks of consecutive rows to slices round-robin to simulate late data.

    Block sizes grow from a single row, so even a small table populates every slice.
    """
    return (
        F.floor(F.sqrt(F.monotonically_increasing_id().bitwiseAND(TASK_ROW_MASK)))
        % slices
    )


def slice_by_range(table: DataFrame, value: Column, slices: int = SLICES) -> Column:
    """Split the range of the non-null integer column ``value`` in ``table`` into equal-width slices."""
    min_value, max_value = (
        table.agg(F.min(value).alias("low"), F.max(value).alias("high"))
        .fillna(0)
        .first()
    )
    return integer_divide(
        value.cast("decimal(20)") - min_value,
        F.lit((max_value - min_value) // slices + 1),
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    *columns: str,
    epoch_bytes: int = EPOCH_BYTES,
) -> Replay:
    """Replay a table, or only the given ``columns``, out of order across several size-limited epochs."""
    return Replay(
        load(spark, data_dir, table_name).select(*(columns or "*")),
        slice_out_of_order(),
        epoch_bytes,
    )


def run_replay(
    sources: Sequence[ControlledInput],
    queries: Sequence[StreamingQuery],
    slices: int | None = None,
) -> None:
    """Run active ``queries`` over the remaining input, or at most ``slices`` more deliveries, then stop them."""
    delivery_count = 0
    try:
        while True:
            for query in queries:
                query.processAllAvailable()
            if delivery_count == slices or not any(
                [source.deliver() for source in sources]
            ):
                return
            delivery_count += 1
    finally:
        for query in queries:
            query.stop()


def run_replay_by_trigger(
    replay: Replay, start_query: Callable[..., StreamingQuery]
) -> None:
    """Run ``start_query(availableNow=True)`` once per remaining slice, or once if none remain.

    No query is active while a slice is delivered, so without ``epoch_bytes`` each slice is exactly one epoch,
    even on storage without atomic directory renames.
    """
    replay.deliver()
    start_query(availableNow=True).awaitTermination()
    while replay.deliver():
        start_query(availableNow=True).awaitTermination()
