"""Stream an indexed log by offset, advancing each partition by its own offset range on every trigger.

The cursor directory stores one offset vector per step. Spark computes each vector from the previous one and the
log's index, so neither has to fit in driver memory. The ``stored_log`` source reads each step as one epoch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablefeed.functions.integers import integer_divide
from tablefeed.operators.file_index import IndexedLog
from tablefeed.plans.stages import write_working_table
from tablefeed.registry import register
from tablefeed.session import qualify
from tablefeed.sinks.storage import Folder
from tablefeed.sinks.writing import for_each_epoch, write_epoch
from tablefeed.sources.stored_log import RANGE_COLUMNS, step_file
from tablefeed.tables import PARTITION_COLUMNS


class OffsetCursor:
    """Persisted per-partition offsets for one stream over ``log``.

    Each partition starts just before its lowest offset. A step advances it by ``limit`` offsets, capped at its
    highest offset, even if that range has no records. ``limit`` is a positive integer or a column expression that
    may reference the partition's feed_id, source_partition, low_offset and high_offset. Records indexed after
    their partition has advanced past their offset are skipped.
    """

    def __init__(self, log: IndexedLog, path: str, limit: int | Column):
        self._log = log
        self._folder = Folder(qualify(log.spark, path))
        self._limit = F.lit(limit)

    @property
    def steps(self) -> int:
        """The number of saved offset vectors."""
        return len(self._folder.names("steps"))

    def stream(self, **options) -> DataFrame:
        """Read the log as a stream with one epoch per step. All duplicates of a record arrive in the same epoch."""
        register(self._log.spark)
        reader = self._log.spark.readStream.format("stored_log").options(**options)
        return reader.schema(
            f"{self._log.schema}, range_start BIGINT, range_end BIGINT"
        ).load(self._folder.uri)

    def start_copy(
        self, path: str, checkpoint: str, sink: str = "audit", **trigger
    ) -> StreamingQuery:
        """Start appending each record once to an audited folder. That needs no state beside the positions."""

        def append_batch(batch_df: DataFrame, job_id: str, epoch_id: int) -> None:
            write_epoch(batch_df.distinct(), path, job_id, epoch_id, sink=sink)

        return for_each_epoch(self.stream(), checkpoint, append_batch, **trigger)

    def vector(self, step: int) -> DataFrame:
        """Return each partition's offset range for a zero-based step. The next step resumes from range_end."""
        return self._log.spark.read.parquet(
            f"{self._folder.uri}/{self._saved(step)['tables']}/vector"
        )

    def deliver(self) -> bool:
        """Publish the next offset vector for the stream to read up to. Return False if all partitions are caught up.

        Call this again after refreshing the log to pick up new offsets and partitions.
        """
        spark = self._log.spark
        step = self.steps
        version = self._log.version
        if step and self._saved(step - 1)["drained_version"] == version:
            return False
        relative_path = f"tables/{step}-{uuid.uuid4().hex}"
        observation = Observation()
        tables_path, (start, end) = f"{self._folder.uri}/{relative_path}", map(
            F.col, RANGE_COLUMNS
        )
        advancing_count = F.count_if(start < end).alias("moving")
        lagging_count = F.count_if(end < F.col("high_offset")).alias("behind")
        vector_df = (
            self._next_ranges(step)
            .observe(observation, advancing_count, lagging_count)
            .select(*PARTITION_COLUMNS, *RANGE_COLUMNS)
        )
        write_working_table(vector_df, f"{tables_path}/vector")
        if not observation.get["moving"]:
            return False

        file_ranges_df = self._log.locate(
            spark.read.schema(vector_df.schema).parquet(f"{tables_path}/vector"),
            PARTITION_COLUMNS,
        )
        by_file_df = (
            file_ranges_df.select("file", "file_bytes", *vector_df.columns)
            .repartition("file")
            .sortWithinPartitions("file")
        )
        write_working_table(by_file_df, f"{tables_path}/by-file")
        saved_ranges_df = spark.read.schema(by_file_df.schema).parquet(
            f"{tables_path}/by-file"
        )
        files = sorted(
            saved_ranges_df.select("file", "file_bytes", "_metadata.file_path")
            .distinct()
            .collect()
        )
        drained_version = None if observation.get["behind"] else version
        self._folder.claim_json(
            step_file(step),
            {
                "tables": relative_path,
                "files": files,
                "drained_version": drained_version,
            },
        )
        return True

    def _next_ranges(self, step: int) -> DataFrame:
        """Compute each partition's next range from its saved offset. Partitions no longer in the log keep their offset."""
        low = F.min("low_offset").alias("low_offset")
        high = F.max("high_offset").alias("high_offset")
        partitions_df = self._log.entries().groupBy(*PARTITION_COLUMNS).agg(low, high)
        start = F.col("low_offset") - 1
        if step:
            previous_offsets_df = self.vector(step - 1).select(
                *PARTITION_COLUMNS, F.col("range_end").alias("position")
            )
            partitions_df = partitions_df.join(
                previous_offsets_df, PARTITION_COLUMNS, "full"
            )
            start = F.coalesce("position", start)
        limit = F.when(
            self._limit < 1, F.raise_error("The limit of a step must be positive")
        ).otherwise(self._limit)
        end = F.least(
            F.try_add(start, limit.cast("long")), F.greatest("high_offset", start)
        )
        return partitions_df.select(
            *PARTITION_COLUMNS,
            start.alias("range_start"),
            end.alias("range_end"),
            "high_offset",
        )

    def _saved(self, step: int) -> dict:
        return self._folder.read_json(step_file(step))


def proportional_step_limit(steps: int, at_least: int) -> Column:
    """Return a limit that consumes each partition within ``steps`` steps, so large and small ones finish together."""
    offset_span = F.col("high_offset").cast("decimal(20)") - F.col("low_offset")
    return F.greatest(integer_divide(offset_span, F.lit(steps)) + 1, F.lit(at_least))
