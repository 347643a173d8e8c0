"""Streaming source that reads a stored log by offset range, tracking one offset per partition.

The offset vector grows with the log, so ``streaming.cursor`` stores it as a table. Spark's own offset is
just the number of saved vectors, and each step between vectors lists the files that contain its ranges.
Tasks open those files at trigger time and read only the row groups that may overlap the ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablefeed.sinks.storage import Folder, open_file
from tablefeed.tables import PARTITION_COLUMNS

RANGE_COLUMNS = ["range_start", "range_end"]
SPLIT_BYTES = 128 << 20
BATCH_ROWS = 1 << 16


class FileSplit(NamedTuple):
    """Every ``count``-th row group of a file, starting at ``first``. ``ranges_file`` lists the offset ranges to read."""

    file: str
    ranges_file: str
    first: int
    count: int


class StoredLogReader(DataSourceStreamReader):
    """Stream reader that advances by one published step per trigger.

    After a restart, Spark replans the checkpointed range before requesting the latest offset, which restores
    the reader's position.
    """

    def __init__(self, path: str, schema: StructType, split_bytes: int = SPLIT_BYTES):
        self.folder = Folder(path)
        self.schema = to_arrow_schema(schema)
        self.split_bytes = split_bytes
        self.planned = 0

    def initialOffset(self) -> dict:
        return {"savedVectors": 0}

    def latestOffset(self) -> dict:
        return {
            "savedVectors": self.planned + self.folder.exists(step_file(self.planned))
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        steps = range(start["savedVectors"], end["savedVectors"])
        if steps.stop < steps.start:
            raise ValueError(
                f"The stream cannot go back from vector {steps.start} to {steps.stop}"
            )
        self.planned, splits = max(self.planned, steps.stop), []
        for step in steps:
            for file_path, file_bytes, ranges_file in self.folder.read_json(
                step_file(step)
            )["files"]:
                num_splits = -(-file_bytes // self.split_bytes)
                splits += [
                    FileSplit(file_path, ranges_file, split_index, num_splits)
                    for split_index in range(num_splits)
                ]
        return [InputPartition(split) for split in splits or [None]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        split = partition.value
        if split is None:
            return
        with open_file(unquote(split.ranges_file)) as ranges_file:
            ranges = pq.read_table(
                ranges_file,
                columns=[*PARTITION_COLUMNS, *RANGE_COLUMNS],
                filters=pc.field("file") == split.file,
            )
        is_in_range = (pc.field("row_offset") > pc.field("range_start")) & (
            pc.field("row_offset") <= pc.field("range_end")
        )
        with open_file(unquote(split.file)) as data_file:
            parquet = pq.ParquetFile(data_file, coerce_int96_timestamp_unit="us")
            assigned_row_groups = range(
                split.first, parquet.num_row_groups, split.count
            )
            row_groups = [
                index
                for index in assigned_row_groups
                if may_overlap_ranges(parquet.metadata.row_group(index), ranges)
            ]
            columns = [
                name for name in self.schema.names if name in parquet.schema_arrow.names
            ]
            for batch in parquet.iter_batches(
                BATCH_ROWS, row_groups, columns, use_threads=False
            ):
                rows = self._typed(batch, unquote(split.file))
                indexed_offsets = rows.select(
                    [*PARTITION_COLUMNS, "row_offset"]
                ).append_column("row", pa.array(np.arange(len(rows))))
                matches = indexed_offsets.join(
                    ranges, PARTITION_COLUMNS, join_type="inner", use_threads=False
                ).filter(is_in_range)
                output_columns = [
                    *rows.take(matches["row"]).columns,
                    *matches.select(RANGE_COLUMNS).columns,
                ]
                yield from pa.table(
                    output_columns, schema=self.schema
                ).combine_chunks().to_batches()

    def _typed(self, batch: pa.RecordBatch, file_path: str) -> pa.Table:
        """Cast a batch to the log schema, filling missing columns with Hive-style partition values or nulls."""
        partition_values = dict(
            map(unquote, segment.split("=", 1))
            for segment in file_path.split("/")[:-1]
            if "=" in segment
        )
        log_schema = pa.schema(list(self.schema)[: -len(RANGE_COLUMNS)])
        for name in set(log_schema.names) - set(batch.schema.names):
            batch = batch.append_column(
                name, pa.repeat(partition_values.get(name), len(batch))
            )
        return pa.table(batch.select(log_schema.names).cast(log_schema))


class StoredLogSource(DataSource):
    """``format("stored_log")``: streams the rows in each step of the cursor at ``path``, with range_start and range_end.

    Open it through ``OffsetCursor.stream``. Executors read the log with Arrow, so the log must be on a
    filesystem that Arrow can access.
    """

    @classmethod
    def name(cls) -> str:
        return "stored_log"

    def streamReader(self, schema: StructType) -> StoredLogReader:
        return StoredLogReader(
            self.options["path"],
            schema,
            int(self.options.get("splitBytes", SPLIT_BYTES)),
        )


def step_file(step: int) -> str:
    return f"steps/{step:012d}.json"


def may_overlap_ranges(row_group: pq.RowGroupMetaData, ranges: pa.Table) -> bool:
    """Return whether a row group may overlap any of the ranges, based on its min/max statistics."""
    bounds = {name: (ranges[name].to_numpy(),) * 2 for name in PARTITION_COLUMNS}
    bounds["row_offset"] = (
        ranges["range_start"].to_numpy() + 1,
        ranges["range_end"].to_numpy(),
    )
    may_overlap = np.ones(len(ranges), bool)
    for column in map(row_group.column, range(row_group.num_columns)):
        if (
            column.path_in_schema in bounds
            and column.is_stats_set
            and column.statistics.has_min_max
        ):
            low, high = bounds[column.path_in_schema]
            may_overlap &= (low <= column.statistics.max) & (
                high >= column.statistics.min
            )
    return bool(may_overlap.any())
