"""Spark data sources for the row generators.

A read is planned as one offset range per source partition. Each range runs as a task that generates its
labels in bounded Arrow batches, so a lost task can simply be recomputed.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.types import StructType

from tablefeed.functions.text import BATCH_LABEL, CONTINUOUS_LABEL, MICROBATCH_LABEL
from tablefeed.sources.options import (
    ROW_INTERVAL_MS,
    parse_positive_int_option,
    parse_bool_option,
    parse_range_options,
)

BATCH_ROWS = 50_000
FIRST_EPOCH_SECONDS = 1


class LabelReader:
    """Generates rows for planned offset ranges. Labels are preformatted except for the row offset."""

    def __init__(self, partition_count: int, columns: list[str]):
        self.numbers = range(1, partition_count + 1)
        self.columns = columns

    @staticmethod
    def plan(
        part_id: int,
        from_offset: int,
        to_offset: int,
        template: str,
        start: int,
        end: int,
    ) -> InputPartition:
        """Build the input partition for offsets (from_offset, to_offset], labeled with ``start`` and ``end``."""
        if to_offset < from_offset:
            raise ValueError(
                f"Partition {part_id} cannot go back from offset {from_offset} to {to_offset}"
            )
        affixes = [
            affix.format(partition=part_id, start=start, end=end)
            for affix in template.split("{offset}")
        ]
        return InputPartition((part_id, from_offset, to_offset, affixes))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        part_id, from_offset, to_offset, (prefix, suffix) = partition.value
        for base_offset in range(from_offset, to_offset, BATCH_ROWS):
            offsets = pa.array(
                np.arange(
                    1, min(BATCH_ROWS, to_offset - base_offset) + 1, dtype=np.int64
                )
                + base_offset
            )
            batch = {
                "string_value": pc.binary_join_element_wise(
                    prefix, offsets.cast(pa.string()), suffix, ""
                ),
                "source_partition": pa.repeat(
                    pa.scalar(part_id, pa.int32()), len(offsets)
                ),
                "row_offset": offsets,
            }
            yield pa.record_batch({name: batch[name] for name in self.columns})


class BatchReader(LabelReader, DataSourceReader):
    """Plans offsets 1 through ``rows`` for every partition."""

    def __init__(self, partition_count: int, columns: list[str], rows: int):
        super().__init__(partition_count, columns)
        self.rows = rows

    def partitions(self) -> list[InputPartition]:
        return [
            self.plan(part_id, 0, self.rows, BATCH_LABEL, 0, self.rows)
            for part_id in self.numbers
        ]


class MicroBatchReader(LabelReader, DataSourceStreamReader):
    """Reports a latest offset one fixed step beyond the last offset Spark planned.

    Spark does not pass the current offset to ``latestOffset``. After a restart it plans the checkpointed range
    before calling that method, so the current offset is tracked in ``partitions`` and never decreases.
    """

    def __init__(
        self, partition_count: int, columns: list[str], step: int, epochs: int | None
    ):
        super().__init__(partition_count, columns)
        self.step, self.epochs = step, epochs
        self.planned = 0

    def initialOffset(self) -> dict:
        return {"rowNum": 0}

    def latestOffset(self) -> dict:
        finished = self.epochs is not None and self.planned >= self.epochs * self.step
        return {"rowNum": self.planned if finished else self.planned + self.step}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        from_offset = start["rowNum"]
        to_offset = end["rowNum"]
        self.planned = max(self.planned, to_offset)
        return [
            self.plan(
                part_id,
                from_offset,
                to_offset,
                MICROBATCH_LABEL,
                from_offset,
                to_offset,
            )
            for part_id in self.numbers
        ]


class PacedReader(LabelReader, DataSourceStreamReader):
    """Advances each partition's offset at a fixed rate, resuming from its checkpointed offset.

    The timer restarts with each run. The first epoch waits one second for rows to accumulate, so that a
    single-trigger run still makes progress.
    """

    def __init__(self, partition_count: int, columns: list[str], start: int, end: int):
        super().__init__(partition_count, columns)
        self.start, self.end = start, end
        self.origin = dict.fromkeys(self.numbers, start)
        self.started_at: float | None = None

    def initialOffset(self) -> dict:
        return self.vector(dict.fromkeys(self.numbers, self.start))

    def latestOffset(self) -> dict:
        if self.started_at is None:
            self.started_at = time.monotonic()
            if min(self.origin.values()) < self.end:
                time.sleep(FIRST_EPOCH_SECONDS)
        rows_due = int((time.monotonic() - self.started_at) * 1000 / ROW_INTERVAL_MS)
        return self.vector(
            {
                part_id: max(offset, min(offset + rows_due, self.end))
                for part_id, offset in self.origin.items()
            }
        )

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        from_offsets = self.offsets(start)
        to_offsets = self.offsets(end)
        if self.started_at is None:
            self.origin = to_offsets
        return [
            self.plan(
                part_id,
                from_offsets[part_id],
                to_offsets[part_id],
                CONTINUOUS_LABEL,
                self.start,
                self.end,
            )
            for part_id in self.numbers
        ]

    def offsets(self, offset_vector: dict) -> dict[int, int]:
        """Return the saved offset for each partition id, defaulting to ``start`` for partitions without one."""
        saved_offsets = {
            entry["partition"]: entry["offset"]
            for entry in offset_vector["partitionOffsets"]
        }
        return {
            part_id: saved_offsets.get(part_id, self.start) for part_id in self.numbers
        }

    @staticmethod
    def vector(offsets: dict[int, int]) -> dict:
        return {
            "partitionOffsets": [
                {"partition": part_id, "offset": offset}
                for part_id, offset in offsets.items()
            ]
        }


class LabelSource(DataSource):
    """Base class for the row generator sources. Options are validated on construction, before any row is read.

    The schema is one non-null string column, string_value. ``withOffsets`` adds source_partition and row_offset.
    """

    def __init__(self, options: dict[str, str]):
        super().__init__(options)
        self.partition_count = parse_positive_int_option(options, "partitions")
        self.with_offsets = parse_bool_option(options, "withOffsets")

    def schema(self) -> StructType:
        schema = StructType().add("string_value", "string", False)
        if self.with_offsets:
            schema.add("source_partition", "integer", False).add(
                "row_offset", "long", False
            )
        return schema

    def columns(self, schema: StructType) -> list[str]:
        """Return the column names to generate. A user-supplied schema must match the source schema."""
        if schema.simpleString() != self.schema().simpleString():
            raise ValueError(
                f"{self.name()} gives {self.schema().simpleString()}, not {schema.simpleString()}"
            )
        return schema.names


class RowSource(LabelSource):
    """``format("rowgen")``: generates ``partitions`` times ``rowsPerPartition`` rows per read or trigger.

    The stream is unbounded unless ``maxEpochs`` limits the number of epochs that produce rows.
    """

    def __init__(self, options: dict[str, str]):
        super().__init__(options)
        self.rows = parse_positive_int_option(options, "rowsperpartition")
        self.epochs = (
            parse_positive_int_option(options, "maxEpochs")
            if "maxEpochs" in options
            else None
        )

    @classmethod
    def name(cls) -> str:
        return "rowgen"

    def reader(self, schema: StructType) -> BatchReader:
        return BatchReader(self.partition_count, self.columns(schema), self.rows)

    def streamReader(self, schema: StructType) -> MicroBatchReader:
        return MicroBatchReader(
            self.partition_count, self.columns(schema), self.rows, self.epochs
        )


class PacedSource(LabelSource):
    """``format("paced")``: streams two rows per second per partition over the offset range ``(start, end]``."""

    def __init__(self, options: dict[str, str]):
        super().__init__(options)
        self.start, self.end = parse_range_options(options)

    @classmethod
    def name(cls) -> str:
        return "paced"

    def streamReader(self, schema: StructType) -> PacedReader:
        return PacedReader(
            self.partition_count, self.columns(schema), self.start, self.end
        )
