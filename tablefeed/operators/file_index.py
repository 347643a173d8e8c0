"""A persistent offset index over a log's files, used for file pruning.

Each entry holds the min and max offset of one partition in one file, and lists its non-empty pages of 4,096
offsets. Each range is therefore checked against the offsets of its own partition, which neither Parquet
statistics nor predicate pushdown can do when feeds are at different offsets.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefeed.functions.times import epoch_day
from tablefeed.plans import join_overlaps, join_ranges, lookup, materialize, union_all
from tablefeed.plans.joins import (
    build_page_index,
    join_rows_by_block,
    find_overlapping_blocks,
    materialize_with_bounds,
)
from tablefeed.session import hadoop_path, qualify, get_shared_path
from tablefeed.sinks.storage import Folder
from tablefeed.tables import (
    PARTITION_COLUMNS,
    RECORD_ID_COLUMNS,
    ROWS_PER_TASK,
    SCHEMAS,
)

# Size and modification time are part of the key, so an overwritten file is treated as a new file.
FILE_COLUMNS = ["file", "file_bytes", "file_time"]
INDEX_ENTRY_SCHEMA = """
    file STRING, file_bytes BIGINT, file_time BIGINT, feed_id BIGINT, source_partition INT, low_offset BIGINT,
    high_offset BIGINT, pages ARRAY<STRUCT<_page: BIGINT, _low: BIGINT, row_offset: BIGINT>>"""
# Each refresh adds a table of entries. At this threshold they are compacted into one.
MAX_TABLES = 50


class IndexedLog:
    """A log of Parquet files at ``path``, in any layout, with an offset index at ``index_path``.

    Reads see the snapshot from the last ``refresh`` by any instance, and never list the log directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        index_path: str,
        schema: str = SCHEMAS["feed_records"],
    ):
        self.spark = spark
        self.path = qualify(spark, path)
        self.schema = schema
        self._index = Folder(qualify(spark, index_path))

    @classmethod
    def of_table(cls, spark: SparkSession, data_dir: str) -> IndexedLog:
        """The table feed_records, refreshed, with one index in ``spark.checkpoint.dir`` that all jobs share."""
        path = qualify(spark, f"{data_dir}/feed_records.parquet")
        log = cls(
            spark,
            path,
            get_shared_path(
                spark, f"offset-index-{hashlib.sha256(path.encode()).hexdigest()}"
            ),
        )
        log.refresh()
        return log

    @property
    def version(self) -> int:
        """The index version, which increases with every change."""
        return len(self._index.names("versions"))

    def refresh(self) -> int:
        """Atomically index new files and drop the entries of deleted ones. Return the number of new files.

        Only new files are opened, and only three columns are read. Among concurrent refreshes, the first to commit wins.
        """
        version = self.version
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        current_files = listing.select(*_file_columns())
        indexed_files = self._files(version)
        combined = current_files.withColumn("side", F.lit(1)).union(
            indexed_files.withColumn("side", F.lit(-1))
        )
        changed = (
            combined.groupBy(*FILE_COLUMNS)
            .agg(F.sum("side").alias("side"))
            .filter("side != 0")
            .toArrow()
        )
        if not len(changed):
            return 0
        added, removed = (
            changed.filter(changed["side"].to_numpy() == side).select(FILE_COLUMNS)
            for side in (1, -1)
        )
        entries = self._entries_of(added)
        tables = self._tables(version)
        new_table = f"tables/{uuid.uuid4().hex}"
        if len(removed) or len(tables) >= MAX_TABLES:
            retained_entries = self._stored(version).join(
                self.spark.createDataFrame(removed), FILE_COLUMNS, "left_anti"
            )
            entries = entries.unionByName(retained_entries)
            tables = []
        typed_entries = entries.to(StructType.fromDDL(INDEX_ENTRY_SCHEMA))
        typed_entries.sortWithinPartitions(*PARTITION_COLUMNS).write.parquet(
            f"{self._index.uri}/{new_table}"
        )
        self._index.claim_json(
            _version_file(version + 1), {"tables": [*tables, new_table]}
        )
        return len(added)

    def entries(self) -> DataFrame:
        """Return one row per file and partition, with its low_offset and high_offset."""
        return self._entries().select(
            "file", "file_bytes", *PARTITION_COLUMNS, "low_offset", "high_offset"
        )

    def last_offsets(self) -> DataFrame:
        """Return the highest offset per file and partition as row_offset, without opening any data files."""
        return self.entries().select(
            *PARTITION_COLUMNS, F.col("high_offset").alias("row_offset")
        )

    def locate(self, ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Join each (range_start, range_end] on ``keys`` to the index entries whose offsets overlap it."""
        return join_overlaps(ranges, self.entries(), keys)

    def read_ranges(
        self, ranges: DataFrame, keys: Sequence[str], *columns: str
    ) -> DataFrame:
        """Join each distinct range to its deduplicated records, opening only files with a page that overlaps a range.

        ``keys`` is feed_id, optionally with source_partition. Records include their ID columns and ``columns``.
        """
        pages = self._entries().select(
            *keys, F.xxhash64("file").alias("_file"), F.inline("pages")
        )
        blocks = find_overlapping_blocks(ranges, pages, keys).groupBy(
            *ranges.columns, "_block"
        )
        matched_blocks, in_bounds = materialize_with_bounds(
            blocks.agg(F.collect_set("_file").alias("_files")), keys
        )
        file_hashes = matched_blocks.select(
            F.explode("_files").alias("_file")
        ).distinct()
        files = (
            self._files(self.version)
            .join(file_hashes, F.xxhash64("file") == F.col("_file"), "left_semi")
            .collect()
        )
        rows = (
            self.open(row.file for row in files)
            .filter(in_bounds)
            .select(*RECORD_ID_COLUMNS, *columns)
        )
        return join_rows_by_block(matched_blocks.drop("_files"), rows, keys)

    def open(self, files: Iterable[str]) -> DataFrame:
        """Scan the given log files. As with any scan, only the file names pass through the driver."""
        reader = self.spark.read.schema(self.schema)
        file_system, location = hadoop_path(self.spark, self.path)
        if file_system.getFileStatus(location).isDirectory():
            reader = reader.option("basePath", self.path)
        return reader.parquet(
            *[re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files]
        )

    def _tables(self, version: int) -> list[str]:
        return (
            self._index.read_json(_version_file(version))["tables"] if version else []
        )

    def _stored(self, version: int) -> DataFrame:
        return self.spark.read.schema(INDEX_ENTRY_SCHEMA).parquet(
            *[f"{self._index.uri}/{name}" for name in self._tables(version)]
        )

    def _entries(self) -> DataFrame:
        return self._stored(self.version).filter(F.col("low_offset").isNotNull())

    def _files(self, version: int) -> DataFrame:
        return (
            self._stored(version)
            .filter(F.col("low_offset").isNull())
            .select(*FILE_COLUMNS)
        )

    def _entries_of(self, files: pa.Table) -> DataFrame:
        """Build index entries for ``files``, plus a null-offset marker row per file so empty files are tracked too."""
        rows = (
            self.open(files["file"].to_pylist())
            .select(*_file_columns(), *RECORD_ID_COLUMNS)
            .dropna(subset="row_offset")
        )
        entries = (
            build_page_index(rows, [*FILE_COLUMNS, *PARTITION_COLUMNS])
            .groupBy(*FILE_COLUMNS, *PARTITION_COLUMNS)
            .agg(
                F.min("_low").alias("low_offset"),
                F.max("row_offset").alias("high_offset"),
                F.collect_list(F.struct("_page", "_low", "row_offset")).alias("pages"),
            )
        )
        return union_all([entries, self.spark.createDataFrame(files).coalesce(1)])


class ScannedLog:
    """An adapter that reads a DataFrame of records like an indexed log, scanning within the ranges' overall bounds."""

    def __init__(self, records: DataFrame):
        self._records = records

    def last_offsets(self) -> DataFrame:
        return self._records.select(*RECORD_ID_COLUMNS)

    def read_ranges(
        self, ranges: DataFrame, keys: Sequence[str], *columns: str
    ) -> DataFrame:
        return join_ranges(
            ranges, self._records.select(*RECORD_ID_COLUMNS, *columns), keys
        )


Log = IndexedLog | DataFrame


def as_log(records: Log) -> IndexedLog | ScannedLog:
    return records if isinstance(records, IndexedLog) else ScannedLog(records)


def append_by_day(
    records: DataFrame, path: str, feed_rows: int = ROWS_PER_TASK
) -> None:
    """Append records to a log partitioned by UTC day, keeping old and new offsets in separate files.

    A feed's rows for one day go to the same file. If there are more than ``feed_rows``, they are
    distributed by source partition instead.
    """
    dated_records = records.withColumn(
        "day", F.date_from_unix_date(epoch_day("appended_at"))
    )
    group_keys = ["day", "feed_id"]
    large_groups = materialize(
        dated_records.groupBy(*group_keys).count().filter(F.col("count") > feed_rows)
    )
    split_key = F.when(F.col("count").isNotNull(), F.col("source_partition"))
    repartitioned = (
        lookup(dated_records, large_groups, group_keys, "left")
        .repartition(*group_keys, split_key)
        .select(*dated_records.columns)
    )
    repartitioned.sortWithinPartitions("day", *RECORD_ID_COLUMNS).write.parquet(
        path, "append", partitionBy="day"
    )


def estimate_read_costs(
    log: IndexedLog, ranges: DataFrame, keys: Sequence[str], group_keys: Sequence[str]
) -> DataFrame:
    """Count records, bytes, index entries and files per ``group_keys``, for ranges that overlap the index."""
    grouped_records = log.read_ranges(ranges, keys, "string_value").groupBy(*group_keys)
    record_stats = grouped_records.agg(
        F.count("*").alias("record_count"),
        F.sum(F.octet_length("string_value")).alias("value_bytes"),
    )
    grouped_entries = log.locate(ranges, keys).groupBy(*group_keys)
    index_stats = grouped_entries.agg(
        F.count("*").alias("entry_count"), F.count_distinct("file").alias("file_count")
    )
    return record_stats.join(index_stats, list(group_keys), "right").fillna(0)


def _version_file(version: int) -> str:
    """Return the path of the manifest listing a version's tables. Publishing it atomically updates the index."""
    return f"versions/{version:012d}.json"


def _file_columns() -> list[Column]:
    metadata = F.col("_metadata")
    file_attributes = (
        metadata["file_path"],
        metadata["file_size"],
        F.unix_micros(metadata["file_modification_time"]),
    )
    return [value.alias(name) for name, value in zip(FILE_COLUMNS, file_attributes)]
