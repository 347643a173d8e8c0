"""Proving from their receipts that two audited folders hold the same rows, and finding those that differ.

Both must be written with ``Summaries(checksums=...)``. Their checksum trees are compared from whole partitions
down to ranges of 64 offsets, following only the nodes that differ. Writers, files and row order do not matter.
The digests guard against accidents, not against someone who picks rows to match a sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from tablefeed.functions.names import null_safe_key, quoted
from tablefeed.plans import lookup, materialize, union_all
from tablefeed.sinks.reading import (
    restrict_to_files,
    open_ledger,
    scan_commits,
    scan_summaries,
)
from tablefeed.sinks.summaries import (
    DIGEST_COLUMNS,
    LEAF,
    LEVEL,
    LEVELS,
    NODE,
    ROOT,
    ROWS,
    CHECKSUM_COLUMNS,
    Summaries,
    with_digests,
)


class _ChecksummedFolder:
    """A snapshot of a folder's live commits, all of which must have checksums on the same columns."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._ledger = open_ledger(spark, path)
        self._commits = self._ledger.read(self._ledger.live_commits())
        self.columns = list(Summaries.of(self._commits).checksums)
        if not self.columns or any(
            Summaries.of([commit]).checksums != self.columns for commit in self._commits
        ):
            raise ValueError(
                f"Not every commit of {path} has checksums; compact it with the summaries wanted"
            )
        if any(commit["keys"] for commit in self._commits[1:]):
            raise ValueError(
                f"The checksums of {path} still count rows that updates removed; compact it first"
            )

    def nodes(self) -> DataFrame:
        """Return every writer's checksum tree nodes: file_name, node key (``place``), level and checksums."""
        data_schema = self.rows(set()).schema
        node_schema = StructType([data_schema[name] for name in self.columns[:-1]])
        for name in (LEVEL, NODE, *CHECKSUM_COLUMNS):
            node_schema.add(name, DecimalType(38) if name in DIGEST_COLUMNS else "long")
        nodes = scan_summaries(
            self._spark, self._ledger, self._commits, "checksums", node_schema
        )
        return nodes.select(
            "_metadata.file_name",
            _node_key(null_safe_key(self.columns[:-1]), F.col(NODE)),
            LEVEL,
            *CHECKSUM_COLUMNS,
        )

    def rows(self, file_names: set[str] | None = None) -> DataFrame:
        commits = (
            self._commits
            if file_names is None
            else [restrict_to_files(commit, file_names) for commit in self._commits]
        )
        return scan_commits(self._spark, self._ledger, commits)

    def digests(self, file_names: set[str] | None = None) -> DataFrame:
        """Return the leaf node key (``place``), offset and digests of each stored row."""
        offset = quoted(self.columns[-1])
        leaf_key = _node_key(
            null_safe_key(self.columns[:-1]), F.shiftright(offset.cast("long"), LEAF)
        )
        return with_digests(self.rows(file_names)).select(
            leaf_key, offset.alias("offset"), *DIGEST_COLUMNS
        )

    def partition_of_place(self) -> list[Column]:
        return [
            F.col("place.partition")[str(index)].alias(name)
            for index, name in enumerate(self.columns[:-1])
        ]


def compare_folders(
    spark: SparkSession, original_path: str, replica_path: str
) -> DataFrame:
    """Return one row per partition and offset at which the folders differ, or no rows if they match.

    original_rows and replica_rows are the row counts at that offset, and (range_start, range_end] is the
    narrowest range with a checksum mismatch. ``difference`` is missing if the replica has no row there, extra
    if the original has none, and altered if either has a row that the other lacks. Otherwise it is repeated
    if the replica has more duplicates, or thinned if it has fewer.

    Only files with rows in a mismatched range are read. Rows are compared by digest, so no payload is
    shuffled. Neither folder is modified.
    """
    folders = {
        1: _ChecksummedFolder(spark, original_path),
        -1: _ChecksummedFolder(spark, replica_path),
    }
    if folders[1].columns != folders[-1].columns:
        raise ValueError(
            f"The folders have checksums by {folders[1].columns} and by {folders[-1].columns}"
        )
    nodes = union_all(
        folder.nodes().withColumn("sign", F.lit(sign))
        for sign, folder in folders.items()
    )
    mismatched_leaves = _find_mismatched_leaves(nodes)
    affected_files = lookup(
        nodes.filter(F.col(LEVEL) == LEAF), mismatched_leaves, ["place"], "left_semi"
    )
    file_names = {
        row.file_name for row in affected_files.select("file_name").distinct().collect()
    }

    row_digests = union_all(
        folder.digests(file_names).withColumn("sign", F.lit(sign))
        for sign, folder in folders.items()
    )
    original_count = F.col("original_rows")
    replica_count = F.col("replica_rows")
    difference = (
        F.when(replica_count == 0, "missing")
        .when(original_count == 0, "extra")
        .when(F.col("is_unmatched"), "altered")
        .when(replica_count > original_count, "repeated")
        .otherwise("thinned")
    )
    return (
        lookup(row_digests, mismatched_leaves, ["place"])
        .groupBy("place", "offset", *DIGEST_COLUMNS)
        .agg(
            F.count_if(F.col("sign") > 0).alias("original_rows"),
            F.count_if(F.col("sign") < 0).alias("replica_rows"),
        )
        .groupBy("place", "offset")
        .agg(
            F.sum(original_count).alias("original_rows"),
            F.sum(replica_count).alias("replica_rows"),
            F.bool_or(original_count != replica_count).alias("differs"),
            F.bool_or(F.least(original_count, replica_count) == 0).alias(
                "is_unmatched"
            ),
        )
        .filter("differs")
        .select(
            *folders[1].partition_of_place(),
            F.col("offset").alias(folders[1].columns[-1]),
            difference.alias("difference"),
            original_count,
            replica_count,
            *_leaf_range(),
        )
    )


def verify_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return the offset ranges whose data no longer matches its receipts, e.g. after corruption or an accidental edit.

    All rows are read, but only checksums are shuffled. ``surplus_rows`` is the actual minus the expected row count.
    """
    folder = _ChecksummedFolder(spark, path)
    actual = folder.digests().withColumns({ROWS: F.lit(1), "sign": F.lit(1)})
    expected = folder.nodes().filter(F.col(LEVEL) == LEAF).withColumn("sign", F.lit(-1))
    surplus_rows = F.col(ROWS).alias("surplus_rows")
    return _find_mismatched_nodes(union_all([actual, expected])).select(
        *folder.partition_of_place(), *_leaf_range(), surplus_rows
    )


def _find_mismatched_leaves(nodes: DataFrame) -> DataFrame:
    """Find mismatched leaves top-down, materializing each level so Spark knows if it is small enough to broadcast."""
    mismatched = materialize(
        _find_mismatched_nodes(nodes.filter(F.col(LEVEL) == ROOT)).select("place")
    )
    for parent_level, level in zip(LEVELS[::-1], LEVELS[-2::-1]):
        parent_node = (
            F.lit(0).cast("long")
            if parent_level == ROOT
            else F.shiftright("place.node", parent_level - level)
        )
        children = nodes.filter(F.col(LEVEL) == level).withColumn(
            "parent", _node_key(F.col("place.partition"), parent_node)
        )
        candidates = lookup(
            children, mismatched.toDF("parent"), ["parent"], "left_semi"
        )
        mismatched = materialize(_find_mismatched_nodes(candidates).select("place"))
    return mismatched


def _find_mismatched_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes where the two sides differ, i.e. whose signed checksums do not sum to zero."""
    signed_checksums = {
        name: F.when(F.col("sign") > 0, F.col(name)).otherwise(-F.col(name))
        for name in CHECKSUM_COLUMNS
    }
    deltas = nodes.groupBy("place").agg(
        *[F.sum(value).alias(name) for name, value in signed_checksums.items()]
    )
    return deltas.filter(F.greatest(*[F.col(name) != 0 for name in CHECKSUM_COLUMNS]))


def _node_key(partition: Column, node: Column) -> Column:
    return F.struct(partition.alias("partition"), node.alias("node")).alias("place")


def _leaf_range() -> list[Column]:
    first_offset = F.shiftleft("place.node", LEAF)
    return [
        F.try_subtract(first_offset, F.lit(1)).alias("range_start"),
        (first_offset + ((1 << LEAF) - 1)).alias("range_end"),
    ]
