"""Sidecar files that summarize a data file, written by the same task and committed through its receipt.

Spark hashes the rows before they reach the sink, so the task only aggregates the hashes. ``checksums`` and
``key_filters`` read the results. Each summary is named after its data file, in a directory named after its kind.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.bitmaps import WORD_BITS, WORD_SIZE
from tablefeed.functions.names import quoted
from tablefeed.functions.text import LOSSLESS_JSON_OPTIONS

# Internal sink columns are prefixed to avoid name collisions with input columns.
AUDIT_PREFIX = "_audit_"
DIGEST_COLUMNS = [f"{AUDIT_PREFIX}digest_{half}" for half in (1, 2)]
KEY_HASH_COLUMN = f"{AUDIT_PREFIX}key_hash"
LEVEL, NODE, ROWS = (f"{AUDIT_PREFIX}{name}" for name in ("level", "node", "rows"))
CHECKSUM_COLUMNS = [ROWS, *DIGEST_COLUMNS]

# A checksum tree node covers the offsets that differ only in this many low bits. The root covers all offsets.
LEAF, BRANCH, ROOT = LEVELS = (6, 16, 64)
# Approximate limit on buffered leaves per task. With sparse offsets, every row gets its own leaf.
MAX_BUFFERED_LEAVES = 1 << 15

# Each key sets six bits in one word of its file's Bloom filter, for a false positive rate below 0.5%.
BITS_PER_KEY, BITS_SET = 16, 6
MAX_DEPTH = WORD_SIZE - BITS_SET * WORD_BITS


class Summaries(NamedTuple):
    """Configuration of the summaries to store with each data file.

    ``checksums`` lists the partition columns followed by an integer offset column. ``key_filter`` lists the
    key columns for the Bloom filter.
    """

    checksums: Sequence[str] = ()
    key_filter: Sequence[str] = ()

    @classmethod
    def of(cls, commits: Sequence[dict]) -> Summaries:
        """Return the most recent configuration of each summary kind in ``commits``."""
        return cls(
            **{
                kind: columns
                for commit in commits
                for kind, columns in commit.get("summaries", {}).items()
            }
        )

    def chosen(self) -> dict[str, list[str]]:
        return {
            kind: list(columns) for kind, columns in self._asdict().items() if columns
        }

    def with_hashes(self, df: DataFrame) -> DataFrame:
        """Add the hash columns that tasks use to build the summaries. These columns are not stored."""
        if self.checksums:
            df = with_digests(df)
        return (
            df.withColumn(KEY_HASH_COLUMN, key_hash(self.key_filter))
            if self.key_filter
            else df
        )

    def hash_columns(self) -> list[str]:
        return DIGEST_COLUMNS * bool(self.checksums) + [KEY_HASH_COLUMN] * bool(
            self.key_filter
        )

    def builder(
        self, kind: str, stream: pa.NativeFile
    ) -> ChecksumTree | KeyBloomFilter:
        """Return a builder that writes one data file's summary of the given kind to ``stream``."""
        return (
            ChecksumTree(self.checksums, stream)
            if kind == "checksums"
            else KeyBloomFilter(stream)
        )


def with_digests(df: DataFrame) -> DataFrame:
    """Add a 128-bit digest of each row's data columns, ignoring column order and null columns."""
    data_columns = sorted(
        (name for name in df.columns if not name.startswith(AUDIT_PREFIX)),
        key=str.lower,
    )
    row_json = F.to_json(
        F.struct(*[quoted(name).alias(name.lower()) for name in data_columns]),
        LOSSLESS_JSON_OPTIONS,
    )
    digests = {
        name: F.xxhash64(F.lit(name), DIGEST_COLUMNS[0]) for name in DIGEST_COLUMNS
    }
    return df.withColumn(DIGEST_COLUMNS[0], row_json).withColumns(digests)


def key_hash(key_columns: Sequence[str]) -> Column:
    return F.xxhash64(*map(quoted, key_columns))


class ChecksumTree:
    """Counts a file's rows and sums their digests, per partition and offset range, at each level.

    The sums are order-independent and additive across files and ranges. The tree can therefore be flushed
    incrementally as rows arrive, and readers combine the partial aggregates for each node.
    """

    def __init__(self, columns: Sequence[str], stream: pa.NativeFile):
        self._columns = columns
        self._stream = stream
        self._parquet = None
        self._leaves = []
        self._totals = dict.fromkeys(DIGEST_COLUMNS, 0)

    def add(self, batch: pa.RecordBatch) -> None:
        *partition_cols, offset_col = self._columns
        digests = {name: batch[name].cast(pa.decimal128(38)) for name in DIGEST_COLUMNS}
        node_data = {
            NODE: batch[offset_col].cast(pa.int64()),
            ROWS: np.ones(batch.num_rows, np.int64),
            **digests,
        }
        self._leaves.append(
            self._parents(
                pa.table({name: batch[name] for name in partition_cols} | node_data),
                0,
                LEAF,
            )
        )
        if sum(map(len, self._leaves)) >= MAX_BUFFERED_LEAVES:
            self._leaves = [self._parents(pa.concat_tables(self._leaves), LEAF, LEAF)]
            if 2 * len(self._leaves[0]) >= MAX_BUFFERED_LEAVES:
                self._store_part()

    def finish(self) -> dict:
        """Flush any remaining leaves and return the file-level checksum for the receipt."""
        if self._leaves:
            self._store_part()
        return {
            "checksum": "".join(
                f"{total % 2**64:016x}" for total in self._totals.values()
            )
        }

    def close(self) -> None:
        if self._parquet:
            self._parquet.close()

    def _store_part(self) -> None:
        """Flush the buffered leaves and their ancestors, writing each level to separate row groups."""
        nodes, self._leaves = pa.concat_tables(self._leaves), []
        schema = nodes.schema.append(pa.field(LEVEL, pa.int64()))
        self._parquet = self._parquet or pq.ParquetWriter(
            self._stream, schema, store_schema=False
        )
        for child_level, level in zip((LEAF, *LEVELS), LEVELS):
            nodes = self._parents(nodes, child_level, level)
            self._parquet.write_table(
                nodes.append_column(LEVEL, pa.repeat(level, len(nodes)))
            )
        for name in DIGEST_COLUMNS:
            self._totals[name] += int(pc.sum(nodes[name], min_count=0).as_py())

    def _parents(self, nodes: pa.Table, child_level: int, level: int) -> pa.Table:
        keys = [*self._columns[:-1], NODE]
        parent_ids = (
            pa.repeat(0, len(nodes))
            if level == ROOT
            else pc.shift_right(nodes[NODE], level - child_level)
        )
        grouped = (
            nodes.drop_columns(NODE)
            .append_column(NODE, parent_ids)
            .group_by(keys, use_threads=False)
        )
        return grouped.aggregate(
            [(name, "sum") for name in CHECKSUM_COLUMNS]
        ).rename_columns([*keys, *CHECKSUM_COLUMNS])


class KeyBloomFilter:
    """A blocked Bloom filter of a file's keys, sized by distinct key count. Each key maps to a single word.

    The filter has 2**depth words, indexed by the top bits of the key hash. Each word is stored as a row with its
    ``bits`` and a ``slot`` encoding both depth and word index, so probing all filters in a folder is an equi-join.
    """

    def __init__(self, stream: pa.NativeFile):
        self._stream, self._hashes = stream, []

    def add(self, batch: pa.RecordBatch) -> None:
        self._hashes.append(pc.unique(batch[KEY_HASH_COLUMN]))

    def finish(self) -> dict:
        """Write the filter and return its depth for the receipt."""
        hashes = pc.unique(pa.chunked_array(self._hashes)).to_numpy()
        depth = min(
            max(1, (len(hashes) * BITS_PER_KEY // WORD_SIZE).bit_length()), MAX_DEPTH
        )
        words = np.zeros(1 << depth, np.int64)
        word_indices = (hashes >> (WORD_SIZE - depth)) & ((1 << depth) - 1)
        for bit in range(BITS_SET):
            np.bitwise_or.at(
                words,
                word_indices,
                1 << ((hashes >> (bit * WORD_BITS)) & (WORD_SIZE - 1)),
            )
        table = pa.table({"slot": np.arange(len(words), 2 * len(words)), "bits": words})
        encoding_options = {
            "use_dictionary": False,
            "column_encoding": {"slot": "DELTA_BINARY_PACKED"},
        }
        page_options = {"write_page_index": True, "data_page_size": 1 << 16}
        pq.write_table(
            table, self._stream, store_schema=False, **page_options, **encoding_options
        )
        return {"filter_depth": depth}

    def close(self) -> None:
        self._hashes.clear()
