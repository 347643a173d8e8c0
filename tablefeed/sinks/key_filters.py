"""Finding the rows of given keys in an audited folder, and who wrote them, without opening most of its files.

A write with ``Summaries(key_filter=...)`` stores a Bloom filter with each file. That needs no order among the
rows and no look at earlier files, and it rules out all but about one in 250 of the files that lack a key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.functions.bitmaps import WORD_BITS, WORD_SIZE, bit_mask
from tablefeed.functions.names import quoted
from tablefeed.plans import lookup, materialize, narrowed
from tablefeed.sinks.ledger import Ledger
from tablefeed.sinks.reading import (
    merge_commits,
    restrict_to_files,
    open_ledger,
    select_output_columns,
    scan_commits,
    scan_summaries,
)
from tablefeed.sinks.summaries import BITS_SET, Summaries, key_hash


class KeyLookup(NamedTuple):
    """Lookup result: matching ``rows`` with provenance, and ``candidates`` pairing each key with each possible file_name."""

    rows: DataFrame
    candidates: DataFrame


def find_keys(spark: SparkSession, path: str, keys_df: DataFrame) -> KeyLookup:
    """Look up all keys in ``keys_df`` with null-safe equality. Its columns must match the Bloom filter columns.

    There are no false negatives. Files without a matching filter are always scanned but are not listed as
    candidates. The same applies to upserts on other key columns, since they may have replaced a matching row.
    """
    ledger = open_ledger(spark, path)
    commits = ledger.read(ledger.live_commits())
    if not has_bloom_filters(commits, keys_df.columns):
        raise ValueError(
            f"{path} has no key filters on {keys_df.columns}; compact it with the summaries wanted"
        )
    # Hashes depend on the data type, so cast the keys to the stored column types.
    stored_schema = scan_commits(
        spark, ledger, [restrict_to_files(commit, ()) for commit in commits]
    ).schema
    lookup_keys = materialize(
        keys_df.select(
            *[
                quoted(name).cast(stored_schema[name].dataType)
                for name in keys_df.columns
            ]
        )
    )
    matched_df = merge_commits(
        spark,
        ledger,
        prune_files_by_keys(spark, ledger, commits, lookup_keys),
        lookup_keys,
    )
    candidates = _probe_bloom_filters(spark, ledger, commits, lookup_keys).select(
        "key.*", "file_name"
    )
    return KeyLookup(select_output_columns(matched_df, provenance=True), candidates)


def has_bloom_filters(commits: Sequence[dict], key_columns: Sequence[str]) -> bool:
    """Return whether the latest Bloom filters in ``commits`` are built on ``key_columns``."""
    return sorted(Summaries.of(commits).key_filter) == sorted(key_columns)


def prune_files_by_keys(
    spark: SparkSession, ledger: Ledger, commits: list[dict], keys_df: DataFrame
) -> list[dict]:
    """Restrict each commit to the files that may contain or replace a row matching ``keys_df``."""
    candidates = (
        _probe_bloom_filters(spark, ledger, commits, keys_df)
        .select("file_name")
        .distinct()
    )
    key_columns = Summaries.of(commits).key_filter
    file_names = {row.file_name for row in candidates.collect()}
    return [
        (
            restrict_to_files(commit, file_names)
            if _has_usable_filter(commit, key_columns)
            else commit
        )
        for commit in commits
    ]


def _has_usable_filter(commit: dict, key_columns: Sequence[str]) -> bool:
    return Summaries.of([commit]).key_filter == key_columns and set(key_columns) <= set(
        commit["keys"] or key_columns
    )


def _probe_bloom_filters(
    spark: SparkSession, ledger: Ledger, commits: Sequence[dict], keys_df: DataFrame
) -> DataFrame:
    """Join each distinct key to its Bloom filter word at every depth and return key/file pairs with all mask bits set."""
    key_columns = Summaries.of(commits).key_filter
    hash_col = F.col("hash")
    indexed_commits = [
        commit for commit in commits if _has_usable_filter(commit, key_columns)
    ]
    depths = {
        receipt.get("filter_depth", 1)
        for commit in indexed_commits
        for receipt in commit["receipts"]
    } or {1}
    slots = [
        F.shiftrightunsigned(hash_col, WORD_SIZE - depth) + (1 << depth)
        for depth in sorted(depths)
    ]
    bits = [
        bit_mask(F.shiftright(hash_col, bit * WORD_BITS)) for bit in range(BITS_SET)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    probes = (
        keys_df.distinct()
        .select(
            F.struct(*map(quoted, key_columns)).alias("key"),
            key_hash(key_columns).alias("hash"),
        )
        .select("key", mask.alias("mask"), F.explode(F.array(*slots)).alias("slot"))
    )
    filter_words = scan_summaries(
        spark, ledger, indexed_commits, "key_filter", "slot BIGINT, bits BIGINT"
    )
    pruned_words = filter_words.select("*", "_metadata.file_name").filter(
        narrowed(probes, ["slot"])
    )
    candidates = lookup(pruned_words, probes, ["slot"]).filter(
        F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask")
    )
    return candidates.select("key", "file_name")
