"""SimHash document fingerprints and near-duplicate search, using only built-in Spark functions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.llm.stages import stage
from tablefeed.llm.texts import text_or_empty, split_lowercase_words
from tablefeed.plans import lookup

BITS = 64
BUCKET_KEY = ["table", "bucket"]
CHUNK_SIZE = 256
MAX_WEIGHT = 32


def length_weight(term: Column) -> Column:
    """Weight a term by its capped byte length, a proxy for rarity that needs no corpus statistics."""
    return F.least(F.octet_length(term), F.lit(MAX_WEIGHT))


def unit_weight(term: Column) -> Column:
    return F.lit(1)


def fingerprint_texts(
    documents: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    shingle_words: int = 2,
    weight_fn: Callable[[Column], Column] = length_weight,
) -> DataFrame:
    """Return the keys and 64-bit SimHash ``fingerprint`` for each distinct combination of ``keys`` and ``text``.

    Terms are all space-joined shingles of ``shingle_words`` words; a shorter text is a single term.
    Each occurrence of a term adds its weight to the bits set in its XXH64 hash and subtracts it from
    the others. A fingerprint bit is set only if its total is strictly positive. Null texts and texts with
    no words get fingerprint 0. Null keys are grouped like any other value, and other columns are dropped.
    Empty input returns an empty result.
    """
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    words = F.col("words")
    # Passing the row through a generator makes Spark evaluate it once instead of once per term.
    row = F.struct(
        *[F.col(key).alias(name) for key, name in zip(keys, key_aliases)],
        F.xxhash64(text_or_empty()).alias("digest"),
        split_lowercase_words(text_or_empty()).alias("words"),
    )
    num_shingles = F.greatest(
        F.size(words) - (shingle_words - 1), F.least(F.size(words), F.lit(1))
    )
    shingles = F.arrays_zip(
        *[
            F.slice(words, i + 1, num_shingles).alias(f"word_{i}")
            for i in range(shingle_words)
        ]
    )
    term = F.concat_ws(" ", *[f"word_{i}" for i in range(shingle_words)])
    terms = (
        documents.select(F.inline(F.array(row)))
        .select(*key_aliases, "digest", F.inline_outer(shingles))
        .select(*key_aliases, "digest", term.alias("term"))
    )
    weight = F.when(F.octet_length("term") > 0, weight_fn(F.col("term"))).otherwise(0)
    fingerprints = _compute_simhash(
        terms, [*key_aliases, "digest"], F.xxhash64("term"), weight
    )
    return fingerprints.select(
        *[F.col(name).alias(key) for key, name in zip(keys, key_aliases)], "fingerprint"
    )


def _compute_simhash(
    terms: DataFrame, keys: Sequence[str], term_hash: Column, weight: Column
) -> DataFrame:
    """Compute a SimHash per key, setting each bit if the term hashes with that bit set outweigh the rest."""
    weighted_hashes = terms.select(
        *keys, term_hash.alias("hash"), weight.cast("long").alias("weight")
    )
    bit_weights = [
        F.sum(
            F.shiftright(F.shiftleft("hash", BITS - 1 - bit), BITS - 1).bitwiseAND(
                F.col("weight")
            )
        )
        for bit in range(BITS)
    ]
    totals = weighted_hashes.groupBy(*keys).agg(
        F.array(*bit_weights).alias("in_favour"), F.sum("weight").alias("total")
    )
    bits = F.transform(
        "in_favour",
        lambda bit_weight: (bit_weight - (F.col("total") - bit_weight) > 0).cast(
            "long"
        ),
    )
    simhash = F.aggregate(
        F.reverse(bits),
        F.lit(0).cast("long"),
        lambda acc, bit: F.shiftleft(acc, 1).bitwiseOR(bit),
    )
    return totals.select(*keys, simhash.alias("fingerprint"))


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / BITS


def to_hex(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")


def compare_revisions(documents: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Compute the similarity of each ``text`` to its ``edited_text`` and to the text of document ``next_id``.

    Returns doc_id, ``passthrough_columns``, both fingerprints in hex, the similarities near_edited and near_next,
    and n_neighbours, the number of other fingerprints in the corpus within Hamming distance 3. Ids must uniquely
    identify documents. Duplicate rows count once, and rows with a null id or unmatched next_id are dropped.
    Null text is treated as empty, and empty input returns an empty result.
    """
    keys = ["doc_id", "next_id", *passthrough_columns]
    versions = documents.select(
        *keys, F.posexplode(F.array("text", "edited_text")).alias("version", "text")
    )
    fingerprints = stage(fingerprint_texts(versions, [*keys, "version"]))
    original = fingerprints.filter(F.col("version") == 0)
    edited = fingerprints.filter(F.col("version") == 1).select(
        "doc_id", F.col("fingerprint").alias("edited")
    )
    next_docs = original.select(
        F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next")
    )
    neighbour_counts = neighbours(original).select(
        "fingerprint", F.size("neighbours").alias("n_neighbours")
    )
    fingerprint = F.col("fingerprint")
    return lookup(
        original.join(edited, "doc_id").join(next_docs, "next_id"),
        neighbour_counts,
        ["fingerprint"],
        "left",
    ).select(
        "doc_id",
        *passthrough_columns,
        to_hex(fingerprint).alias("fingerprint"),
        to_hex(F.col("edited")).alias("edited_fingerprint"),
        hamming_similarity(fingerprint, F.col("edited")).alias("near_edited"),
        hamming_similarity(fingerprint, F.col("next")).alias("near_next"),
        F.coalesce("n_neighbours", F.lit(0)).alias("n_neighbours"),
    )


def neighbours(
    fingerprints: DataFrame,
    radius: int = 3,
    num_blocks: int = 6,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return the sorted ``neighbours`` within Hamming distance ``radius`` of each distinct non-null ``fingerprint``.

    The bits are split into ``num_blocks`` blocks. Neighbours differ in at most ``radius`` blocks, so they share a
    bucket in the hash table keyed on the remaining blocks. Fingerprints are deduplicated, never match themselves,
    and are omitted if they have no neighbours. Large buckets are chunked, and pairs are never exploded into rows.
    """
    masks = block_masks(radius, num_blocks)
    fingerprint = F.col("fingerprint")
    table_masks = mask_array(masks)
    candidates = find_candidate_buckets(fingerprints, masks)
    chunk = F.pmod(F.xxhash64(fingerprint), F.ceil(F.col("size") / chunk_size))
    chunks = candidates.groupBy(*BUCKET_KEY, chunk.alias("chunk")).agg(
        F.collect_list(fingerprint).alias("members")
    )

    def is_new_neighbour(other: Column) -> Column:
        earlier_masks = F.slice(table_masks, 1, F.col("table"))
        already_matched = F.exists(
            earlier_masks,
            lambda mask: fingerprint.bitwiseXOR(other).bitwiseAND(mask) == 0,
        )
        return distance(fingerprint, other).between(1, radius) & ~already_matched

    matches = F.filter("members", is_new_neighbour)
    return (
        lookup(candidates, chunks, BUCKET_KEY)
        .groupBy(fingerprint)
        .agg(F.sort_array(F.flatten(F.collect_list(matches))).alias("neighbours"))
        .filter(F.size("neighbours") > 0)
    )


def block_masks(radius: int, num_blocks: int) -> list[int]:
    """Return the key bitmask of each permuted table, one per combination of ``num_blocks - radius`` blocks."""
    if not 0 <= radius < num_blocks <= BITS:
        raise ValueError(
            f"Expected 0 <= radius < blocks <= {BITS}, got {radius} and {num_blocks}"
        )
    boundaries = [BITS * index // num_blocks for index in range(num_blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(boundaries, boundaries[1:])]
    return [
        reduce(operator.or_, subset)
        for subset in combinations(masks, num_blocks - radius)
    ]


def mask_array(masks: Sequence[int]) -> Column:
    """Convert unsigned 64-bit masks to a Spark array literal of signed longs."""
    signed = ",".join(f"{mask - (mask >> (BITS - 1) << BITS)}L" for mask in masks)
    return F.expr(f"array({signed})")


def find_candidate_buckets(fingerprints: DataFrame, masks: Sequence[int]) -> DataFrame:
    """Index each distinct fingerprint in one hash table per mask, and keep buckets with at least two members.

    Returns a staged DataFrame with the columns table, bucket, fingerprint and size (the bucket's member count).
    """
    entries = (
        fingerprints.select("fingerprint")
        .dropna()
        .distinct()
        .select("fingerprint", F.posexplode(mask_array(masks)).alias("table", "mask"))
        .select(
            "table",
            F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket"),
            "fingerprint",
        )
    )
    bucket_sizes = (
        entries.groupBy(*BUCKET_KEY)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return stage(lookup(entries, bucket_sizes, BUCKET_KEY))
