"""Near-duplicate clustering of SimHash fingerprints using covering locality-sensitive hashing.

The masks follow Pagh, "CoveringLSH: Locality-sensitive Hashing without False Negatives" (2016): for any two
fingerprints within the Hamming radius, some mask clears all differing bits, so there are no false negatives.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefeed.llm.components import connected_components
from tablefeed.llm.fingerprints import (
    BITS,
    BUCKET_KEY,
    distance,
    fingerprint_texts,
    mask_array,
    find_candidate_buckets,
    unit_weight,
)
from tablefeed.llm.stages import stage
from tablefeed.llm.texts import DOCUMENT_KEY, key_columns, with_document_key
from tablefeed.plans import lookup

# Above this radius, masks over 64-bit fingerprints are not selective enough to keep buckets small.
MAX_RADIUS = 4
LARGE_BUCKET_THRESHOLD = 32


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each document's doc_id, fingerprint and ``component_id``, the smallest id in its connected component.

    Documents are linked if their fingerprints differ in at most ``radius`` bits. Null, empty and blank
    texts have fingerprint 0 and are linked like any other. Duplicate rows count as one document, and
    ``component_id`` is null only if every id in the cluster is null. Empty input returns an empty result.
    """
    members = _assign_components(
        documents.select("doc_id", "text"), ["doc_id"], shingle_words, radius
    )
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return lookup(members, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, with all columns unchanged.

    Null, empty and blank texts share one cluster. Duplicate rows are deduplicated. Empty input returns an empty result.
    """
    members = _assign_components(
        documents.select(*key_columns(), "text"), DOCUMENT_KEY, shingle_words, radius
    )
    canonical_keys = (
        members.groupBy("root")
        .agg(F.min(F.struct(*DOCUMENT_KEY)).alias("first"))
        .select("first.*")
    )
    # Spark partially deduplicates rows before this shuffle, and the join reuses its partitioning.
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(*DOCUMENT_KEY)
    )
    deduplicated = (
        with_document_key(documents)
        .withColumn("place", row_number)
        .filter(F.col("place") == 1)
    )
    return deduplicated.join(canonical_keys, DOCUMENT_KEY, "left_semi").select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, radius: int, size_threshold: int = LARGE_BUCKET_THRESHOLD
) -> DataFrame:
    """Return (left, right) edges with the same connected components as linking all fingerprints within ``radius``.

    Small buckets are compared pairwise. Buckets with more than ``size_threshold`` members are linked via
    midpoints instead, which generates a fixed number of rows per fingerprint regardless of bucket size.
    """
    candidates = find_candidate_buckets(fingerprints, covering_masks(radius))
    small_buckets = (
        candidates.filter(F.col("size") <= size_threshold)
        .groupBy(*BUCKET_KEY)
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    left = F.col("left")
    neighbors = F.filter(
        "members", lambda other: (other < left) & (distance(left, other) <= radius)
    )
    edges = small_buckets.select(F.explode("members").alias("left"), "members").select(
        left, F.explode(neighbors).alias("right")
    )
    large_bucket_members = (
        candidates.filter(F.col("size") > size_threshold)
        .select("fingerprint")
        .distinct()
    )
    return edges.union(_link_via_midpoints(large_bucket_members, radius))


def covering_masks(radius: int) -> list[int]:
    """Return 2**(radius + 1) - 1 masks such that any ``radius`` bit positions are all zero in at least one mask.

    Each bit position and each mask is assigned a non-zero binary vector of length radius + 1. A mask keeps
    the bits whose vectors have an odd dot product with its own. For any ``radius`` vectors, some non-zero
    vector is orthogonal to all of them, so its mask clears those bits.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be from 0 to {MAX_RADIUS}, got {radius}")
    num_masks = 2 ** (radius + 1) - 1
    return [
        sum(
            (((bit % num_masks + 1) & vector).bit_count() % 2) << bit
            for bit in range(BITS)
        )
        for vector in range(1, num_masks + 1)
    ]


def _assign_components(
    documents: DataFrame, keys: list[str], shingle_words: int, radius: int
) -> DataFrame:
    """Return each document's keys, its fingerprint and the ``root`` fingerprint identifying its component."""
    fingerprints = stage(fingerprint_texts(documents, keys, shingle_words, unit_weight))
    roots = connected_components(
        link_fingerprints(fingerprints, radius)
    ).withColumnRenamed("node", "fingerprint")
    members = lookup(fingerprints, roots, ["fingerprint"], "left")
    return stage(members.withColumn("root", F.coalesce("root", "fingerprint")))


def _link_via_midpoints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Link fingerprints with a meet-in-the-middle join. Two fingerprints are within ``radius`` if and only if
    some midpoint is within ceil(radius / 2) bits of one and floor(radius / 2) bits of the other. All fingerprints
    sharing a midpoint are therefore linked to the smallest one within floor(radius / 2) bits of it.
    """
    fingerprint = F.col("fingerprint")
    midpoints = fingerprints.select(
        fingerprint, F.explode(_bit_flip_masks(radius - radius // 2)).alias("flip")
    ).select(
        fingerprint,
        fingerprint.bitwiseXOR(F.col("flip")).alias("midpoint"),
        F.bit_count("flip").alias("steps"),
    )
    representatives = (
        midpoints.groupBy("midpoint")
        .agg(
            F.min(F.when(F.col("steps") <= radius // 2, fingerprint)).alias("right"),
            F.count("*").alias("visitors"),
        )
        .filter(F.col("right").isNotNull() & (F.col("visitors") > 1))
    )
    return lookup(midpoints, representatives, ["midpoint"]).select(
        fingerprint.alias("left"), "right"
    )


def _bit_flip_masks(max_bits: int) -> Column:
    """Return an array column of all masks with at most ``max_bits`` bits set."""
    bit_combinations = (
        bits
        for count in range(max_bits + 1)
        for bits in combinations(range(BITS), count)
    )
    return mask_array([sum(1 << bit for bit in bits) for bits in bit_combinations])
