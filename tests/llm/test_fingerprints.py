from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest
import xxhash
from pyspark.sql import functions as F

from tablefeed.llm import fingerprints, jobs, near_duplicates
from tablefeed.llm.components import connected_components
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    load_sample_documents,
    words,
)
from tests.support import to_multiset, column, data_dir

UINT64_MASK = 2**64 - 1


def simhash(text: str | None, shingle_size: int, weight_fn=lambda term: 1) -> int:
    tokens = words(text)
    terms = [
        " ".join(tokens[start : start + shingle_size]).encode()
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    ]
    hashes = [(xxhash.xxh64_intdigest(term, 42), weight_fn(term)) for term in terms]
    bit_sums = [
        sum(weight if value >> bit & 1 else -weight for value, weight in hashes)
        for bit in range(64)
    ]
    return sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)


def find_connected_components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        (left, right) for left, right in edges if roots[left] != roots[right]
    ]:
        for left, right in unmerged_edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return roots


def within(values, radius: int) -> list[tuple[int, int]]:
    return [
        (left, right)
        for left, right in permutations(values, 2)
        if ((left ^ right) & UINT64_MASK).bit_count() <= radius
    ]


def generate_clustered_fingerprints(seed: int) -> list[int]:
    """Generate signed 64-bit fingerprints by flipping a few bits of each cluster centre."""
    rng, values = random.Random(seed), set()
    for centre in (0, UINT64_MASK, rng.getrandbits(64)):
        variable_bits = rng.sample(range(63), 15) + [63]
        values |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(2, 7)))
            for _ in range(90)
        }
    return [value - (value >> 63 << 64) for value in values]


def create_fingerprints_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "fingerprint long")


def test_weighted_fingerprints_match_reference_on_edge_cases(spark):
    result_df = fingerprints.fingerprint_texts(documents(spark, EDGE_CASE_ROWS))
    expected = Counter(
        (doc_id, simhash(text, 2, lambda term: min(len(term), 32)))
        for doc_id, text in set(EDGE_CASE_ROWS)
    )
    assert (
        Counter((doc_id, value & UINT64_MASK) for doc_id, value in result_df.collect())
        == expected
    )


def test_compare_revisions_matches_brute_force(spark):
    texts = [
        None,
        "",
        *[f"{generate_text(1, 60)} {generate_text(seed, 1)}" for seed in range(12)],
        generate_text(2, 5),
    ]
    rows = [
        (doc_id, (doc_id + 1) % len(texts), text, (text or "")[20:] or None)
        for doc_id, text in enumerate(texts)
    ]
    original, edited = (
        [simhash(row[text_index], 2, lambda term: min(len(term), 32)) for row in rows]
        for text_index in (2, 3)
    )
    neighbour_counts = Counter(value for value, _ in within(set(original), 3))
    expected = []
    for doc_id, next_id, _, _ in rows:
        similarities = [
            1 - (original[doc_id] ^ other).bit_count() / 64
            for other in (edited[doc_id], original[next_id])
        ]
        expected.append(
            (
                doc_id,
                f"{original[doc_id]:016x}",
                f"{edited[doc_id]:016x}",
                *similarities,
                neighbour_counts[original[doc_id]],
            )
        )
    revisions_df = spark.createDataFrame(
        rows * 2, "doc_id long, next_id long, text string, edited_text string"
    )
    assert (
        sorted(fingerprints.compare_revisions(revisions_df).collect()) == expected
        and neighbour_counts
    )
    assert fingerprints.compare_revisions(revisions_df.limit(0)).collect() == []


def test_fingerprint_and_neighbour_plans_have_no_python_udfs_or_cross_joins(
    spark, capsys
):
    fingerprints_df = fingerprints.fingerprint_texts(
        spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    )
    fingerprints_df.explain()
    fingerprints.neighbours(fingerprints_df).explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_hamming_similarity_distinguishes_edited_from_unrelated_text(spark):
    rows = [
        (1, generate_text(1, 40)),
        (2, f"{generate_text(1, 36)} {generate_text(2, 4)}"),
        (3, generate_text(3, 40)),
    ]
    fingerprint_cols = [
        F.lit(value)
        for _, value in sorted(
            fingerprints.fingerprint_texts(documents(spark, rows)).collect()
        )
    ]
    identical, edited, unrelated = (
        spark.range(1)
        .select(
            *[
                fingerprints.hamming_similarity(fingerprint_cols[0], col)
                for col in fingerprint_cols
            ]
        )
        .first()
    )
    assert identical == 1 and edited > 0.75 and unrelated < 0.7


@pytest.mark.parametrize("radius, blocks", [(3, 6), (2, 3)])
def test_block_tables_find_every_neighbour_once(spark, radius, blocks):
    values = generate_clustered_fingerprints(radius)
    neighbours_df = fingerprints.neighbours(
        create_fingerprints_df(spark, [*values, *values[:9], None]),
        radius,
        blocks,
        chunk_size=8,
    )
    pairs = [
        (value, neighbour)
        for value, neighbours in neighbours_df.collect()
        for neighbour in neighbours
    ]
    assert sorted(pairs) == sorted(within(values, radius))


@pytest.mark.parametrize("radius", range(5))
def test_covering_masks_cover_bit_differences_within_radius(radius):
    masks = near_duplicates.covering_masks(radius)
    rng = random.Random(radius)
    differences = [
        sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(20_000)
    ]
    assert all(
        any(mask & difference == 0 for mask in masks) for difference in differences
    )
    assert min(mask.bit_count() for mask in masks) >= 32


@pytest.mark.parametrize("radius, crowded", [(2, 1000), (2, 3), (2, 1), (3, 2), (1, 1)])
def test_linked_components_match_all_pairs_for_any_bucket_size_threshold(
    spark, radius, crowded
):
    values = generate_clustered_fingerprints(7)
    edges = near_duplicates.link_fingerprints(
        create_fingerprints_df(spark, values), radius, crowded
    ).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, within(values, radius)
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(100, 200)],
        (500, 100),
        (900, 900),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "left long, right long")
    ).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(roots) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_job_matches_brute_force(spark):
    simhashes = {
        row["doc_id"]: simhash(row["text"], 3) for row in load_sample_documents()
    }
    edges = [
        (left, right)
        for left in simhashes
        for right in simhashes
        if (simhashes[left] ^ simhashes[right]).bit_count() <= 2
    ]
    expected = {
        (doc_id, f"{simhashes[doc_id]:016x}", root): 1
        for doc_id, root in find_connected_components(simhashes, edges).items()
    }
    assert (
        to_multiset(jobs.near_duplicate_classes(spark, data_dir("sf0.001"))) == expected
    )
    assert any(doc_id != root for doc_id, _, root in expected)


def test_cluster_near_duplicates_handles_edge_cases(spark):
    clusters_df = near_duplicates.cluster_near_duplicates(
        documents(spark, [*EDGE_CASE_ROWS, (None, "one")])
    )
    representatives = [
        (doc_id, doc_id) for doc_id in (1, 4, 5, 6, 7, 7, None, -8, 9, 10)
    ]
    assert to_multiset(clusters_df.drop("fingerprint")) == Counter(
        [*representatives, (2, 1), (3, 1), (None, 4)]
    )


def test_drop_near_duplicates_keeps_one_unchanged_row_per_cluster(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (None, "one"), (11, generate_text(5, 6000) + " More")]
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        documents(spark, list(set(EDGE_CASE_ROWS) - {(2, ""), (3, " \t\n")}))
    )


def test_empty_table(spark):
    assert (
        column(near_duplicates.cluster_near_duplicates(documents(spark, [])), "doc_id")
        == []
    )
    assert fingerprints.neighbours(create_fingerprints_df(spark, [])).collect() == []
