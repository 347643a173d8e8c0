from __future__ import annotations

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefeed.llm import jobs, language_model, ngrams
from tablefeed.llm.arrays import dense_ranks
from tablefeed.llm.elias_fano import EliasFano
from tablefeed.llm.ngram_trie import RARE_WORD_OFFSET, NgramTrie
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    load_sample_documents,
    words,
)
from tests.support import to_multiset, data_dir


class ReferenceLanguageModel:
    """Dict-based n-gram model with interpolated absolute discounting. Uses None as the end token."""

    def __init__(self, texts, order: int, discount: float):
        self.order, self.discount = order, discount
        self.counts = Counter(
            gram[start:]
            for text in texts
            for gram in self.grams(text)
            for start in range(order)
        )
        self.kinds = Counter(gram[:-1] for gram in self.counts)
        self.totals = Counter()
        for gram, count in self.counts.items():
            self.totals[gram[:-1]] += count

    def grams(self, text) -> list[tuple]:
        tokens = [*[None] * (self.order - 1), *words(text), None]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, gram: tuple) -> float:
        count = self.counts[gram]
        total = self.totals[gram[:-1]]
        distinct_successors = self.kinds[gram[:-1]]
        if len(gram) == 1:
            return (count + 0.1) / (total + 0.1 * (distinct_successors + 1))
        lower_order_prob = self.probability(gram[1:])
        return (
            (
                max(count - self.discount, 0)
                + self.discount * distinct_successors * lower_order_prob
            )
            / total
            if total
            else lower_order_prob
        )

    def check(self, row, text) -> None:
        grams = self.grams(text)
        assert (row.n_tokens, row.n_known) == (
            len(grams),
            sum(self.counts[gram[-1:]] > 0 for gram in grams),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(self.probability(gram[-1:])) for gram in grams)
        )
        max_quantization_error = (
            len(grams)
            * (self.order - 1)
            * math.log10(2)
            / language_model.STEPS_PER_BIT
            / 2
        )
        exact_score = sum(math.log10(self.probability(gram)) for gram in grams)
        assert row.score == pytest.approx(
            exact_score, abs=max_quantization_error + 1e-6
        )


@pytest.mark.parametrize(
    "count, universe",
    [(0, 10), (1, 1), (1, 2**62), (500, 20), (500, 10**6), (300, 2**62)],
)
def test_elias_fano_random_access_and_successor_queries(count, universe):
    rng = np.random.default_rng(count)
    values = np.sort(rng.integers(0, universe, count))
    sequence = EliasFano(*EliasFano.of(values).parts)
    assert sequence[np.arange(count)].tolist() == values.tolist()
    queries = np.concatenate(
        [values, values + 1, rng.integers(0, universe, 200), [0, 2**63 - 1]]
    )
    position, is_equal = sequence.successor(queries)
    assert position.tolist() == np.searchsorted(values, queries).tolist()
    assert is_equal.tolist() == np.isin(queries, values).tolist()


def test_elias_fano_handles_long_runs_of_duplicates_and_empty_buckets():
    values = np.concatenate(
        [np.zeros(700, np.int64), np.arange(300), np.full(1000, 40_000), [90_000]]
    )
    sequence = EliasFano.of(values)
    queries = np.arange(91_000)
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert (
        sequence.successor(queries)[0].tolist()
        == np.searchsorted(values, queries).tolist()
    )


def test_elias_fano_is_compact():
    values = np.cumsum(np.random.default_rng(0).integers(0, 64, 10_000))
    assert sum(part.nbytes for part in EliasFano.of(values).parts) * 8 < 7.5 * len(
        values
    )


@pytest.mark.parametrize("count", [0, 1, 255, 256, 70_000])
@pytest.mark.parametrize("bits", [1, 47, 48, 55, 56, 57, 63])
def test_dense_ranks_around_64_bit_boundary(count, bits):
    rng = np.random.default_rng(bits)
    values = rng.choice(np.append(rng.integers(0, 2**bits - 1, 99), 2**bits - 1), count)
    distinct, index = dense_ranks(values)
    assert (
        distinct.tolist() == sorted(set(values.tolist()))
        and (distinct[index] == values).all()
    )


@pytest.mark.parametrize("length", [1, 2, 3])
def test_distinct_grams_handles_common_and_rare_words(length):
    grams = np.random.default_rng(length).choice(
        [
            0,
            1,
            RARE_WORD_OFFSET - 1,
            RARE_WORD_OFFSET,
            RARE_WORD_OFFSET + 1,
            2**40,
            2**62,
        ],
        (length, 500),
    )
    distinct, index = ngrams.distinct_grams(list(grams))
    assert (
        list(zip(*distinct)) == sorted(set(zip(*grams)))
        and (np.array(distinct)[:, index] == grams).all()
    )


def test_trie_lookup_matches_stored_ngrams_and_contexts():
    rng = random.Random(0)
    keys = [
        0,
        1,
        2,
        9,
        RARE_WORD_OFFSET - 1,
        RARE_WORD_OFFSET,
        RARE_WORD_OFFSET + 5,
        2**62,
    ]
    grams = sorted({tuple(rng.choices(keys[:-1], k=3)) for _ in range(60)})
    contexts = sorted({gram[:2] for gram in grams})
    trie = NgramTrie.of(
        list(np.array(grams).T),
        np.arange(1, len(contexts) + 1),
        np.arange(1, len(grams) + 1),
    )
    queries = [
        (first, second, third) for first in keys for second in keys for third in keys
    ]
    context_values, gram_values = NgramTrie.load(trie.serialize()).find(
        list(np.array(queries).T)
    )
    assert context_values.tolist() == [
        contexts.index(gram[:2]) + 1 if gram[:2] in contexts else 0 for gram in queries
    ]
    assert gram_values.tolist() == [
        grams.index(gram) + 1 if gram in grams else 0 for gram in queries
    ]


def test_trie_load_peak_memory_is_well_below_serialized_size():
    rng = np.random.default_rng(0)
    grams = np.unique(rng.integers(0, 50_000, (300_000, 2)), axis=0)
    values = [
        rng.integers(1, 2000, count)
        for count in (len(np.unique(grams[:, 0])), len(grams))
    ]
    serialized = NgramTrie.of(list(grams.T), *values).serialize()
    tracemalloc.start()
    trie = NgramTrie.load(serialized)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < serialized.size / 3
    assert trie.find(list(grams.T))[1].tolist() == values[1].tolist()


@pytest.mark.parametrize("shards", [1, 100, 129, 256, 16_385, 100_000, 20_000_000])
def test_routing_fan_out_is_bounded_and_last_hop_reaches_individual_shards(shards):
    grams = list(np.random.default_rng(0).integers(0, 2**40, (2, 50_000)))
    spans = ngrams.hop_spans(shards)
    for span in spans:
        groups = list(ngrams.group_by_shard(grams, shards, span))
        assert len(groups) <= ngrams.FAN_OUT and sum(
            len(indices) for _, indices in groups
        ) == len(grams[0])
        first_shard, indices = groups[-1]
        grams = [column[indices] for column in grams]
        assert all(
            first_shard <= shard < first_shard + span
            for shard, _ in ngrams.group_by_shard(grams, shards)
        )
    assert spans[-1] == 1


def test_multi_hop_routing_preserves_scores(spark, monkeypatch):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *[(seed, generate_text(seed, 10, "abc")) for seed in range(100, 140)],
        ],
    )

    def compute_hops_and_scores() -> tuple[int, Counter]:
        model, scores_df = language_model.fit_and_score(
            docs_df, F.col("doc_id") > 110, order=3, shard_tokens=250
        )
        return len(ngrams.hop_spans(model.shards)), to_multiset(scores_df)

    direct_hops, direct_scores = compute_hops_and_scores()
    monkeypatch.setattr(ngrams, "FAN_OUT", 3)
    hops, multi_hop_scores = compute_hops_and_scores()
    assert direct_hops == 1 and hops >= 3
    assert (
        multi_hop_scores == direct_scores and direct_scores.total() == docs_df.count()
    )


def test_only_hot_contexts_are_split_across_shards():
    successors = np.arange(8000)
    shard_sizes = [
        len(indices)
        for _, indices in ngrams.group_by_shard([np.full(8000, 1), successors], 8)
    ]
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1200
    assert (
        len(
            list(
                ngrams.group_by_shard([np.full(8000, RARE_WORD_OFFSET), successors], 8)
            )
        )
        == 1
    )


@pytest.mark.parametrize("order, shard_tokens", [(2, 2**20), (3, 2000)])
def test_scores_match_reference_model_for_any_shard_size(spark, order, shard_tokens):
    training_rows = [
        *EDGE_CASE_ROWS[:-2],
        *[(seed, generate_text(seed, 30, "abc")) for seed in range(40)],
    ]
    model = language_model.fit(
        documents(spark, training_rows), order, 0.8, shard_tokens=shard_tokens
    )
    reference = ReferenceLanguageModel([text for _, text in training_rows], order, 0.8)
    texts = [
        *[text for _, text in EDGE_CASE_ROWS],
        *[generate_text(seed, 3, "abc") for seed in range(35, 45)],
    ]
    rows = language_model.score(
        documents(spark, list(enumerate(texts))), model
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        reference.check(row, texts[row.doc_id])


def test_fit_and_score_trains_on_filtered_rows_and_scores_all_rows(spark):
    rows = [
        (1, "a b a"),
        (2, "b c"),
        (2, "b c"),
        (3, None),
        (4, ""),
        (7, "c a b"),
        (None, "only here"),
    ]
    model, scores_df = language_model.fit_and_score(
        documents(spark, rows), F.col("doc_id") < 5, order=3
    )
    reference = ReferenceLanguageModel([text for _, text in rows[:5]], 3, 0.9)
    scored_rows = scores_df.collect()
    assert model.tokens == reference.totals[()]
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        reference.check(row, dict(rows)[row.doc_id])


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark):
    texts = {row["doc_id"]: row["text"] for row in load_sample_documents("sf0.01")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 2, 0.9
    )
    rows = jobs.document_likelihoods(spark, data_dir("sf0.01")).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    for row in rows:
        reference.check(row, texts[row.doc_id])
        assert row.train_tokens == reference.totals[()]
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_empty_model_scores_zero_and_preserves_null_and_duplicate_ids(spark):
    model = language_model.fit(documents(spark, []))
    rows = language_model.score(
        documents(spark, [(None, "a b"), (1, None), (1, None)]), model
    ).collect()
    assert Counter(map(tuple, rows)) == {(None, 3, 0, 0, 0): 1, (1, 1, 0, 0, 0): 2}
    assert language_model.score(documents(spark, []), model).collect() == []
    assert (
        language_model.fit_and_score(documents(spark, []), F.lit(True))[1].collect()
        == []
    )
