from __future__ import annotations

import random
import re

import pytest

from tablefeed.llm import jobs
from tablefeed.llm.substrings import (
    COUNT_COLUMNS,
    remove_repeated_spans,
    split_sentences,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    load_sample_documents,
)
from tests.support import to_multiset, data_dir


def remove_spans_brute_force(texts: dict[int, str]) -> dict[int, str]:
    seen_spans = set()
    seen_windows = set()
    deduplicated = {}
    for doc_id, text in sorted(texts.items()):
        sentences, duplicate_indices = split_sentences(text), set()
        for first in range(len(sentences)):
            has_long_span = False
            for end in range(first + 1, len(sentences) + 1):
                span = tuple(" ".join(sentences[first:end]).split())
                is_standard_span = end - first >= 3 and len(span) >= 20
                if is_standard_span or (len(span) >= 40 and not has_long_span):
                    duplicate_indices.update(
                        range(first, end) if span in seen_spans else ()
                    )
                    seen_spans.add(span)
                    has_long_span = True
                if is_standard_span:
                    break
        keep_mask = [
            index not in duplicate_indices
            for index, sentence in enumerate(sentences)
            for _ in sentence
        ]
        word_matches = list(re.finditer(r"(\S+)\s*", text, re.ASCII))
        words = [match[1] for match in word_matches]
        for first in range(len(words) - 50):
            window = tuple(words[first : first + 51])
            if window in seen_windows and len(set(window)) > 1:
                start = word_matches[first].start()
                end = word_matches[first + 50].end()
                keep_mask[start:end] = [False] * (end - start)
            seen_windows.add(window)
        deduplicated[doc_id] = "".join(
            char for char, is_kept in zip(text, keep_mask) if is_kept
        )
    return deduplicated


def generate_numbered_words(
    prefix: str, count: int, sentence_ends: tuple[int, ...] = ()
) -> str:
    """Generate distinct numbered words, appending a period at each index in ``sentence_ends``."""
    return " ".join(
        f"{prefix}{index}{'.' * (index in sentence_ends)}" for index in range(count)
    )


def run_span_removal(spark, rows, **options) -> dict[int, str]:
    return dict(
        remove_repeated_spans(documents(spark, rows), **options)
        .select("doc_id", "text")
        .collect()
    )


def test_split_sentences_preserves_all_characters():
    text = ' He said "stop." Then 3.5 km!\n\nNo stop\n好。再见'
    assert split_sentences(text) == [
        ' He said "stop." ',
        "Then 3.5 km!\n\n",
        "No stop\n",
        "好。",
        "再见",
    ]


def test_keeps_first_occurrence_and_removes_duplicates(spark):
    passage = generate_text(0, 5)
    distinct_texts = [generate_text(seed, 2) for seed in range(1, 7)]
    rows = [
        (30, f"{distinct_texts[0]} {passage} {distinct_texts[1]}"),
        (10, f"{distinct_texts[2]} {passage}"),
        (20, passage.replace(" ", "  \t")),
        (
            40,
            f"{distinct_texts[3]} {distinct_texts[4]} {distinct_texts[5]} {distinct_texts[3]} {distinct_texts[4]} End.",
        ),
    ]
    assert run_span_removal(spark, rows) == {
        10: rows[1][1],
        20: "",
        30: f"{distinct_texts[0]} {distinct_texts[1]}",
        40: f"{distinct_texts[3]} {distinct_texts[4]} {distinct_texts[5]} End.",
    }


def test_preserves_repeated_short_phrases_and_single_sentences(spark):
    rows = [
        (
            seed,
            f"{generate_text(seed, 2)} Yes. No. Thank you. {generate_text(seed + 9, 2)} {generate_text(0, 1)}",
        )
        for seed in range(1, 5)
    ]
    assert run_span_removal(spark, rows) == dict(rows)


def test_removes_duplicate_passage_with_few_long_sentences(spark):
    passage = generate_text(0, 6).replace(".", ",") + " end."
    rows = [(seed, f"{generate_text(seed, 1)} {passage}") for seed in (1, 2)]
    assert run_span_removal(spark, rows) == {
        1: rows[0][1],
        2: f"{generate_text(2, 1)} ",
    }


def test_removes_51_word_duplicate_regardless_of_sentence_boundaries(spark):
    rows, expected = [], {}
    for seed, sentence_ends in enumerate(
        [(), (25,), (8, 24, 41), (5, 15, 25, 35, 45)] * 10
    ):
        passage = generate_numbered_words(f"é{seed}-", 51, sentence_ends)
        for doc_id in (2 * seed, 2 * seed + 1):
            prefix = generate_numbered_words(f"a{doc_id}-", doc_id + 1)
            suffix = generate_numbered_words(f"b{doc_id}-", 7, (6,))
            rows.append((doc_id, f"{prefix} {passage} {suffix}"))
            expected[doc_id] = f"{prefix} {suffix}" if doc_id % 2 else rows[-1][1]
    assert run_span_removal(spark, rows) == expected


def test_window_removal_counts_whole_sentences_and_preserves_50_word_duplicates(spark):
    short_passage = generate_numbered_words("s", 50)
    long_passage = generate_numbered_words("p", 61, (13, 29, 46))
    rows = [
        (1, f"a {short_passage} b {long_passage} c"),
        (2, f"d {short_passage} e {long_passage.replace(' ', '  ')} f"),
    ]
    result_df = remove_repeated_spans(documents(spark, rows)).select(
        "doc_id", "text", "removed_sentences"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, rows[0][1], 0),
        (2, f"d {short_passage} e f", 2),
    ]


def test_overlapping_excerpts_match_brute_force(spark):
    rng = random.Random(1)
    source = [
        *generate_numbered_words("w", 600).split(),
        *["ha"] * 70,
        *["to", "fro"] * 40,
    ]
    texts = {}
    for doc_id in range(60):
        starts = [rng.randrange(len(source)) for _ in range(3)]
        texts[doc_id] = " ".join(
            word
            for start in starts
            for word in source[start : start + rng.randrange(20, 130)]
        )
    assert (
        run_span_removal(spark, list(texts.items()))
        == remove_spans_brute_force(texts)
        != texts
    )


def test_deduplicates_passage_shared_by_all_documents(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (seed, f"{generate_text(seed, 1)} {generate_text(0, 4)}")
        for seed in range(1, 400)
    ]
    assert run_span_removal(spark, rows) == {
        seed: text if seed == 1 else f"{generate_text(seed, 1)} " for seed, text in rows
    }


def test_job_matches_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in load_sample_documents()}
    result = jobs.repeated_passages(spark, data_dir("sf0.001")).collect()
    assert {row.doc_id: row.text for row in result} == remove_spans_brute_force(texts)
    assert all(
        row.removed_chars == len(texts[row.doc_id]) - len(row.text) for row in result
    )
    assert any(row.removed_sentences for row in result)


def test_preserves_edge_case_rows_and_orders_null_ids_last(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (None, generate_text(1, 6))])
    result_df = remove_repeated_spans(docs_df)
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "removed_sentences",
        "removed_chars",
        "window_chars",
    ]
    assert to_multiset(result_df.drop(*COUNT_COLUMNS)) == to_multiset(
        documents(spark, [*EDGE_CASE_ROWS, (None, "")])
    )


def test_empty_table(spark):
    assert run_span_removal(spark, []) == {}


@pytest.mark.parametrize("window_words", [20, None])
def test_window_removal_is_configurable_and_counted_separately(spark, window_words):
    fragment = generate_numbered_words("inner", 20)
    full_sentences = generate_numbered_words("whole", 24, (7, 15, 23))
    docs_df = documents(
        spark,
        [
            (1, f"one {fragment} first. {full_sentences}"),
            (2, f"two {fragment} second. {full_sentences}"),
        ],
    )
    second_doc = max(
        remove_repeated_spans(docs_df, window_words=window_words).collect()
    )
    assert second_doc.text == (
        "two second. " if window_words else f"two {fragment} second. "
    )
    assert second_doc.window_chars == (len(fragment) + 1 if window_words else 0)
    assert (second_doc.removed_sentences, second_doc.removed_chars) == (
        3,
        len(full_sentences) + second_doc.window_chars,
    )


def test_rejects_window_shorter_than_anchor(spark):
    with pytest.raises(ValueError, match="at least 16"):
        remove_repeated_spans(documents(spark, []), window_words=15)
