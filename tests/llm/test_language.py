from __future__ import annotations

import re

import pytest
import zstandard
from pyspark.sql import functions as F

from tablefeed.llm import jobs
from tablefeed.llm.language import LanguageClassifier, fit_dictionaries, with_language
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    load_sample_documents,
)
from tests.support import data_dir

# Two synthetic languages.
ALPHABETS = {"aa": "etaoinshrdlcumwfgypb", "bb": "ukmpsyäöjvhtinaelorz"}
LABELLED_ROWS = [
    (lang, generate_text(seed, 12, alphabet))
    for lang, alphabet in ALPHABETS.items()
    for seed in range(40)
]


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def normalize_text(text: str) -> bytes:
    return " ".join(re.findall(r"[a-z\x80-\U0010ffff]+", text.lower())).encode()


@pytest.fixture(scope="module")
def dictionaries(spark):
    return fit_dictionaries(
        create_labelled_df(
            spark, [*LABELLED_ROWS, (None, "no label"), ("cc", None), ("dd", "123 !")]
        )
    )


def test_held_out_accuracy(spark):
    true_labels = {
        row["doc_id"]: row["lang"] for row in load_sample_documents("sf0.01")
    }
    rows = jobs.document_languages(spark, data_dir("sf0.01")).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(true_labels) and 0.25 < len(held_out) / len(rows) < 0.4
    assert (
        sum(
            row.lang_pred == true_labels[row.doc_id] and row.accepted
            for row in held_out
        )
        / len(held_out)
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_training_sample_is_bounded_and_ignores_duplicates_and_row_order(
    spark, dictionaries
):
    assert set(dictionaries) == set(ALPHABETS)
    small_dictionaries = fit_dictionaries(
        create_labelled_df(spark, LABELLED_ROWS), sample_texts=5
    )
    for lang, content in small_dictionaries.items():
        sampled_texts = [
            normalize_text(text)
            for label, text in LABELLED_ROWS
            if label == lang and normalize_text(text) in content
        ]
        assert len(sampled_texts) == 5 and len(b" ".join(sampled_texts)) == len(content)
    assert (
        fit_dictionaries(
            create_labelled_df(spark, [*LABELLED_ROWS[::-1], *LABELLED_ROWS[:3] * 50]),
            sample_texts=5,
        )
        == small_dictionaries
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_dictionaries(create_labelled_df(spark, LABELLED_ROWS), max_languages=1)


def test_oversized_training_text_is_included_in_full_or_skipped(spark):
    oversized_rows = [
        (lang, generate_text(1, 2000, ALPHABETS["aa"])) for lang in ("aa", "cc")
    ]
    fitted = fit_dictionaries(
        create_labelled_df(spark, LABELLED_ROWS + oversized_rows),
        dictionary_bytes=10_000,
    )
    assert 9000 < len(fitted["aa"]) <= 10_000 and fitted["cc"] == normalize_text(
        oversized_rows[1][1]
    )


def test_labels_and_margins_match_reference_compression(spark, dictionaries):
    def get_compressed_size(text: str, content: bytes) -> int:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=5)
        frames = [
            zstandard.ZstdCompressor(level=5, dict_data=dictionary).compress(block)
            for block in re.findall(b".{1,2048}", normalize_text(text))
        ]
        return sum(
            len(frame) - zstandard.frame_header_size(frame) - 3 for frame in frames
        )

    sentence_counts = [
        (aa_count, bb_count) for aa_count in (0, 1, 9, 70) for bb_count in (1, 8, 9, 70)
    ]
    texts = [
        f"{generate_text(50, aa_count, ALPHABETS['aa'])} 42! {generate_text(60, bb_count, ALPHABETS['bb'])}"
        for aa_count, bb_count in sentence_counts
    ]
    for row in with_language(
        documents(spark, list(enumerate(texts))), dictionaries
    ).collect():
        (best_size, lang), (second_best_size, _) = sorted(
            (get_compressed_size(row.text, content), lang)
            for lang, content in dictionaries.items()
        )
        margin = 1 - best_size / second_best_size
        assert (row.lang_pred, row.lang_margin, row.lang_accepted) == (
            lang,
            margin,
            margin >= 0.01,
        )


def test_classifier_uses_full_text(dictionaries):
    text = f"{generate_text(90, 100, ALPHABETS['aa'])} {generate_text(91, 900, ALPHABETS['bb'])}"
    assert LanguageClassifier(dictionaries).classify(text)[0] == "bb"


def test_rejects_low_margins_and_texts_without_letters(spark, dictionaries):
    texts = [
        generate_text(99, 5, ALPHABETS["bb"]),
        "中文没有空格" * 9,
        "12 + 34 ½",
        None,
        "",
    ]
    rows = (
        with_language(documents(spark, list(enumerate(texts))), dictionaries)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.lang_accepted) for row in rows] == [
        ("bb", True),
        ("aa", False),
        *[("und", False)] * 3,
    ]


def test_classifier_handles_ties_and_single_language(dictionaries):
    text = generate_text(99, 5, ALPHABETS["aa"])
    assert LanguageClassifier(
        {"y": dictionaries["aa"], "x": dictionaries["aa"]}
    ).classify(text) == ("x", 0)
    assert LanguageClassifier({"aa": dictionaries["aa"]}).classify(text)[1] > 0.01


def test_with_language_preserves_edge_case_rows_and_extra_columns(spark, dictionaries):
    result_df = with_language(
        documents(spark, EDGE_CASE_ROWS).withColumn("lang_pred", F.lit(0)), dictionaries
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "lang_pred",
        "lang_margin",
        "lang_accepted",
    ]
    assert [(row.doc_id, row.text) for row in result_df.collect()] == EDGE_CASE_ROWS


def test_handles_empty_training_set_and_empty_input(spark):
    assert fit_dictionaries(create_labelled_df(spark, [])) == {}
    assert with_language(documents(spark, [(1, "text")]), {}).first().lang_pred == "und"
    assert with_language(documents(spark, []), {}).collect() == []
