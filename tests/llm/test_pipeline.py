from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablefeed.llm.stages import stage
from tablefeed.sinks.storage import is_reachable
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    load_sample_documents,
)
from tests.support import to_multiset, column, data_dir

STAGES = dict(corpus_pipeline.STAGES)


def with_metadata(df):
    """Add the documents table's metadata columns, plus columns whose names collide with operator outputs."""
    extra_columns = dict.fromkeys(
        ["source", "lang_pred", "lang_accepted", "removed_chars", "pii_spans"],
        F.lit("extra"),
    )
    lang = F.when(F.col("doc_id") % 4 != 0, "aa")
    return df.withColumns(
        {"lang": lang, "n_chars": F.length("text").cast("long"), **extra_columns}
    )


def test_each_stage_transforms_previous_stage_output(spark):
    passage = generate_text(0, 6)
    # The email address is synthetic.
    texts = {doc_id: generate_text(doc_id, 20) for doc_id in range(1, 30)} | {
        30: "1234 !!!",
        31: generate_text(1, 20).upper(),
        32: f"{generate_text(32, 9)} {passage}",
        33: f"{passage} {generate_text(33, 9)}",
        34: passage,
        35: f"{generate_text(35, 9)} Mail ann@example.com",
    }
    docs_df = with_metadata(documents(spark, list(texts.items())))
    for name, dropped_id, updated_texts in [
        ("language_id", 30, {}),
        ("near_dedup", 31, {}),
        ("substring_dedup", 34, {33: generate_text(33, 9)}),
        ("pii", None, {35: f"{generate_text(35, 9)} Mail <EMAIL>"}),
    ]:
        texts = {
            doc_id: text
            for doc_id, text in (texts | updated_texts).items()
            if doc_id != dropped_id
        }
        docs_df = stage(STAGES[name](spark, docs_df, ""))
        expected_df = with_metadata(documents(spark, list(texts.items())))
        assert docs_df.dtypes == expected_df.dtypes and to_multiset(
            docs_df
        ) == to_multiset(expected_df), name
    assert column(STAGES["packing"](spark, docs_df, ""), "doc_id") == sorted(texts)


@pytest.mark.parametrize(
    "name, kept",
    [("near_dedup", 10), ("substring_dedup", 13), ("pii", 13), ("language_id", None)],
)
def test_stage_handles_edge_cases(spark, name, kept):
    docs_df = with_metadata(documents(spark, EDGE_CASE_ROWS))
    rows = to_multiset(STAGES[name](spark, docs_df, ""))
    assert rows <= to_multiset(docs_df)
    if kept:
        assert rows.total() == kept
    else:
        assert {6, 7, 9} <= {row[0] for row in rows} and not {1, 2, 3} & {
            row[0] for row in rows
        }


def test_language_id_warns_and_keeps_all_rows_of_unlabelled_corpus(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumn(
        "lang", F.lit(None).cast("string")
    )
    with pytest.warns(UserWarning, match="none is dropped"):
        assert to_multiset(STAGES["language_id"](spark, docs_df, "")) == to_multiset(
            docs_df
        )


def test_packing_stage_handles_edge_cases(spark):
    packed_df = STAGES["packing"](
        spark, with_metadata(documents(spark, EDGE_CASE_ROWS)), ""
    )
    assert to_multiset(packed_df.filter("start = 0").select("doc_id")) == to_multiset(
        documents(spark, EDGE_CASE_ROWS).select("doc_id")
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_table(spark, name):
    assert STAGES[name](spark, with_metadata(documents(spark, [])), "").collect() == []


def test_run_keeps_most_documents_and_removes_exact_duplicates(spark):
    texts = {row["doc_id"]: row["text"] for row in load_sample_documents()}
    retained_ids = set(
        column(corpus_pipeline.run(spark, data_dir("sf0.001")), "doc_id")
    )
    assert (
        len({texts[doc_id] for doc_id in retained_ids})
        == len(retained_ids)
        > 0.8 * len(set(texts.values()))
    )


def test_run_cleans_up_intermediate_outputs_and_preserves_input(spark, monkeypatch):
    input_dirs, existence_snapshots = [], []

    def record_input_dirs(spark, docs_df, sf_dir):
        input_dirs.append(docs_df.inputFiles()[0].rpartition("/")[0])
        existence_snapshots.append(list(map(is_reachable, input_dirs)))
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("watch", record_input_dirs)] * 3)
    assert corpus_pipeline.run(spark, data_dir("sf0.001")).count() == len(
        load_sample_documents()
    )
    assert existence_snapshots == [[True], [True, True], [True, False, True]]
    assert list(map(is_reachable, input_dirs)) == [True, False, False]
