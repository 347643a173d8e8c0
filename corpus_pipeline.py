"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Its result
is written as Parquet to shared storage and read back by the next stage, so losing an executor
recomputes at most part of one stage. Every stage except the last preserves its input columns,
regardless of their names, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
import warnings
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm import language, near_duplicates, packing, pii, substrings
from tablefeed.llm.jobs import (
    EOS_TOKEN_ID,
    MAX_PADDING,
    SEQUENCE_LENGTH,
    WORD_TOKENIZER,
)
from tablefeed.llm.stages import stage, temporary_stage
from tablefeed.llm.tokenizer import tokenizer_file
from tablefeed.session import build_session
from tablefeed.tables import load


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is ambiguous, using dictionaries fitted on rows with a ``lang`` label.

    Texts that are null or contain no letters are also dropped. Other rows are unchanged, including duplicates
    and unlabelled rows. If there is no labelled text to fit on, warn and return the input unfiltered.
    """
    dictionaries = language.fit_dictionaries(docs)
    if not dictionaries:
        if not docs.isEmpty():
            warnings.warn(
                "No document has both a lang and a letter, so none is dropped for its language",
                stacklevel=2,
            )
        return docs
    classified_df = language.with_language(
        _nest_passthrough_columns(docs), dictionaries
    )
    return _restore_passthrough_columns(classified_df.filter("lang_accepted"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id per cluster, linking three-word shingle fingerprints within Hamming distance 2.

    Null and empty texts form one cluster, null IDs sort last, and duplicate rows are reduced to one.
    Empty input returns an empty DataFrame.
    """
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and drop documents left blank as a result.

    Texts that were already null or empty are kept, and duplicate rows are treated identically.
    Empty input returns an empty DataFrame.
    """
    deduped_df = substrings.remove_repeated_spans(_nest_passthrough_columns(docs))
    return _update_char_count(
        _restore_passthrough_columns(
            deduped_df.filter(
                (F.col("removed_chars") == 0) | F.col("text").rlike(r"\S")
            ),
            docs,
        )
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders.

    All rows are kept, including duplicates, and null text stays null. Empty input returns an empty DataFrame.
    """
    return _update_char_count(pii.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then assign each chunk a 2048-token sequence and an offset within it.

    Padding is at most 1% plus one sequence. Null or empty text yields only the EOS token, duplicate rows
    are each packed, and empty input produces no chunks.
    """
    chunks_df = packing.tokenize_and_chunk(
        docs, tokenizer_file(WORD_TOKENIZER), EOS_TOKEN_ID, SEQUENCE_LENGTH
    )
    return packing.pack(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_LENGTH, MAX_PADDING
    )


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean, deduplicate, redact and pack the documents in ``sf_dir``.

    Each stage's intermediate output is deleted as soon as the next stage's output is materialized.
    """
    docs = load(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage_fn) = STAGES
    with ExitStack() as stack:
        for _, stage_fn in cleaning_stages:
            with stack.pop_all():
                docs = stack.enter_context(
                    temporary_stage(stage_fn(spark, docs, sf_dir))
                )
        return stage(final_stage_fn(spark, docs, sf_dir))


def _nest_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select doc_id and text, nesting passthrough columns in a struct so operators cannot overwrite them."""
    passthrough = F.struct("*").dropFields("text")
    return docs.select("doc_id", "text", passthrough.alias("others"))


def _restore_passthrough_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    return nested_df.select(
        *[
            "text" if name == "text" else F.col("others")[name].alias(name)
            for name in docs.columns
        ]
    )


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, redact and pack a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.option("compression", "zstd").parquet(
        args.output
    )


if __name__ == "__main__":
    main()
