"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import functools
import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir

# Names that the operators use for internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id",
    "digest",
    "row",
    "words",
    "term",
    "fingerprint",
    "spans",
    "place",
    "others",
    "serial",
    "odd.name",
)
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@functools.cache
def vocabulary(alphabet: str) -> list[str]:
    rng = random.Random(alphabet)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(500)]


def generate_text(seed: int, num_sentences: int, alphabet: str = "etaoinshrdlu") -> str:
    """Generate sentences of 7 to 12 random words from the vocabulary for ``alphabet``."""
    rng = random.Random(seed)
    vocab = vocabulary(alphabet)
    return " ".join(
        " ".join(rng.choices(vocab, k=rng.randint(7, 12))).capitalize() + "."
        for _ in range(num_sentences)
    )


# Covers nulls, blank and very long texts, duplicate rows, a duplicate id, and varied whitespace and Unicode scripts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "Two  WORDS\u00a0 \u2003here\x1c\x0b"),
    (6, generate_text(1, 6)),
    (6, generate_text(1, 6)),
    (7, generate_text(2, 3)),
    (7, generate_text(3, 3)),
    (None, generate_text(4, 4)),
    (
        -8,
        "ÉCOLE İstanbul ΟΔΟΣ e\u0301 \u0301x 😀👍🏽 中文没有空格。 it's  <|endoftext|>\r\n\r\n 12345 \x00 \x85 end  ",
    ),
    (9, generate_text(5, 6000)),
    (10, "x" * 20_000),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a three-partition DataFrame of (doc_id, text) rows, plus extra columns with conflicting names."""
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return df.select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def load_sample_documents(scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/documents.parquet").to_pylist()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))
