"""Column expressions and conventions shared by the text operators.

Operators read the integer ``doc_id`` and the string ``text``. A document is a distinct (doc_id, text)
pair, so duplicate rows count as one document and different texts with the same id are separate
documents. Null ids sort last. A column added by an operator replaces any input column of the same name.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_ID = 2**63 - 1
DOCUMENT_KEY = ["id", "digest"]


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_lowercase_words(text: Column) -> Column:
    """Lowercase ASCII letters and split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(WORD_PATTERN), 0)


def key_columns() -> list[Column]:
    """Return the non-null ``DOCUMENT_KEY`` columns, which identify and order documents."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))
    return [doc_id.alias("id"), F.xxhash64(text_or_empty()).alias("digest")]


def with_document_key(documents: DataFrame) -> DataFrame:
    """Select the key columns and nest each input row in the struct ``row`` to avoid name collisions."""
    return documents.select(*key_columns(), F.struct("*").alias("row"))


def sample_fold(fold_count: int) -> Column:
    """Assign each document a fold from the CRC32 of its id, deterministically across runs and clusters."""
    return F.crc32(F.col("doc_id").cast("string")) % fold_count
