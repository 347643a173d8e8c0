"""Compression-based language identification.

Each language has a zstandard raw-content dictionary: plain sample text that the compressor can
reference. A text is compressed with every dictionary and assigned the language with the smallest output.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablefeed.llm.arrays import iter_string_slices

UNDETERMINED = "und"
COMPRESSION_LEVEL = 5
# Texts larger than this fraction of a dictionary are used only when no shorter text is left.
MAX_SHARE = 1 / 8
# Compress in blocks, since a long text would soon match against itself instead of the dictionary.
BLOCK_BYTES = 2048
# Size of the frame and block headers, which is the same for every dictionary.
HEADER_BYTES = 9
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
PREDICTION_TYPE = pa.struct([("lang", pa.string()), ("margin", pa.float64())])


def fit_dictionaries(
    labeled_df: DataFrame,
    sample_texts: int = 384,
    dictionary_bytes: int = 192 << 10,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build one dictionary per ``lang`` value from a sample of its distinct, untruncated texts.

    Texts are sampled by hash, so duplicates count once and the result is independent of ids and row order.
    Sampling stops at ``sample_texts`` texts or when the next would exceed ``dictionary_bytes``; that text is
    still included if the dictionary is not yet half full. Rows with a null label or no letters are ignored, and
    the result is empty if none remain. To bound the model size, more than ``max_languages`` labels raise ValueError.
    """
    valid_df = labeled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    hashed_df = valid_df.select(
        "lang", "text", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw")
    )
    counts = (
        hashed_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages")
    if not counts:
        return {}

    # Sample first so that only about 2 * sample_texts texts are shuffled per language, regardless of its size.
    fractions = F.create_map(
        *[
            F.lit(item)
            for lang, count in counts
            for item in (lang, 2 * sample_texts / count)
        ]
    )
    size = F.octet_length("text")
    window = Window.partitionBy("lang").orderBy(
        F.when(size > MAX_SHARE * dictionary_bytes, size), "draw", "text"
    )
    has_capacity = (F.col("filled") <= dictionary_bytes) | (
        F.col("filled") - size <= dictionary_bytes / 2
    )
    sample_df = (
        hashed_df.filter(F.col("draw") / 2.0**63 < fractions[F.col("lang")])
        .distinct()
        .withColumns(
            {
                "place": F.row_number().over(window),
                "filled": F.sum(size + 1).over(window),
            }
        )
        .filter(has_capacity & (F.col("place") <= sample_texts))
    )
    texts_by_lang = defaultdict(list)
    for lang, _, text in sorted(sample_df.select("lang", "place", "text").collect()):
        texts_by_lang[lang].append(_normalize(text))
    return {lang: b" ".join(texts) for lang, texts in texts_by_lang.items()}


def with_language(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``lang_margin`` and ``lang_accepted`` columns, based only on each row's full ``text``.

    The margin (0 to 1) is the relative reduction in compressed size over the second-best language, or over
    compression without a dictionary if there is only one language. A prediction is accepted if its margin is at
    least ``min_margin``. Ties resolve to the alphabetically first label, with margin 0. Texts that are null or
    have no letters are labeled ``und`` and rejected, as are all texts when there are no dictionaries.
    Duplicate rows are preserved, and empty input returns an empty result.
    """
    broadcast_dictionaries = documents.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )

    @F.arrow_udf("struct<lang: string, margin: double>")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = LanguageClassifier(broadcast_dictionaries.value)
        for texts in iter_string_slices(batches):
            yield pa.array(
                [classifier.classify(text) for text in texts], PREDICTION_TYPE
            )

    pred = classify("text")
    is_accepted = (pred.margin >= min_margin) & (pred.lang != UNDETERMINED)
    return documents.withColumns(
        {
            "lang_pred": pred.lang,
            "lang_margin": pred.margin,
            "lang_accepted": is_accepted,
        }
    )


class LanguageClassifier:
    """Classifies texts using one prebuilt compressor per language."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._compressors = {
            lang: _build_compressor(content) for lang, content in dictionaries.items()
        }
        self._plain = _build_compressor(None)

    def classify(self, text: str | None) -> tuple[str, float]:
        if not (self._compressors and text and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0
        data = _normalize(text)
        blocks = [
            data[start : start + BLOCK_BYTES]
            for start in range(0, len(data), BLOCK_BYTES)
        ]
        (best_size, lang), *others = sorted(
            (_size(blocks, codec), lang) for lang, codec in self._compressors.items()
        )
        baseline_size = others[0][0] if others else _size(blocks, self._plain)
        return lang, max(0.0, 1 - best_size / baseline_size)


def _normalize(text: str) -> bytes:
    """Lowercase the text and collapse runs of ASCII digits, punctuation and whitespace to single spaces."""
    return b" ".join(text.lower().encode().translate(LETTERS_ONLY).split())


def _build_compressor(content: bytes | None) -> zstandard.ZstdCompressor:
    dictionary = None
    if content:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL,
        dict_data=dictionary,
        write_content_size=False,
        write_dict_id=False,
    )


def _size(blocks: list[bytes], compressor: zstandard.ZstdCompressor) -> int:
    return sum(len(compressor.compress(block)) - HEADER_BYTES for block in blocks)
