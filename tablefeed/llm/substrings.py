"""Substring deduplication using sliding sentence spans and sliding word windows.

A span of consecutive sentences starts at every sentence, and a window of words at every word. Both are
hashed and joined across the corpus. The first occurrence of each is kept, ordered by document id and then
by position, and text covered by any later occurrence is removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.llm.arrays import byte_lengths, slices, to_list
from tablefeed.llm.stages import limit_arrow_batch_size, stage, temporary_stage
from tablefeed.llm.texts import (
    DOCUMENT_KEY,
    key_columns,
    with_document_key,
    text_or_empty,
)
from tablefeed.llm.windows import (
    ANCHOR_WORDS,
    WINDOW_WORDS,
    stretches,
    windows,
    word_starts,
)
from tablefeed.plans import lookup

# A sentence ends at a newline, a full-width terminator, or a terminator and any closing marks before whitespace.
# Starting the pattern with a single character class lets the regex engine skip ahead.
SENTENCE_END = re.compile(
    r"""[.!?…\n。！？](?:(?<=[.!?…])["'’”»)\]]*\s+|(?<=[\n。！？])\s*)"""
)
# Used to estimate word counts for scripts written without spaces.
BYTES_PER_WORD = 12
HASH_COLUMNS = ["high", "low"]
POSITION_COLUMNS = ["first", "last"]
COUNT_COLUMNS = ["removed_sentences", "removed_chars", "window_chars"]


def remove_repeated_spans(
    documents: DataFrame,
    sentences: int = 3,
    min_words: int = 20,
    long_words: int = 40,
    window_words: int | None = WINDOW_WORDS,
) -> DataFrame:
    """Remove duplicate passages from ``text``, and add removed_sentences, removed_chars and window_chars.

    A span has ``sentences`` sentences and is extended until it has ``min_words`` words, so that common phrases
    do not count as duplicates. Fewer sentences also form a span if they already contain ``long_words`` words.
    Spans are compared by a 128-bit hash of their whitespace-normalized text. Duplicates are removed both
    within and across documents.

    A duplicate passage of at least ``window_words`` words is removed regardless of sentence boundaries, unless it
    is a single repeated word. Pass None to remove only whole sentences. removed_sentences counts fully removed
    sentences, and window_chars counts the removed characters that no sentence span covered.

    Every row is kept, even if all of its text is removed. Text that is null or shorter than both a span and a
    window is unchanged. Duplicate rows count as one document and get the same result. Different texts with the
    same id are not deduplicated against each other. Empty input produces empty output.
    """
    if window_words is not None and window_words < ANCHOR_WORDS:
        raise ValueError(
            f"A window needs at least {ANCHOR_WORDS} words, got {window_words}"
        )
    texts = documents.select(*key_columns(), text_or_empty().alias("text"))
    with limit_arrow_batch_size(documents.sparkSession):
        with temporary_stage(
            _extract_hashes(
                texts, lambda text: _hash_spans(text, sentences, min_words, long_words)
            )
        ) as spans:
            duplicates = stage(_select_repeats(_flag_repeats(spans))).withColumn(
                "in_words", F.lit(False)
            )
        if window_words:
            duplicates = duplicates.union(
                _find_repeated_windows(texts, window_words).withColumn(
                    "in_words", F.lit(True)
                )
            )
    removals = stage(
        duplicates.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set(F.struct(*POSITION_COLUMNS, "in_words")).alias("spans")
        )
    )

    @F.arrow_udf(
        f"struct<text: string, {', '.join(f'{name}: int' for name in COUNT_COLUMNS)}>"
    )
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        result_type = pa.struct(
            [("text", pa.string()), *[(name, pa.int32()) for name in COUNT_COLUMNS]]
        )
        for text_batch, span_batch in batches:
            for chunk in slices(byte_lengths(text_batch)):
                yield pa.array(
                    list(
                        map(
                            _remove_spans,
                            to_list(text_batch[chunk]),
                            to_list(span_batch[chunk]),
                        )
                    ),
                    result_type,
                )

    # Send a text to the Python worker only if it has spans to remove.
    text = F.col("row.text")
    result = remove_spans_udf(F.when(F.col("spans").isNotNull(), text), "spans")
    updates = {"text": F.coalesce(result.text, text)} | {
        name: result[name] for name in COUNT_COLUMNS
    }
    input_columns = {
        name.lower(): F.col("row")[name].alias(name) for name in documents.columns
    }
    columns = input_columns | {
        name: value.alias(name) for name, value in updates.items()
    }
    return lookup(with_document_key(documents), removals, DOCUMENT_KEY, "left").select(
        *columns.values()
    )


def split_sentences(text: str) -> list[str]:
    """Split ``text`` into sentences, keeping trailing whitespace so that they concatenate to the original."""
    boundaries = [0, *(match.end() for match in SENTENCE_END.finditer(text))]
    if boundaries[-1] < len(text):
        boundaries.append(len(text))
    return [text[start:end] for start, end in zip(boundaries, boundaries[1:])]


def _find_repeated_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return the positions of all ``width``-word windows that duplicate an earlier one.

    A duplicate stretch (consecutive windows sharing an anchor) is returned whole. Any other stretch can share a
    window only with a different stretch that has the same anchor, such as at the ends of a passage, so only
    those stretches are compared window by window.
    """
    with temporary_stage(
        _extract_hashes(texts, partial(stretches, width=width), "anchor")
    ) as all_stretches:
        repeated_anchors = stage(
            all_stretches.groupBy("anchor").count().filter("count > 1").select("anchor")
        )
        candidates = stage(lookup(all_stretches, repeated_anchors, ["anchor"]))
    flagged = stage(_flag_repeats(candidates))
    variants = candidates.groupBy("anchor").agg(
        (F.min("high") < F.max("high")).alias("differ")
    )
    unresolved = lookup(
        flagged.filter(~F.col("is_repeat")),
        stage(variants.filter("differ")),
        ["anchor"],
    )
    ranges = stage(
        unresolved.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set(F.struct(*POSITION_COLUMNS)).alias("within")
        )
    )
    with temporary_stage(
        _extract_hashes(
            lookup(texts, ranges, DOCUMENT_KEY), partial(windows, width=width)
        )
    ) as window_hashes:
        return _select_repeats(flagged).union(
            stage(_select_repeats(_flag_repeats(window_hashes)))
        )


def _flag_repeats(spans: DataFrame) -> DataFrame:
    """Add ``is_repeat``: whether a span occurs earlier in the same document or in one with a lower id."""
    first_occurrences = (
        spans.filter(~F.col("is_echo"))
        .groupBy(*HASH_COLUMNS)
        .agg(F.min("id").alias("owner"), F.max("id").alias("latest"))
        .filter(F.col("owner") < F.col("latest"))
        .drop("latest")
    )
    is_repeat = F.col("is_echo") | F.coalesce(
        F.col("id") > F.col("owner"), F.lit(False)
    )
    return lookup(spans, stage(first_occurrences), HASH_COLUMNS, "left").select(
        *spans.columns, is_repeat.alias("is_repeat")
    )


def _select_repeats(spans: DataFrame) -> DataFrame:
    return spans.filter("is_repeat").select(*DOCUMENT_KEY, *POSITION_COLUMNS)


def _hash_spans(
    text: str, sentence_count: int, min_words: int, long_words: int
) -> Iterator[tuple[bytes, int, int]]:
    """Yield each span's hash and the indices of its first and last sentence."""
    normalized = [
        b" ".join(sentence.encode().split()) for sentence in split_sentences(text)
    ]
    word_counts = (
        max(sentence.count(b" ") + 1, len(sentence) // BYTES_PER_WORD)
        for sentence in normalized
    )
    word_offsets = list(accumulate(word_counts, initial=0))
    for first in (index for index, sentence in enumerate(normalized) if sentence):
        default_end = max(
            first + sentence_count,
            bisect_left(word_offsets, word_offsets[first] + min_words),
        )
        long_end = bisect_left(word_offsets, word_offsets[first] + long_words)
        for end in (
            (long_end, default_end) if long_end < default_end else (default_end,)
        ):
            if end <= len(normalized):
                yield xxhash.xxh3_128_digest(
                    b" ".join(normalized[first:end])
                ), first, end - 1


def _extract_hashes(
    texts: DataFrame, hash_fn: Callable[..., Iterable[tuple]], *extra_columns: str
) -> DataFrame:
    """Apply ``hash_fn`` to the non-key columns and return a row per hash, with its position and ``extra_columns``.

    ``is_echo`` flags a hash already seen at another position in the same document.
    """
    input_columns = [name for name in texts.columns if name not in DOCUMENT_KEY]
    value_columns = [*POSITION_COLUMNS, *extra_columns]

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(byte_lengths(batch["text"])):
                rows, hashes, metadata = batch[chunk], [], []
                for index, values in enumerate(
                    zip(*(to_list(rows[name]) for name in input_columns))
                ):
                    seen: dict[bytes, int] = {}
                    for span in hash_fn(*values):
                        digest, first = span[0], span[1]
                        hashes.append(digest)
                        metadata += index, seen.setdefault(digest, first) != first
                        metadata += span[1:]
                index, is_local_repeat, *columns = (
                    np.fromiter(metadata, np.int64)
                    .reshape(-1, 2 + len(value_columns))
                    .T
                )
                high, low = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2).T
                keys = {name: rows[name].take(index) for name in DOCUMENT_KEY}
                yield pa.record_batch(
                    keys
                    | dict(
                        zip(value_columns, columns),
                        high=high,
                        low=low,
                        is_echo=is_local_repeat > 0,
                    )
                )

    long_fields = ", ".join(
        f"{name} long" for name in [*DOCUMENT_KEY, *value_columns, *HASH_COLUMNS]
    )
    return texts.mapInArrow(hash_batches, f"{long_fields}, is_echo boolean")


def _remove_spans(
    text: str | None, spans: Iterable[dict] | None
) -> tuple[str | None, int, int, int]:
    """Remove ``spans`` and their trailing whitespace, and return the remaining text and ``COUNT_COLUMNS`` values."""
    if spans is None:
        return None, 0, 0, 0
    sentence_offsets = list(accumulate(map(len, split_sentences(text)), initial=0))
    word_offsets = [*word_starts(text), len(text)]
    in_span, in_window = np.zeros((2, len(text)), bool)
    for span in spans:
        mask, offsets = (
            (in_window, word_offsets)
            if span["in_words"]
            else (in_span, sentence_offsets)
        )
        mask[offsets[span["first"]] : offsets[span["last"] + 1]] = True
    keep_mask = ~(in_span | in_window)
    bounds = np.flatnonzero(np.diff(keep_mask, prepend=False, append=False)).tolist()
    remaining_text = "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    is_sentence_removed = ~np.logical_or.reduceat(keep_mask, sentence_offsets[:-1])
    return (
        remaining_text,
        int(is_sentence_removed.sum()),
        len(text) - len(remaining_text),
        int((in_window & ~in_span).sum()),
    )
