"""Pack documents into fixed-length training sequences using shortest-pack-first histogram packing.

The algorithm follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
The driver holds only the length histogram and the packing patterns, both bounded by the sequence length.
Token ids are stored in a binary column as little-endian uint32, the format that data loaders read.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import compress, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.integers import integer_divide
from tablefeed.llm.arrays import (
    binary_array,
    byte_buffers,
    byte_lengths,
    list_offsets,
    slices,
    to_list,
)
from tablefeed.llm.stages import stage
from tablefeed.llm.texts import text_or_empty
from tablefeed.llm.tokenizer import WordEncoder, read_tokenizer, split_spaced_words
from tablefeed.plans import lookup, with_position

ID_BYTES = 4
CACHED_WORDS = 2**19
CACHED_WORD_BYTES = 64
LOT_COLUMNS = ["length", "first_rank", "count", "skipped"]
SLOT_COLUMNS = [
    *LOT_COLUMNS,
    "taken",
    "first_place",
    "first_sequence",
    "copies",
    "first_offset",
]


class PackingPattern(NamedTuple):
    """A layout shared by a number of sequences, given as ordered (length, copies) pairs."""

    used: int
    pieces: tuple[tuple[int, int], ...]
    sequences: int

    def adding(self, length: int, copies: int, sequences: int) -> PackingPattern:
        *prefix, last = self.pieces or [(length, 0)]
        suffix = (
            [(length, last[1] + copies)]
            if last[0] == length
            else [last, (length, copies)]
        )
        return PackingPattern(
            self.used + length * copies, (*prefix, *suffix), sequences
        )


class PackingPlan(NamedTuple):
    """Packing patterns and the ordered splits they require, each as (length, head length, piece count)."""

    patterns: list[PackingPattern]
    cuts: list[tuple[int, int, int]]


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it into pieces of ``capacity`` tokens plus a remainder.

    Returns doc_id, start (the piece's token offset in the document), length, doc_tokens and ids. A null or
    empty text yields only ``end_id``. Duplicate rows are chunked independently and other columns are dropped.
    Empty input produces an empty result.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(read_tokenizer(tokenizer_path))
    # Each Python worker reuses its copy of a broadcast variable, so this cache persists across tasks.
    word_cache = sc.broadcast({})

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _CachingEncoder(
            WordEncoder(tokenizer_broadcast.value), word_cache.value
        )
        for batch in batches:
            for part in slices(byte_lengths(batch["text"])):
                yield _build_piece_batch(
                    batch["doc_id"][part],
                    *encoder.encode(batch["text"][part]),
                    end_id,
                    capacity,
                )

    texts_df = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts_df.mapInArrow(
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack(
    df: DataFrame, capacity: int = 2048, max_padding: float | None = None
) -> DataFrame:
    """Assign each piece a ``sequence_id``, contiguous from 0, and an ``offset`` within that sequence.

    ``df`` must have doc_id, start and a ``length`` from 1 to ``capacity``; other lengths raise ``ValueError``.
    Pieces of equal length are assigned in order of doc_id and start, so the result does not depend on
    partitioning. Duplicate rows each get their own position, payload columns are shuffled once, and empty
    input produces an empty result.

    With ``max_padding``, padding is limited to that fraction of the sequences, plus one, for any length distribution.
    A piece that fits in no sequence is then split into rows, each with its own start, length, ids and ids_crc32.
    """
    sort_keys = [F.col("length").cast("long"), "doc_id", "start"]
    staged_df = stage(
        df.select(
            *sort_keys,
            F.monotonically_increasing_id().alias("serial"),
            F.struct("*").alias("row"),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(staged_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    plan = plan_patterns(histogram, capacity, max_padding)
    ranked_df = with_position(
        staged_df.drop("row"), ["length"], ["doc_id", "start", "serial"], "rank"
    )
    rank_offset = F.col("rank") - F.col("first_rank")
    copies = F.col("copies")
    slot_index = F.col("first_place") + rank_offset
    assignments_df = (
        lookup(
            ranked_df,
            df.sparkSession.createDataFrame(_build_slot_table(histogram, plan)),
            ["length"],
        )
        .filter((rank_offset >= 0) & (rank_offset < F.col("count")))
        .select(
            "serial",
            "skipped",
            "taken",
            (F.col("first_sequence") + integer_divide(slot_index, copies)).alias(
                "sequence_id"
            ),
            (F.col("first_offset") + slot_index % copies * F.col("taken")).alias(
                "offset"
            ),
        )
    )
    payload = {
        name: F.col("row")[name]
        for name in df.columns
        if name.lower() not in ("sequence_id", "offset")
    }
    columns = [
        value.alias(name)
        for name, value in (
            _sliced_piece_columns(payload) if plan.cuts else payload
        ).items()
    ]
    return (
        staged_df.select("serial", "row")
        .join(assignments_df, "serial")
        .select(*columns, "sequence_id", "offset")
    )


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, max_padding: float | None = None
) -> PackingPlan:
    """Assign pieces, longest first, to the shortest open pack with room, opening new packs as needed.

    Once ``max_padding`` allows no more packs, a piece is split to fill the shortest pack and its remainder is
    returned to the histogram. Each step updates a whole pattern, and each length adds at most three patterns.
    """
    pending = Counter(histogram)
    patterns = []
    splits = []
    total_tokens = sum(length * count for length, count in histogram.items())
    pack_budget = (
        total_tokens
        if max_padding is None
        else math.ceil(total_tokens / (capacity * (1 - max_padding)))
    )

    def extend_shortest(length: int, count: int) -> int:
        shortest = heapq.heappop(patterns)
        num_assigned = min(count, shortest.sequences)
        heapq.heappush(patterns, shortest.adding(length, 1, num_assigned))
        if num_assigned < shortest.sequences:
            heapq.heappush(
                patterns, shortest._replace(sequences=shortest.sequences - num_assigned)
            )
        return num_assigned

    for length in range(capacity, 0, -1):
        count, per_pack = pending[length], capacity // length
        while count and patterns and patterns[0].used + length <= capacity:
            count -= extend_shortest(length, count)
        # No existing pack has room, so fill each new pack with this length before opening another.
        full_packs, remainder = divmod(min(count, pack_budget * per_pack), per_pack)
        for copies, sequences in ((per_pack, full_packs), (remainder, 1)):
            if copies and sequences:
                heapq.heappush(
                    patterns, PackingPattern(0, (), 0).adding(length, copies, sequences)
                )
                count, pack_budget = count - copies * sequences, pack_budget - sequences
        while count:
            head_length = capacity - patterns[0].used
            num_assigned = extend_shortest(head_length, count)
            splits.append((length, head_length, num_assigned))
            count -= num_assigned
            pending[length - head_length] += num_assigned
    return PackingPlan(sorted(patterns, reverse=True), splits)


def _build_slot_table(histogram: Mapping[int, int], plan: PackingPlan) -> pa.Table:
    """Build a lookup table of the rank ranges assigned to each length in each pattern, with their start positions.

    A rank range covers consecutive pieces of one original length, excluding the tokens skipped by earlier splits.
    """
    rank_ranges = defaultdict(
        list, {length: [(length, 0, count, 0)] for length, count in histogram.items()}
    )

    def take_ranges(length: int, count: int) -> Iterator[tuple[int, int, int, int]]:
        while count:
            original_length, rank, size, skipped = rank_ranges[length].pop()
            if size > count:
                rank_ranges[length].append(
                    (original_length, rank + count, size - count, skipped)
                )
            yield original_length, rank, min(size, count), skipped
            count -= min(size, count)

    for length, head_length, count in plan.cuts:
        for *rank_range, skipped in take_ranges(length, count):
            rank_ranges[head_length].append((*rank_range, skipped))
            rank_ranges[length - head_length].append(
                (*rank_range, skipped + head_length)
            )
    rows, first_sequence = [], 0
    for pattern in plan.patterns:
        offset = 0
        for length, copies in pattern.pieces:
            slot_index = 0
            for original_length, rank, count, skipped in take_ranges(
                length, copies * pattern.sequences
            ):
                rows.append(
                    (
                        original_length,
                        rank,
                        count,
                        skipped,
                        length,
                        slot_index,
                        first_sequence,
                        copies,
                        offset,
                    )
                )
                slot_index += count
            offset += length * copies
        first_sequence += pattern.sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(SLOT_COLUMNS)).T),
        names=SLOT_COLUMNS,
    )


def _sliced_piece_columns(columns: dict[str, Column]) -> dict[str, Column]:
    """Return column expressions for the slice of a piece assigned to its slot."""
    skipped = F.col("skipped").cast("int")
    taken = F.col("taken").cast("int")
    sliced = {
        "start": columns["start"] + skipped,
        "length": F.least(columns["length"], taken),
    }
    if "ids" in columns:
        sliced["ids"] = F.substring(
            columns["ids"], skipped * ID_BYTES + 1, taken * ID_BYTES
        )
        sliced["ids_crc32"] = F.crc32(sliced["ids"])
    return {name: sliced.get(name, value) for name, value in columns.items()}


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, end_id: int, capacity: int
) -> pa.RecordBatch:
    ids = np.insert(ids, offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    start = (
        np.arange(len(doc_index)) - (np.cumsum(piece_counts) - piece_counts)[doc_index]
    ) * capacity
    length = np.minimum(doc_lengths[doc_index] - start, capacity)
    id_bytes = binary_array(
        ids.view(np.uint8), np.append(0, np.cumsum(length)) * ID_BYTES
    )
    columns = dict(
        start=start, length=length, doc_tokens=doc_lengths[doc_index], ids=id_bytes
    )
    return pa.record_batch({"doc_id": doc_ids.take(doc_index), **columns})


class _CachingEncoder:
    """Encodes texts word by word, storing the token ids of short words in a bounded ``cache``.

    On overflow the newer half is evicted, since the most frequent words tend to be seen first.
    """

    def __init__(self, encoder: WordEncoder, cache: dict[str, bytes]):
        self._encoder, self._known = encoder, cache

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        words, word_offsets = split_spaced_words(texts)
        dict_encoded = words.dictionary_encode()
        cached = pa.array(
            list(map(self._known.get, to_list(dict_encoded.dictionary))), pa.binary()
        )
        misses = np.flatnonzero(cached.is_null().to_numpy(zero_copy_only=False))
        encodings = pa.concat_arrays(
            [cached.fill_null(b""), self._learn(dict_encoded.dictionary.take(misses))]
        )
        positions = np.arange(len(cached), dtype=np.int32)
        positions[misses] = len(cached) + np.arange(len(misses))
        data, offsets = byte_buffers(
            encodings.take(positions.take(dict_encoded.indices.to_numpy()))
        )
        return data.view("<u4"), offsets[word_offsets] // ID_BYTES

    def _learn(self, words: pa.Array) -> pa.Array:
        strings = to_list(words)
        ids = self._encoder.encode(strings)
        encoded = binary_array(
            ids.flatten().to_numpy().astype("<u4").view(np.uint8),
            list_offsets(ids) * ID_BYTES,
        )
        is_short = byte_lengths(words) <= CACHED_WORD_BYTES
        self._known.update(compress(zip(strings, to_list(encoded)), is_short.tolist()))
        if len(self._known) > CACHED_WORDS:
            oldest_entries = dict(islice(self._known.items(), CACHED_WORDS // 2))
            self._known.clear()
            self._known.update(oldest_entries)
        return encoded
