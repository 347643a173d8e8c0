"""Tokenize blocks of texts, extract their distinct n-grams, and assign each n-gram to a shard."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablefeed.llm.arrays import (
    byte_lengths,
    dense_ranks,
    list_offsets,
    lengths_to_offsets,
    pack_integers,
    runs,
    slices,
    to_list,
    unpack_integers,
)
from tablefeed.llm.ngram_trie import RARE_WORD_OFFSET, assign_word_ids

BLOCK_BYTES = 4 << 20
# Key of the end-of-text token. Also used as left padding before a text's first word.
END_TOKEN = 0
HOT_CONTEXTS = 2**16
# Maximum number of messages that a block or relay partitions its n-grams into, per n-gram length.
FAN_OUT = 128
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class CommonWords(NamedTuple):
    """Lookup table of the most frequent words: sorted hashes and their 1-based frequency ranks."""

    hashes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray) -> CommonWords:
        ranks = np.argsort(np.lexsort((hashes, -counts))) + 1
        order = np.argsort(hashes)
        return cls(
            np.append(END_TOKEN, hashes[order]), np.append(END_TOKEN, ranks[order])
        )

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        # Search in sorted order for better CPU cache locality.
        order = np.argsort(hashes)
        positions = np.empty(len(hashes), np.int64)
        positions[order] = np.searchsorted(self.hashes, hashes[order], side="right") - 1
        return np.where(self.hashes[positions] == hashes, self.ranks[positions], hashes)


class HashedTexts(NamedTuple):
    """Dictionary-encoded texts: distinct word hashes, each word's index into them, and the word count per text."""

    hashes: np.ndarray
    words: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedTexts:
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = word_lists.flatten()
        is_word = byte_lengths(words) > 0
        encoded = words.filter(is_word).dictionary_encode()
        vocab = to_list(encoded.dictionary.cast(pa.large_binary()))
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        ) >> np.uint64(2)
        sizes = np.diff(lengths_to_offsets(is_word)[list_offsets(word_lists)])
        return cls(
            hashes.astype(np.int64) + RARE_WORD_OFFSET,
            encoded.indices.to_numpy(),
            sizes,
        )

    @classmethod
    def unpack(cls, parts: Sequence[bytes]) -> HashedTexts:
        return cls(np.frombuffer(parts[0], "<i8"), *map(unpack_integers, parts[1:]))

    def pack(self) -> list[bytes]:
        return [
            self.hashes.astype("<i8").tobytes(),
            pack_integers(self.words),
            pack_integers(self.sizes),
        ]


class Block(NamedTuple):
    """Tokenized texts: sorted distinct token keys, each token's index into them, and the token count per text."""

    keys: np.ndarray
    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: HashedTexts, common_words: CommonWords) -> Block:
        keys, inverse = np.unique(
            np.append(common_words.keys(texts.hashes), END_TOKEN), return_inverse=True
        )
        return cls(
            keys,
            np.insert(inverse[texts.words], np.cumsum(texts.sizes), inverse[-1]),
            texts.sizes + 1,
        )

    def grams(self, length: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the sorted distinct n-grams as key columns, and the index of the n-gram ending at each token."""
        distinct, inverse = distinct_rows(self._windows(length), len(self.keys))
        return [self.keys[column] for column in distinct], inverse

    def counted_grams(self, length: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the same n-grams as ``grams``, with counts. Needs only a plain sort, so it is several times faster."""
        if length == 1:
            return [self.keys], np.bincount(self.tokens, minlength=len(self.keys))
        base = len(self.keys)
        contexts, inverse = distinct_rows(self._windows(length)[:-1], base)
        composite_keys, counts = np.unique(
            inverse * base + self.tokens, return_counts=True
        )
        context_ids, last_tokens = np.divmod(composite_keys, base)
        return [
            *(self.keys[column[context_ids]] for column in contexts),
            self.keys[last_tokens],
        ], counts

    def _windows(self, length: int) -> list[np.ndarray]:
        """Return the n-gram ending at each token, as columns. Each text is left-padded with the end token."""
        columns = [self.tokens]
        starts = lengths_to_offsets(self.sizes)[:-1]
        while len(columns) < length:
            columns.insert(0, np.roll(columns[0], 1))
            columns[0][starts] = 0
        return columns


def split_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[part]
        for batch in batches
        for part in slices(byte_lengths(batch["text"]), BLOCK_BYTES)
    )


def distinct_rows(
    columns: Sequence[np.ndarray], base: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows and inverse indices for columns of dense ids in ``range(base)``."""
    distinct, inverse = [], columns[0]
    for column in columns[1:]:
        composite_keys, inverse = dense_ranks(inverse * base + column)
        prefix = composite_keys // base
        distinct = [
            *([prev_column[prefix] for prev_column in distinct] or [prefix]),
            composite_keys - prefix * base,
        ]
    return distinct or [np.arange(base)], inverse


def hot_context_ids(grams: Sequence[np.ndarray]) -> np.ndarray:
    """Return an id below ``HOT_CONTEXTS`` for each n-gram whose context has only top-ranked words, otherwise -1."""
    base = int(HOT_CONTEXTS ** (1 / max(len(grams) - 1, 1)))
    context_ids = np.zeros(len(grams[0]), np.int64)
    is_hot = np.ones(len(grams[0]), bool)
    for keys in grams[:-1]:
        context_ids = context_ids * base + np.minimum(keys, base)
        is_hot &= keys < base
    return np.where(is_hot, context_ids, -1)


def distinct_grams(grams: Sequence[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows and inverse indices for arbitrary key columns."""
    if len(grams) == 1:
        keys, inverse = dense_ranks(grams[0])
        return [keys], inverse
    rare_hashes, columns = assign_word_ids(grams)
    distinct, inverse = distinct_rows(columns, RARE_WORD_OFFSET + len(rare_hashes))
    for ids in distinct:
        rare_indices = np.flatnonzero(ids >= RARE_WORD_OFFSET)
        ids[rare_indices] = rare_hashes[ids[rare_indices] - RARE_WORD_OFFSET]
    return distinct, inverse


def hop_spans(num_shards: int) -> list[int]:
    """Return the number of adjacent shards that share a message at each hop. The last hop targets single shards."""
    num_hops = next(n for n in count(1) if FAN_OUT**n >= num_shards)
    fan_out = next(n for n in count(1) if n**num_hops >= num_shards)
    return [fan_out**hop for hop in reversed(range(num_hops))]


def group_by_shard(
    grams: Sequence[np.ndarray], num_shards: int, span: int = 1
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition n-grams by context, returning (first shard, n-gram indices) per group of ``span`` shards.

    Only hot contexts are spread across multiple shards, by salting them with the n-gram's last word.
    """
    hashes = np.zeros(len(grams[0]), np.uint64)
    for keys in [*grams[:-1], np.where(hot_context_ids(grams) >= 0, grams[-1], 0)]:
        hashes = (
            hashes ^ keys.view(np.uint64) ^ hashes >> np.uint64(29)
        ) * HASH_MULTIPLIER
    shard_ids = ((hashes >> np.uint64(32)) % np.uint64(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )
    shard_ids = shard_ids // span * span
    order = np.argsort(shard_ids, kind="stable")
    starts, _ = runs(shard_ids[order])
    return zip(shard_ids[order[starts]].tolist(), np.split(order, starts[1:]))


def pack_grams(grams: Sequence[np.ndarray]) -> list[bytes]:
    """Serialize sorted n-grams compactly, delta-encoding the first column."""
    return [
        pack_integers(column) for column in (np.diff(grams[0], prepend=0), *grams[1:])
    ]


def unpack_grams(parts: Sequence[bytes]) -> list[np.ndarray]:
    deltas, *other_columns = map(unpack_integers, parts)
    return [np.cumsum(deltas), *other_columns]
