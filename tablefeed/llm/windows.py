"""Hashing of sliding word windows without emitting a row per word.

A window's anchor is its minimizer: the n-gram of ``ANCHOR_WORDS`` words with the lowest hash. Identical windows
have the same anchor at any position. Consecutive windows usually share an anchor and are grouped into a stretch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

WINDOW_WORDS = 51
ANCHOR_WORDS = 16
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
POSITION_MASK = np.uint64(2**32 - 1)


def stretches(text: str, width: int) -> Iterator[tuple[bytes, int, int, int]]:
    """Yield each stretch's hash, first and last word indices, and anchor hash.

    Each ``width``-word window belongs to exactly one stretch, except windows of a single repeated word.
    """
    words = text.encode().split()
    if len(words) < width:
        return
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    anchors = word_hashes
    for step in _doubling_shifts(ANCHOR_WORDS):
        anchors = (
            anchors[:-step] ^ (anchors[:-step] >> np.uint64(29))
        ) * HASH_MULTIPLIER + anchors[step:]
    # Pack the position into the low bits so that the sliding minimum also gives the argmin.
    minimizers = (anchors & ~POSITION_MASK) | np.arange(len(anchors), dtype=np.uint64)
    for step in _doubling_shifts(width - ANCHOR_WORDS + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    positions = (minimizers & POSITION_MASK).astype(np.int64)
    change_counts = np.concatenate(
        ([0], np.cumsum(word_hashes[1:] != word_hashes[:-1]))
    )
    positions[change_counts[width - 1 :] == change_counts[: len(positions)]] = -1
    starts = [0, *(np.flatnonzero(positions[1:] != positions[:-1]) + 1).tolist()]
    anchor_positions = positions[starts]
    ends = [*starts[1:], len(positions)]
    for first, end, position, anchor in zip(
        starts,
        ends,
        anchor_positions.tolist(),
        anchors.view(np.int64)[anchor_positions].tolist(),
    ):
        if position >= 0:
            last = end + width - 2
            yield xxhash.xxh3_128_digest(
                b" ".join(words[first : last + 1])
            ), first, last, anchor


def windows(
    text: str, within: Iterable[dict], width: int
) -> Iterator[tuple[bytes, int, int]]:
    """Yield the hash and the first and last word indices of each window in the stretches given by ``within``."""
    words = text.encode().split()
    for start, last in sorted(
        (stretch["first"], stretch["last"]) for stretch in within
    ):
        for first in range(start, last - width + 2):
            end = first + width
            yield xxhash.xxh3_128_digest(b" ".join(words[first:end])), first, end - 1


def word_starts(text: str) -> list[int]:
    """Return the character offset of each word. Words are delimited by ASCII whitespace."""
    code_points = np.frombuffer(f" {text}".encode("utf-32-le"), "<u4")
    is_space = (code_points == 32) | ((code_points >= 9) & (code_points <= 13))
    return np.flatnonzero(is_space[:-1] & ~is_space[1:]).tolist()


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts at which to combine an array with itself so that each element aggregates ``width`` elements."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2
