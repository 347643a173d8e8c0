"""Compressed integer sequences that support vectorized random access without decompression."""

from __future__ import annotations

import numpy as np

# A value must fit in the eight-byte window starting at the byte that contains its first bit.
MAX_WIDTH = 57
# Lookup table for the position of a byte's nth set bit, indexed by 8 * byte + n.
SELECT_IN_BYTE = np.array(
    [sorted(range(8), key=lambda bit: ~byte >> bit & 1) for byte in range(256)],
    np.uint8,
).ravel()


class FixedWidthArray:
    """Bit-packed non-negative integers of fixed width, with a one-byte header that stores the width."""

    def __init__(self, data: np.ndarray):
        self.data, self.width = data, int(data[0])
        self._windows = np.ndarray(len(data) - 8, "<i8", data, offset=1, strides=1)

    @classmethod
    def of(cls, values: np.ndarray, width: int | None = None) -> FixedWidthArray:
        """Pack the low ``width`` bits of each value. The width defaults to the largest value's bit length."""
        width = int(values.max(initial=0)).bit_length() if width is None else width
        value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.packbits(
            np.unpackbits(value_bytes, axis=1, count=width, bitorder="little"),
            bitorder="little",
        )
        return cls(
            np.concatenate([np.array([width], np.uint8), bits, np.zeros(8, np.uint8)])
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.width
        return (self._windows[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self.width) - 1
        )


class BitSelectIndex:
    """Select index that finds the nth one or nth zero in a bit vector without copying it.

    Stores the cumulative count before each 64-bit word, and the word index of every 64th match as a search hint.
    """

    def __init__(self, bits: np.ndarray, of_ones: bool):
        self._words = bits.view("<u8")
        self._flip = np.uint64(0 if of_ones else 2**64 - 1)
        popcounts = np.bitwise_count(self._words)
        self._before = np.zeros(
            len(popcounts) + 1, np.min_scalar_type(64 * len(popcounts))
        )
        self._before[1:] = popcounts if of_ones else 64 - popcounts
        np.cumsum(self._before, out=self._before)
        sampled = np.arange(0, self._before[-1], 64, self._before.dtype)
        self._hints = np.searchsorted(self._before[1:], sampled, side="right").astype(
            np.min_scalar_type(len(popcounts))
        )

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        word_index = self._hints.take(ranks >> 6).astype(np.int64)
        cumulative = self._before[1:]
        ranks = ranks.astype(cumulative.dtype)
        for _ in range(3):
            word_index += cumulative.take(word_index) <= ranks
        unresolved = np.flatnonzero(cumulative.take(word_index) <= ranks)
        word_index[unresolved] = np.searchsorted(
            cumulative, ranks[unresolved], side="right"
        )
        word = self._words.take(word_index) ^ self._flip
        local_rank = (ranks - self._before.take(word_index)).astype(np.uint8)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for half_width, dtype in ((32, np.uint32), (16, np.uint16), (8, np.uint8)):
            low_count = np.bitwise_count(word.astype(dtype))
            is_upper = (local_rank >= low_count).view(np.uint8)
            shift = is_upper * np.uint8(half_width)
            word = (word >> shift).astype(dtype)
            local_rank = local_rank - low_count * is_upper
            bit_offset = bit_offset + shift
        return (word_index << 6) + (
            bit_offset + SELECT_IN_BYTE.take(word.astype(np.uint16) << 3 | local_rank)
        )


class EliasFano:
    """Elias-Fano encoding of an ascending sequence, using about 2 + log2(mean gap) bits per value.

    The low bits of each value are bit-packed. The high bits are stored in unary: value i sets bit
    high + i, so ones represent values and zeros terminate buckets of equal high bits. Loading a
    sequence does not decode it; it only counts the ones and zeros in each word.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self._low, self._high = FixedWidthArray(low), high
        self._ones = BitSelectIndex(high, of_ones=True)
        self._zeros = BitSelectIndex(high, of_ones=False)
        self._last_bucket = (
            8 * len(high) - int(np.bitwise_count(high.view("<u8")).sum()) - 1
        )

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        max_value = int(values.max(initial=0))
        width = min(
            max((max_value // max(len(values), 1)).bit_length() - 1, 0), MAX_WIDTH
        )
        unary = np.zeros(-(-((max_value >> width) + len(values) + 2) // 64) * 64, bool)
        unary[(values >> width) + np.arange(len(values))] = True
        return cls(
            FixedWidthArray.of(values, width).data,
            np.packbits(unary, bitorder="little"),
        )

    @property
    def parts(self) -> list[np.ndarray]:
        return [self._low.data, self._high]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._ones[positions] - positions) << self._low.width | self._low[
            positions
        ]

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first element >= each value, and whether it is an exact match."""
        bucket = np.minimum(values >> self._low.width, self._last_bucket)
        low_bits = values & ((1 << self._low.width) - 1)
        first, end = self._bounds(bucket)
        active = np.flatnonzero(first < end)
        lower = first[active]
        count = (end - first)[active]
        targets = low_bits[active]
        while len(active):
            half = count >> 1
            is_below = self._low[lower + half] < targets
            lower += is_below * (count - half)
            first[active] = lower
            unresolved = np.flatnonzero(half)
            active = active[unresolved]
            lower = lower[unresolved]
            count = half[unresolved]
            targets = targets[unresolved]
        return first, (first < end) & (self._low[first] == low_bits)

    def _bounds(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each bucket's start and end positions. Only buckets reaching a word boundary need a second select."""
        start_bit = (self._zeros[np.maximum(buckets - 1, 0)] + 1) * (buckets > 0)
        bit_offset = (start_bit & 63).astype(np.uint8)
        word = self._high.view("<u8").take(start_bit >> 6) >> bit_offset
        first = start_bit - buckets
        size = np.bitwise_count(word & ~(word + np.uint64(1)))
        end = first + size
        at_boundary = np.flatnonzero(bit_offset + size == 64)
        end[at_boundary] = self._zeros[buckets[at_boundary]] - buckets[at_boundary]
        return first, end
