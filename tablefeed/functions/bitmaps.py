"""Bitmaps that store sets of offsets as 64-bit words.

Offsets are dense, so grouping by word with ``bit_or`` deduplicates them and shrinks the data by up to
64x before the shuffle. It also bounds the size of each group, regardless of partition size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 6
WORD_SIZE = 1 << WORD_BITS


def word_index(offset: Column | str) -> Column:
    """Return the index of the word that contains ``offset``."""
    return F.shiftright(offset, WORD_BITS)


def word_start_offset(word_idx: Column | str) -> Column:
    """Return the first offset covered by the word at ``word_idx``."""
    return F.shiftleft(word_idx, WORD_BITS)


def bit_mask(offset: Column) -> Column:
    """Return a mask with only the bit for ``offset`` set."""
    return _shift_left(1, offset)


def lower_bits_mask(offset: Column) -> Column:
    """Return a mask of all bits below ``offset`` within its word."""
    return F.bitwise_not(_shift_left(-1, offset))


def bits_after(word_idx: Column, offset: Column) -> Column:
    """Return a mask of the bits in word ``word_idx`` that represent offsets greater than ``offset``."""
    return (
        F.when(word_idx > word_index(offset), -1)
        .when(word_idx == word_index(offset), _shift_left(-2, offset))
        .otherwise(0)
    )


def count_bits_after(word_idx: Column, bits: Column, offset: Column) -> Column:
    """Count the set bits in a word that represent offsets greater than ``offset``."""
    return F.bit_count(bits.bitwiseAND(bits_after(word_idx, offset)))


def explode_set_bits(df: DataFrame, bits: Column) -> DataFrame:
    """Return one row per set bit in ``bits``, with its zero-based index in the ``position`` column."""
    positions = F.explode(F.sequence(F.lit(0), F.lit(WORD_SIZE - 1)))
    return df.withColumn("position", positions).filter(
        F.getbit(bits, F.col("position")) == 1
    )


def highest_bit(bits: Column) -> Column:
    """Return the position of the highest set bit, or null if no bits are set."""
    return F.when(bits != 0, F.length(F.bin(bits)) - 1)


def _shift_left(value: int, offset: Column) -> Column:
    position = offset.bitwiseAND(WORD_SIZE - 1).cast("int")
    return F.call_function("shiftleft", F.lit(value).cast("long"), position)
