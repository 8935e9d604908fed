"""Integer bitmaps stored as rows of 64-bit words, so ``bit_or`` can build them in a plain hash aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_SHIFT = 6


def word_index(number: Column | str) -> Column:
    """Return the index of the word that contains the bit for ``number``."""
    return F.shiftright(number, _WORD_SHIFT)


def bit_mask(number: Column | str) -> Column:
    """Return a mask with only the bit for ``number`` set."""
    return _shift_to_position(number, 1)


def bit_mask_from(number: Column | str) -> Column:
    """Return a mask with the bit for ``number`` and all higher bits in its word set."""
    return _shift_to_position(number, -1)


def set_bit_ranges(word_idx: Column, bits: Column) -> Column:
    """Return the contiguous integer ranges encoded in a word, as ordered ``first``/``last`` structs."""
    start_bits = bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))
    end_bits = bits.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bits, 1)))
    return F.zip_with(
        _set_bit_positions(word_idx, start_bits),
        _set_bit_positions(word_idx, end_bits),
        lambda first, last: F.struct(first.alias("first"), last.alias("last")),
    )


def _set_bit_positions(word_idx: Column, bits: Column) -> Column:
    offsets = F.filter(
        F.sequence(F.lit(0), F.lit((1 << _WORD_SHIFT) - 1)),
        lambda offset: F.getbit(bits, offset) == 1,
    )
    return F.transform(
        offsets, lambda offset: F.shiftleft(word_idx, _WORD_SHIFT) + offset
    )


def _shift_to_position(number: Column | str, bits: int) -> Column:
    offset = F.pmod(number, F.lit(1 << _WORD_SHIFT)).cast("int")
    return F.call_function("shiftleft", F.lit(bits).cast("bigint"), offset)
