"""Integer sets encoded as bitmaps of 64-bit words, which `bit_or` can partially aggregate before a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_index(value: Column) -> Column:
    """Return the index of the 64-bit word that contains the integer's bit."""
    return F.shiftright(value, 6)


def bit_mask(value: Column) -> Column:
    """Return the mask for the integer's bit within its word."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )


def members(word_idx: Column, bits: Column) -> Column:
    """Decode a word into an ascending array of the integers whose bits are set."""
    bit_positions = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda pos: F.bit_get(bits, pos) == 1
    )
    return F.transform(bit_positions, lambda pos: word_idx * 64 + pos)
