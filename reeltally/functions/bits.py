"""Bitsets of small integers (slots), stored as 64-bit words that can be merged with ``bit_or``."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, bitwise_not, call_function, col, floor, lit

WORD_BITS = 64


def _shift_left(word: int, num_bits: Column) -> Column:
    return call_function("shiftleft", lit(word).cast("long"), num_bits.cast("int"))


def slot_to_word_and_mask(slot_col: str = "slot") -> list[Column]:
    """Return a slot's word index as ``word`` and its bitmask within that word as ``taken``."""
    word_index = floor(col(slot_col) / WORD_BITS)
    return [
        word_index.alias("word"),
        _shift_left(1, col(slot_col) % WORD_BITS).alias("taken"),
    ]


def bit_to_slot(bit_index: Column) -> Column:
    """Convert a bit index within the row's ``word`` to a slot."""
    return col("word") * WORD_BITS + bit_index


def count_set_bits_below(bitmask: Column, bit_index: Column) -> Column:
    """Count the set bits in ``bitmask`` at positions below ``bit_index``."""
    return bit_count(bitmask.bitwiseAND(bitwise_not(_shift_left(-1, bit_index))))
