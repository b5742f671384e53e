"""A blocked Bloom filter of built-in functions (Putze et al., 2007), to spare a join its shuffle.

However many values it holds, it has at most 2**18 rows of 64 bytes, so it can always be broadcast.
With ten million values, about one in 200 of all others passes; with more, more do.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 18
_WORDS_PER_BLOCK = 7


class BloomFilter:
    """Tells rows whose value may be among those of `members` from rows whose value is not.

    The values on both sides must have the same type. Null is a value like any other.
    """

    def __init__(self, members: DataFrame, value: str):
        block, bits = _hash_to_block_bits(value)
        words = (
            F.bit_or(bit).alias(f"sieve_word_{place}") for place, bit in enumerate(bits)
        )
        self._blocks = members.groupBy(block.alias("sieve_block")).agg(*words)

    def possible(self, rows: DataFrame, value: str) -> DataFrame:
        """All rows whose value is a member's, and a few others. No row is shuffled."""
        return self._joined(rows, value, "left_semi")

    def ruled_out(self, rows: DataFrame, value: str) -> DataFrame:
        """The rows that `possible` leaves out."""
        return self._joined(rows, value, "left_anti")

    def _joined(self, rows: DataFrame, value: str, how: str) -> DataFrame:
        block, bits = _hash_to_block_bits(value)
        own_block, *words = map(F.col, self._blocks.columns)
        are_set = [
            word.bitwiseAND(bit) != 0 for word, bit in zip(words, bits, strict=True)
        ]
        return rows.join(F.broadcast(self._blocks), [block == own_block, *are_set], how)


def _hash_to_block_bits(value: str) -> tuple[Column, list[Column]]:
    """The top of a value's hash picks its block, and each six lower bits one bit of a word."""
    hashed = F.xxhash64(value)
    places = (
        F.shiftrightunsigned(hashed, 6 * word).bitwiseAND(63)
        for word in range(_WORDS_PER_BLOCK)
    )
    bits = [
        F.call_function("shiftleft", F.expr("1L"), place.cast("int"))
        for place in places
    ]
    return F.shiftrightunsigned(hashed, 64 - BLOCK_BITS), bits
