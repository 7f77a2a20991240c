"""A bounded-size Bloom filter that uses built-in Spark functions to prune non-matching rows before a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.session import materialize

# The filter has at most 2**21 rows of 64 bits, regardless of how many hashes are inserted.
_SLOT_BITS = 21


class BloomFilter:
    """A probabilistic set of 64-bit hashes.

    The false positive rate is about 1 in 100 at five million members, and 1 in 6 at 33 million.
    """

    def __init__(self, members: DataFrame, hash_col: Column):
        slots = members.groupBy(_slot_index(hash_col).alias("slot")).agg(
            F.bit_or(_bit_mask(hash_col)).alias("taken")
        )
        self._slots = materialize(slots)

    def admitted(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Return the rows whose hash may be in the set."""
        return self._join(df, hash_col, "left_semi")[0]

    def rejected(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Return the rows whose hash is definitely not in the set."""
        return self._join(df, hash_col, "left_anti")[0]

    def marked(self, df: DataFrame, hash_col: Column, output_col: str) -> DataFrame:
        """Add ``output_col`` to a batch or streaming DataFrame, flagging the rows whose hash may be in the set."""
        joined, might_contain = self._join(df, hash_col, "left")
        return joined.select(df["*"], might_contain.alias(output_col))

    def _join(
        self, df: DataFrame, hash_col: Column, how: str
    ) -> tuple[DataFrame, Column]:
        slots = self._slots.toDF("slot", "taken")
        mask = _bit_mask(hash_col)
        join_condition = (slots["slot"] == _slot_index(hash_col)) & (
            slots["taken"].bitwiseAND(mask) == mask
        )
        return (
            df.join(F.broadcast(slots), join_condition, how),
            slots["slot"].isNotNull(),
        )


def _slot_index(hash_col: Column) -> Column:
    return F.shiftrightunsigned(hash_col, 64 - _SLOT_BITS)


def _bit_mask(hash_col: Column) -> Column:
    bit_positions = (
        F.shiftright(hash_col, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
        for pos in bit_positions
    )
    return first_bit.bitwiseOR(second_bit)
