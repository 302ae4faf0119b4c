"""A blocked Bloom filter of fixed size, built by Spark and tested in tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 18
SHIFTS = (24, 36, 48)


class HashFilter:
    """Answers whether a 64-bit hash may be in a set.

    A hash sets three bits of one 64-bit word. There are ``words`` words (a
    power of two, 2 MB by default) whatever the size of the set: a larger set
    gives more false hits, never a miss.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def build(cls, hashes: DataFrame, words: int = WORDS) -> HashFilter:
        """The filter of a DataFrame's only column, of longs. Each task sets
        its own bits; the driver receives at most ``words`` rows."""
        h = F.col(hashes.columns[0])
        bits = None
        for shift in SHIFTS:
            bit = F.call_function("shiftleft", F.lit(1).cast("long"),
                                  F.shiftright(h, shift).bitwiseAND(F.lit(63)).cast("int"))
            bits = bit if bits is None else bits.bitwiseOR(bit)
        rows = (hashes.where(h.isNotNull()).groupBy(h.bitwiseAND(F.lit(words - 1)).alias("word"))
                .agg(F.bit_or(bits).alias("bits")).toArrow())
        table = np.zeros(words, np.int64)
        table[rows["word"].to_numpy()] = rows["bits"].to_numpy()
        return cls(table)

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """For each hash (int64), whether all of its bits are set."""
        found = self.table[hashes & (len(self.table) - 1)]
        hit = np.ones(len(hashes), np.int64)
        for shift in SHIFTS:
            hit &= found >> (hashes >> shift & 63)
        return hit.astype(bool)
