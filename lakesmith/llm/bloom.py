"""A blocked Bloom filter as a small table, built and read by built-in functions.

Each key belongs to one 64-bit block and sets ``BITS`` bits there.  The table
has one row per block that holds a key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits set per key.
BITS = 4
#: Blocks per filter at most, so a broadcast holds 2**20 rows of two longs.
MAX_BLOCKS = 1 << 20
#: Keys per block aimed at: about 16 bits a key.
KEYS_PER_BLOCK = 4


def _mask(key: str) -> Column:
    """``BITS`` bits of a long, chosen by a second hash of the key."""
    h = F.xxhash64(F.col(key), F.lit("mask"))
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(h, 6 * i), F.lit(64)).cast("int"))
            for i in range(BITS)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


@dataclass(frozen=True)
class BlockedFilter:
    """``table`` has the columns ``_block`` and ``_bits``; ``blocks`` is the filter's size."""

    table: DataFrame
    blocks: int

    @classmethod
    def of(cls, keys: DataFrame, key: str) -> "BlockedFilter":
        """The filter of ``keys[key]``.

        Its size follows the number of keys up to ``MAX_BLOCKS``.  A fuller
        filter only lets more unlisted keys through; it never misses a listed one.
        """
        blocks = min(MAX_BLOCKS, 1 << (keys.count() // KEYS_PER_BLOCK).bit_length())
        block = F.pmod(F.xxhash64(F.col(key)), F.lit(blocks)).alias("_block")
        return cls(keys.groupBy(block).agg(F.bit_or(_mask(key)).alias("_bits")), blocks)

    def probe(self, df: DataFrame, key: str) -> DataFrame:
        """``df`` with ``possible``: false where ``key`` is NULL or surely not in the filter."""
        block = F.pmod(F.xxhash64(F.col(key)), F.lit(self.blocks))
        hit = F.col(key).isNotNull() & (F.col("_bits").bitwiseAND(_mask(key)) == _mask(key))
        return (df.withColumn("_block", block).join(F.broadcast(self.table), "_block", "left")
                .withColumn("possible", F.coalesce(hit, F.lit(False))).drop("_block", "_bits"))
