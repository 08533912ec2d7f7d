"""A blocked Bloom filter made of Spark's bitmap functions.

A 64-bit hash belongs to one block, which one bitmap holds, and sets two bits
there.  Testing a hash is a join with the bitmaps and needs no other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 32768  # what one value of the bitmap functions holds
BITS_PER_HASH = 16
#: Blocks of a filter at most, which makes it 256 MB; a fuller filter lets more pass and misses none.
MAX_BLOCKS = 65536


def blocks_for(hashes: int) -> int:
    return max(1, min(MAX_BLOCKS, hashes * BITS_PER_HASH // BLOCK_BITS + 1))


def places(h: Column, blocks: int) -> tuple[Column, list[Column]]:
    """The block of a hash and its bits there."""
    return F.pmod(h, F.lit(blocks)), [F.shiftrightunsigned(h, shift).bitwiseAND(BLOCK_BITS - 1) for shift in (49, 34)]


def bitmaps(bits: DataFrame) -> DataFrame:
    """(block, bitmap) of the filter with these bits set, from `bits(block, bit)`."""
    return bits.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap")).checkpoint()


def _is_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce((byte / F.pow(F.lit(2), bit % 8)).cast("int") % 2 == 1, F.lit(False))


def with_test(rows: DataFrame, h: Column, filter: DataFrame, blocks: int, name: str) -> DataFrame:
    """`rows` with a column that says whether the filter may hold the hash `h`.

    Rows stay where they are: the filter is broadcast, of `MAX_BLOCKS` bitmaps at most.
    """
    block, (first, second) = places(h, blocks)
    joined = rows.join(F.broadcast(filter), block == filter["block"], "left")
    return joined.select(*(rows[c] for c in rows.columns), (_is_set(filter["bitmap"], first) & _is_set(filter["bitmap"], second)).alias(name))
