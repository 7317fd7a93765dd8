"""Blocked all-pairs scoring.

Exact similarity over every pair of items is quadratic work.  Instead of a
Cartesian join that would materialise every pair as a row, items are hashed
into ``n`` blocks and each row is sent to the ``n`` block pairs (lo, hi) that
contain its block.  One Arrow-batched pandas task then scores a whole pair of
blocks with matrix products and emits only the pairs that survive (a
threshold or a local top-k).  Memory per task is bounded by the block size;
the replication factor is ``n``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papergraph.session import ship_package


def block_count(n_items: int, block_size: int) -> int:
    return max(1, math.ceil(n_items / max(1, block_size)))


def block_of(key: Column, n_blocks: int) -> Column:
    """Stable block number of a key."""
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")


def to_block_pairs(df: DataFrame, key: str, n_blocks: int) -> DataFrame:
    """Replicate each row to every block pair that holds its block.

    Adds ``__block`` (the row's own block) and the pair ``__lo``, ``__hi``.
    A row of block b meets block x in pair (min(b, x), max(b, x)); for x = b
    it is sent once.
    """
    ship_package(df.sparkSession)
    blk = block_of(F.col(key), n_blocks)
    with_block = df.withColumn("__block", blk)
    partners = F.sequence(F.lit(0), F.lit(n_blocks - 1))
    out = with_block.withColumn("__partner", F.explode(partners))
    return (out.withColumn("__lo", F.least("__block", "__partner"))
            .withColumn("__hi", F.greatest("__block", "__partner"))
            .drop("__partner"))


def split_sides(pdf):
    """The two sides of one block-pair group as (side_a, side_b, same_block)."""
    lo = int(pdf["__lo"].iloc[0])
    hi = int(pdf["__hi"].iloc[0])
    side_a = pdf[pdf["__block"] == lo]
    side_b = pdf[pdf["__block"] == hi]
    return side_a, side_b, lo == hi
