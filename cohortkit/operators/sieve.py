"""Which rows may have a key of a list, told without moving the rows.

Claim lines are wide, and a shuffle of all their columns costs many times what the table
takes in files.  Often only a few lines need to meet others.  A bit table of hashed keys,
never larger than some 40 MB, goes to all tasks and finds them: it misses no row whose key
is listed, and lets a few others through.  An exact step then works on those.

Each key sets one bit in each of a few words, and a row passes only if all of its bits are
set.  So it lets through less than one in a hundred others up to ten million keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 19     # the table has at most 2 ** 19 rows
WORDS = 4           # of 64 bits in each row
MAYBE = "__maybe"


def _marked(rows: DataFrame, hashes: DataFrame, key: Sequence[str]) -> DataFrame:
    key_hash = F.col("__hash")
    block = F.shiftrightunsigned(key_hash, 64 - BLOCK_BITS).alias("__block")
    places = {f"__bits{k}": F.shiftrightunsigned(key_hash, 6 * k).bitwiseAND(F.lit(63)).cast("int") for k in range(WORDS)}
    table = hashes.groupBy(block).agg(
        *(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias(bits) for bits, place in places.items()))
    found = rows.withColumn("__hash", F.xxhash64(*key)).select("*", block).join(F.broadcast(table), "__block", "left")
    all_set = reduce(and_, (F.getbit(bits, place) == 1 for bits, place in places.items()))
    return found.select(*(F.col(c) for c in rows.columns), F.coalesce(all_set, F.lit(False)).alias(MAYBE))


def may_match(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """``rows`` with ``MAYBE``: true for all whose ``on`` columns are in ``keys``, and few others."""
    return _marked(rows, keys.select(F.xxhash64(*on).alias("__hash")), on)


def may_repeat(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """``rows`` with ``MAYBE``: true for all that share their ``key`` with another row, and few others."""
    counts = rows.groupBy(F.xxhash64(*key).alias("__hash")).agg(F.count(F.lit(1)).alias("__rows"))
    return _marked(rows, counts.where("__rows > 1"), key)


def split(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that may be meant, and the rest, both without ``MAYBE``."""
    return marked.where(F.col(MAYBE)).drop(MAYBE), marked.where(~F.col(MAYBE)).drop(MAYBE)
