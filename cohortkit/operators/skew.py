"""Skew-aware filtering join for raw lines against a list of keys.

One patient token can hold a tenth (or more) of all claim lines.  A plain shuffled semi
join on the patient id sends all of that token's lines to one task; adaptive skew-join
splitting does not apply when the key list comes out of an aggregation (its partitioning
already satisfies the join, so there is no bare shuffle stage to split).

Here the hot keys are found first: those with more rows than a task should hold.  Each hot
key's lines are spread over buckets of at most about that many rows by a deterministic hash
of the whole line (so a retried task sends every line to the same bucket again), and the
key list is replicated once per bucket for hot keys only.  The join then runs on
``(key, salt)``, and cold keys are joined exactly as before.  Each task holds its share of
the key list in memory and lets the lines pass by, instead of sorting these.

The list of hot keys is broadcast.  It has ``MOST_KEYS`` entries at most: from 100 billion
rows on, the bucket size grows with the data instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_ROWS = 1_000_000     # rows of one key in a task
MOST_KEYS = 100_000         # keys that can be hot


def salt_buckets(rows_per_key: Column, total: Column, bucket_rows: int = BUCKET_ROWS) -> Column:
    """Salt buckets of a key with more than ``bucket_rows`` of the ``total`` rows, else NULL
    (a cold key)."""
    limit = F.greatest(F.lit(bucket_rows), total / F.lit(MOST_KEYS))
    return F.when(rows_per_key > limit, F.ceil(rows_per_key / limit).cast("int"))


def hot_keys(rows: DataFrame, key: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Keys with more than ``bucket_rows`` rows, with their salt bucket count.

    The per-key counts are partially aggregated before their shuffle."""
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.select(key, salt_buckets(F.col("_rows"), total, bucket_rows).alias("_buckets")).where(
        F.col("_buckets").isNotNull()
    )


def semi_join_bucketed(rows: DataFrame, keyed: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is in ``keyed`` (one row per key, with ``_buckets`` set for
    hot keys and NULL for cold ones), joined on ``(key, salt)``.

    Only hot keys carry buckets, so the broadcast list of them is bounded by the
    hot-key rule.  Columns and multiplicities of ``rows`` are unchanged.
    """
    left, right = _salted(rows, keyed, key)
    return left.join(right.hint("shuffle_hash"), [key, "_salt"], "left_semi").select(*rows.columns)


def _salted(rows: DataFrame, keyed: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``_salt``: one bucket for each row, and every bucket for each key."""
    hot = F.broadcast(keyed.where(F.col("_buckets").isNotNull()).select(key, "_buckets"))
    marked = rows.join(hot, key, "left")
    salt = F.when(
        F.col("_buckets").isNotNull(),
        F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.col("_buckets")),
    ).otherwise(F.lit(0)).cast("int")
    left = marked.withColumn("_salt", salt).drop("_buckets")
    right = keyed.select(
        *(c for c in keyed.columns if c != "_buckets"),
        F.explode(
            F.when(F.col("_buckets").isNotNull(), F.sequence(F.lit(0), F.col("_buckets") - 1)).otherwise(
                F.array(F.lit(0))
            )
        ).alias("_salt"),
    )
    return left, right


def join_spread(rows: DataFrame, per_key: DataFrame, key: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``rows`` with the columns of ``per_key`` (one row per non-NULL key), an inner join in
    which the rows of hot keys are spread over salt buckets."""
    keyed = per_key.join(F.broadcast(hot_keys(rows, key, bucket_rows)), key, "left")
    left, right = _salted(rows, keyed, key)
    return left.join(right, [key, "_salt"]).select(*rows.columns, *(c for c in per_key.columns if c != key))


def keep_matching_spread(rows: DataFrame, keys: DataFrame, key: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``rows`` whose ``key`` appears in ``keys`` (a left semi join), with the rows of hot
    keys spread over salt buckets."""
    key_list = keys.select(key).where(F.col(key).isNotNull()).distinct()
    keyed = key_list.join(F.broadcast(hot_keys(rows, key, bucket_rows)), key, "left")
    return semi_join_bucketed(rows, keyed, key)
