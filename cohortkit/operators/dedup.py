"""Removal of repeated deliveries: exact copies and superseded versions of a claim line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.sieve import may_repeat, split


def distinct_rows(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct row, NULL equal to NULL, arrays compared element by element.

    Only rows that share their ``key`` with others are shuffled and compared, by all columns.
    Any columns will do as key; the default is all.
    """
    repeated, alone = split(may_repeat(df, key or df.columns))
    return alone.unionAll(repeated.distinct())


def latest_versions(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """One row per ``key``: the row that is greatest by ``order`` (then by all other
    columns, so exact repeats collapse and the choice never depends on input order).

    Rows alone with their key stay where they are.  The others go through a ``groupBy`` on
    the key with ``max`` over a struct: partial aggregation keeps only the best row per key
    and partition before the shuffle, so repeated keys do not pile up in one task.
    """
    repeated, alone = split(may_repeat(df, key))
    rest = [c for c in df.columns if c not in key and c not in order]
    ranked = F.struct(*[F.col(c) for c in [*order, *rest]])
    best = repeated.groupBy(*key).agg(F.max(ranked).alias("_best"))
    return alone.unionAll(best.select(*[F.col(c) if c in key else F.col(f"_best.{c}").alias(c) for c in df.columns]))
