"""Exact discrete quantiles per group from value frequencies.

The values are first counted per ``(group, value)``, so the window that accumulates
them holds one row per distinct value of a group (for month gaps, a few hundred at most)
whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def discrete_quantiles(
    df: DataFrame, group: str, value: str, percents: Sequence[int], prefix: str = "p"
) -> DataFrame:
    """Per group: ``patients`` (rows with a non-NULL value) and, per integer percent q,
    the smallest value v such that at least q% of the group's rows have a value <= v."""
    freq = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(group)
    cum = freq.select(
        group,
        value,
        F.sum("_n").over(upto).alias("_cum"),
        F.sum("_n").over(whole).alias("_total"),
    )
    aggs = [F.first("_total").alias("patients")] + [
        F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * q, F.col(value))).alias(f"{prefix}{q}")
        for q in percents
    ]
    return cum.groupBy(group).agg(*aggs)
