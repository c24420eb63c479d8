"""Spans of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def disjoint_spans(spans: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """``keys``, ``start`` and ``end`` of spans without the days that earlier ones cover.

    A span runs from its ``start`` to the day before its ``end``; one that has no days of its
    own is left out.  Spans are first reduced to the longest per start, so a key holds at
    most one row per calendar day when it is sorted, however many spans repeat.
    """
    longest = spans.groupBy(*keys, start).agg(F.max(end).alias(end))
    earlier = Window.partitionBy(*keys).orderBy(start).rowsBetween(Window.unboundedPreceding, -1)
    return longest.withColumn(start, F.greatest(F.col(start), F.max(end).over(earlier))).where(F.col(start) < F.col(end))


def days_covered(spans: DataFrame, keys: list[str], start: str, end: str, name: str = "covered_days") -> DataFrame:
    """Per ``keys``: the days that lie in at least one span, each counted once.

    A span runs from its ``start`` to the day before its ``end``; one that ends no later
    than it starts has no days.  Spans are first reduced to the longest per start, so a key
    holds at most one row per calendar day when it is sorted, however many spans repeat.
    """
    longest = spans.groupBy(*keys, start).agg(F.max(end).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy(start).rowsBetween(Window.unboundedPreceding, -1)
    added = F.greatest(F.lit(0), F.datediff("_end", F.greatest(F.col(start), F.max("_end").over(earlier))))
    return longest.withColumn("_days", added).groupBy(*keys).agg(F.sum("_days").cast("int").alias(name))
