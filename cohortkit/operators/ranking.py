"""Ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import run_dir


def rank_in_groups(rows: DataFrame, groups: list[str], order: str, name: str = "rank") -> DataFrame:
    """``rows`` numbered from 1 in each group, by ``order`` (no value twice in a group).

    A window over a group would sort it in one task.  Instead the rows are dealt into
    ranges over all tasks and written that way; each range numbers its own rows, after
    those that earlier ranges hold of the same group.  Ranges follow the data, so large
    groups lie in many of them, and losing an executor doesn't move a row to another one.
    """
    path = run_dir(rows.sparkSession, "ranked")
    rows.repartitionByRange(*groups, order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    dealt = rows.sparkSession.read.parquet(path)
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_rows"))  # a row per group and range
    before = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    own = F.row_number().over(Window.partitionBy(*groups, "_range").orderBy(order))
    same = [F.col(f"own.{c}").eqNullSafe(F.col(f"before.{c}")) for c in [*groups, "_range"]]
    return dealt.withColumn("_own", own).alias("own").join(before.alias("before"), same).select(
        *(F.col(f"own.{c}") for c in rows.columns), (F.col("_own") + F.col("_before")).alias(name))
