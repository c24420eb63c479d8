"""Kaplan-Meier survival estimate from per-subject times and event indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kaplan_meier(subjects: DataFrame, time: str = "months", event: str = "event") -> DataFrame:
    """One row per time with events or censorings: at_risk, events, censored, survival.

    ``subjects`` holds one row per subject with an integer ``time`` and ``event`` 1 for
    an event, 0 for a censoring.  The per-subject rows are reduced to one row per time
    value before the ordered window, which therefore holds a few hundred rows at most.
    """
    per_time = subjects.groupBy(F.col(time).alias("months")).agg(
        F.sum(F.col(event)).cast("long").alias("events"),
        F.sum(1 - F.col(event)).cast("long").alias("censored"),
    )
    later = Window.orderBy(F.desc("months")).rowsBetween(Window.unboundedPreceding, 0)
    upto = Window.orderBy("months").rowsBetween(Window.unboundedPreceding, 0)
    with_risk = per_time.withColumn("at_risk", F.sum(F.col("events") + F.col("censored")).over(later))
    factor = F.lit(1.0) - F.col("events").cast("double") / F.col("at_risk").cast("double")
    return with_risk.select(
        F.col("months").cast("int").alias("months"),
        F.col("at_risk").cast("long").alias("at_risk"),
        "events",
        "censored",
        F.product(factor).over(upto).alias("survival"),
    )
