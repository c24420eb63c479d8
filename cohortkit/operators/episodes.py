"""Episodes of care: runs of dated lines separated by gaps longer than a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def care_episodes(
    lines: DataFrame, gap_days: int = 90, patient: str = "patient_id", date: str = "service_from_date"
) -> DataFrame:
    """Per patient and episode: episode number, start and end date and line count.

    An episode starts at the first dated line and at every line more than ``gap_days``
    after the previous line.  Lines are first counted per ``(patient, date)``, so the
    ordered per-patient window sees at most one row per calendar day, however many
    lines a patient holds.
    """
    days = (
        lines.where(F.col(patient).isNotNull() & F.col(date).isNotNull())
        .groupBy(patient, date)
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    ordered = Window.partitionBy(patient).orderBy(date)
    starts = days.withColumn(
        "_start",
        F.when(
            F.coalesce(F.datediff(F.col(date), F.lag(date).over(ordered)) > gap_days, F.lit(True)),
            1,
        ).otherwise(0),
    )
    numbered = starts.withColumn(
        "episode",
        F.sum("_start").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).cast("int"),
    )
    return numbered.groupBy(patient, "episode").agg(
        F.min(date).alias("start_date"),
        F.max(date).alias("end_date"),
        F.sum("_lines").cast("long").alias("lines"),
    )
