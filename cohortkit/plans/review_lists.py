"""Membership of review lists over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.cohort import PATIENT


def list_membership_history(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Members of each list at the end of every month in which something was added or
    removed, who joined and left since the row before, and removals of patients never
    added to that list by then (``stray_removals``, repeats counted).

    A patient is on a list when their latest addition lies after their latest removal.
    Rows without a patient are ignored.  Each patient's rows are first reduced to one per
    month, and the running totals to one row per list and month.
    """
    days = added.select("list_name", PATIENT, F.col("added_on").alias("day"), F.lit(True).alias("adds")).unionByName(
        removed.select("list_name", PATIENT, F.col("removed_on").alias("day"), F.lit(False).alias("adds")))
    events = days.where(F.col(PATIENT).isNotNull() & F.col("day").isNotNull()).groupBy("list_name", PATIENT, "day").agg(
        F.max("adds").alias("adds"), F.count_if(~F.col("adds")).alias("removals"))
    so_far = Window.partitionBy("list_name", PATIENT).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    last_added = F.max(F.when(F.col("adds"), F.col("day"))).over(so_far)
    last_removed = F.max(F.when(F.col("removals") > 0, F.col("day"))).over(so_far)
    held = events.select("list_name", PATIENT, "day", F.trunc("day", "month").alias("month"),
                         F.coalesce((last_added > last_removed) | (last_added.isNotNull() & last_removed.isNull()), F.lit(False)).alias("member"),
                         F.when(last_added.isNull(), F.col("removals")).otherwise(0).alias("stray"))
    by_month = held.groupBy("list_name", PATIENT, "month").agg(F.max_by("member", "day").cast("int").alias("member"), F.sum("stray").alias("stray"))
    before = F.coalesce(F.lag("member").over(Window.partitionBy("list_name", PATIENT).orderBy("month")), F.lit(0))
    changes = by_month.withColumn("change", F.col("member") - before).groupBy("list_name", "month").agg(
        F.count_if(F.col("change") > 0).alias("joined"), F.count_if(F.col("change") < 0).alias("departed"), F.sum("stray").alias("stray_removals"))
    total = F.sum(F.col("joined") - F.col("departed")).over(Window.partitionBy("list_name").orderBy("month"))
    return changes.select("list_name", "month", total.alias("members"), "joined", "departed", "stray_removals")


LIST_MEMBERSHIP_HISTORY_SQL = """
WITH months AS (
    SELECT DISTINCT list_name, CAST(date_trunc('month', day) AS DATE) AS month FROM (
        SELECT list_name, patient_id, added_on AS day FROM patient_list
        UNION ALL SELECT list_name, patient_id, removed_on FROM patient_list_removals)
    WHERE patient_id IS NOT NULL AND day IS NOT NULL),
ends AS (SELECT *, month - 1 AS before, CAST(month + INTERVAL 1 MONTH AS DATE) - 1 AS day FROM months),
states AS (
    SELECT m.list_name, m.month, p.patient_id,
        (SELECT max(added_on) FROM patient_list a WHERE a.list_name = m.list_name AND a.patient_id = p.patient_id AND added_on <= m.day) AS a1,
        (SELECT max(removed_on) FROM patient_list_removals r WHERE r.list_name = m.list_name AND r.patient_id = p.patient_id AND removed_on <= m.day) AS r1,
        (SELECT max(added_on) FROM patient_list a WHERE a.list_name = m.list_name AND a.patient_id = p.patient_id AND added_on <= m.before) AS a0,
        (SELECT max(removed_on) FROM patient_list_removals r WHERE r.list_name = m.list_name AND r.patient_id = p.patient_id AND removed_on <= m.before) AS r0
    FROM ends m JOIN (SELECT DISTINCT list_name, patient_id FROM patient_list WHERE patient_id IS NOT NULL) p USING (list_name)),
members AS (
    SELECT list_name, month, a1 IS NOT NULL AND (r1 IS NULL OR r1 < a1) AS now, a0 IS NOT NULL AND (r0 IS NULL OR r0 < a0) AS earlier FROM states),
stray AS (
    SELECT list_name, CAST(date_trunc('month', removed_on) AS DATE) AS month, count(*) AS n FROM patient_list_removals r
    WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient_list a WHERE a.list_name = r.list_name
        AND a.patient_id = r.patient_id AND a.added_on <= r.removed_on) GROUP BY ALL)
SELECT list_name, month, count(*) FILTER (WHERE now) AS members, count(*) FILTER (WHERE now AND NOT earlier) AS joined,
    count(*) FILTER (WHERE earlier AND NOT now) AS departed, coalesce(any_value(n), 0) AS stray_removals
FROM months LEFT JOIN members USING (list_name, month) LEFT JOIN stray USING (list_name, month) GROUP BY 1, 2
"""
