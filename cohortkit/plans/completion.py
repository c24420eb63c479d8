"""How many claims recent months will have once late deliveries are in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.cohort import SERVICE_DATE
from cohortkit.plans.sql_common import COHORT_CTE, with_ctes

CUTOFF = dt.date(2020, 12, 1)   # the last month whose deliveries count as known


def _month(date: str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def estimated_final_claims(lines: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Claims per service month as known at the end of ``cutoff``'s month, as expected in the
    end, and as delivered in the end.

    Earlier months tell by how much claims grow with each month of delay; a recent month's
    claims grow by the factors of the months still to come.  A claim counts once, in the
    month of its first dated line.
    """
    last = cutoff.year * 12 + cutoff.month - 1
    claims = lines.where(F.col(SERVICE_DATE).isNotNull() & F.col("vendor_claim_number").isNotNull()).groupBy("vendor_claim_number").agg(
        F.min(SERVICE_DATE).alias("first"), F.min("vendor_received_date").alias("received"))
    waited = _month("received") - _month("first")
    counts = claims.select(_month("first").alias("month"), F.when(waited < 0, 0).otherwise(waited).alias("delay")).where(
        F.col("month") <= last).groupBy("month", "delay").agg(F.count(F.lit(1)).alias("claims"))

    # From here on there is a row for each month and delay at most, whatever the number of claims.
    every = counts.groupBy("month").agg(F.sum("claims").alias("delivered")).withColumn("delay", F.explode(F.sequence(F.lit(0), last - F.col("month"))))
    by_delay = Window.partitionBy("month").orderBy("delay")
    known = every.join(counts, ["month", "delay"], "left").withColumn("known", F.coalesce(F.sum("claims").over(by_delay), F.lit(0)))
    before = F.lag("known").over(by_delay)
    growth = known.withColumn("before", before).where("delay > 0").groupBy("delay").agg(
        F.when(F.sum("before") > 0, F.sum("known") / F.sum("before")).otherwise(1.0).alias("growth"))
    ahead = growth.select((F.col("delay") - 1).alias("delay"), F.product("growth").over(Window.orderBy(F.desc("delay"))).alias("ahead"))
    return known.where(F.col("delay") == last - F.col("month")).join(ahead, "delay", "left").select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("service_month"), F.col("known").alias("known_claims"),
        (F.col("known") * F.coalesce("ahead", F.lit(1.0))).alias("estimated_claims"), F.col("delivered").alias("delivered_claims"))


ESTIMATED_FINAL_CLAIMS_SQL = with_ctes(
    COHORT_CTE,
    "c AS (SELECT date_trunc('month', min(service_from_date))::DATE AS s, greatest(0, datediff('month', min(service_from_date), "
    "min(vendor_received_date))) AS d FROM cohort WHERE service_from_date IS NOT NULL GROUP BY vendor_claim_number)",
    "m AS (SELECT s, datediff('month', s, DATE '2020-12-01') AS age, count(*) AS delivered FROM c WHERE s <= DATE '2020-12-01' GROUP BY ALL)",
    "k AS (SELECT s, age, delivered, u.d, (SELECT count(*) FROM c WHERE c.s = m.s AND c.d <= u.d) AS known FROM m, LATERAL (SELECT unnest(range(0, age + 1)) AS d) u)",
    "g AS (SELECT b.d, CASE WHEN sum(a.known) > 0 THEN sum(b.known) / sum(a.known)::DOUBLE ELSE 1 END AS growth "
    "FROM k a JOIN k b ON a.s = b.s AND b.d = a.d + 1 GROUP BY 1)",
) + (
    "SELECT s AS service_month, known AS known_claims, known * coalesce((SELECT product(growth) FROM g WHERE g.d > k.age), 1)::DOUBLE AS estimated_claims, "
    "delivered AS delivered_claims FROM k WHERE d = age"
)
