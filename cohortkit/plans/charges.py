"""Medical charges around metastatic onset."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.money import parse_charge
from cohortkit.operators.cohort import PATIENT, SERVICE_DATE
from cohortkit.plans.sql_common import COHORT_CTE, MET_CTE, with_ctes
from cohortkit.plans.therapy import metastatic_onset

PERIOD_DAYS, PERIODS = 30, 12   # length of a period; periods on each side of the onset
ONSET_YEARS = (2015, 2022)      # with a full year of deliveries before and after


def current_claims(claims: DataFrame) -> DataFrame:
    """One dated row for each claim number: of its latest delivery, the first line."""
    latest = Window.partitionBy("vendor_claim_number").orderBy(F.desc("vendor_received_date"), F.desc("vendorfilename"), "service_number")
    return claims.where(F.col(SERVICE_DATE).isNotNull()).withColumn("_row", F.row_number().over(latest)).where("_row = 1").drop("_row")


def charges_around_metastasis(claims: DataFrame, cohort_lines: DataFrame) -> DataFrame:
    """Claims of any diagnosis and their charges per 30 days, from a year before to a year
    after each patient's metastatic onset.

    A claim counts once, as last delivered; a charge that can't be read adds nothing.
    ``charge_per_patient`` divides by all patients with an onset in ``ONSET_YEARS``, with or
    without claims.  Periods without claims are listed; without patients there are no rows.
    """
    onset = metastatic_onset(cohort_lines).where(F.year("metastatic_date").between(*ONSET_YEARS))
    delivered = claims.select(PATIENT, SERVICE_DATE, "vendor_claim_number", "vendor_received_date", "vendorfilename", "service_number",
                              "total_claim_charge_amount_vendor")
    period = F.floor(F.datediff(SERVICE_DATE, "metastatic_date") / PERIOD_DAYS).cast("int")
    charged = current_claims(delivered).join(onset, PATIENT).select(
        period.alias("period"), parse_charge("total_claim_charge_amount_vendor").alias("charge")).groupBy("period").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("charge").alias("charge"))
    every = cohort_lines.sparkSession.range(-PERIODS, PERIODS, numPartitions=1).select(F.col("id").cast("int").alias("period"))
    total = F.coalesce("charge", F.lit(0)).cast("decimal(38,2)")
    return every.withColumn("patients", onset.select(F.count(F.lit(1))).scalar()).where("patients > 0").join(charged, "period", "left").select(
        "period", F.coalesce("claims", F.lit(0)).alias("claims"), total.alias("total_charge"),
        (total.cast("double") / F.col("patients")).alias("charge_per_patient"))


CHARGES_AROUND_METASTASIS_SQL = with_ctes(
    COHORT_CTE, MET_CTE,
    "o AS (SELECT patient_id, min(service_from_date) AS onset FROM met WHERE patient_id IS NOT NULL GROUP BY 1 "
    "HAVING year(min(service_from_date)) BETWEEN 2015 AND 2022)",
    "c AS (SELECT patient_id, service_from_date, trim(total_claim_charge_amount_vendor, ' ') AS charge FROM medical_claims "
    "WHERE service_from_date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY vendor_claim_number "
    "ORDER BY vendor_received_date DESC, vendorfilename DESC, service_number) = 1)",
    "s AS (SELECT CAST(floor((service_from_date - onset) / 30) AS INTEGER) AS period, count(*) AS claims, "
    r"sum(CASE WHEN regexp_full_match(charge, '\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?') "
    "THEN CAST(replace(replace(charge, '$', ''), ',', '') AS DECIMAL(38,2)) END) AS total FROM c JOIN o USING (patient_id) GROUP BY 1)",
) + (
    "SELECT CAST(p.period AS INTEGER) AS period, coalesce(claims, 0) AS claims, CAST(coalesce(total, 0) AS DECIMAL(38,2)) AS total_charge, "
    "CAST(coalesce(total, 0) AS DOUBLE) / (SELECT count(*) FROM o) AS charge_per_patient "
    "FROM range(-12, 12) p(period) LEFT JOIN s USING (period) WHERE EXISTS (SELECT 1 FROM o)"
)
