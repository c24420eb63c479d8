"""Follow-up of patients: enrollment before diagnosis, missing or thin therapy, timelines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.cohort import PATIENT, SERVICE_DATE, distinct_patients, first_dates, metastatic_filter
from cohortkit.operators.skew import keep_matching_spread
from cohortkit.operators.spans import days_covered
from cohortkit.operators.therapy import BRAND, FILL_DATE, first_fills
from cohortkit.plans.sql_common import COHORT_CTE, FILLS_CTE, FIRST_CTE, MET_CTE, with_ctes

DATA_END = dt.date(2023, 12, 31)    # last day that deliveries cover
YEAR = 365                          # days of a therapy's first year
LOOKBACK_MONTHS = 6


def therapy_days_covered(fills: DataFrame, data_end: dt.date = DATA_END) -> DataFrame:
    """Adherence per patient and therapy: days of the first year on which a fill's supply
    lasts.  A fill covers its own date and the days after it; overlapping supply isn't
    carried over.  First years that end after ``data_end`` are left out."""
    starts = first_fills(fills).select(PATIENT, "therapy", "first_fill_date").where(
        F.date_add("first_fill_date", YEAR - 1) <= F.lit(data_end))
    supply = F.greatest(F.lit(0), F.least(F.coalesce("days_supply", F.lit(0)), F.lit(YEAR))).cast("int")
    given = fills.select(PATIENT, F.col(BRAND).alias("therapy"), FILL_DATE, F.date_add(FILL_DATE, supply).alias("until"))
    year_end = F.date_add("first_fill_date", YEAR)
    spans = given.join(starts, [PATIENT, "therapy"]).where(F.col(FILL_DATE) < year_end).withColumn("until", F.least("until", year_end))
    return days_covered(spans, [PATIENT, "therapy", "first_fill_date"], FILL_DATE, "until").withColumn(
        "covered_share", F.col("covered_days") / YEAR)


THERAPY_DAYS_COVERED_SQL = with_ctes(
    FILLS_CTE,
    "s AS (SELECT patient_id, ndc_proprietaryname AS therapy, min(date_of_service) AS first_fill_date FROM fills GROUP BY 1, 2 "
    "HAVING min(date_of_service) + 364 <= DATE '2023-12-31')",
    "d AS (SELECT s.*, unnest(range(0, 365)) AS k FROM s)",
) + (
    "SELECT patient_id, therapy, first_fill_date, CAST(count(*) FILTER (WHERE on_day) AS INTEGER) AS covered_days, "
    "count(*) FILTER (WHERE on_day) / 365.0::DOUBLE AS covered_share FROM (SELECT d.*, EXISTS (SELECT 1 FROM fills f "
    "WHERE f.patient_id = d.patient_id AND f.ndc_proprietaryname = d.therapy AND f.date_of_service <= d.first_fill_date + CAST(d.k AS INTEGER) "
    "AND f.date_of_service + CAST(f.days_supply AS INTEGER) > d.first_fill_date + CAST(d.k AS INTEGER)) AS on_day FROM d) GROUP BY 1, 2, 3"
)


def prescriber_therapy_starts(fills: DataFrame) -> DataFrame:
    """Patients whom each prescriber started on each therapy, and those of them who had no
    targeted therapy before that day.  Several prescribers on the first day each count."""
    earliest = F.min("first_fill_date").over(Window.partitionBy(PATIENT))  # one row per therapy
    starts = first_fills(fills).select(PATIENT, "therapy", "first_fill_date", (F.col("first_fill_date") == earliest).alias("first"))
    written = fills.select(PATIENT, F.col(BRAND).alias("therapy"), F.col(FILL_DATE).alias("first_fill_date"), "prescriber_ref").distinct()
    return written.join(starts, [PATIENT, "therapy", "first_fill_date"]).groupBy("prescriber_ref", "therapy").agg(
        F.count(F.lit(1)).alias("starts"), F.count_if("first").alias("first_therapy_starts"))


PRESCRIBER_THERAPY_STARTS_SQL = with_ctes(FILLS_CTE) + (
    "SELECT prescriber_ref, ndc_proprietaryname AS therapy, count(DISTINCT patient_id) AS starts, "
    "count(DISTINCT patient_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fills e WHERE e.patient_id = f.patient_id "
    "AND e.date_of_service < f.date_of_service)) AS first_therapy_starts FROM fills f "
    "WHERE NOT EXISTS (SELECT 1 FROM fills e WHERE e.patient_id = f.patient_id AND e.ndc_proprietaryname = f.ndc_proprietaryname "
    "AND e.date_of_service < f.date_of_service) GROUP BY 1, 2"
)


def untreated_metastatic_patients(cohort_lines: DataFrame, fills: DataFrame) -> DataFrame:
    """Metastatic patients, and those without any targeted-therapy fill, per year of onset
    and payer state (trimmed, upper case; blank is NULL) on the lines of that day."""
    lines = cohort_lines.where(metastatic_filter() & F.col(PATIENT).isNotNull() & F.col(SERVICE_DATE).isNotNull())
    state = F.upper(F.trim("vendor_payer_state"))
    days = lines.select(PATIENT, SERVICE_DATE, F.when(state != "", state).alias("state")).distinct()
    onset = days.join(first_dates(lines, name=SERVICE_DATE), [PATIENT, SERVICE_DATE])
    treated = distinct_patients(fills).withColumn("treated", F.lit(True))
    return onset.join(treated, PATIENT, "left").groupBy(F.year(SERVICE_DATE).alias("year"), "state").agg(
        F.count(F.lit(1)).alias("metastatic_patients"), F.count_if(F.col("treated").isNull()).alias("untreated_patients"))


UNTREATED_METASTATIC_PATIENTS_SQL = with_ctes(
    COHORT_CTE, MET_CTE, FILLS_CTE,
    "o AS (SELECT patient_id, min(service_from_date) AS d FROM met WHERE patient_id IS NOT NULL GROUP BY 1)",
) + (
    "SELECT CAST(year(o.d) AS INTEGER) AS year, nullif(upper(trim(m.vendor_payer_state)), '') AS state, "
    "count(DISTINCT o.patient_id) AS metastatic_patients, count(DISTINCT o.patient_id) FILTER (WHERE o.patient_id NOT IN "
    "(SELECT patient_id FROM fills)) AS untreated_patients FROM o JOIN met m ON m.patient_id = o.patient_id "
    "AND m.service_from_date = o.d GROUP BY 1, 2"
)


def new_patients_with_lookback(cohort_lines: DataFrame, enrollment: DataFrame, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Each patient's first diagnosis, with the days enrolled in the ``months`` before it.

    ``confirmed_new`` when enrolled on all of them: an earlier diagnosis would have been
    seen.  Open periods have no end; overlapping ones count once."""
    firsts = first_dates(cohort_lines, name="first_diagnosis_date").withColumn(
        "lookback_start", F.add_months("first_diagnosis_date", -months))
    periods = enrollment.where(F.col("enrolled_from").isNotNull() & (F.col("enrolled_to").isNull() | (F.col("enrolled_to") >= F.col("enrolled_from"))))
    spans = firsts.join(periods.select(PATIENT, "enrolled_from", "enrolled_to"), PATIENT).select(
        PATIENT, F.greatest("enrolled_from", "lookback_start").alias("start"),
        F.least(F.date_add("enrolled_to", 1), "first_diagnosis_date").alias("end")).where("start < end")
    enrolled = F.coalesce("enrolled_days", F.lit(0))
    return firsts.join(days_covered(spans, [PATIENT], "start", "end", "enrolled_days"), PATIENT, "left").select(
        PATIENT, "first_diagnosis_date", "lookback_start", enrolled.alias("enrolled_days"),
        (enrolled == F.datediff("first_diagnosis_date", "lookback_start")).alias("confirmed_new"))


NEW_PATIENTS_WITH_LOOKBACK_SQL = with_ctes(
    COHORT_CTE, FIRST_CTE,
    "s AS (SELECT patient_id, first_date, CAST(first_date - INTERVAL 6 MONTH AS DATE) AS back FROM firsts)",
    "d AS (SELECT s.*, unnest(range(0, first_date - back)) AS k FROM s)",
    "e AS (SELECT d.*, EXISTS (SELECT 1 FROM enrollment_periods p WHERE p.patient_id = d.patient_id "
    "AND back + CAST(k AS INTEGER) >= p.enrolled_from AND back + CAST(k AS INTEGER) <= coalesce(p.enrolled_to, DATE '9999-12-31')) AS held FROM d)",
) + (
    "SELECT patient_id, first_date AS first_diagnosis_date, back AS lookback_start, "
    "CAST(count(*) FILTER (WHERE held) AS INTEGER) AS enrolled_days, bool_and(held) AS confirmed_new FROM e GROUP BY 1, 2, 3"
)


def patient_timeline(claims: DataFrame, rx: DataFrame, patients: DataFrame) -> DataFrame:
    """Every medical claim line and pharmacy transaction of ``patients`` (``patient_id``;
    repeated and NULL ids do no harm), in one layout.  Undated and repeated rows stay."""
    chosen, none = distinct_patients(patients), F.lit(None).cast("string")
    medical = keep_matching_spread(claims, chosen, PATIENT).select(
        PATIENT, F.col(SERVICE_DATE).alias("event_date"), F.lit("medical").alias("source"), F.col("vendor_claim_number").alias("claim"),
        F.col("service_number").alias("line"), F.col("diagnosis_array").alias("diagnosis_codes"), "procedure_code",
        F.col(BRAND).alias("drug"), none.alias("claim_status"))
    codes = F.array_compact(F.array("diagnosis_code"))
    pharmacy = keep_matching_spread(rx, chosen, PATIENT).select(
        PATIENT, F.col(FILL_DATE).alias("event_date"), F.lit("pharmacy").alias("source"), F.col("claim_id").cast("string").alias("claim"),
        none.alias("line"), codes.alias("diagnosis_codes"), none.alias("procedure_code"), F.col(BRAND).alias("drug"), "claim_status")
    return medical.unionByName(pharmacy)


PATIENT_TIMELINE_SQL = (
    "WITH c AS (SELECT patient_id FROM patient_list WHERE list_name = 'chart_abstraction') "
    "SELECT patient_id, service_from_date AS event_date, 'medical' AS source, vendor_claim_number AS claim, service_number AS line, "
    "diagnosis_array AS diagnosis_codes, procedure_code, ndc_proprietaryname AS drug, NULL::VARCHAR AS claim_status "
    "FROM medical_claims WHERE patient_id IN (SELECT patient_id FROM c) UNION ALL "
    "SELECT patient_id, date_of_service, 'pharmacy', CAST(claim_id AS VARCHAR), NULL, "
    "CASE WHEN diagnosis_code IS NULL THEN CAST([] AS VARCHAR[]) ELSE [diagnosis_code] END, NULL, ndc_proprietaryname, claim_status "
    "FROM pharmacy_claims WHERE patient_id IN (SELECT patient_id FROM c)"
)
