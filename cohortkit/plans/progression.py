"""Progression from first diagnosis to metastasis, and the patient funnel.

Almost everything here derives from one per-patient summary of the cohort lines
(``operators.cohort.patient_summary``): a single shuffle on the patient id, with
partial aggregation before it.  No join of two per-patient aggregates is needed,
because the first date is the minimum over all cohort lines and the metastatic date
the minimum over a subset of them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.codes import METASTATIC
from cohortkit.functions.dates import completed_months
from cohortkit.operators.cohort import (
    PATIENT,
    SERVICE_DATE,
    first_date_lines,
    is_metastatic,
    metastatic_on_first_date,
    patient_summary,
    progression_rows,
)
from cohortkit.operators.episodes import care_episodes as _care_episodes
from cohortkit.operators.exclusion import not_in
from cohortkit.operators.quantiles import discrete_quantiles
from cohortkit.operators.survival import kaplan_meier
from cohortkit.plans.sql_common import (
    COHORT_CTE,
    FIRST_CTE,
    MET_CTE,
    METASTATIC_IN,
    PROGRESSION_CTE,
    months_sql,
    with_ctes,
)

FUNNEL_STAGES = (
    (1, "cohort"),
    (2, "metastatic"),
    (3, "not_metastatic_at_first_diagnosis"),
    (4, "progressed_after_six_months"),
)


def progression_table(cohort_lines: DataFrame, codes: Iterable[str] = METASTATIC) -> DataFrame:
    """Per patient: first-diagnosis date, earliest metastatic date and completed months."""
    return progression_rows(patient_summary(cohort_lines, codes))


PROGRESSION_TABLE_SQL = with_ctes(COHORT_CTE, FIRST_CTE, MET_CTE, PROGRESSION_CTE) + (
    "SELECT * FROM progression"
)


def progression_over_months(intervals: DataFrame, months: int = 6) -> DataFrame:
    """One row: patients whose gap is strictly above ``months`` completed months."""
    return intervals.agg(
        F.count_distinct(F.when(F.col("month_difference") > months, F.col(PATIENT))).alias("patients")
    )


PROGRESSION_OVER_MONTHS_SQL = with_ctes(COHORT_CTE, FIRST_CTE, MET_CTE, PROGRESSION_CTE) + (
    "SELECT count(DISTINCT patient_id) AS patients FROM progression WHERE month_difference > 6"
)


def metastatic_at_first_diagnosis(summary: DataFrame) -> DataFrame:
    """One row: patients with a metastatic line dated on their first cohort date."""
    return summary.agg(F.count_if(metastatic_on_first_date(summary)).alias("patients"))


METASTATIC_AT_FIRST_DIAGNOSIS_SQL = with_ctes(COHORT_CTE, FIRST_CTE, MET_CTE) + (
    "SELECT count(DISTINCT m.patient_id) AS patients FROM met m JOIN firsts f "
    "ON m.patient_id = f.patient_id AND m.service_from_date = f.first_date"
)


def _funnel_counts(summary: DataFrame, months: int) -> list[F.Column]:
    met = F.col("has_metastatic")
    gap = completed_months("first_date", "metastatic_date")
    return [
        F.count(F.lit(1)),
        F.count_if(met),
        F.count_if(met & ~metastatic_on_first_date(summary)),
        F.count_if(F.coalesce(gap > months, F.lit(False))),
    ]


def patient_funnel(summary: DataFrame, months: int = 6) -> DataFrame:
    """Patients left at each step: cohort, metastatic, not metastatic at first diagnosis,
    progressed after more than ``months`` completed months.  Always four rows."""
    counts = _funnel_counts(summary, months)
    one_row = summary.agg(*[c.alias(f"s{step}") for c, (step, _) in zip(counts, FUNNEL_STAGES)])
    steps = F.array(
        *[
            F.struct(
                F.lit(step).cast("int").alias("step"),
                F.lit(stage).alias("stage"),
                F.col(f"s{step}").cast("long").alias("patients"),
            )
            for step, stage in FUNNEL_STAGES
        ]
    )
    return one_row.select(F.inline(steps))


PATIENT_FUNNEL_SQL = with_ctes(
    COHORT_CTE,
    FIRST_CTE,
    MET_CTE,
    PROGRESSION_CTE,
    "pats AS (SELECT DISTINCT patient_id FROM cohort WHERE patient_id IS NOT NULL)",
    "mets AS (SELECT DISTINCT patient_id FROM met WHERE patient_id IS NOT NULL)",
    "at_first AS (SELECT DISTINCT m.patient_id FROM met m JOIN firsts f "
    "ON m.patient_id = f.patient_id AND m.service_from_date = f.first_date)",
) + (
    "SELECT 1 AS step, 'cohort' AS stage, (SELECT count(*) FROM pats) AS patients "
    "UNION ALL SELECT 2, 'metastatic', (SELECT count(*) FROM mets) "
    "UNION ALL SELECT 3, 'not_metastatic_at_first_diagnosis', "
    "(SELECT count(*) FROM mets WHERE patient_id NOT IN (SELECT patient_id FROM at_first)) "
    "UNION ALL SELECT 4, 'progressed_after_six_months', "
    "(SELECT count(*) FROM progression WHERE month_difference > 6)"
)


def funnel_by_first_year(summary: DataFrame, months: int = 6) -> DataFrame:
    """The funnel per calendar year of each patient's first date."""
    c = _funnel_counts(summary, months)
    return (
        summary.where(F.col("first_date").isNotNull())
        .groupBy(F.year("first_date").alias("year"))
        .agg(
            c[0].alias("cohort_patients"),
            c[1].alias("metastatic_patients"),
            c[2].alias("not_metastatic_at_first"),
            c[3].alias("progressed_patients"),
        )
    )


FUNNEL_BY_FIRST_YEAR_SQL = with_ctes(
    COHORT_CTE,
    FIRST_CTE,
    MET_CTE,
    "m AS (SELECT patient_id, min(service_from_date) AS met_date FROM met "
    "WHERE patient_id IS NOT NULL GROUP BY 1)",
) + (
    "SELECT CAST(year(f.first_date) AS INTEGER) AS year, count(*) AS cohort_patients, "
    "count(m.patient_id) AS metastatic_patients, "
    "count(CASE WHEN m.patient_id IS NOT NULL AND (m.met_date IS NULL OR m.met_date <> f.first_date) "
    "THEN 1 END) AS not_metastatic_at_first, "
    f"count(CASE WHEN {months_sql('f.first_date', 'm.met_date')} > 6 THEN 1 END) AS progressed_patients "
    "FROM firsts f LEFT JOIN m ON f.patient_id = m.patient_id GROUP BY 1"
)


def month_gap_distribution(intervals: DataFrame) -> DataFrame:
    """Patients per completed-month gap, over progression rows with a gap."""
    return (
        intervals.where(F.col("month_difference").isNotNull())
        .groupBy("month_difference")
        .agg(F.count(F.lit(1)).alias("patients"))
    )


MONTH_GAP_DISTRIBUTION_SQL = with_ctes(COHORT_CTE, FIRST_CTE, MET_CTE, PROGRESSION_CTE) + (
    "SELECT month_difference, count(*) AS patients FROM progression "
    "WHERE month_difference IS NOT NULL GROUP BY 1"
)


def progression_gap_quantiles(intervals: DataFrame, percents=(25, 50, 75)) -> DataFrame:
    """Exact quartiles of the month gap by year of first diagnosis."""
    by_year = intervals.select(
        F.year("first_diagnosis_date").alias("year"), F.col("month_difference")
    )
    q = discrete_quantiles(by_year, "year", "month_difference", percents)
    return q.select(
        "year",
        F.col("patients").cast("long").alias("patients"),
        *[F.col(f"p{p}").cast("decimal(38,2)").alias(f"p{p}") for p in percents],
    )


PROGRESSION_GAP_QUANTILES_SQL = with_ctes(
    COHORT_CTE,
    FIRST_CTE,
    MET_CTE,
    PROGRESSION_CTE,
    "g AS (SELECT CAST(year(first_diagnosis_date) AS INTEGER) AS year, month_difference AS v, "
    "row_number() OVER (PARTITION BY year(first_diagnosis_date) ORDER BY month_difference) AS r, "
    "count(*) OVER (PARTITION BY year(first_diagnosis_date)) AS n "
    "FROM progression WHERE month_difference IS NOT NULL)",
) + (
    "SELECT year, max(n) AS patients, "
    "min(CASE WHEN r * 100 >= n * 25 THEN v END) AS p25, "
    "min(CASE WHEN r * 100 >= n * 50 THEN v END) AS p50, "
    "min(CASE WHEN r * 100 >= n * 75 THEN v END) AS p75 FROM g GROUP BY year"
)


def progression_over_days(
    cohort_lines: DataFrame, days: int = 180, codes: Iterable[str] = METASTATIC
) -> DataFrame:
    """Patients whose first metastatic line is more than ``days`` after their first
    non-metastatic line (secondary code NULL or outside ``codes``)."""
    met = is_metastatic(codes)
    per_patient = (
        cohort_lines.where(F.col(PATIENT).isNotNull())
        .groupBy(PATIENT)
        .agg(
            F.min(F.when(~met, F.col(SERVICE_DATE))).alias("start"),
            F.min(F.when(met, F.col(SERVICE_DATE))).alias("onset"),
        )
    )
    return per_patient.where(F.datediff("onset", "start") > days).select(PATIENT)


PROGRESSION_OVER_DAYS_SQL = with_ctes(COHORT_CTE) + (
    "SELECT patient_id FROM (SELECT patient_id, "
    f"min(CASE WHEN coalesce(diagnosis_code_2 IN ({METASTATIC_IN}), false) THEN NULL ELSE service_from_date END) AS s, "
    f"min(CASE WHEN diagnosis_code_2 IN ({METASTATIC_IN}) THEN service_from_date END) AS o "
    "FROM cohort WHERE patient_id IS NOT NULL GROUP BY 1) WHERE date_diff('day', s, o) > 180"
)


def unlisted_metastatic_patients(summary: DataFrame, listed: DataFrame) -> DataFrame:
    """One row: unlisted patients metastatic on their first date (SQL ``NOT IN`` on the list)."""
    at_first = summary.where(metastatic_on_first_date(summary)).select(PATIENT)
    return not_in(at_first, PATIENT, listed).agg(F.count_distinct(PATIENT).alias("patients"))


UNLISTED_METASTATIC_PATIENTS_SQL = with_ctes(COHORT_CTE, FIRST_CTE, MET_CTE) + (
    "SELECT count(DISTINCT m.patient_id) AS patients FROM met m JOIN firsts f "
    "ON m.patient_id = f.patient_id AND m.service_from_date = f.first_date "
    "WHERE m.patient_id NOT IN (SELECT patient_id FROM patient_list)"
)


def time_to_metastasis_curve(summary: DataFrame) -> DataFrame:
    """Kaplan-Meier share of patients still free of metastasis by months since first diagnosis.

    Event: the earliest dated metastatic line.  Patients never metastatic are censored at
    their last dated cohort line; those whose metastatic lines are all undated are left out.
    """
    subjects = summary.where(
        F.col("first_date").isNotNull()
        & (F.col("metastatic_date").isNotNull() | ~F.col("has_metastatic"))
    ).select(
        F.when(
            F.col("metastatic_date").isNotNull(), completed_months("first_date", "metastatic_date")
        )
        .otherwise(completed_months("first_date", "last_date"))
        .alias("months"),
        F.when(F.col("metastatic_date").isNotNull(), 1).otherwise(0).alias("event"),
    )
    return kaplan_meier(subjects)


TIME_TO_METASTASIS_CURVE_SQL = with_ctes(
    COHORT_CTE,
    FIRST_CTE,
    MET_CTE,
    "s AS (SELECT f.patient_id, f.first_date, "
    "(SELECT max(service_from_date) FROM cohort c WHERE c.patient_id = f.patient_id) AS last_date, "
    "(SELECT min(service_from_date) FROM met m WHERE m.patient_id = f.patient_id) AS met_date, "
    "EXISTS (SELECT 1 FROM met m WHERE m.patient_id = f.patient_id) AS has_met FROM firsts f)",
    "t AS (SELECT CASE WHEN met_date IS NOT NULL THEN "
    + months_sql("first_date", "met_date")
    + " ELSE "
    + months_sql("first_date", "last_date")
    + " END AS months, CASE WHEN met_date IS NOT NULL THEN 1 ELSE 0 END AS event "
    "FROM s WHERE met_date IS NOT NULL OR NOT has_met)",
    "k AS (SELECT months, sum(event) AS events, sum(1 - event) AS censored FROM t GROUP BY 1)",
    "r AS (SELECT months, events, censored, "
    "sum(events + censored) OVER (ORDER BY months DESC ROWS UNBOUNDED PRECEDING) AS at_risk FROM k)",
) + (
    "SELECT CAST(months AS INTEGER) AS months, CAST(at_risk AS BIGINT) AS at_risk, "
    "CAST(events AS BIGINT) AS events, CAST(censored AS BIGINT) AS censored, "
    "product(1.0::DOUBLE - events::DOUBLE / at_risk::DOUBLE) OVER (ORDER BY months ROWS UNBOUNDED PRECEDING) "
    "AS survival FROM r"
)


def care_episodes(cohort_lines: DataFrame, gap_days: int = 90) -> DataFrame:
    """Episodes of dated cohort lines per patient, split by gaps over ``gap_days``."""
    return _care_episodes(cohort_lines, gap_days)


CARE_EPISODES_SQL = with_ctes(
    COHORT_CTE,
    "d AS (SELECT patient_id, service_from_date AS dt, count(*) AS n FROM cohort "
    "WHERE patient_id IS NOT NULL AND service_from_date IS NOT NULL GROUP BY 1, 2)",
    "s AS (SELECT *, CASE WHEN lag(dt) OVER (PARTITION BY patient_id ORDER BY dt) IS NULL "
    "OR date_diff('day', lag(dt) OVER (PARTITION BY patient_id ORDER BY dt), dt) > 90 THEN 1 ELSE 0 END AS st FROM d)",
    "e AS (SELECT *, sum(st) OVER (PARTITION BY patient_id ORDER BY dt ROWS UNBOUNDED PRECEDING) AS ep FROM s)",
) + (
    "SELECT patient_id, CAST(ep AS INTEGER) AS episode, min(dt) AS start_date, max(dt) AS end_date, "
    "CAST(sum(n) AS BIGINT) AS lines FROM e GROUP BY 1, 2"
)


def first_date_coverage(cohort_lines: DataFrame) -> DataFrame:
    """Per patient with a dated cohort line: the coverage type on most of their
    first-date lines (ties alphabetical), NULL when none of them names one."""
    firsts = first_date_lines(cohort_lines.select(PATIENT, SERVICE_DATE, "vendor_type_coverage"))
    counted = firsts.groupBy(PATIENT, "vendor_type_coverage").agg(F.count(F.lit(1)).alias("_n"))
    known = F.col("vendor_type_coverage").isNotNull()
    best = counted.groupBy(PATIENT).agg(
        F.min(F.struct((~known).alias("u"), (-F.col("_n")).alias("n"), F.col("vendor_type_coverage").alias("c"))).alias("_b")
    )
    return best.select(PATIENT, F.col("_b.c").alias("coverage"))


def funnel_by_coverage(cohort_lines: DataFrame, months: int = 6) -> DataFrame:
    """The funnel per coverage type on the first diagnosis date (patients with a dated
    cohort line; NULL coverage is a group)."""
    summary = patient_summary(cohort_lines).where(F.col("first_date").isNotNull())
    c = _funnel_counts(summary, months)
    joined = summary.join(first_date_coverage(cohort_lines), PATIENT, "left")
    return joined.groupBy("coverage").agg(
        c[0].alias("cohort_patients"),
        c[1].alias("metastatic_patients"),
        c[2].alias("not_metastatic_at_first"),
        c[3].alias("progressed_patients"),
    )


FUNNEL_BY_COVERAGE_SQL = with_ctes(
    COHORT_CTE,
    FIRST_CTE,
    MET_CTE,
    "m AS (SELECT patient_id, min(service_from_date) AS met_date FROM met WHERE patient_id IS NOT NULL GROUP BY 1)",
    "fc AS (SELECT c.patient_id, c.vendor_type_coverage AS cov, count(*) AS k FROM cohort c JOIN firsts f "
    "ON c.patient_id = f.patient_id AND c.service_from_date = f.first_date GROUP BY 1, 2)",
    "cv AS (SELECT patient_id, cov FROM (SELECT *, row_number() OVER (PARTITION BY patient_id "
    "ORDER BY cov IS NULL, k DESC, cov) AS r FROM fc) WHERE r = 1)",
) + (
    "SELECT cv.cov AS coverage, count(*) AS cohort_patients, count(m.patient_id) AS metastatic_patients, "
    "count(CASE WHEN m.patient_id IS NOT NULL AND (m.met_date IS NULL OR m.met_date <> f.first_date) "
    "THEN 1 END) AS not_metastatic_at_first, "
    f"count(CASE WHEN {months_sql('f.first_date', 'm.met_date')} > 6 THEN 1 END) AS progressed_patients "
    "FROM firsts f JOIN cv ON cv.patient_id = f.patient_id LEFT JOIN m ON f.patient_id = m.patient_id GROUP BY 1"
)
