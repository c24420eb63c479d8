"""Streaming versions of the per-patient cohort state and the reports built on it.

Each ``*_state`` function turns a stream of claim lines into a keyed streaming
aggregation; each ``*_result`` function turns the latest state into the report.  The
aggregations are the batch ones (``patient_summary`` is the same function on a
stream), so a stream's final result equals the batch report over the same lines, and a
late line that reveals an earlier date simply lowers a running minimum.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.codes import COHORT, METASTATIC, THERAPIES
from cohortkit.operators.cohort import PATIENT, SERVICE_DATE, metastatic_filter, patient_summary, select_cohort
from cohortkit.plans.progression import patient_funnel
from cohortkit.plans.reports import new_patients_per_year

RECEIVED = "vendor_received_date"


def summary_state(lines: DataFrame, codes: Iterable[str] = COHORT) -> DataFrame:
    """Per-patient summary of the cohort lines seen so far (keys: patient_id)."""
    return patient_summary(select_cohort(lines, codes))


def first_diagnosis_dates_result(summary: DataFrame) -> DataFrame:
    """Patients with a dated cohort line: first diagnosis date and lines seen."""
    return summary.where(F.col("first_date").isNotNull()).select(
        PATIENT, F.col("first_date").alias("first_diagnosis_date"), F.col("lines").alias("lines_seen")
    )


def new_patients_per_year_result(summary: DataFrame) -> DataFrame:
    """New patients per year of their current first date."""
    firsts = summary.where(F.col("first_date").isNotNull()).select(
        PATIENT, F.col("first_date").alias(SERVICE_DATE)
    )
    return new_patients_per_year(firsts)


def patient_funnel_result(summary: DataFrame) -> DataFrame:
    """The four-step funnel over the current per-patient state."""
    return patient_funnel(summary)


def metastatic_onset_state(lines: DataFrame, codes: Iterable[str] = COHORT, met_codes: Iterable[str] = METASTATIC) -> DataFrame:
    """Per patient with a metastatic cohort line: earliest dated metastatic line and the
    earliest receipt date among metastatic lines (keys: patient_id)."""
    met = select_cohort(lines, codes).where(metastatic_filter(met_codes) & F.col(PATIENT).isNotNull())
    return met.groupBy(PATIENT).agg(
        F.min(SERVICE_DATE).alias("metastatic_date"), F.min(RECEIVED).alias("first_seen_received")
    )


def metastatic_onset_result(state: DataFrame) -> DataFrame:
    return state.where(F.col("metastatic_date").isNotNull())


def daily_counts_state(lines: DataFrame, codes: Iterable[str] = COHORT) -> DataFrame:
    """Lines and cohort lines per receipt day and patient (NULL patient a key of its own).

    Exact distinct patients per day need the (day, patient) pairs as state, since
    streaming aggregations have no exact distinct count.
    """
    cohort = F.col("diagnosis_code_1").isin(list(codes))
    return lines.groupBy(RECEIVED, PATIENT).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.coalesce(cohort, F.lit(False))).alias("cohort_lines")
    )


def daily_counts_result(state: DataFrame) -> DataFrame:
    return state.groupBy(RECEIVED).agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("cohort_lines").cast("long").alias("cohort_lines"),
        F.count(PATIENT).alias("patients"),
    )


def therapy_starts_state(rx: DataFrame, therapies: Iterable[str] = THERAPIES) -> DataFrame:
    """Per patient and brand: first paid fill date and number of qualifying fills.
    Reversals are not applied, since a reversal may arrive long after its fill."""
    fills = rx.where(
        (F.col("claim_status") == "PAID")
        & F.col(PATIENT).isNotNull()
        & F.col("date_of_service").isNotNull()
        & F.col("ndc_proprietaryname").isin(list(therapies))
    )
    return fills.groupBy(PATIENT, F.col("ndc_proprietaryname").alias("therapy")).agg(
        F.min("date_of_service").alias("first_fill_date"), F.count(F.lit(1)).alias("fills")
    )
