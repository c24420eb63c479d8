"""Cohort membership: sizes, member lines, drug-coded lines and per-patient lookups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.codes import COHORT, COHORT_EARLY, DRUG_NDC, METASTATIC, in_codes, sql_list
from cohortkit.operators.cohort import (
    PATIENT,
    distinct_patients,
    first_date_lines,
    flagged_patient_count as _flagged_patient_count,
    flag_first_date_in_place,
    metastatic_filter,
    patient_summary,
    select_cohort,
)
from cohortkit.operators.skew import salt_buckets, semi_join_bucketed
from cohortkit.plans.sql_common import (
    COHORT_CTE,
    FIRST_CTE,
    FIRST_LINES_CTE,
    MET_CTE,
    with_ctes,
)


def cohort_size(claims: DataFrame, codes: Iterable[str] = COHORT) -> DataFrame:
    """One row: distinct non-NULL patients with a line whose primary code is in ``codes``."""
    return select_cohort(claims, codes).agg(F.count_distinct(PATIENT).alias("patients"))


COHORT_SIZE_SQL = (
    f"SELECT count(DISTINCT patient_id) AS patients FROM medical_claims "
    f"WHERE diagnosis_code_1 IN ({sql_list(COHORT)})"
)
COHORT_SIZE_EARLY_SQL = (
    f"SELECT count(DISTINCT patient_id) AS patients FROM medical_claims "
    f"WHERE diagnosis_code_1 IN ({sql_list(COHORT_EARLY)})"
)


def cohort_patient_claims(claims: DataFrame, codes: Iterable[str] = COHORT) -> DataFrame:
    """Every line, of any code, of a patient with at least one cohort line.

    A left semi join on the patient id, with the lines of hot patient tokens spread
    over salt buckets (``operators.skew``) so that no task receives all of them.  One
    per-patient aggregation yields both the cohort patients and the line counts that
    identify hot tokens.
    """
    per_patient = (
        claims.where(F.col(PATIENT).isNotNull())
        .groupBy(PATIENT)
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.max(F.coalesce(in_codes("diagnosis_code_1", codes), F.lit(False))).alias("_cohort"),
        )
    )
    total = claims.select(F.count(F.lit(1))).scalar()
    keyed = per_patient.where(F.col("_cohort")).select(
        PATIENT, salt_buckets(F.col("_rows"), total).alias("_buckets")
    )
    return semi_join_bucketed(claims, keyed, PATIENT)


COHORT_PATIENT_CLAIMS_SQL = with_ctes(COHORT_CTE) + (
    "SELECT * FROM medical_claims WHERE patient_id IN "
    "(SELECT patient_id FROM cohort WHERE patient_id IS NOT NULL)"
)


def claims_by_drug_name(cohort_lines: DataFrame, name: str = "VITRAKVI") -> DataFrame:
    """Cohort lines whose drug information equals ``name`` exactly."""
    return cohort_lines.where(F.col("ndc_druginformation") == F.lit(name))


CLAIMS_BY_DRUG_NAME_SQL = with_ctes(COHORT_CTE) + (
    "SELECT * FROM cohort WHERE ndc_druginformation = 'VITRAKVI'"
)


def drug_code_patient_lines(claims: DataFrame, ndcs: Iterable[str] = DRUG_NDC) -> DataFrame:
    """The patient of every line carrying one of ``ndcs``, NULL and repeats kept."""
    return claims.where(F.col("national_drug_code").isin(list(ndcs))).select(PATIENT)


DRUG_CODE_PATIENT_LINES_SQL = (
    f"SELECT patient_id FROM medical_claims WHERE national_drug_code IN ({sql_list(DRUG_NDC)})"
)


def metastatic_patients(cohort_lines: DataFrame, codes: Iterable[str] = METASTATIC) -> DataFrame:
    """Distinct non-NULL patients with a metastatic cohort line, dated or not."""
    return distinct_patients(cohort_lines.where(metastatic_filter(codes)))


METASTATIC_PATIENTS_SQL = with_ctes(COHORT_CTE, MET_CTE) + (
    "SELECT DISTINCT patient_id FROM met WHERE patient_id IS NOT NULL"
)


def metastatic_excluding_late_onset(
    cohort_lines: DataFrame, cutoff: str = "2018-07-01", codes: Iterable[str] = METASTATIC
) -> DataFrame:
    """Metastatic patients less those whose first cohort date is after ``cutoff``.

    Patients whose cohort lines are all undated have no first date and are kept.
    """
    summary = patient_summary(cohort_lines, codes)
    late = F.coalesce(F.col("first_date") > F.lit(cutoff).cast("date"), F.lit(False))
    return summary.where(F.col("has_metastatic") & ~late).select(PATIENT)


METASTATIC_EXCLUDING_LATE_ONSET_SQL = with_ctes(COHORT_CTE, FIRST_CTE, MET_CTE) + (
    "SELECT DISTINCT patient_id FROM met WHERE patient_id IS NOT NULL AND patient_id NOT IN "
    "(SELECT patient_id FROM firsts WHERE first_date > DATE '2018-07-01')"
)


def flagged_patient_count(flagged: DataFrame, flag_column: str = "secondary_diagnosis") -> DataFrame:
    """One row: patients of a flagged cohort with the flag set (by default metastatic)."""
    return _flagged_patient_count(flagged, flag_column)


FLAGGED_PATIENT_COUNT_SQL = with_ctes(COHORT_CTE, MET_CTE) + (
    "SELECT count(DISTINCT patient_id) AS patients FROM met"
)


def patient_diagnosis_history(cohort_lines: DataFrame, patient_id: str | Column) -> DataFrame:
    """The five diagnosis codes and drug brand of each cohort line of one patient.

    ``patient_id`` is a value or a scalar Column (for example a scalar subquery).
    """
    return cohort_lines.where(F.col(PATIENT) == F.lit(patient_id)).select(
        PATIENT,
        "diagnosis_code_1",
        "diagnosis_code_2",
        "diagnosis_code_3",
        "diagnosis_code_4",
        "diagnosis_code_5",
        "ndc_proprietaryname",
    )


def patient_missing_procedure(cohort_lines: DataFrame, patient_id: str | Column) -> DataFrame:
    """One patient's first-date cohort lines that carry no procedure code."""
    mine = cohort_lines.where(F.col(PATIENT) == F.lit(patient_id))
    return first_date_lines(mine).where(F.col("procedure_code").isNull())


def first_service_flag(claims: DataFrame) -> DataFrame:
    """Every line plus ``first_service_flag`` = 1 on its patient's first visit date."""
    return flag_first_date_in_place(claims, name="first_service_flag")


FIRST_SERVICE_FLAG_SQL = (
    "WITH v AS (SELECT patient_id, min(service_from_date) AS d FROM medical_claims "
    "WHERE patient_id IS NOT NULL AND service_from_date IS NOT NULL GROUP BY patient_id) "
    "SELECT m.*, CAST(CASE WHEN v.d IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS first_service_flag "
    "FROM medical_claims m LEFT JOIN v ON m.patient_id = v.patient_id AND m.service_from_date = v.d"
)


def sample_patient(cohort_lines: DataFrame) -> Column:
    """A patient to look up: the smallest cohort patient id, as a scalar subquery."""
    return cohort_lines.select(F.min(PATIENT)).scalar()


def missing_procedure_patient(cohort_lines: DataFrame) -> Column:
    """The smallest patient id with a first-date cohort line lacking a procedure code."""
    lines = first_date_lines(cohort_lines).where(F.col("procedure_code").isNull())
    return lines.select(F.min(PATIENT)).scalar()


def history_sql(patient_sql: str) -> str:
    """Reference SQL of ``patient_diagnosis_history``; ``patient_sql`` is a SQL scalar."""
    pid = patient_sql
    return with_ctes(COHORT_CTE) + (
        "SELECT patient_id, diagnosis_code_1, diagnosis_code_2, diagnosis_code_3, "
        f"diagnosis_code_4, diagnosis_code_5, ndc_proprietaryname FROM cohort WHERE patient_id = {pid}"
    )


def missing_procedure_sql(patient_sql: str) -> str:
    """Reference SQL of ``patient_missing_procedure``; ``patient_sql`` is a SQL scalar."""
    pid = patient_sql
    return with_ctes(COHORT_CTE, FIRST_CTE, FIRST_LINES_CTE) + (
        f"SELECT * FROM first_lines WHERE patient_id = {pid} AND procedure_code IS NULL"
    )




PATIENT_DIAGNOSIS_HISTORY_SQL = history_sql("(SELECT min(patient_id) FROM cohort)")
PATIENT_MISSING_PROCEDURE_SQL = missing_procedure_sql(
    "(SELECT min(patient_id) FROM first_lines WHERE procedure_code IS NULL)"
)
