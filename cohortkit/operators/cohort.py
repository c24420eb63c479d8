"""Cohort selection, first dates, line flags and the per-patient summary.

Skew: one unresolved patient token can hold a tenth of all lines.  Per-patient work is
therefore done by ``groupBy`` (partial aggregation collapses a hot patient to one row
per input partition before the shuffle), and per-line flags join back on
``(patient, date)``, which spreads a hot patient over all of its service dates.
No window is partitioned by patient over raw lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.codes import COHORT, METASTATIC, in_codes
from cohortkit.functions.dates import completed_months
from cohortkit.functions.flags import flag
from cohortkit.operators.joins import keep_matching
from cohortkit.operators.sieve import may_match, split

PATIENT = "patient_id"
SERVICE_DATE = "service_from_date"


def select_cohort(
    claims: DataFrame, codes: Iterable[str] = COHORT, code_column: str = "diagnosis_code_1"
) -> DataFrame:
    """Claim lines whose primary diagnosis is exactly one of ``codes``; all columns kept."""
    return claims.where(in_codes(code_column, codes))


def is_metastatic(codes: Iterable[str] = METASTATIC, column: str = "diagnosis_code_2") -> Column:
    """Line predicate: the secondary diagnosis is exactly one of ``codes`` (NULL is not).

    Never NULL, so it can be negated and aggregated.  For row filters use
    ``metastatic_filter``, which the Parquet scan can evaluate.
    """
    return F.coalesce(in_codes(column, codes), F.lit(False))


def metastatic_filter(codes: Iterable[str] = METASTATIC, column: str = "diagnosis_code_2") -> Column:
    """Row filter for metastatic lines, in a form pushed down to the Parquet scan."""
    return in_codes(column, codes)


def distinct_patients(lines: DataFrame, patient: str = PATIENT) -> DataFrame:
    """The distinct non-NULL patient ids of some lines."""
    return lines.where(F.col(patient).isNotNull()).select(patient).distinct()


def first_dates(
    lines: DataFrame,
    patient: str = PATIENT,
    date: str = SERVICE_DATE,
    name: str = "first_date",
) -> DataFrame:
    """Each non-NULL patient's earliest non-NULL date: ``(patient, name)``."""
    return (
        lines.where(F.col(patient).isNotNull() & F.col(date).isNotNull())
        .groupBy(patient)
        .agg(F.min(date).alias(name))
    )


def first_date_lines(lines: DataFrame, patient: str = PATIENT, date: str = SERVICE_DATE) -> DataFrame:
    """Every line dated on its patient's earliest date, ties and repeats included.

    A semi join on ``(patient, date)``; lines with a NULL patient or date never match.
    """
    firsts = first_dates(lines, patient, date, name=date)
    return keep_matching(lines, firsts, [patient, date])


def flag_first_date(
    lines: DataFrame,
    name: str = "first_diagnosis",
    patient: str = PATIENT,
    date: str = SERVICE_DATE,
    among: DataFrame | None = None,
) -> DataFrame:
    """Add ``name`` = 1 on lines dated on their patient's earliest date, else 0.

    The earliest date is that of ``lines``, or of ``among`` if given.

    0 whenever the patient or the date is NULL.  The right side holds one row per
    patient, so the left join never multiplies lines; column order is preserved.

    Undated lines match nothing.  Each gets a join key of its own instead of its patient, as
    all undated lines of a hot patient would otherwise meet in one task.
    """
    marker, key = "__first_marker", "__patient"
    firsts = first_dates(among or lines, patient, date, name=date).withColumnRenamed(patient, key).withColumn(marker, F.lit(1))
    alone = F.when(F.col(date).isNull(), F.xxhash64(*lines.columns).cast("string")).otherwise(F.col(patient))
    joined = lines.withColumn(key, alone).join(firsts, [key, date], "left")
    return joined.select(*[F.col(c) for c in lines.columns], flag(F.col(marker) == 1).alias(name))


def near_first_date(
    lines: DataFrame, patient: str = PATIENT, date: str = SERVICE_DATE, among: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """``lines`` in two parts, told apart without moving them: all that are dated on their
    patient's earliest date, with a few others, and the rest.

    The earliest date is that of ``lines``, or of ``among`` if given.
    """
    return split(may_match(lines, first_dates(among or lines, patient, date, name=date), [patient, date]))


def flag_first_date_in_place(
    lines: DataFrame,
    name: str = "first_diagnosis",
    patient: str = PATIENT,
    date: str = SERVICE_DATE,
    among: DataFrame | None = None,
) -> DataFrame:
    """``flag_first_date`` for wide lines: only those that may be flagged are shuffled."""
    near, rest = near_first_date(lines, patient, date, among)
    return rest.withColumn(name, flag(F.lit(False))).unionAll(flag_first_date(near, name, patient, date, among))


def flag_metastatic(
    lines: DataFrame,
    codes: Iterable[str] = METASTATIC,
    column: str = "diagnosis_code_2",
    name: str = "secondary_diagnosis",
) -> DataFrame:
    """Add ``name`` = 1 on lines whose ``column`` is exactly in ``codes``, else 0."""
    return lines.withColumn(name, flag(in_codes(column, codes)))


def flagged_cohort(
    claims: DataFrame,
    cohort_codes: Iterable[str] = COHORT,
    metastatic_codes: Iterable[str] = METASTATIC,
) -> DataFrame:
    """Cohort lines with the ``first_diagnosis`` and ``secondary_diagnosis`` flags."""
    cohort = select_cohort(claims, cohort_codes)
    return flag_metastatic(flag_first_date_in_place(cohort), metastatic_codes)


def patient_summary(
    cohort_lines: DataFrame,
    metastatic_codes: Iterable[str] = METASTATIC,
    patient: str = PATIENT,
    date: str = SERVICE_DATE,
) -> DataFrame:
    """One row per non-NULL patient of the cohort lines, from a single aggregation.

    Columns: ``patient_id``, ``first_date`` and ``last_date`` (earliest and latest dated
    line), ``metastatic_date`` (earliest dated metastatic line), ``has_metastatic``
    (any metastatic line, dated or not) and ``lines`` (repeats counted).  Dates are NULL
    when no line qualifies.  Catalyst prunes the aggregates a caller does not use.
    """
    met = is_metastatic(metastatic_codes)
    return (
        cohort_lines.where(F.col(patient).isNotNull())
        .groupBy(patient)
        .agg(
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
            F.min(F.when(met, F.col(date))).alias("metastatic_date"),
            F.max(met).alias("has_metastatic"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def progression_rows(summary: DataFrame) -> DataFrame:
    """Progression table rows from a patient summary.

    One row per patient with a dated cohort line and at least one metastatic line:
    ``first_diagnosis_date``, ``secondary_diagnosis_date`` (NULL when every metastatic
    line is undated) and ``month_difference`` in completed months as decimal(38,2).
    """
    return summary.where(F.col("first_date").isNotNull() & F.col("has_metastatic")).select(
        F.col(PATIENT),
        F.col("first_date").alias("first_diagnosis_date"),
        F.col("metastatic_date").alias("secondary_diagnosis_date"),
        completed_months("first_date", "metastatic_date")
        .cast("decimal(38,2)")
        .alias("month_difference"),
    )


def metastatic_on_first_date(summary: DataFrame) -> Column:
    """Summary predicate: a metastatic line is dated on the patient's first date.

    The first date is the minimum over all cohort lines, so this holds exactly when the
    earliest dated metastatic line falls on it.
    """
    return F.coalesce(F.col("metastatic_date") == F.col("first_date"), F.lit(False))


def flagged_patient_count(df: DataFrame, flag_column: str | None = None, patient: str = PATIENT) -> DataFrame:
    """One row: distinct non-NULL patients with ``flag_column`` = 1, or all patients of
    ``df`` (for example a patient list) when no flag is given."""
    rows = df if flag_column is None else df.where(F.col(flag_column) == 1)
    return rows.agg(F.count_distinct(patient).alias("patients"))
