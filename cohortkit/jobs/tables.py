"""Table jobs: ingest, saved cohort tables and their maintenance.

Jobs that save a table take its folder (``root``), its catalog name (``table``) and whether
to replace it (``overwrite``).  Run again with the same names after a stop, a job leaves one
complete table.  Without names, each run writes to a fresh folder under the session's shared
folder and registers a new table in the ``cohort_work`` namespace.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.cohort import first_date_lines, select_cohort
from cohortkit.plans import tables as pt
from cohortkit.plans.progression import progression_table
from cohortkit.plans.release import study_extract
from cohortkit.plans.standard import standardize_claims
from cohortkit.session import run_dir
from cohortkit.sources import claims as src
from cohortkit.sources import tables as tb
from cohortkit.sources.schemas import PHARMACY_CLAIMS, VENDOR_MEDICAL

NAMESPACE = "cohort_work"


def _place(spark: SparkSession, name: str, root: str | None, table: str | None) -> tuple[str, str]:
    """The folder and catalog name of a saved table: those given, or new ones."""
    tb.create_namespace(spark, NAMESPACE)
    return root or run_dir(spark, name), table or f"{NAMESPACE}.{name}_{uuid.uuid4().hex[:12]}"


def _cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_cohort(src.medical_claims(spark, data_dir))


def ingest_medical_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the delivered medical claims as ``cohort_work.medical_claims``."""
    tb.create_namespace(spark, NAMESPACE)
    path = src.table_path(data_dir, "medical_claims")
    return tb.register_external_table(spark, f"{NAMESPACE}.medical_claims", path, declared=VENDOR_MEDICAL)


def ingest_pharmacy_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the delivered pharmacy claims as ``cohort_work.pharmacy_claims``."""
    tb.create_namespace(spark, NAMESPACE)
    path = src.table_path(data_dir, "pharmacy_claims")
    return tb.register_external_table(spark, f"{NAMESPACE}.pharmacy_claims", path, declared=PHARMACY_CLAIMS)


def curate_medical_claims(spark: SparkSession, data_dir: str, root: str | None = None, overwrite: bool = False) -> DataFrame:
    """Rewrite the delivered medical claims by delivery month, sorted by patient and date."""
    return pt.curate_claims(src.medical_claims(spark, data_dir), root or run_dir(spark, "curated_medical_claims"), overwrite=overwrite)


def standardize_medical_claims(
    spark: SparkSession, data_dir: str, root: str | None = None, table: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Save the medical claims in one form: current versions, plain codes, charges as numbers."""
    root, table = _place(spark, "standard_medical_claims", root, table)
    return tb.save_table(standardize_claims(src.medical_claims(spark, data_dir)), root, table, overwrite)


def build_cohort_table(
    spark: SparkSession, data_dir: str, root: str | None = None, table: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Save all cohort lines."""
    root, table = _place(spark, "cohort_lines", root, table)
    return pt.build_cohort_table(src.medical_claims(spark, data_dir), root, overwrite=overwrite, table=table)


def build_first_diagnosis_record(
    spark: SparkSession, data_dir: str, root: str | None = None, table: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Save the cohort lines of each patient's first date."""
    root, table = _place(spark, "first_diagnosis_record", root, table)
    return pt.build_first_diagnosis_record(_cohort(spark, data_dir), root, overwrite=overwrite, table=table)


def build_flagged_cohort(
    spark: SparkSession, data_dir: str, root: str | None = None, table: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Save the cohort lines with first-diagnosis and metastatic flags."""
    root, table = _place(spark, "flagged_cohort", root, table)
    return pt.build_flagged_cohort(src.medical_claims(spark, data_dir), root, overwrite=overwrite, table=table)


def build_flagged_pharmacy(
    spark: SparkSession, data_dir: str, root: str | None = None, table: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Save the cohort patients' pharmacy claims with first-fill and metastatic flags."""
    root, table = _place(spark, "flagged_pharmacy", root, table)
    rx = src.pharmacy_claims(spark, data_dir)
    return pt.build_flagged_pharmacy(rx, _cohort(spark, data_dir), root, overwrite=overwrite, table=table)


def build_progression_table(spark: SparkSession, data_dir: str, root: str | None = None, table: str | None = None) -> DataFrame:
    """Declare the progression table and fill it; a rerun replaces its rows."""
    return pt.build_progression_table(spark, _cohort(spark, data_dir), *_place(spark, "progression", root, table))


def insert_progression_rows(spark: SparkSession, data_dir: str, root: str | None = None, table: str | None = None) -> DataFrame:
    """Fill the progression table by two inserts, so that it holds each row twice."""
    return pt.insert_progression_rows(spark, _cohort(spark, data_dir), *_place(spark, "progression_rows", root, table))


def progression_patient_ids(spark: SparkSession, data_dir: str, root: str | None = None, overwrite: bool = False) -> DataFrame:
    """Save the patient ids of the progression table."""
    rows = progression_table(_cohort(spark, data_dir))
    return pt.progression_patient_ids(rows, root or run_dir(spark, "progression_patient_ids"), overwrite=overwrite)


def export_cohort_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the cohort and deliver it without the array of diagnoses."""
    path = run_dir(spark, "cohort_snapshot")
    pt.build_cohort_table(src.medical_claims(spark, data_dir), path)
    return pt.export_cohort_snapshot(spark, path)


def deidentified_study_extract(
    spark: SparkSession, data_dir: str, root: str | None = None, overwrite: bool = False, key: bytes | None = None
) -> DataFrame:
    """Write the cohort's claim lines as Parquet files for people who mustn't know the patients."""
    extract = study_extract(_cohort(spark, data_dir), src.patient_demographics(spark, data_dir), key)
    return tb.save_table(extract, root or run_dir(spark, "study_extract"), overwrite=overwrite)


def flag_service_year(
    spark: SparkSession, data_dir: str, root: str | None = None, table: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Save the first-diagnosis records, if there are none, then flag those serviced in 2020."""
    root, table = _place(spark, "first_diagnosis_flagged", root, table)
    tb.ensure_table(first_date_lines(_cohort(spark, data_dir)), root, table, overwrite)
    return pt.flag_service_year(spark, table)


def scratch_sample_table(spark: SparkSession, data_dir: str, root: str | None = None, table: str | None = None) -> DataFrame:
    """Save any five first-diagnosis records as a table to try changes on."""
    return pt.scratch_sample_table(first_date_lines(_cohort(spark, data_dir)), *_place(spark, "scratch_sample", root, table))


def refresh_first_diagnosis_flag(spark: SparkSession, data_dir: str, root: str | None = None, table: str | None = None) -> DataFrame:
    """Save the cohort as an updatable table, if there is none, and recompute its flag."""
    return pt.refresh_first_diagnosis_flag(spark, _cohort(spark, data_dir), *_place(spark, "updatable_cohort", root, table))


def quarantine_unusable_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the medical claims into usable and unusable lines; returns the unusable ones."""
    out = run_dir(spark, "validated_claims")
    _, quarantined = pt.quarantine_unusable_claims(
        src.medical_claims(spark, data_dir), f"{out}/clean", f"{out}/quarantine"
    )
    return quarantined


def upsert_progression_table(spark: SparkSession, data_dir: str, root: str | None = None, table: str | None = None) -> DataFrame:
    """Build the progression table from early deliveries, if there is none, and merge the rest."""
    return pt.upsert_progression_table(spark, src.medical_claims(spark, data_dir), *_place(spark, "progression_merge", root, table))


def incremental_cohort_append(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append the cohort lines of each delivery month that ``root`` doesn't hold yet."""
    return pt.incremental_cohort_append(spark, src.medical_claims(spark, data_dir), root or run_dir(spark, "cohort_by_month"))


def prepare_analysis_database(
    spark: SparkSession, data_dir: str, root: str | None = None, database: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Save all tables that the analyses start from in one database, and count them."""
    return pt.prepare_analysis_database(
        src.medical_claims(spark, data_dir), src.pharmacy_claims(spark, data_dir), database or f"analysis_{uuid.uuid4().hex[:12]}",
        root or run_dir(spark, "analysis_database"), overwrite)
