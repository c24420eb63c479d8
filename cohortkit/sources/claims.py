"""Readers for the claims tables.

Each reader takes a path and returns a lazy DataFrame.  The known tables are read under
their declared schemas, so no footer needs to be inspected to plan a query over many
files.  Filters and projections applied later reach the Parquet scan
(``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.schemas import MEDICAL_CLAIMS, NDC_DIRECTORY, PATIENT_LIST, PHARMACY_CLAIMS

SCHEMAS = {
    "medical_claims": MEDICAL_CLAIMS,
    "pharmacy_claims": PHARMACY_CLAIMS,
    "ndc_directory": NDC_DIRECTORY,
    "patient_list": PATIENT_LIST,
}
TABLES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder; the schema comes from the footers."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the claims tables from a data folder, under its declared schema."""
    path = table_path(data_dir, name)
    if name in SCHEMAS:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    return read_parquet(spark, path)


def medical_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "medical_claims")


def pharmacy_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pharmacy_claims")


def ndc_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ndc_directory")


def patient_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patient_list")


def enrollment_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "enrollment_periods")


def patient_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patient_demographics")


def patient_list_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patient_list_removals")
