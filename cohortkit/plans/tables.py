"""Saved tables of the cohort workflow: cohort, first-diagnosis records, flagged
cohorts, the progression table and its maintenance (inserts, flags, merges, appends).

Each function writes through ``sources.tables`` and returns the table read back from
storage, so the caller sees exactly what a later reader will see.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.codes import COHORT
from cohortkit.functions.flags import flag
from cohortkit.operators.cohort import (
    PATIENT,
    SERVICE_DATE,
    distinct_patients,
    first_date_lines,
    flag_first_date_in_place,
    flagged_cohort,
    near_first_date,
    select_cohort,
)
from cohortkit.operators.skew import keep_matching_spread
from cohortkit.plans.progression import PROGRESSION_TABLE_SQL, progression_table
from cohortkit.plans.quality import with_reject_reason
from cohortkit.plans.sql_common import COHORT_CTE, FIRST_CTE, FIRST_LINES_CTE, METASTATIC_IN, with_ctes
from cohortkit.plans.therapy import FLAGGED_PHARMACY_SQL, flagged_pharmacy
from cohortkit.sources import tables as tb
from cohortkit.sources.schemas import PROGRESSION


def curate_claims(
    claims: DataFrame,
    path: str,
    partition_column: str = "vendorfilemonth",
    sort_columns: tuple[str, ...] = (PATIENT, SERVICE_DATE),
    overwrite: bool = False,
) -> DataFrame:
    """Rewrite delivered claim lines as a curated table: one folder per delivery month,
    rows sorted by patient and date inside every file, Snappy-compressed.

    Sorted patient tokens compress well and give row groups tight patient ranges, which
    lets lookups of one patient skip most of the data.  Rows and values are unchanged.
    """
    laid_out = tb.by_size(claims, partition_column).sortWithinPartitions(partition_column, *sort_columns)
    tb.save_table(laid_out, path, overwrite=overwrite, partition_by=[partition_column])
    return tb.read_saved(claims.sparkSession, path, claims.schema).select(*claims.columns)


def build_cohort_table(
    claims: DataFrame, path: str, codes: Iterable[str] = COHORT, overwrite: bool = False, table: str | None = None
) -> DataFrame:
    """Save the cohort lines (all columns, repeats kept) as Snappy Parquet at ``path``."""
    return tb.save_table(select_cohort(claims, codes), path, table=table, overwrite=overwrite)


def build_first_diagnosis_record(
    cohort_lines: DataFrame, path: str, overwrite: bool = False, table: str | None = None
) -> DataFrame:
    """Save every cohort line on its patient's first date, ties and repeats kept."""
    return tb.save_table(first_date_lines(near_first_date(cohort_lines)[0]), path, table=table, overwrite=overwrite)


def build_flagged_cohort(
    claims: DataFrame, path: str, overwrite: bool = False, table: str | None = None
) -> DataFrame:
    """Save the cohort lines with ``first_diagnosis`` and ``secondary_diagnosis`` flags."""
    return tb.save_table(flagged_cohort(claims), path, table=table, overwrite=overwrite)


def build_flagged_pharmacy(
    rx: DataFrame, cohort_lines: DataFrame, path: str, overwrite: bool = False, table: str | None = None
) -> DataFrame:
    """Save the cohort patients' pharmacy claims with first-fill and metastatic flags."""
    return tb.save_table(flagged_pharmacy(rx, cohort_lines), path, table=table, overwrite=overwrite)


def build_progression_table(spark: SparkSession, cohort_lines: DataFrame, root: str, table: str) -> DataFrame:
    """Declare the typed progression table under ``root`` and fill it by position.

    The fill is an insert-overwrite, so running it again after a stop leaves exactly
    one complete copy of the rows.
    """
    if not spark.catalog.tableExists(table):
        tb.declare_table(spark, table, root, PROGRESSION)
    tb.insert_by_position(progression_table(cohort_lines), table, overwrite=True)
    return spark.table(table)


def insert_progression_rows(
    spark: SparkSession, cohort_lines: DataFrame, root: str, table: str, runs: int = 2
) -> DataFrame:
    """Declare the progression table and insert the rows ``runs`` times by position; each
    run adds its rows again, as a plain ``INSERT INTO`` does.  The first one replaces what
    a stopped call left."""
    if not spark.catalog.tableExists(table):
        tb.declare_table(spark, table, root, PROGRESSION)
    rows = progression_table(cohort_lines)
    for run in range(runs):
        tb.insert_by_position(rows, table, overwrite=run == 0)
    return spark.table(table)


def progression_patient_ids(progression: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Copy the patient ids of a progression table into their own table at ``path``."""
    return tb.save_table(progression.select(PATIENT), path, overwrite=overwrite)


def export_cohort_snapshot(spark: SparkSession, cohort_path: str, column: str = "diagnosis_array") -> DataFrame:
    """Read a saved cohort table by path and deliver it without ``column`` (a missing
    column is ignored)."""
    return tb.read_saved(spark, cohort_path).drop(column)


def flag_service_year(spark: SparkSession, table: str, year: int = 2020, column: str = "first_diagnosis_flag") -> DataFrame:
    """Add an int ``column`` to a saved table (NULL on existing rows), then set it to 1 on
    lines serviced in ``year`` and 0 elsewhere, in one rewrite.  Repeating it changes nothing."""
    if column not in spark.table(table).columns:
        tb.add_column(spark, table, column, "INT")
    start, end = F.lit(f"{year:04d}-01-01").cast("date"), F.lit(f"{year + 1:04d}-01-01").cast("date")
    value = flag((F.col(SERVICE_DATE) >= start) & (F.col(SERVICE_DATE) < end))
    return tb.update_column(spark, table, column, value)


def scratch_sample_table(records: DataFrame, root: str, table: str, n: int = 5) -> DataFrame:
    """Save any ``n`` rows of ``records`` as a small updatable scratch table."""
    return tb.save_table(records.limit(n), root, table)


def refresh_first_diagnosis_flag(
    spark: SparkSession, cohort_lines: DataFrame, root: str, table: str, column: str = "first_diagnosis_flag"
) -> DataFrame:
    """Copy the cohort into an updatable table, add ``column`` and set it on every row
    from the patient's earliest date, in one rewrite; repeating the update is a no-op."""
    if not spark.catalog.tableExists(table):
        tb.save_table(cohort_lines, root, table)
    if column not in spark.table(table).columns:
        tb.add_column(spark, table, column, "INT")
    return refresh_flag(spark, table, column)


def refresh_flag(spark: SparkSession, table: str, column: str = "first_diagnosis_flag") -> DataFrame:
    """Recompute the first-date flag of every row of a saved cohort table."""
    current = spark.table(table)
    base = current.drop(column)
    return tb.rewrite_table(spark, table, flag_first_date_in_place(base, name=column).select(*current.columns))


def prepare_analysis_database(
    claims: DataFrame, rx: DataFrame, database: str, root: str, overwrite: bool = False
) -> DataFrame:
    """Save the five tables that the analyses start from, in ``database`` and under ``root``:
    ``cohort_lines``, ``first_diagnosis_records``, ``flagged_cohort``, ``flagged_pharmacy`` and
    ``progression``.  Returns the rows and patients of each.

    Finished tables are kept unless ``overwrite`` is given, so a run that was stopped goes on
    where it ended.  The claims are read once; the other tables start from ``cohort_lines``.
    """
    spark = claims.sparkSession
    tb.create_namespace(spark, database)

    def saved(name: str, rows: DataFrame) -> DataFrame:
        return tb.ensure_table(rows, f"{root.rstrip('/')}/{name}", f"{database}.{name}", overwrite)

    cohort = saved("cohort_lines", select_cohort(claims))
    tables = {
        "cohort_lines": cohort,
        "first_diagnosis_records": saved("first_diagnosis_records", first_date_lines(near_first_date(cohort)[0])),
        "flagged_cohort": saved("flagged_cohort", flagged_cohort(cohort)),
        "flagged_pharmacy": saved("flagged_pharmacy", flagged_pharmacy(rx, cohort)),
        "progression": saved("progression", progression_table(cohort)),
    }
    counts = [rows.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(PATIENT).alias("patients")).select(
        F.lit(name).alias("table_name"), "rows", "patients") for name, rows in tables.items()]
    return reduce(DataFrame.unionAll, counts)


def quarantine_unusable_claims(claims: DataFrame, clean_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write usable lines to ``clean_path`` and unusable ones, with ``reject_reason``, to
    ``quarantine_path``; returns both tables read back (clean, quarantined)."""
    judged = with_reject_reason(claims)
    clean = tb.save_table(judged.where(F.col("reject_reason").isNull()).drop("reject_reason"), clean_path)
    quarantined = tb.save_table(judged.where(F.col("reject_reason").isNotNull()), quarantine_path)
    return clean, quarantined


def upsert_progression_table(
    spark: SparkSession,
    claims: DataFrame,
    root: str,
    table: str,
    cutoff: str = "2020-12-31",
    received: str = "vendor_received_date",
) -> DataFrame:
    """Build the progression table from lines received up to ``cutoff``, then merge in
    every line: patients with cohort lines received later are recomputed from all
    their cohort lines and upserted by patient id.  Re-running the merge changes nothing."""
    cohort = select_cohort(claims)
    limit = F.lit(cutoff).cast("date")
    if not spark.catalog.tableExists(table):
        tb.save_table(progression_table(cohort.where(F.col(received) <= limit)), root, table)
    touched = distinct_patients(cohort.where(~(F.col(received) <= limit) | F.col(received).isNull()))
    updates = progression_table(keep_matching_spread(cohort, touched, PATIENT))
    return tb.merge_by_key(spark, table, updates, [PATIENT])


def incremental_cohort_append(
    spark: SparkSession,
    claims: DataFrame,
    root: str,
    codes: Iterable[str] = COHORT,
    month_column: str = "vendorfilemonth",
    max_months: int | None = None,
) -> DataFrame:
    """Append the cohort lines of each delivery month not yet committed, in ascending
    month order, one commit per month; a stopped run resumes after the last commit.
    Months with no cohort line are committed too.  Lines without a month are an error.

    ``max_months`` bounds the months appended by this run (None: all pending).  The
    month list is one row per calendar month of delivery, so it is collected.
    """
    appender = tb.MonthlyAppender(spark, root)
    done = set(appender.committed())
    months = {r[0] for r in claims.select(month_column).distinct().collect()}
    if None in months:
        raise ValueError(f"some lines have no {month_column}")
    pending = sorted(months - done)
    if max_months is not None:
        pending = pending[:max_months]
    appender.append(select_cohort(claims, codes), month_column, pending)
    return appender.read(claims.schema)


# Reference SQL of the saved tables' content ---------------------------------------

_COHORT_ROWS = with_ctes(COHORT_CTE) + "SELECT * FROM cohort"
_FIRST_ROWS = with_ctes(COHORT_CTE, FIRST_CTE, FIRST_LINES_CTE) + "SELECT * FROM first_lines"

INGEST_MEDICAL_CLAIMS_SQL = "SELECT * FROM medical_claims"
CURATE_MEDICAL_CLAIMS_SQL = "SELECT * FROM medical_claims"
INGEST_PHARMACY_CLAIMS_SQL = "SELECT * FROM pharmacy_claims"
BUILD_COHORT_TABLE_SQL = _COHORT_ROWS
INCREMENTAL_COHORT_APPEND_SQL = _COHORT_ROWS
BUILD_FIRST_DIAGNOSIS_RECORD_SQL = _FIRST_ROWS
BUILD_FLAGGED_COHORT_SQL = with_ctes(COHORT_CTE, FIRST_CTE) + (
    "SELECT c.*, CAST(CASE WHEN f.patient_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS first_diagnosis, "
    f"CAST(CASE WHEN c.diagnosis_code_2 IN ({METASTATIC_IN}) THEN 1 ELSE 0 END AS INTEGER) AS secondary_diagnosis "
    "FROM cohort c LEFT JOIN firsts f ON c.patient_id = f.patient_id AND c.service_from_date = f.first_date"
)
REFRESH_FIRST_DIAGNOSIS_FLAG_SQL = with_ctes(COHORT_CTE, FIRST_CTE) + (
    "SELECT c.*, CAST(CASE WHEN f.patient_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS first_diagnosis_flag "
    "FROM cohort c LEFT JOIN firsts f ON c.patient_id = f.patient_id AND c.service_from_date = f.first_date"
)
FLAG_SERVICE_YEAR_SQL = (
    "SELECT *, CAST(CASE WHEN year(service_from_date) = 2020 THEN 1 ELSE 0 END AS INTEGER) AS first_diagnosis_flag "
    "FROM (" + _FIRST_ROWS + ")"
)
BUILD_FLAGGED_PHARMACY_SQL = FLAGGED_PHARMACY_SQL
BUILD_PROGRESSION_TABLE_SQL = PROGRESSION_TABLE_SQL
UPSERT_PROGRESSION_TABLE_SQL = PROGRESSION_TABLE_SQL
INSERT_PROGRESSION_ROWS_SQL = (
    "SELECT * FROM (" + PROGRESSION_TABLE_SQL + ") UNION ALL SELECT * FROM (" + PROGRESSION_TABLE_SQL + ")"
)
PROGRESSION_PATIENT_IDS_SQL = "SELECT patient_id FROM (" + PROGRESSION_TABLE_SQL + ")"
EXPORT_COHORT_SNAPSHOT_SQL = "SELECT * EXCLUDE (diagnosis_array) FROM (" + _COHORT_ROWS + ")"
PREPARE_ANALYSIS_DATABASE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows, count(DISTINCT patient_id) AS patients FROM ({rows})"
    for name, rows in {
        "cohort_lines": BUILD_COHORT_TABLE_SQL, "first_diagnosis_records": BUILD_FIRST_DIAGNOSIS_RECORD_SQL,
        "flagged_cohort": BUILD_FLAGGED_COHORT_SQL, "flagged_pharmacy": BUILD_FLAGGED_PHARMACY_SQL,
        "progression": BUILD_PROGRESSION_TABLE_SQL}.items())
