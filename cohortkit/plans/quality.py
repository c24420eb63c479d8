"""Data-quality reports, deduplication, validation and identity audits of claims."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortkit.functions.codes import COHORT, COHORT_EARLY, METASTATIC, sql_list
from cohortkit.functions.dates import utc_date
from cohortkit.functions.money import CHARGE_PATTERN, parse_charge
from cohortkit.operators.cohort import PATIENT, SERVICE_DATE, is_metastatic, select_cohort
from cohortkit.operators.dedup import distinct_rows, latest_versions
from cohortkit.plans.sql_common import COHORT_CTE, MET_CTE, with_ctes


# A delivered line is identified by its file, claim number and line number: rows equal in
# these columns are exact copies (the same file loaded twice).
COPY_KEY = ("vendorfilename", "vendor_claim_number", "service_number")


def claims_quality_report(claims: DataFrame, copy_key: Sequence[str] | None = COPY_KEY) -> DataFrame:
    """Per delivery file month: lines, missing ids and dates, exact repeats, late
    arrivals (received more than 180 days after service) and distinct patients.

    Repeats are lines minus distinct lines.  With ``copy_key`` (columns whose equality
    implies equal rows) distinct lines are counted on those few columns, so only they
    are shuffled; with ``None`` every column is compared.  Everything else is one
    aggregation over the rows.
    """
    identity = F.struct(*[F.col(c) for c in (copy_key or claims.columns)])
    late = F.datediff("vendor_received_date", SERVICE_DATE) > 180
    return claims.groupBy("vendorfilemonth").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col(PATIENT).isNull()).alias("missing_patient"),
        F.count_if(F.col(SERVICE_DATE).isNull()).alias("missing_service_date"),
        (F.count(F.lit(1)) - F.count_distinct(identity)).alias("repeated_lines"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_lines"),
        F.count_distinct(PATIENT).alias("patients"),
    )


CLAIMS_QUALITY_REPORT_SQL = (
    "WITH d AS (SELECT vendorfilemonth, count(*) AS n FROM (SELECT DISTINCT * FROM medical_claims) GROUP BY 1) "
    "SELECT m.vendorfilemonth, count(*) AS lines, count(*) - count(patient_id) AS missing_patient, "
    "count(*) - count(service_from_date) AS missing_service_date, count(*) - max(d.n) AS repeated_lines, "
    "count(CASE WHEN date_diff('day', service_from_date, vendor_received_date) > 180 THEN 1 END) AS late_lines, "
    "count(DISTINCT patient_id) AS patients FROM medical_claims m JOIN d ON d.vendorfilemonth = m.vendorfilemonth "
    "GROUP BY 1"
)


def pharmacy_quality_report(rx: DataFrame) -> DataFrame:
    """Per calendar month of adjudication in UTC: claims, missing patients, unmatched
    codes, reversals, rejections and late adjudications (over 30 days after the fill)."""
    day = utc_date("adjudicated_at")
    status = F.col("claim_status")
    return (
        rx.withColumn("_day", day)
        .groupBy(F.year("_day").alias("year"), F.month("_day").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.count_if(F.col(PATIENT).isNull()).alias("missing_patient"),
            F.count_if(F.col("ndc_nationaldrugcode").isNull()).alias("unmatched_code"),
            F.count_if(status == "REVERSED").alias("reversals"),
            F.count_if(status == "REJECTED").alias("rejections"),
            F.count_if(F.coalesce(F.datediff("_day", "date_of_service") > 30, F.lit(False))).alias("late"),
        )
    )


PHARMACY_QUALITY_REPORT_SQL = (
    "WITH p AS (SELECT *, CAST(timezone('UTC', adjudicated_at) AS DATE) AS d FROM pharmacy_claims) "
    "SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS claims, "
    "count(*) - count(patient_id) AS missing_patient, count(*) - count(ndc_nationaldrugcode) AS unmatched_code, "
    "count(CASE WHEN claim_status = 'REVERSED' THEN 1 END) AS reversals, "
    "count(CASE WHEN claim_status = 'REJECTED' THEN 1 END) AS rejections, "
    "count(CASE WHEN date_diff('day', date_of_service, d) > 30 THEN 1 END) AS late FROM p GROUP BY 1, 2"
)


def distinct_claim_lines(claims: DataFrame) -> DataFrame:
    """One copy of each distinct line; restated lines (other file, receipt or charge) stay."""
    return distinct_rows(claims, COPY_KEY)


DISTINCT_CLAIM_LINES_SQL = "SELECT DISTINCT * FROM medical_claims"


def latest_claim_versions(claims: DataFrame) -> DataFrame:
    """The most recently delivered version of each (claim number, line number):
    latest receipt date, then greatest file name."""
    return latest_versions(
        claims, ["vendor_claim_number", "service_number"], ["vendor_received_date", "vendorfilename"]
    )


LATEST_CLAIM_VERSIONS_SQL = (
    "SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY vendor_claim_number, service_number "
    "ORDER BY vendor_received_date DESC, vendorfilename DESC) AS rk FROM medical_claims) WHERE rk = 1"
)


def reject_reason() -> F.Column:
    """Why a line is unusable, first reason first; NULL for a usable line."""
    return (
        F.when(F.col(PATIENT).isNull(), F.lit("missing_patient"))
        .when(F.col(SERVICE_DATE).isNull(), F.lit("missing_service_date"))
        .when(F.col("service_to_date") < F.col(SERVICE_DATE), F.lit("service_end_before_start"))
    )


def with_reject_reason(claims: DataFrame) -> DataFrame:
    """Every line plus ``reject_reason`` (NULL when usable)."""
    return claims.withColumn("reject_reason", reject_reason())


QUARANTINE_UNUSABLE_CLAIMS_SQL = (
    "SELECT * FROM (SELECT *, CASE WHEN patient_id IS NULL THEN 'missing_patient' "
    "WHEN service_from_date IS NULL THEN 'missing_service_date' "
    "WHEN service_to_date < service_from_date THEN 'service_end_before_start' END AS reject_reason "
    "FROM medical_claims) WHERE reject_reason IS NOT NULL"
)


def suspect_patient_tokens(claims: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Patient ids holding more than ``min_share`` of all lines (NULL-patient lines count
    in the total).  At most ``1 / min_share`` rows can qualify."""
    total = claims.select(F.count(F.lit(1))).scalar()
    per = claims.where(F.col(PATIENT).isNotNull()).groupBy(PATIENT).agg(F.count(F.lit(1)).alias("lines"))
    return per.where(F.col("lines") > total * F.lit(min_share)).select(
        PATIENT, "lines", (F.col("lines") / total).cast("double").alias("share")
    )


SUSPECT_PATIENT_TOKENS_SQL = (
    "SELECT patient_id, count(*) AS lines, count(*) / (SELECT count(*) FROM medical_claims)::DOUBLE AS share "
    "FROM medical_claims WHERE patient_id IS NOT NULL GROUP BY 1 "
    "HAVING count(*) > 0.01 * (SELECT count(*) FROM medical_claims)"
)

# Codes of both cohort definitions, audited for near-miss spellings.
AUDITED_CODES = tuple(dict.fromkeys(COHORT + COHORT_EARLY))


def normalized_code(column: str = "diagnosis_code_1") -> F.Column:
    """Code with surrounding white space removed, upper-cased, dots removed."""
    stripped = F.regexp_replace(F.col(column), r"^\s+|\s+$", "")
    return F.regexp_replace(F.upper(stripped), r"\.", "")


def code_variant_audit(claims: DataFrame, codes: Iterable[str] = AUDITED_CODES) -> DataFrame:
    """Primary codes that match a cohort code only after normalizing, with lines and patients."""
    codes = list(codes)
    targets = sorted({c.replace(".", "") for c in codes})
    variants = claims.where(~F.col("diagnosis_code_1").isin(codes)).withColumn("normalized", normalized_code())
    return (
        variants.where(F.col("normalized").isin(targets))
        .groupBy("diagnosis_code_1", "normalized")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(PATIENT).alias("patients"))
    )


CODE_VARIANT_AUDIT_SQL = (
    "SELECT diagnosis_code_1, n AS normalized, count(*) AS lines, count(DISTINCT patient_id) AS patients FROM "
    "(SELECT *, replace(upper(regexp_replace(diagnosis_code_1, '^\\s+|\\s+$', '', 'g')), '.', '') AS n "
    f"FROM medical_claims WHERE diagnosis_code_1 NOT IN ({sql_list(AUDITED_CODES)})) "
    f"WHERE n IN ({sql_list(sorted({c.replace('.', '') for c in AUDITED_CODES}))}) GROUP BY 1, 2"
)


def claim_charge_totals(claims: DataFrame) -> DataFrame:
    """Per file month: claims, claims whose charge parses as money, those that do not,
    and the exact total of parsed charges.  A claim is a (file, claim number) pair; its
    charge is the text its lines carry (lines missing it do not hide it)."""
    per_claim = claims.groupBy("vendorfilemonth", "vendorfilename", "vendor_claim_number").agg(
        F.max(parse_charge("total_claim_charge_amount_vendor")).alias("_amount")
    )
    return (
        per_claim.groupBy("vendorfilemonth")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.count("_amount").alias("parsed_claims"),
            F.count_if(F.col("_amount").isNull()).alias("unparsed_claims"),
            F.sum("_amount").cast("decimal(38,2)").alias("total_charge"),
        )
    )


CLAIM_CHARGE_TOTALS_SQL = (
    "WITH c AS (SELECT vendorfilemonth, vendorfilename, vendor_claim_number, "
    "trim(max(total_claim_charge_amount_vendor)) AS t FROM medical_claims GROUP BY 1, 2, 3), "
    f"p AS (SELECT *, CASE WHEN regexp_full_match(t, '{CHARGE_PATTERN}') "
    "THEN CAST(replace(replace(t, '$', ''), ',', '') AS DECIMAL(38,2)) END AS a FROM c) "
    "SELECT vendorfilemonth, count(*) AS claims, count(a) AS parsed_claims, count(*) - count(a) AS unparsed_claims, "
    "CAST(sum(a) AS DECIMAL(38,2)) AS total_charge FROM p GROUP BY 1"
)


# A claim line across deliveries: its claim number and line number.
LINE_KEY = ("vendor_claim_number", "service_number")


def claim_restatement_audit(claims: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Per delivery file month: claim lines restated there (delivered again after an
    earlier delivery of the same line) and how many of those carry a different charge
    than the version before.

    A delivery is a (receipt date, file name, file month); deliveries of a line are
    ordered by those columns, NULLs first, as in ``latest_claim_versions``.  A line's
    charge in a delivery is its greatest parsed amount there; unparsed or missing charges
    count as NULL, and NULL against an amount is a change.  Rows are first reduced to
    one per (line, delivery) by a hash aggregation with partial aggregation, so exact
    copies cost nothing and each line's window holds at most one row per delivery."""
    delivery = ["vendor_received_date", "vendorfilename", "vendorfilemonth"]
    versions = claims.groupBy(*key, *delivery).agg(
        F.max(parse_charge("total_claim_charge_amount_vendor")).alias("_amount")
    )
    order = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in delivery])
    ranked = versions.select(
        "vendorfilemonth",
        F.row_number().over(order).alias("_n"),
        F.lag("_amount").over(order).alias("_before"),
        "_amount",
    ).where(F.col("_n") > 1)
    return ranked.groupBy("vendorfilemonth").agg(
        F.count(F.lit(1)).alias("restated_lines"),
        F.count_if(~F.col("_amount").eqNullSafe(F.col("_before"))).alias("charge_changed"),
    )


CLAIM_RESTATEMENT_AUDIT_SQL = (
    f"WITH l AS (SELECT *, CASE WHEN regexp_full_match(trim(total_claim_charge_amount_vendor), '{CHARGE_PATTERN}') "
    "THEN TRY_CAST(replace(replace(trim(total_claim_charge_amount_vendor), '$', ''), ',', '') AS DECIMAL(38,2)) END AS a "
    "FROM medical_claims), "
    "v AS (SELECT vendor_claim_number, service_number, vendor_received_date, vendorfilename, vendorfilemonth, "
    "max(a) AS a FROM l GROUP BY 1, 2, 3, 4, 5), "
    "r AS (SELECT vendorfilemonth, a, lag(a) OVER w AS b, row_number() OVER w AS n FROM v "
    "WINDOW w AS (PARTITION BY vendor_claim_number, service_number ORDER BY vendor_received_date ASC NULLS FIRST, "
    "vendorfilename ASC NULLS FIRST, vendorfilemonth ASC NULLS FIRST)) "
    "SELECT vendorfilemonth, count(*) AS restated_lines, "
    "count(*) FILTER (WHERE a IS DISTINCT FROM b) AS charge_changed FROM r WHERE n > 1 GROUP BY 1"
)


def review_list_audit(
    listed: DataFrame, claims: DataFrame, cohort_codes: Iterable[str] = COHORT, codes: Iterable[str] = METASTATIC
) -> DataFrame:
    """Per review list: entries, distinct listed patients, those in the cohort, those
    metastatic, and entries with a NULL id.  Entries are counted per (list, patient)
    first, so a patient listed many times joins the claims side once."""
    status = (
        select_cohort(claims, cohort_codes)
        .where(F.col(PATIENT).isNotNull())
        .groupBy(PATIENT)
        .agg(F.max(is_metastatic(codes)).alias("_met"))
        .withColumn("_in", F.lit(True))
    )
    entries = listed.groupBy("list_name", PATIENT).agg(F.count(F.lit(1)).alias("_n"))
    joined = entries.join(status, PATIENT, "left")
    return joined.groupBy("list_name").agg(
        F.sum("_n").cast("long").alias("entries"),
        F.count(PATIENT).alias("listed_patients"),
        F.count_if(F.coalesce(F.col("_in"), F.lit(False))).alias("in_cohort"),
        F.count_if(F.coalesce(F.col("_met"), F.lit(False))).alias("metastatic"),
        F.sum(F.when(F.col(PATIENT).isNull(), F.col("_n")).otherwise(0)).cast("long").alias("null_ids"),
    )


REVIEW_LIST_AUDIT_SQL = with_ctes(COHORT_CTE, MET_CTE) + (
    "SELECT list_name, count(*) AS entries, count(DISTINCT patient_id) AS listed_patients, "
    "count(DISTINCT CASE WHEN patient_id IN (SELECT patient_id FROM cohort WHERE patient_id IS NOT NULL) "
    "THEN patient_id END) AS in_cohort, "
    "count(DISTINCT CASE WHEN patient_id IN (SELECT patient_id FROM met WHERE patient_id IS NOT NULL) "
    "THEN patient_id END) AS metastatic, count(*) - count(patient_id) AS null_ids "
    "FROM patient_list GROUP BY 1"
)
