"""Prevalence, incidence and code profiles of the cohort.

Every count of patients is an exact distinct count.  Spark plans ``count_distinct`` by
grouping on ``(keys, patient)`` first, with partial aggregation before each shuffle, so
a patient holding many lines costs one row per input partition.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.codes import COHORT_EARLY, METASTATIC, METASTATIC_PATTERNS, like_any, sql_list
from cohortkit.operators.cohort import PATIENT, SERVICE_DATE, first_date_lines, first_dates
from cohortkit.plans.sql_common import COHORT_CTE, FIRST_CTE, FIRST_LINES_CTE, with_ctes


def _patients() -> F.Column:
    return F.count_distinct(PATIENT).alias("patients")


def patients_per_year(cohort_lines: DataFrame, codes: Iterable[str] = COHORT_EARLY) -> DataFrame:
    """Per calendar year, patients with a dated cohort line whose primary code is also in ``codes``."""
    lines = cohort_lines.where(
        F.col("diagnosis_code_1").isin(list(codes)) & F.col(SERVICE_DATE).isNotNull()
    )
    return lines.groupBy(F.year(SERVICE_DATE).alias("year")).agg(_patients())


PATIENTS_PER_YEAR_SQL = with_ctes(COHORT_CTE) + (
    "SELECT CAST(year(service_from_date) AS INTEGER) AS year, count(DISTINCT patient_id) AS patients "
    f"FROM cohort WHERE diagnosis_code_1 IN ({sql_list(COHORT_EARLY)}) "
    "AND service_from_date IS NOT NULL GROUP BY 1"
)


def new_patients_per_year(cohort_lines: DataFrame) -> DataFrame:
    """Patients counted once, in the calendar year of their first dated cohort line."""
    return (
        first_dates(cohort_lines)
        .groupBy(F.year("first_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("patients"))
    )


NEW_PATIENTS_PER_YEAR_SQL = with_ctes(COHORT_CTE, FIRST_CTE) + (
    "SELECT CAST(year(first_date) AS INTEGER) AS year, count(*) AS patients FROM firsts GROUP BY 1"
)


def monthly_new_patients(cohort_lines: DataFrame) -> DataFrame:
    """Patients counted once, in the calendar month of their first dated cohort line."""
    return (
        first_dates(cohort_lines)
        .groupBy(F.year("first_date").alias("year"), F.month("first_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("patients"))
    )


MONTHLY_NEW_PATIENTS_SQL = with_ctes(COHORT_CTE, FIRST_CTE) + (
    "SELECT CAST(year(first_date) AS INTEGER) AS year, CAST(month(first_date) AS INTEGER) AS month, "
    "count(*) AS patients FROM firsts GROUP BY 1, 2"
)


def new_patients_by_diagnosis(cohort_lines: DataFrame) -> DataFrame:
    """New patients per year of first date and primary code found on that date."""
    return (
        first_date_lines(cohort_lines)
        .groupBy(F.year(SERVICE_DATE).alias("year"), F.col("diagnosis_code_1"))
        .agg(_patients())
    )


NEW_PATIENTS_BY_DIAGNOSIS_SQL = with_ctes(COHORT_CTE, FIRST_CTE, FIRST_LINES_CTE) + (
    "SELECT CAST(year(service_from_date) AS INTEGER) AS year, diagnosis_code_1, "
    "count(DISTINCT patient_id) AS patients FROM first_lines GROUP BY 1, 2"
)


def procedure_ranking(first_lines: DataFrame) -> DataFrame:
    """Patients per procedure code on the first date, most patients first; NULL is a group."""
    return (
        first_lines.groupBy("procedure_code")
        .agg(_patients())
        .orderBy(F.desc("patients"), F.asc_nulls_first("procedure_code"))
    )


PROCEDURE_RANKING_SQL = with_ctes(COHORT_CTE, FIRST_CTE, FIRST_LINES_CTE) + (
    "SELECT procedure_code, count(DISTINCT patient_id) AS patients FROM first_lines GROUP BY 1"
)


def procedures_by_year(first_lines: DataFrame) -> DataFrame:
    """Patients per year of first date and first-date procedure code, ordered by both."""
    return (
        first_lines.groupBy(F.year(SERVICE_DATE).alias("year"), F.col("procedure_code"))
        .agg(_patients())
        .orderBy(F.asc("year"), F.asc_nulls_first("procedure_code"))
    )


PROCEDURES_BY_YEAR_SQL = with_ctes(COHORT_CTE, FIRST_CTE, FIRST_LINES_CTE) + (
    "SELECT CAST(year(service_from_date) AS INTEGER) AS year, procedure_code, "
    "count(DISTINCT patient_id) AS patients FROM first_lines GROUP BY 1, 2"
)


def first_day_claim_counts(first_lines: DataFrame) -> DataFrame:
    """Lines per patient on the first date, counting ties and repeats."""
    return first_lines.groupBy(PATIENT).agg(F.count(F.lit(1)).alias("claims"))


FIRST_DAY_CLAIM_COUNTS_SQL = with_ctes(COHORT_CTE, FIRST_CTE, FIRST_LINES_CTE) + (
    "SELECT patient_id, count(*) AS claims FROM first_lines GROUP BY 1"
)


def secondary_diagnosis_profile(cohort_lines: DataFrame) -> DataFrame:
    """Patients per secondary code on cohort lines, NULL included, no date window."""
    return cohort_lines.groupBy("diagnosis_code_2").agg(_patients())


SECONDARY_DIAGNOSIS_PROFILE_SQL = with_ctes(COHORT_CTE) + (
    "SELECT diagnosis_code_2, count(DISTINCT patient_id) AS patients FROM cohort GROUP BY 1"
)


def metastatic_code_profile(
    cohort_lines: DataFrame, patterns: Iterable[str] = METASTATIC_PATTERNS
) -> DataFrame:
    """Patients per secondary code matching any LIKE pattern."""
    return cohort_lines.where(like_any("diagnosis_code_2", patterns)).groupBy("diagnosis_code_2").agg(
        _patients()
    )


METASTATIC_CODE_PROFILE_SQL = with_ctes(COHORT_CTE) + (
    "SELECT diagnosis_code_2, count(DISTINCT patient_id) AS patients FROM cohort WHERE "
    + " OR ".join(f"diagnosis_code_2 LIKE '{p}'" for p in METASTATIC_PATTERNS)
    + " GROUP BY 1"
)


def diagnosis_code_prevalence(cohort_lines: DataFrame) -> DataFrame:
    """Patients and lines per code listed anywhere in a cohort line's diagnosis list.

    A code listed twice on one line counts once for that line.  Lists hold at most five
    codes, so the explode multiplies rows by a bounded factor.
    """
    codes = cohort_lines.select(
        PATIENT,
        F.explode(F.array_distinct(F.filter("diagnosis_array", lambda c: c.isNotNull()))).alias("code"),
    )
    return codes.groupBy("code").agg(_patients(), F.count(F.lit(1)).alias("lines"))


DIAGNOSIS_CODE_PREVALENCE_SQL = with_ctes(COHORT_CTE) + (
    "SELECT code, count(DISTINCT patient_id) AS patients, count(*) AS lines FROM "
    "(SELECT patient_id, unnest(list_distinct(diagnosis_array)) AS code FROM cohort) "
    "WHERE code IS NOT NULL GROUP BY 1"
)


def code_pairs(lines: DataFrame, codes_column: str = "diagnosis_array", keep: tuple[str, ...] = (PATIENT,)) -> DataFrame:
    """Every unordered pair of distinct non-NULL codes of each line's code list, as
    ``code_a < code_b``, with the ``keep`` columns of the line.

    The sorted distinct list is computed once per line; each code is paired with the
    codes after it by two generators.  A list holds at most five codes, hence at most
    ten pairs per line.
    """
    codes = F.array_sort(F.array_distinct(F.filter(codes_column, lambda c: c.isNotNull())))
    listed = lines.select(*keep, codes.alias("_codes")).where(F.size("_codes") >= 2)
    firsts = listed.select(*keep, "_codes", F.posexplode("_codes").alias("_pos", "code_a"))
    return firsts.select(
        *keep, "code_a", F.explode(F.slice("_codes", F.col("_pos") + 2, F.size("_codes"))).alias("code_b")
    )


def diagnosis_pair_counts(claims: DataFrame) -> DataFrame:
    """Lines and patients per pair of different codes on one line, over all lines."""
    return code_pairs(claims).groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("lines"), _patients())


DIAGNOSIS_PAIR_COUNTS_SQL = (
    "WITH l AS (SELECT row_number() OVER () AS line, patient_id, unnest(list_distinct(diagnosis_array)) AS code "
    "FROM medical_claims), c AS (SELECT DISTINCT line, patient_id, code FROM l WHERE code IS NOT NULL) "
    "SELECT a.code AS code_a, b.code AS code_b, count(*) AS lines, count(DISTINCT a.patient_id) AS patients "
    "FROM c a JOIN c b ON a.line = b.line AND a.code < b.code GROUP BY 1, 2"
)


def payer_mix(cohort_lines: DataFrame) -> DataFrame:
    """Patients per year of service and coverage type over dated cohort lines."""
    return (
        cohort_lines.where(F.col(SERVICE_DATE).isNotNull())
        .groupBy(F.year(SERVICE_DATE).alias("year"), F.col("vendor_type_coverage"))
        .agg(_patients())
    )


PAYER_MIX_SQL = with_ctes(COHORT_CTE) + (
    "SELECT CAST(year(service_from_date) AS INTEGER) AS year, vendor_type_coverage, "
    "count(DISTINCT patient_id) AS patients FROM cohort WHERE service_from_date IS NOT NULL GROUP BY 1, 2"
)


def patients_by_state(cohort_lines: DataFrame) -> DataFrame:
    """Patients per payer state exactly as delivered; NULL is a group."""
    return cohort_lines.groupBy("vendor_payer_state").agg(_patients())


PATIENTS_BY_STATE_SQL = with_ctes(COHORT_CTE) + (
    "SELECT vendor_payer_state, count(DISTINCT patient_id) AS patients FROM cohort GROUP BY 1"
)


def units_by_procedure(cohort_lines: DataFrame) -> DataFrame:
    """Lines and exact unit totals per procedure code; NULL is a group."""
    return cohort_lines.groupBy("procedure_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("units_of_service").cast("decimal(38,2)").alias("units"),
    )


UNITS_BY_PROCEDURE_SQL = with_ctes(COHORT_CTE) + (
    "SELECT procedure_code, count(*) AS lines, CAST(sum(units_of_service) AS DECIMAL(38,2)) AS units "
    "FROM cohort GROUP BY 1"
)


def yoy_patient_growth(yearly: DataFrame) -> DataFrame:
    """Yearly counts with the immediately preceding calendar year's count and the change.

    ``yearly`` is (year, patients) with one row per year, such as ``patients_per_year``.
    Each row also stands for the year after it, so the counts are computed only once.
    """
    none = F.lit(None).cast("long")
    both = yearly.select(F.explode(F.array(
        F.struct("year", F.col("patients").alias("now"), none.alias("before")),
        F.struct((F.col("year") + 1).alias("year"), none.alias("now"), F.col("patients").alias("before")))).alias("y"))
    counts = both.groupBy("y.year").agg(F.max("y.now").alias("patients"), F.max("y.before").alias("previous_patients"))
    return counts.where("patients is not null").withColumn("change", F.col("patients") - F.col("previous_patients"))


YOY_PATIENT_GROWTH_SQL = (
    "WITH y AS (" + PATIENTS_PER_YEAR_SQL + ") "
    "SELECT y.year, y.patients, p.patients AS previous_patients, y.patients - p.patients AS change "
    "FROM y LEFT JOIN y p ON p.year = y.year - 1"
)



# Site groups of secondary (metastatic) diagnosis codes, by code prefix, ICD-10 then
# ICD-9: lymph nodes C77, C7B01 / 196, lung C780 / 1970, liver C787, C7B02 / 1977,
# brain C793 / 1983, bone C795, C7B03 / 1985.  Other metastatic codes fall in "other".
METASTATIC_SITES = (
    ("lymph_nodes", ("C77", "C7B01", "196")),
    ("lung", ("C780", "1970")),
    ("liver", ("C787", "C7B02", "1977")),
    ("brain", ("C793", "1983")),
    ("bone", ("C795", "C7B03", "1985")),
)


def metastatic_site(column: str = "diagnosis_code_2") -> F.Column:
    """Site group of a secondary code by prefix; "other" when no prefix matches."""
    expr = None
    for site, prefixes in METASTATIC_SITES:
        test = reduce(lambda a, b: a | b, [F.col(column).startswith(p) for p in prefixes])
        expr = F.when(test, F.lit(site)) if expr is None else expr.when(test, F.lit(site))
    return expr.otherwise(F.lit("other"))


def metastatic_site_profile(cohort_lines: DataFrame, codes: Iterable[str] = METASTATIC) -> DataFrame:
    """Patients and metastatic lines per site group; a patient counts under each site seen."""
    met = cohort_lines.where(F.col("diagnosis_code_2").isin(list(codes)))
    return met.groupBy(metastatic_site().alias("site")).agg(
        _patients(), F.count(F.lit(1)).alias("lines")
    )


METASTATIC_SITE_PROFILE_SQL = with_ctes(COHORT_CTE) + (
    "SELECT CASE "
    + " ".join(
        "WHEN " + " OR ".join(f"starts_with(diagnosis_code_2, '{p}')" for p in prefixes) + f" THEN '{site}'"
        for site, prefixes in METASTATIC_SITES
    )
    + " ELSE 'other' END AS site, count(DISTINCT patient_id) AS patients, count(*) AS lines "
    f"FROM cohort WHERE diagnosis_code_2 IN ({sql_list(METASTATIC)}) GROUP BY 1"
)


def yearly_coverage(cohort_lines: DataFrame) -> DataFrame:
    """Per non-NULL patient and calendar year of dated cohort lines: the coverage type on
    most of that year's lines (ties alphabetical), over lines with a known coverage."""
    counted = (
        cohort_lines.where(
            F.col(PATIENT).isNotNull() & F.col(SERVICE_DATE).isNotNull() & F.col("vendor_type_coverage").isNotNull()
        )
        .groupBy(PATIENT, F.year(SERVICE_DATE).alias("year"), "vendor_type_coverage")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    best = counted.groupBy(PATIENT, "year").agg(
        F.min(F.struct((-F.col("_n")).alias("n"), F.col("vendor_type_coverage").alias("c"))).alias("_b")
    )
    return best.select(PATIENT, "year", F.col("_b.c").alias("coverage"))


def payer_switches(cohort_lines: DataFrame) -> DataFrame:
    """Patients per (year, previous coverage, coverage) whose main coverage type differs
    from the immediately preceding calendar year's.  Both sides of the join hold one row
    per patient and year."""
    cov = yearly_coverage(cohort_lines)
    prior = cov.select(PATIENT, (F.col("year") + 1).alias("year"), F.col("coverage").alias("from_coverage"))
    moved = cov.join(prior, [PATIENT, "year"]).where(F.col("coverage") != F.col("from_coverage"))
    return moved.groupBy("year", "from_coverage", F.col("coverage").alias("to_coverage")).agg(
        F.count(F.lit(1)).alias("patients")
    )


PAYER_SWITCHES_SQL = with_ctes(
    COHORT_CTE,
    "n AS (SELECT patient_id, CAST(year(service_from_date) AS INTEGER) AS year, vendor_type_coverage AS c, "
    "count(*) AS k FROM cohort WHERE patient_id IS NOT NULL AND service_from_date IS NOT NULL "
    "AND vendor_type_coverage IS NOT NULL GROUP BY 1, 2, 3)",
    "m AS (SELECT patient_id, year, c FROM (SELECT *, row_number() OVER (PARTITION BY patient_id, year "
    "ORDER BY k DESC, c) AS r FROM n) WHERE r = 1)",
) + (
    "SELECT b.year, a.c AS from_coverage, b.c AS to_coverage, count(*) AS patients FROM m a JOIN m b "
    "ON a.patient_id = b.patient_id AND b.year = a.year + 1 WHERE a.c <> b.c GROUP BY 1, 2, 3"
)


def late_delivery_impact(cohort_lines: DataFrame, cutoff: str = "2020-12-31", received: str = "vendor_received_date") -> DataFrame:
    """Per year of first cohort date: new patients as known from lines received up to
    ``cutoff``, as known from all lines, and the change.  Late deliveries can add
    patients and move first dates to earlier years."""
    known = F.when(F.col(received) <= F.lit(cutoff).cast("date"), F.col(SERVICE_DATE))
    firsts = cohort_lines.where(F.col(PATIENT).isNotNull() & F.col(SERVICE_DATE).isNotNull()).groupBy(PATIENT).agg(
        F.min(known).alias("then"), F.min(SERVICE_DATE).alias("now"))
    years = firsts.select(F.explode(F.array(
        F.struct(F.year("then").alias("year"), F.lit(1).alias("then"), F.lit(0).alias("now")),
        F.struct(F.year("now").alias("year"), F.lit(0).alias("then"), F.lit(1).alias("now")))).alias("y")).where("y.year is not null")
    return years.groupBy("y.year").agg(F.sum("y.then").alias("patients_at_cutoff"), F.sum("y.now").alias("patients_now")).withColumn(
        "change", F.col("patients_now") - F.col("patients_at_cutoff"))


LATE_DELIVERY_IMPACT_SQL = with_ctes(
    COHORT_CTE,
    "b AS (SELECT CAST(year(d) AS INTEGER) AS year, count(*) AS n FROM (SELECT patient_id, min(service_from_date) AS d "
    "FROM cohort WHERE patient_id IS NOT NULL AND service_from_date IS NOT NULL "
    "AND vendor_received_date <= DATE '2020-12-31' GROUP BY 1) GROUP BY 1)",
    "a AS (SELECT CAST(year(d) AS INTEGER) AS year, count(*) AS n FROM (SELECT patient_id, min(service_from_date) AS d "
    "FROM cohort WHERE patient_id IS NOT NULL AND service_from_date IS NOT NULL GROUP BY 1) GROUP BY 1)",
) + (
    "SELECT coalesce(a.year, b.year) AS year, CAST(coalesce(b.n, 0) AS BIGINT) AS patients_at_cutoff, "
    "CAST(coalesce(a.n, 0) AS BIGINT) AS patients_now, CAST(coalesce(a.n, 0) - coalesce(b.n, 0) AS BIGINT) AS change "
    "FROM a FULL JOIN b ON a.year = b.year"
)


def _site_orders(cohort_lines: DataFrame, codes: Iterable[str]) -> DataFrame:
    """Per patient with a dated metastatic line: ``sequence``, ``sites`` and the date of
    the first metastatic line.  One partially aggregated shuffle by patient carries the
    first date of each site group as its own column, so a patient costs one fixed-width
    row per input partition whatever their line count."""
    met = cohort_lines.where(
        F.col("diagnosis_code_2").isin(list(codes)) & F.col(PATIENT).isNotNull() & F.col(SERVICE_DATE).isNotNull()
    ).select(PATIENT, SERVICE_DATE, metastatic_site().alias("site"))
    names = [site for site, _ in METASTATIC_SITES] + ["other"]
    firsts = met.groupBy(PATIENT).agg(
        *[F.min(F.when(F.col("site") == n, F.col(SERVICE_DATE))).alias(n) for n in names]
    )
    seen = F.filter(F.array(*[F.struct(F.col(n).alias("d"), F.lit(n).alias("site")) for n in names]),
                    lambda x: x["d"].isNotNull())
    return firsts.select(F.sort_array(seen).alias("_s")).select(
        F.array_join(F.transform("_s", lambda x: x["site"]), ">").alias("sequence"),
        F.size("_s").alias("sites"),
        F.col("_s")[0]["d"].alias("first_date"),
    )


def metastatic_site_sequence(cohort_lines: DataFrame, codes: Iterable[str] = METASTATIC) -> DataFrame:
    """Patients per order in which metastatic site groups first appear, e.g.
    ``lymph_nodes>lung``; sites first seen on the same day are listed alphabetically."""
    return _site_orders(cohort_lines, codes).groupBy("sequence", "sites").agg(F.count(F.lit(1)).alias("patients"))


def metastatic_site_sequence_by_year(cohort_lines: DataFrame, codes: Iterable[str] = METASTATIC) -> DataFrame:
    """The site order report per calendar year of each patient's first metastatic line,
    to follow how spread patterns change between years."""
    orders = _site_orders(cohort_lines, codes)
    return orders.groupBy(F.year("first_date").alias("year"), "sequence", "sites").agg(
        F.count(F.lit(1)).alias("patients")
    )


METASTATIC_SITE_SEQUENCE_SQL = with_ctes(
    COHORT_CTE,
    "m AS (SELECT patient_id, CASE "
    + " ".join(
        "WHEN " + " OR ".join(f"starts_with(diagnosis_code_2, '{p}')" for p in prefixes) + f" THEN '{site}'"
        for site, prefixes in METASTATIC_SITES
    )
    + " ELSE 'other' END AS site, min(service_from_date) AS d "
    f"FROM cohort WHERE diagnosis_code_2 IN ({sql_list(METASTATIC)}) "
    "AND patient_id IS NOT NULL AND service_from_date IS NOT NULL GROUP BY 1, 2)",
    "s AS (SELECT patient_id, string_agg(site, '>' ORDER BY d, site) AS sequence, CAST(count(*) AS INTEGER) AS sites "
    "FROM m GROUP BY 1)",
) + "SELECT sequence, sites, count(*) AS patients FROM s GROUP BY 1, 2"


METASTATIC_SITE_SEQUENCE_BY_YEAR_SQL = METASTATIC_SITE_SEQUENCE_SQL.replace(
    "CAST(count(*) AS INTEGER) AS sites FROM m",
    "CAST(count(*) AS INTEGER) AS sites, CAST(year(min(d)) AS INTEGER) AS year FROM m",
).replace(
    "SELECT sequence, sites, count(*) AS patients FROM s GROUP BY 1, 2",
    "SELECT year, sequence, sites, count(*) AS patients FROM s GROUP BY 1, 2, 3",
)
