"""Drugs and targeted therapy: code lookups, pharmacy flags, uptake, sequences, duration.

Per-patient pharmacy work is reduced by ``groupBy`` before any join, so a patient with
many fills (the unresolved token holds about 5% of them) becomes one row per brand or
per fill date before it meets the medical side.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.codes import METASTATIC, PHARMACY_NDC, THERAPIES, sql_list
from cohortkit.functions.dates import completed_months
from cohortkit.functions.flags import flag
from cohortkit.operators.cohort import PATIENT, SERVICE_DATE, distinct_patients, flag_first_date_in_place, metastatic_filter
from cohortkit.operators.joins import keep_matching
from cohortkit.operators.skew import keep_matching_spread
from cohortkit.operators.therapy import BRAND, FILL_DATE, first_fills, net_paid
from cohortkit.plans.sql_common import COHORT_CTE, FILLS_CTE, MET_CTE, METASTATIC_IN, THERAPIES_IN, months_sql, with_ctes


def pharmacy_claims_by_code(rx: DataFrame, ndcs: Iterable[str] = PHARMACY_NDC, column: str = "national_drug_code") -> DataFrame:
    """Pharmacy claims whose ``column`` is exactly one of ``ndcs``, any status."""
    return rx.where(F.col(column).isin(list(ndcs)))


PHARMACY_CLAIMS_BY_NDC_SQL = (
    f"SELECT * FROM pharmacy_claims WHERE national_drug_code IN ({sql_list(PHARMACY_NDC)})"
)
PHARMACY_CLAIMS_BY_DIRECTORY_NDC_SQL = (
    f"SELECT * FROM pharmacy_claims WHERE ndc_nationaldrugcode IN ({sql_list(PHARMACY_NDC)})"
)


def flagged_pharmacy(
    rx: DataFrame, cohort_lines: DataFrame, codes: Iterable[str] = METASTATIC
) -> DataFrame:
    """Pharmacy claims of cohort patients with ``first_diagnosis`` (on the patient's first
    fill date) and ``secondary_diagnosis`` (metastatic diagnosis on the claim) flags."""
    mine = keep_matching_spread(rx, distinct_patients(cohort_lines), PATIENT)
    flagged = flag_first_date_in_place(mine, name="first_diagnosis", date=FILL_DATE, among=rx)  # rx: not to join twice
    return flagged.withColumn("secondary_diagnosis", flag(F.col("diagnosis_code").isin(list(codes))))


FLAGGED_PHARMACY_SQL = with_ctes(
    COHORT_CTE,
    "r AS (SELECT * FROM pharmacy_claims WHERE patient_id IN (SELECT patient_id FROM cohort))",
    "f AS (SELECT patient_id, min(date_of_service) AS d FROM r GROUP BY 1)",
) + (
    "SELECT r.*, CAST(CASE WHEN r.date_of_service = f.d THEN 1 ELSE 0 END AS INTEGER) AS first_diagnosis, "
    f"CAST(CASE WHEN r.diagnosis_code IN ({METASTATIC_IN}) THEN 1 ELSE 0 END AS INTEGER) AS secondary_diagnosis "
    "FROM r LEFT JOIN f ON r.patient_id = f.patient_id"
)


def pharmacy_flag_counts(flagged_rx: DataFrame) -> DataFrame:
    """One row: patients with a first-fill flagged claim, and with a metastatic one."""
    return flagged_rx.agg(
        F.count_distinct(F.when(F.col("first_diagnosis") == 1, F.col(PATIENT))).alias("first_patients"),
        F.count_distinct(F.when(F.col("secondary_diagnosis") == 1, F.col(PATIENT))).alias("secondary_patients"),
    )


def pharmacy_flag_counts_by_patient(
    rx: DataFrame, cohort_lines: DataFrame, codes: Iterable[str] = METASTATIC
) -> DataFrame:
    """The same two counts as ``pharmacy_flag_counts`` over ``flagged_pharmacy``, planned
    per patient: a patient has a first-fill flagged claim exactly when one of their
    claims is dated, so each patient's claims reduce to two booleans before meeting the
    cohort patients (one row per patient on both sides of the join)."""
    per_patient = (
        rx.where(F.col(PATIENT).isNotNull())
        .groupBy(PATIENT)
        .agg(
            F.max(F.col(FILL_DATE).isNotNull()).alias("_dated"),
            F.max(F.coalesce(F.col("diagnosis_code").isin(list(codes)), F.lit(False))).alias("_met"),
        )
    )
    mine = keep_matching(per_patient, distinct_patients(cohort_lines), PATIENT)
    return mine.agg(
        F.count_if(F.col("_dated")).alias("first_patients"),
        F.count_if(F.col("_met")).alias("secondary_patients"),
    )


PHARMACY_FLAG_COUNTS_SQL = (
    "WITH x AS (" + FLAGGED_PHARMACY_SQL + ") SELECT "
    "count(DISTINCT CASE WHEN first_diagnosis = 1 THEN patient_id END) AS first_patients, "
    "count(DISTINCT CASE WHEN secondary_diagnosis = 1 THEN patient_id END) AS secondary_patients FROM x"
)


def treated_metastatic_patients(
    cohort_lines: DataFrame,
    rx: DataFrame,
    therapies: Iterable[str] = THERAPIES,
    codes: Iterable[str] = METASTATIC,
    from_year: int = 2017,
) -> DataFrame:
    """One row: patients with a metastatic line in or after ``from_year`` and a pharmacy
    claim of a listed therapy at any date, any status.

    The year test compares the date with 1 January so that it reaches the Parquet scan.
    """
    since = F.lit(f"{from_year:04d}-01-01").cast("date")
    met = distinct_patients(cohort_lines.where(metastatic_filter(codes) & (F.col(SERVICE_DATE) >= since)))
    treated = distinct_patients(rx.where(F.col(BRAND).isin(list(therapies))))
    return met.join(treated, PATIENT, "left_semi").agg(F.count(F.lit(1)).alias("patients"))


TREATED_METASTATIC_PATIENTS_SQL = with_ctes(COHORT_CTE, MET_CTE) + (
    "SELECT count(DISTINCT patient_id) AS patients FROM met WHERE year(service_from_date) >= 2017 "
    f"AND patient_id IN (SELECT patient_id FROM pharmacy_claims WHERE ndc_proprietaryname IN ({THERAPIES_IN}))"
)


def metastatic_onset(cohort_lines: DataFrame, codes: Iterable[str] = METASTATIC) -> DataFrame:
    """Per non-NULL patient: ``metastatic_date``, the earliest dated metastatic line."""
    return (
        cohort_lines.where(metastatic_filter(codes) & F.col(PATIENT).isNotNull() & F.col(SERVICE_DATE).isNotNull())
        .groupBy(PATIENT)
        .agg(F.min(SERVICE_DATE).alias("metastatic_date"))
    )


def treated_after_metastasis(onset: DataFrame, fills: DataFrame) -> DataFrame:
    """Per patient with a fill on or after onset: the first such fill, its brand
    (alphabetically first on ties) and the days from onset.

    Fills are reduced to one row per patient and fill date (first brand) before the
    join, so the join sees at most one row per patient-day.
    """
    daily = fills.groupBy(PATIENT, FILL_DATE).agg(F.min(BRAND).alias("therapy"))
    after = daily.join(onset, PATIENT).where(F.col(FILL_DATE) >= F.col("metastatic_date"))
    first = after.groupBy(PATIENT, "metastatic_date").agg(
        F.min(F.struct(F.col(FILL_DATE).alias("d"), F.col("therapy").alias("t"))).alias("f")
    )
    return first.select(
        PATIENT,
        "metastatic_date",
        F.col("f.d").alias("first_therapy_date"),
        F.col("f.t").alias("therapy"),
        F.datediff(F.col("f.d"), F.col("metastatic_date")).alias("days_to_therapy"),
    )


ONSET_CTE = (
    "onset AS (SELECT patient_id, min(service_from_date) AS metastatic_date FROM met "
    "WHERE patient_id IS NOT NULL AND service_from_date IS NOT NULL GROUP BY 1)"
)

TREATED_AFTER_METASTASIS_SQL = with_ctes(
    COHORT_CTE,
    MET_CTE,
    ONSET_CTE,
    FILLS_CTE,
    "a AS (SELECT o.patient_id, o.metastatic_date, f.date_of_service, f.ndc_proprietaryname FROM onset o "
    "JOIN fills f ON f.patient_id = o.patient_id AND f.date_of_service >= o.metastatic_date)",
    "b AS (SELECT patient_id, metastatic_date, min(date_of_service) AS first_therapy_date FROM a GROUP BY 1, 2)",
) + (
    "SELECT b.patient_id, b.metastatic_date, b.first_therapy_date, "
    "(SELECT min(ndc_proprietaryname) FROM a WHERE a.patient_id = b.patient_id "
    "AND a.date_of_service = b.first_therapy_date) AS therapy, "
    "CAST(date_diff('day', b.metastatic_date, b.first_therapy_date) AS INTEGER) AS days_to_therapy FROM b"
)


def therapy_uptake_by_year(onset: DataFrame, fills: DataFrame) -> DataFrame:
    """Per year of metastatic onset: metastatic patients and those with a fill on or after onset."""
    last_fill = fills.groupBy(PATIENT).agg(F.max(FILL_DATE).alias("last_fill"))
    joined = onset.join(last_fill, PATIENT, "left")
    return joined.groupBy(F.year("metastatic_date").alias("year")).agg(
        F.count(F.lit(1)).alias("metastatic_patients"),
        F.count_if(F.coalesce(F.col("last_fill") >= F.col("metastatic_date"), F.lit(False))).alias(
            "treated_patients"
        ),
    )


THERAPY_UPTAKE_BY_YEAR_SQL = with_ctes(COHORT_CTE, MET_CTE, ONSET_CTE, FILLS_CTE) + (
    "SELECT CAST(year(o.metastatic_date) AS INTEGER) AS year, count(*) AS metastatic_patients, "
    "count(CASE WHEN EXISTS (SELECT 1 FROM fills f WHERE f.patient_id = o.patient_id "
    "AND f.date_of_service >= o.metastatic_date) THEN 1 END) AS treated_patients FROM onset o GROUP BY 1"
)


def patients_per_therapy(fills: DataFrame, cohort_lines: DataFrame) -> DataFrame:
    """Cohort patients per brand and calendar year of their first fill of that brand."""
    firsts = keep_matching(first_fills(fills), distinct_patients(cohort_lines), PATIENT)
    return firsts.groupBy("therapy", F.year("first_fill_date").alias("year")).agg(
        F.count(F.lit(1)).alias("patients")
    )


PATIENTS_PER_THERAPY_SQL = with_ctes(
    COHORT_CTE,
    FILLS_CTE,
    "ff AS (SELECT patient_id, ndc_proprietaryname AS therapy, min(date_of_service) AS d FROM fills "
    "WHERE patient_id IN (SELECT patient_id FROM cohort) GROUP BY 1, 2)",
) + "SELECT therapy, CAST(year(d) AS INTEGER) AS year, count(*) AS patients FROM ff GROUP BY 1, 2"


def therapy_sequence(fills: DataFrame) -> DataFrame:
    """Per patient: distinct brands in order of first fill (ties alphabetical), and the
    earliest fill date.  The collected list holds at most one entry per listed brand."""
    firsts = first_fills(fills)
    ordered = firsts.groupBy(PATIENT).agg(
        F.array_sort(F.collect_list(F.struct(F.col("first_fill_date").alias("d"), F.col("therapy").alias("t")))).alias(
            "s"
        )
    )
    return ordered.select(
        PATIENT,
        F.transform("s", lambda e: e["t"]).alias("therapies"),
        F.col("s")[0]["d"].alias("first_fill_date"),
    )


THERAPY_SEQUENCE_SQL = with_ctes(
    FILLS_CTE,
    "ff AS (SELECT patient_id, ndc_proprietaryname AS t, min(date_of_service) AS d FROM fills GROUP BY 1, 2)",
) + "SELECT patient_id, list(t ORDER BY d, t) AS therapies, min(d) AS first_fill_date FROM ff GROUP BY 1"


def therapy_switches(sequences: DataFrame) -> DataFrame:
    """Patients per consecutive (from, to) pair of brands in their therapy sequence."""
    arr = F.col("therapies")
    pairs = F.transform(
        F.sequence(F.lit(1), F.size(arr) - 1),
        lambda i: F.struct(F.element_at(arr, i).alias("from_therapy"), F.element_at(arr, i + 1).alias("to_therapy")),
    )
    exploded = sequences.where(F.size(arr) >= 2).select(PATIENT, F.explode(pairs).alias("p"))
    return exploded.groupBy(F.col("p.from_therapy").alias("from_therapy"), F.col("p.to_therapy").alias("to_therapy")).agg(
        F.count_distinct(PATIENT).alias("patients")
    )


THERAPY_SWITCHES_SQL = with_ctes(
    FILLS_CTE,
    "ff AS (SELECT patient_id, ndc_proprietaryname AS t, min(date_of_service) AS d FROM fills GROUP BY 1, 2)",
    "o AS (SELECT patient_id, t, row_number() OVER (PARTITION BY patient_id ORDER BY d, t) AS k FROM ff)",
) + (
    "SELECT a.t AS from_therapy, b.t AS to_therapy, count(DISTINCT a.patient_id) AS patients "
    "FROM o a JOIN o b ON a.patient_id = b.patient_id AND b.k = a.k + 1 GROUP BY 1, 2"
)


def therapy_duration(fills: DataFrame) -> DataFrame:
    """Per patient and brand: first and last fill, fills, days supplied and the day the
    supply of the last fill date runs out (largest supply on that date)."""
    per = fills.groupBy(PATIENT, F.col(BRAND).alias("therapy")).agg(
        F.min(FILL_DATE).alias("first_fill_date"),
        F.max(FILL_DATE).alias("last_fill_date"),
        F.count(F.lit(1)).alias("fills"),
        F.sum("days_supply").cast("long").alias("days_supplied"),
        F.max(F.struct(F.col(FILL_DATE).alias("d"), F.col("days_supply").alias("s"))).alias("last"),
    )
    return per.select(
        PATIENT,
        "therapy",
        "first_fill_date",
        "last_fill_date",
        "fills",
        "days_supplied",
        F.date_add(F.col("last.d"), F.col("last.s") - 1).alias("covered_until"),
    )


THERAPY_DURATION_SQL = with_ctes(
    FILLS_CTE,
    "g AS (SELECT patient_id, ndc_proprietaryname AS therapy, min(date_of_service) AS first_fill_date, "
    "max(date_of_service) AS last_fill_date, count(*) AS fills, CAST(sum(days_supply) AS BIGINT) AS days_supplied "
    "FROM fills GROUP BY 1, 2)",
) + (
    "SELECT g.*, CAST(g.last_fill_date + (SELECT max(days_supply) FROM fills f WHERE f.patient_id = g.patient_id "
    "AND f.ndc_proprietaryname = g.therapy AND f.date_of_service = g.last_fill_date) - 1 AS DATE) AS covered_until FROM g"
)


def enrich_pharmacy_claims(rx: DataFrame, directory: DataFrame) -> DataFrame:
    """Every pharmacy claim plus four directory columns matched on the submitted code.

    The directory is a fixed reference table (about a hundred codes); Spark broadcasts it
    when its measured size is under the broadcast threshold and shuffles otherwise.
    """
    lookup = directory.select(
        F.col("nationaldrugcode").alias("national_drug_code"),
        "proprietaryname",
        "nonproprietaryname",
        "labelername",
        "dosageformname",
    )
    joined = rx.join(lookup, "national_drug_code", "left")
    return joined.select(*rx.columns, "proprietaryname", "nonproprietaryname", "labelername", "dosageformname")


ENRICH_PHARMACY_CLAIMS_SQL = (
    "SELECT p.*, d.proprietaryname, d.nonproprietaryname, d.labelername, d.dosageformname "
    "FROM pharmacy_claims p LEFT JOIN ndc_directory d ON d.nationaldrugcode = p.national_drug_code"
)


def net_paid_fills(rx: DataFrame) -> DataFrame:
    """PAID claims never reversed; REVERSED and REJECTED rows dropped."""
    return net_paid(rx)


NET_PAID_FILLS_SQL = (
    "SELECT * FROM pharmacy_claims p WHERE claim_status = 'PAID' AND NOT EXISTS "
    "(SELECT 1 FROM pharmacy_claims r WHERE r.claim_status = 'REVERSED' AND r.original_claim_id = p.claim_id)"
)


def patient_journey(summary: DataFrame, fills: DataFrame) -> DataFrame:
    """Per cohort patient: first diagnosis, first metastatic line, first therapy fill
    (any date), last cohort line and the number of cohort lines."""
    first_fill = fills.groupBy(PATIENT).agg(F.min(FILL_DATE).alias("first_therapy_date"))
    return summary.join(first_fill, PATIENT, "left").select(
        PATIENT,
        F.col("first_date").alias("first_diagnosis_date"),
        "metastatic_date",
        "first_therapy_date",
        F.col("last_date").alias("last_service_date"),
        F.col("lines").alias("cohort_lines"),
    )


PATIENT_JOURNEY_SQL = with_ctes(
    COHORT_CTE,
    MET_CTE,
    FILLS_CTE,
) + (
    "SELECT c.patient_id, min(c.service_from_date) AS first_diagnosis_date, "
    "(SELECT min(service_from_date) FROM met m WHERE m.patient_id = c.patient_id) AS metastatic_date, "
    "(SELECT min(date_of_service) FROM fills f WHERE f.patient_id = c.patient_id) AS first_therapy_date, "
    "max(c.service_from_date) AS last_service_date, count(*) AS cohort_lines "
    "FROM cohort c WHERE c.patient_id IS NOT NULL GROUP BY c.patient_id"
)


def time_to_therapy_distribution(treated: DataFrame) -> DataFrame:
    """Patients by completed months from metastatic onset to the first targeted-therapy
    fill on or after it; ``treated`` is the output of ``treated_after_metastasis``."""
    return (
        treated.groupBy(completed_months("metastatic_date", "first_therapy_date").alias("months"))
        .agg(F.count(F.lit(1)).alias("patients"))
        .select(F.col("months").cast("int").alias("months"), "patients")
    )


TIME_TO_THERAPY_DISTRIBUTION_SQL = (
    "SELECT CAST(" + months_sql("metastatic_date", "first_therapy_date") + " AS INTEGER) AS months, "
    "count(*) AS patients FROM (" + TREATED_AFTER_METASTASIS_SQL + ") GROUP BY 1"
)

# Horizons, in days after the first fill, at which persistence on the first therapy is read.
PERSISTENCE_DAYS = (90, 180, 365)


def therapy_persistence(fills: DataFrame, horizons=PERSISTENCE_DAYS) -> DataFrame:
    """Persistence on each patient's first targeted therapy (earliest first fill, ties
    alphabetical).  Per horizon of d days: patients whose day d after the first fill lies
    within the data, which end on the last fill date of all, and those of them with a fill
    of that therapy whose days supply reach from on or before day d to that day."""
    first = first_fills(fills).groupBy(PATIENT).agg(F.min(F.struct("first_fill_date", "therapy")).alias("f"))
    started = first.select(PATIENT, F.col("f.therapy").alias(BRAND), "f.first_fill_date")
    supply = fills.select(PATIENT, BRAND, FILL_DATE, F.date_add(FILL_DATE, F.coalesce("days_supply", F.lit(0)) - 1).alias("_until"))
    on_day = {d: F.date_add("first_fill_date", d) for d in horizons}
    covered = started.join(supply, [PATIENT, BRAND]).groupBy(PATIENT, "first_fill_date").agg(
        *(F.max((F.col(FILL_DATE) <= day) & (F.col("_until") >= day)).alias(f"_{d}") for d, day in on_day.items()))
    days = F.explode(F.array(*(F.struct(F.lit(d).alias("days"), day.alias("day"), F.col(f"_{d}").alias("on"))
                               for d, day in on_day.items()))).alias("h")
    end = fills.agg(F.max(FILL_DATE)).scalar()
    return covered.select(days).select("h.*").where(F.col("day") <= end).groupBy("days").agg(
        F.count(F.lit(1)).alias("patients"), F.count_if("on").alias("persisting"))


THERAPY_PERSISTENCE_SQL = with_ctes(
    FILLS_CTE,
    "r AS (SELECT patient_id, ndc_proprietaryname AS therapy, min(date_of_service) AS start FROM fills GROUP BY 1, 2 "
    "QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY start, therapy) = 1)",
    "h AS (SELECT unnest([" + ", ".join(str(d) for d in PERSISTENCE_DAYS) + "]) AS days)",
) + (
    "SELECT CAST(days AS INTEGER) AS days, count(*) AS patients, count(*) FILTER (WHERE EXISTS (SELECT 1 FROM fills f "
    "WHERE f.patient_id = r.patient_id AND f.ndc_proprietaryname = r.therapy AND r.start + CAST(days AS INTEGER) "
    "BETWEEN f.date_of_service AND f.date_of_service + f.days_supply - 1)) AS persisting "
    "FROM r, h WHERE r.start + CAST(days AS INTEGER) <= (SELECT max(date_of_service) FROM fills) GROUP BY 1"
)
