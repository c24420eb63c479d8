"""Comparisons that allow for who the patients are: incidence adjusted for age and sex, risk
factors of progression, and matched pairs."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.cohort import PATIENT, SERVICE_DATE, first_dates, is_metastatic, patient_summary
from cohortkit.operators.ranking import rank_in_groups
from cohortkit.operators.spans import disjoint_spans
from cohortkit.plans.sql_common import COHORT_CTE, FIRST_CTE, MET_CTE, with_ctes

YEARS = (2014, 2023)               # that deliveries cover
HISTORY_CODE = "Z85850"            # personal history of the cancer
LAST_START = dt.date(2021, 12, 31)  # later patients can't be followed for two years
FOLLOWED_DAYS, OLDEST = 730, 120
TERMS = ("intercept", "age_decades", "male", "history")


def _age_group(year: Column) -> Column:
    """0 to 4 for ages below 20, 40, 60, 80 and above; NULL for a year before birth."""
    age = year - F.col("birth_year")
    return F.when(age >= 0, F.least(F.floor(age / 20), F.lit(4)).cast("int"))


def known_people(demographics: DataFrame) -> DataFrame:
    """People whose birth year and sex are known."""
    return demographics.where(F.col("birth_year").isNotNull() & F.col("sex").isin("F", "M")).select(PATIENT, "birth_year", "sex")


def age_sex_adjusted_incidence(cohort_lines: DataFrame, demographics: DataFrame, enrollment: DataFrame) -> DataFrame:
    """New patients per 100,000 enrolled person-years: crude, and adjusted to the ages and
    sexes of all years together, so that an ageing population doesn't pass for more cancer.

    A person counts on days within any enrollment period, once, and as a new patient on
    their first diagnosis if enrolled that day.  Years without enrolled days are left out.
    """
    people = known_people(demographics)
    last = F.make_date(F.lit(YEARS[1]), F.lit(12), F.lit(31))
    held = enrollment.select(PATIENT, F.col("enrolled_from").alias("start"), F.coalesce("enrolled_to", last).alias("last")).where("start <= last")
    own = disjoint_spans(held.withColumn("end", F.date_add("last", 1)), [PATIENT], "start", "end").join(people, PATIENT)
    every = range(YEARS[0], YEARS[1] + 1)
    within = "sum(greatest(0, datediff(least(end, date'{}-01-01'), greatest(start, date'{}-01-01'))))"
    # One row per sex and birth year, with the days of each year.
    born = own.groupBy("sex", "birth_year").agg(F.expr(f"array({', '.join(within.format(year + 1, year) for year in every)})").alias("own"))
    days = born.select("sex", "birth_year", F.posexplode("own").alias("year", "days")).withColumn("year", F.col("year") + YEARS[0]).withColumns(
        {"ages": _age_group(F.col("year")), "new": F.lit(0)})

    firsts = first_dates(cohort_lines)
    enrolled = firsts.join(held, PATIENT).where("first_date between start and last").select(PATIENT, "first_date").distinct()
    new = enrolled.join(people, PATIENT).withColumn("year", F.year("first_date")).where(F.col("year").between(*YEARS)).withColumns(
        {"ages": _age_group(F.col("year")), "new": F.lit(1), "days": F.lit(0)})

    kept = ["year", "sex", "ages", "days", "new"]
    groups = days.select(kept).unionByName(new.select(kept)).where("ages is not null").groupBy("year", "sex", "ages").agg(
        F.sum("days").alias("days"), F.sum("new").alias("new")).where("days > 0")
    weight = F.sum("days").over(Window.partitionBy("sex", "ages"))  # a hundred rows in all
    rate = lambda new, days: 100000 * new / (days / F.lit(365.25))
    return groups.withColumn("weight", weight).groupBy("year").agg(
        F.sum("new").alias("new_patients"), (F.sum("days") / F.lit(365.25)).alias("person_years"),
        rate(F.sum("new"), F.sum("days")).alias("crude_rate"),
        (F.sum(F.col("weight") * rate(F.col("new"), F.col("days"))) / F.sum("weight")).alias("adjusted_rate"))


AGE_SEX_ADJUSTED_INCIDENCE_SQL = with_ctes(
    COHORT_CTE, FIRST_CTE,
    "p AS (SELECT patient_id, birth_year, sex FROM patient_demographics WHERE birth_year IS NOT NULL AND sex IN ('F', 'M'))",
    "e AS (SELECT DISTINCT patient_id, unnest(range(greatest(enrolled_from, DATE '2014-01-01'), "
    "coalesce(enrolled_to, DATE '2023-12-31') + 1, INTERVAL 1 DAY))::DATE AS day FROM enrollment_periods)",
    "d AS (SELECT year(day) AS year, sex, least((year(day) - birth_year) // 20, 4) AS ages, count(*) AS days, count(f.patient_id) AS new "
    "FROM e JOIN p USING (patient_id) LEFT JOIN firsts f ON f.patient_id = e.patient_id AND f.first_date = day "
    "WHERE year(day) BETWEEN 2014 AND 2023 AND year(day) >= birth_year GROUP BY ALL)",
    "w AS (SELECT sex, ages, sum(days) AS weight FROM d GROUP BY ALL)",
) + (
    "SELECT CAST(year AS INTEGER) AS year, CAST(sum(new) AS BIGINT) AS new_patients, sum(days) / 365.25::DOUBLE AS person_years, "
    "100000 * sum(new) / (sum(days) / 365.25::DOUBLE) AS crude_rate, "
    "sum(weight * 100000 * new / (days / 365.25::DOUBLE)) / sum(weight) AS adjusted_rate FROM d JOIN w USING (sex, ages) GROUP BY 1"
)


def fit_odds(features: np.ndarray, rows: np.ndarray, events: np.ndarray) -> np.ndarray:
    """Coefficients of a logistic regression on groups of equal ``features`` (first column 1).

    Minimises the negative log-likelihood plus half the sum of squares of all coefficients
    but the first, by Newton steps that are halved until they help."""
    penalty = np.diag([0.0] + [1.0] * (features.shape[1] - 1))

    def loss(b: np.ndarray) -> float:
        score = features @ b
        return float(rows @ np.logaddexp(0, score) - events @ score + b @ penalty @ b / 2)

    b = np.zeros(features.shape[1])
    for _ in range(100):
        chance = 1 / (1 + np.exp(-features @ b))
        slope = features.T @ (rows * chance - events) + penalty @ b
        step = np.linalg.solve(features.T * (rows * chance * (1 - chance)) @ features + penalty, slope)
        while np.abs(step).max() > 1e-12 and loss(b - step) > loss(b):
            step /= 2
        b = b - step
        if np.abs(step).max() <= 1e-12:
            break
    return b


def progression_risk_factors(cohort_lines: DataFrame, demographics: DataFrame) -> DataFrame:
    """Odds ratios of metastasis within two years of the first diagnosis: per ten years of
    age, for men against women, and for a recorded history of the cancer.

    Patients metastatic on their first date, or first seen too late to be followed, are
    left out.  No rows when all patients fared alike.  Patients are counted by age, sex and
    history before the fit: 484 groups at most, whatever the size of the cohort.
    """
    dated = cohort_lines.where(F.col(PATIENT).isNotNull() & F.col(SERVICE_DATE).isNotNull())
    patients = dated.groupBy(PATIENT).agg(
        F.min(SERVICE_DATE).alias("first"), F.min(F.when(is_metastatic(), F.col(SERVICE_DATE))).alias("onset"),
        F.min(F.when(F.col("diagnosis_code_1") == HISTORY_CODE, F.col(SERVICE_DATE))).alias("recorded"))
    at_risk = patients.where((F.col("first") <= F.lit(LAST_START)) & (F.col("onset").isNull() | (F.col("onset") > F.col("first"))))
    groups = at_risk.join(known_people(demographics), PATIENT).select(
        (F.year("first") - F.col("birth_year")).alias("age"), (F.col("sex") == "M").alias("male"),
        F.coalesce(F.col("recorded") == F.col("first"), F.lit(False)).alias("history"),
        F.coalesce(F.datediff("onset", "first") <= FOLLOWED_DAYS, F.lit(False)).alias("event")).where(F.col("age").between(0, OLDEST)).groupBy(
        "age", "male", "history").agg(F.count(F.lit(1)), F.count_if("event")).collect()
    found, spark = [], cohort_lines.sparkSession
    if groups:
        ages, male, history, rows, events = np.array([tuple(g) for g in groups], float).T
        if 0 < events.sum() < rows.sum():
            fitted = fit_odds(np.column_stack((np.ones(len(ages)), ages / 10, male, history)), rows, events)
            found = list(zip(TERMS, np.exp(fitted).tolist()))
    return spark.createDataFrame(found, "term string, odds_ratio double")


def matched_comparison_patients(cohort_lines: DataFrame, demographics: DataFrame) -> DataFrame:
    """Pairs of a metastatic and a non-metastatic patient of equal sex, decade of birth and
    year of first diagnosis.  In each group the first of one side, by id, is paired with the
    first of the other, and so on; whoever is left over stays unpaired."""
    patients = patient_summary(cohort_lines).where("first_date is not null").join(known_people(demographics), PATIENT).select(
        "sex", (F.floor(F.col("birth_year") / 10) * 10).cast("int").alias("birth_decade"), F.year("first_date").alias("first_year"),
        "has_metastatic", PATIENT)
    alike = ["sex", "birth_decade", "first_year"]
    ranked = rank_in_groups(patients, [*alike, "has_metastatic"], PATIENT)
    cases = ranked.where("has_metastatic").withColumnRenamed(PATIENT, "case_id")
    controls = ranked.where("not has_metastatic").withColumnRenamed(PATIENT, "control_id")
    return cases.join(controls, [*alike, "rank"]).select("case_id", "control_id", *alike)


MATCHED_COMPARISON_PATIENTS_SQL = with_ctes(
    COHORT_CTE, FIRST_CTE, MET_CTE,
    "g AS (SELECT patient_id, sex, CAST(birth_year // 10 * 10 AS INTEGER) AS birth_decade, CAST(year(first_date) AS INTEGER) AS first_year, "
    "patient_id IN (SELECT patient_id FROM met WHERE patient_id IS NOT NULL) AS is_case FROM firsts JOIN patient_demographics USING (patient_id) "
    "WHERE birth_year IS NOT NULL AND sex IN ('F', 'M'))",
    "r AS (SELECT *, row_number() OVER (PARTITION BY sex, birth_decade, first_year, is_case ORDER BY patient_id) AS rank FROM g)",
) + (
    "SELECT a.patient_id AS case_id, b.patient_id AS control_id, a.sex, a.birth_decade, a.first_year FROM r a JOIN r b "
    "USING (sex, birth_decade, first_year, rank) WHERE a.is_case AND NOT b.is_case"
)
