"""Wide claim lines that need not meet others are not shuffled."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.cohort import flagged_cohort
from cohortkit.operators.sieve import MAYBE, may_repeat
from cohortkit.plans import cohorts, quality, standard
from tests.rows import medical


@pytest.fixture(scope="module")
def claims(spark) -> DataFrame:
    """400 lines of four patients, and one line delivered twice; ``vendorname`` is the partition."""
    lines = [{"patient_id": f"p{k % 4}", "service_from_date": dt.date(2020, 1, 1) + dt.timedelta(k // 4)} for k in range(400)]
    return medical(spark, lines + [lines[-1] | {"vendor_claim_number": "twice"}] * 2).withColumn(
        "vendorname", F.spark_partition_id().cast("string"))


def lines_moved(result: DataFrame) -> int:
    return result.where(F.col("vendorname") != F.spark_partition_id().cast("string")).count()


def test_standard_claims_stay_in_place(claims):
    clean = standard.standardize_claims(claims)
    assert clean.count() == 401 and lines_moved(clean) <= 1


def test_flagged_cohort_stays_in_place(claims):
    flagged = flagged_cohort(claims)
    assert flagged.count() == 402 and flagged.where("first_diagnosis = 1").count() == 4 and lines_moved(flagged) <= 4


def test_lines_pass_the_cohort_patients_unsorted(claims):
    plan = cohorts.cohort_patient_claims(claims)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_distinct_lines_stay_in_place(claims):
    lines = quality.distinct_claim_lines(claims)
    assert lines.count() == 401 and lines_moved(lines) <= 1


def test_latest_versions_stay_in_place(claims):
    latest = quality.latest_claim_versions(claims)
    assert latest.count() == 401 and lines_moved(latest) <= 1


def test_single_lines_stay_in_place_among_millions_of_repeated_ones(spark):
    twice, once = 3_000_000, 200_000
    lines = spark.range(2 * twice + once).select(F.when(F.col("id") < 2 * twice, F.col("id") % twice).otherwise(F.col("id")).alias("line"))
    found = may_repeat(lines, ["line"]).where(MAYBE)
    assert found.where(F.col("line") < twice).count() == 2 * twice
    assert found.where(F.col("line") >= twice).count() < once / 100


def test_first_service_flags_stay_in_place(claims):
    flagged = cohorts.first_service_flag(claims)
    assert flagged.count() == 402 and flagged.where("first_service_flag = 1").count() == 4 and lines_moved(flagged) <= 4
