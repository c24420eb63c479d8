"""Physical plans: no Python in the hot path, no cartesian products, filters and column
pruning reach the scan, and a hot patient's join partition is split at run time."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortkit.jobs import analyses
from cohortkit.operators import skew
from cohortkit.operators.cohort import flag_first_date
from tests import rows
from tests.oracle import rows_of

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [n for n, f in vars(analyses).items() if callable(f) and not n.startswith("_") and f.__module__ == analyses.__name__]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_pairs(spark, data_root, name):
    plan = plan_of(getattr(analyses, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not any(n in plan for n in PYTHON_NODES), plan
    assert not any(n in plan for n in PAIR_NODES), plan


def test_cohort_filter_and_projection_reach_the_scan(spark, data_root):
    plan = plan_of(analyses.cohort_size(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [In(diagnosis_code_1" in plan
    assert "ReadSchema: struct<patient_id:string,diagnosis_code_1:string>" in plan


def test_year_threshold_is_pushed_as_a_date_range(spark, data_root):
    plan = plan_of(analyses.treated_metastatic_patients(spark, os.path.join(data_root, "sf0.001")))
    assert "GreaterThanOrEqual(service_from_date,2017-01-01)" in plan


def test_hot_patient_lines_are_spread_over_buckets(spark):
    hot = [{"patient_id": "HOT", "diagnosis_code_1": "C73", "service_number": str(i)} for i in range(3000)]
    cold = [{"patient_id": f"P{i}", "diagnosis_code_1": "I10" if i % 2 else "C73"} for i in range(600)]
    claims = rows.medical(spark, hot + cold).repartition(8)
    found = {r["patient_id"]: r["_buckets"] for r in skew.hot_keys(claims, "patient_id", 180).collect()}
    assert set(found) == {"HOT"} and found["HOT"] == 17
    spread = skew.keep_matching_spread(claims, claims.where("diagnosis_code_1 = 'C73'"), "patient_id", 180)
    plain = claims.join(claims.where("diagnosis_code_1 = 'C73'").select("patient_id"), "patient_id", "left_semi")
    assert rows_of(spread.collect()) == rows_of(plain.select(*claims.columns).collect())
    plan = plan_of(spread)
    assert "BroadcastHashJoin" in plan and "hashpartitioning(patient_id" in plan


def test_undated_lines_of_a_hot_patient_are_spread(spark):
    claims = rows.medical(spark, [{"patient_id": "HOT", "service_number": str(i), "service_from_date": rows.d("2020-01-01") if i == 0 else None} for i in range(500)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        flagged = flag_first_date(claims)
        sizes = [r[1] for r in flagged.groupBy(F.spark_partition_id()).agg(F.count("*"), F.sum("first_diagnosis")).collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert flagged.where("first_diagnosis = 1").count() == 1 and len(sizes) == 8 and max(sizes) < 150


def test_patient_summary_is_one_shuffle(spark, data_root):
    plan = plan_of(analyses.patient_funnel(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("Exchange hashpartitioning") <= 1, plan
