"""Estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pytest

from cohortkit.jobs import analyses


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= 5 if exact <= 100 else abs(estimate - exact) <= 0.05 * exact


def test_cohort_size_estimate(spark, data_dir):
    est = analyses.approx_cohort_size(spark, data_dir).first()["patients"]
    exact = analyses.cohort_size(spark, data_dir).first()["patients"]
    assert _close(est, exact)


def test_patients_per_year_estimate(spark, data_dir):
    est = {r.year: r.patients for r in analyses.approx_patients_per_year(spark, data_dir).collect()}
    exact = {r.year: r.patients for r in analyses.patients_per_year(spark, data_dir).collect()}
    assert set(est) == set(exact)
    assert all(_close(est[y], exact[y]) for y in exact)


def test_procedure_patients_estimate(spark, data_dir):
    est = {r.procedure_code: r.patients for r in analyses.approx_procedure_patients(spark, data_dir).collect()}
    exact = {r.procedure_code: r.patients for r in analyses.procedure_ranking(spark, data_dir).collect()}
    assert set(est) == set(exact)
    assert all(_close(est[c], exact[c]) for c in exact)


def test_gap_quantile_estimates_are_actual_gaps_near_the_rank(spark, data_dir):
    from pyspark.sql import functions as F

    intervals = analyses._intervals(spark, data_dir).where(F.col("month_difference").isNotNull())
    gaps: dict[int, list] = {}
    for r in intervals.select(F.year("first_diagnosis_date").alias("y"), "month_difference").collect():
        gaps.setdefault(r.y, []).append(r.month_difference)
    for r in analyses.approx_progression_gap_quantiles(spark, data_dir).collect():
        values = sorted(gaps[r.year])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            slack = max(1, int(0.01 * n))
            target = max(1, -(-int(q * n * 1000) // 1000))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= slack
