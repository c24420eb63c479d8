"""Streaming state: final results equal the batch reports, and a restart resumes from
the checkpoint without losing or double-counting lines."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from cohortkit.operators.cohort import patient_summary, select_cohort
from cohortkit.plans.progression import patient_funnel
from cohortkit.plans.reports import new_patients_per_year
from cohortkit.sources import claims as src
from cohortkit.sources.schemas import MEDICAL_CLAIMS
from cohortkit.streaming import claims as sc
from cohortkit.streaming.state import latest_state, read_file_stream, start_changelog
from tests.oracle import rows_of


@pytest.fixture()
def base(scratch):
    return os.path.join(scratch, "streams", uuid.uuid4().hex)


def _deliver(claims, folder, years):
    for y in years:
        claims.where(F.year("vendor_received_date") == y).coalesce(1).write.mode("append").parquet(folder)


def _run(state, base):
    q = start_changelog(state, f"{base}/changelog", f"{base}/checkpoint")
    q.awaitTermination()
    assert q.exception() is None
    return latest_state(state.sparkSession, f"{base}/changelog", ["patient_id"], state.schema)


def test_summary_stream_restart_equals_batch(spark, data_root, base):
    claims = src.medical_claims(spark, os.path.join(data_root, "odd"))
    years = sorted(r[0] for r in claims.select(F.year("vendor_received_date")).distinct().collect())
    feed = f"{base}/feed"
    _deliver(claims, feed, years[: len(years) // 2])
    first = _run(sc.summary_state(read_file_stream(spark, feed, MEDICAL_CLAIMS)), base)
    partial = {r.year: r.patients for r in sc.new_patients_per_year_result(first).collect()}
    _deliver(claims, feed, years[len(years) // 2:])
    state = _run(sc.summary_state(read_file_stream(spark, feed, MEDICAL_CLAIMS)), base)
    again = _run(sc.summary_state(read_file_stream(spark, feed, MEDICAL_CLAIMS)), base)
    batch = patient_summary(select_cohort(claims))
    assert rows_of(state.collect()) == rows_of(batch.collect()) == rows_of(again.collect())
    assert rows_of(sc.patient_funnel_result(state).collect()) == rows_of(patient_funnel(batch).collect())
    final = {r.year: r.patients for r in sc.new_patients_per_year_result(state).collect()}
    assert final == {r.year: r.patients for r in new_patients_per_year(select_cohort(claims)).collect()}
    assert sum(final.values()) >= sum(partial.values())


def test_daily_counts_stream_equals_batch(spark, data_root, base):
    claims = src.medical_claims(spark, os.path.join(data_root, "odd"))
    years = sorted(r[0] for r in claims.select(F.year("vendor_received_date")).distinct().collect())
    feed = f"{base}/feed"
    _deliver(claims, feed, years)
    state = sc.daily_counts_state(read_file_stream(spark, feed, MEDICAL_CLAIMS))
    q = start_changelog(state, f"{base}/changelog", f"{base}/checkpoint")
    q.awaitTermination()
    got = sc.daily_counts_result(
        latest_state(spark, f"{base}/changelog", ["vendor_received_date", "patient_id"], state.schema)
    )
    cohort = F.col("diagnosis_code_1").isin("193", "C73", "C750", "Z85850")
    want = claims.groupBy("vendor_received_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.coalesce(cohort, F.lit(False))).alias("cohort_lines"),
        F.count_distinct("patient_id").alias("patients"),
    )
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_compacted_changelog_reads_the_same(spark, data_root, base):
    from cohortkit.streaming.state import compact_changelog

    claims = src.medical_claims(spark, os.path.join(data_root, "odd"))
    years = sorted(r[0] for r in claims.select(F.year("vendor_received_date")).distinct().collect())
    feed = f"{base}/feed"
    _deliver(claims, feed, years[:3])
    state_df = sc.summary_state(read_file_stream(spark, feed, MEDICAL_CLAIMS))
    _run(state_df, base)
    assert compact_changelog(spark, f"{base}/changelog", ["patient_id"], state_df.schema) is not None
    _deliver(claims, feed, years[3:])
    state = _run(sc.summary_state(read_file_stream(spark, feed, MEDICAL_CLAIMS)), base)
    assert rows_of(state.collect()) == rows_of(patient_summary(select_cohort(claims)).collect())
