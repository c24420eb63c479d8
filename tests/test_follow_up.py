"""Follow-up plans on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from cohortkit.jobs import analyses
from cohortkit.operators.spans import days_covered
from cohortkit.plans.follow_up import therapy_days_covered

START = dt.date(2020, 1, 1)


def day(k: int) -> dt.date:
    return START + dt.timedelta(days=k)


def test_days_in_several_spans_count_once(spark):
    spans = [("a", 0, 10), ("a", 5, 8), ("a", 9, 12), ("a", 20, 21), ("a", 20, 21), ("b", 5, 5), ("b", 7, 3)]
    rows = spark.createDataFrame([(k, day(a), day(b)) for k, a, b in spans], "k string, s date, e date")
    assert {r["k"]: r["covered_days"] for r in days_covered(rows, ["k"], "s", "e").collect()} == {"a": 13, "b": 0}


def test_supply_after_a_long_pause_and_at_the_end_of_the_data(spark):
    fills = [("a", 0, 30), ("a", 300, 30), ("a", 300, 30), ("b", 0, None), ("c", 350, 30), ("c", 0, -5), ("late", 1200, 30)]
    rows = spark.createDataFrame([(p, "X", day(k), s) for p, k, s in fills],
                                 "patient_id string, ndc_proprietaryname string, date_of_service date, days_supply int")
    assert {r["patient_id"]: r["covered_days"] for r in therapy_days_covered(rows).collect()} == {"a": 60, "b": 0, "c": 15}


def test_timeline_of_given_patients(spark, data_root):
    folder = f"{data_root}/odd"
    claims = spark.read.parquet(f"{folder}/medical_claims.parquet").where("patient_id is not null")
    patient = claims.select("patient_id").first()[0]
    rows = analyses.patient_timeline(spark, folder, [patient, patient, None])
    fills = spark.read.parquet(f"{folder}/pharmacy_claims.parquet")
    assert rows.count() == sum(t.where(t.patient_id == patient).count() for t in (claims, fills))
