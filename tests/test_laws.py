"""Laws that tie the reports together, checked on two data sets."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortkit.functions.codes import METASTATIC
from cohortkit.jobs import analyses, tables
from cohortkit.operators.cohort import first_date_lines, flagged_cohort, select_cohort
from cohortkit.plans.progression import progression_table
from cohortkit.sources import claims as src
from tests.oracle import rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def d(request, data_root):
    return os.path.join(data_root, request.param)


def _one(df):
    return df.first()[0]


def test_new_patients_sum_to_dated_patients(spark, d):
    cohort = select_cohort(src.medical_claims(spark, d))
    dated = cohort.where(F.col("patient_id").isNotNull() & F.col("service_from_date").isNotNull())
    total = _one(analyses.new_patients_per_year(spark, d).agg(F.sum("patients")))
    assert total == dated.select("patient_id").distinct().count()
    monthly = {r.year: r.n for r in analyses.monthly_new_patients(spark, d).groupBy("year").agg(F.sum("patients").alias("n")).collect()}
    assert monthly == {r.year: r.patients for r in analyses.new_patients_per_year(spark, d).collect()}


def test_funnel_never_rises_and_ends_at_progression(spark, d):
    counts = [r.patients for r in analyses.patient_funnel(spark, d).orderBy("step").collect()]
    assert counts == sorted(counts, reverse=True)
    assert counts[3] == _one(analyses.progression_over_months(spark, d))
    assert counts[1] == analyses.metastatic_patients(spark, d).count()
    assert counts[0] == _one(analyses.cohort_size(spark, d))


def test_first_flag_equals_first_records(spark, d):
    claims = src.medical_claims(spark, d)
    flagged = flagged_cohort(claims).where("first_diagnosis = 1").drop("first_diagnosis", "secondary_diagnosis")
    records = first_date_lines(select_cohort(claims))
    assert rows_of(flagged.collect()) == rows_of(records.collect())
    assert _one(analyses.first_day_claim_counts(spark, d).agg(F.sum("claims"))) == records.count()


def test_single_pass_progression_equals_join_form(spark, d):
    cohort = select_cohort(src.medical_claims(spark, d))
    firsts = cohort.where(F.col("patient_id").isNotNull() & F.col("service_from_date").isNotNull()).groupBy(
        "patient_id"
    ).agg(F.min("service_from_date").alias("first_diagnosis_date"))
    met = (
        cohort.where(F.col("diagnosis_code_2").isin(*METASTATIC))
        .where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.min("service_from_date").alias("secondary_diagnosis_date"))
    )
    joined = firsts.join(met, "patient_id")
    single = progression_table(cohort).select("patient_id", "first_diagnosis_date", "secondary_diagnosis_date")
    assert rows_of(joined.collect()) == rows_of(single.collect())
    gaps = _one(analyses.month_gap_distribution(spark, d).agg(F.sum("patients")))
    assert gaps == progression_table(cohort).where(F.col("month_difference").isNotNull()).count()


def test_review_audit_is_nested(spark, d):
    for r in analyses.review_list_audit(spark, d).collect():
        assert r.metastatic <= r.in_cohort <= r.listed_patients <= r.entries


def test_report_row_totals(spark, d):
    claims = src.medical_claims(spark, d)
    rx = src.pharmacy_claims(spark, d)
    assert _one(analyses.claims_quality_report(spark, d).agg(F.sum("lines"))) == claims.count()
    assert _one(analyses.pharmacy_quality_report(spark, d).agg(F.sum("claims"))) == rx.count()
    assert analyses.enrich_pharmacy_claims(spark, d).count() == rx.count()


def test_incremental_and_full_cohort_tables_agree(spark, d):
    built = tables.build_cohort_table(spark, d)
    grown = tables.incremental_cohort_append(spark, d)
    assert rows_of(built.collect()) == rows_of(grown.collect())


def test_latest_versions_key_is_unique(spark, d):
    latest = analyses.latest_claim_versions(spark, d)
    assert latest.count() == latest.select("vendor_claim_number", "service_number").distinct().count()
    assert not rows_of(latest.collect()) - rows_of(src.medical_claims(spark, d).collect())


def test_pharmacy_flag_counts_per_patient_equals_flagged_rows(spark, d):
    from cohortkit.plans import therapy

    rx, cohort = src.pharmacy_claims(spark, d), select_cohort(src.medical_claims(spark, d))
    direct = therapy.pharmacy_flag_counts_by_patient(rx, cohort).first()
    via_rows = therapy.pharmacy_flag_counts(therapy.flagged_pharmacy(rx, cohort)).first()
    assert tuple(direct) == tuple(via_rows)
