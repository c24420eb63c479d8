"""Edge cases on hand-made rows: month arithmetic, first-date ties, NULLs, NOT IN."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortkit.functions.dates import completed_months, utc_date
from cohortkit.functions.money import parse_charge
from cohortkit.plans.reports import metastatic_site
from cohortkit.plans.therapy import therapy_persistence
from cohortkit.operators.cohort import first_date_lines, flagged_cohort, patient_summary, select_cohort
from cohortkit.operators.exclusion import not_in
from cohortkit.plans import cohorts, progression, quality, reports
from tests import rows


@pytest.fixture(scope="module")
def cases(spark):
    return rows.journey_cases(spark)


def _by_patient(df, col):
    return {r["patient_id"]: r[col] for r in df.collect()}


@pytest.mark.parametrize(
    "start,end,months",
    [
        ("2021-01-15", "2021-08-14", 6),
        ("2021-01-15", "2021-08-15", 7),
        ("2020-07-31", "2021-02-28", 6),
        ("2021-01-15", "2021-01-15", 0),
        ("2021-03-31", "2021-02-28", -1),
        ("2021-08-15", "2021-01-15", -7),
        ("2020-02-29", "2021-02-28", 11),
    ],
)
def test_completed_months(spark, start, end, months):
    df = spark.createDataFrame([(rows.d(start), rows.d(end))], "a date, b date")
    assert df.select(completed_months("a", "b")).first()[0] == months


def test_completed_months_ignore_session_time_zone(spark):
    pairs = [(dt.date(2015, 10, 18) + dt.timedelta(days=i), dt.date(2016, 2, 20) + dt.timedelta(days=3 * i)) for i in range(200)]
    df = spark.createDataFrame(pairs, "a date, b date")
    before = df.select(completed_months("a", "b")).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        after = df.select(completed_months("a", "b")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_utc_date_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP'2023-01-01 01:30:00 UTC' AS ts")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2023, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_progression_rows_follow_completed_months(cases):
    table = progression.progression_table(select_cohort(cases))
    gaps = _by_patient(table, "month_difference")
    assert {k: (None if v is None else int(v)) for k, v in gaps.items()} == {
        "A": 7, "B": 6, "C": 6, "D": 5, "E": 0, "F": 12, "H": None,
    }
    assert table.schema["month_difference"].dataType.simpleString() == "decimal(38,2)"


def test_progression_over_months_counts_at_least_seven(cases):
    table = progression.progression_table(select_cohort(cases))
    assert progression.progression_over_months(table).first()["patients"] == 2


def test_progression_over_days(cases):
    got = {r["patient_id"] for r in progression.progression_over_days(select_cohort(cases)).collect()}
    assert got == {"A", "B", "C", "F"}


def test_first_date_lines_keep_ties_and_drop_nulls(cases):
    counts = _by_patient(reports.first_day_claim_counts(first_date_lines(select_cohort(cases))), "claims")
    assert counts == {"A": 1, "B": 1, "C": 1, "D": 1, "E": 1, "F": 2, "G": 1, "H": 1}


def test_first_flag_rows_equal_first_date_lines(cases):
    flagged = flagged_cohort(cases)
    assert flagged.where("first_diagnosis = 1").count() == first_date_lines(select_cohort(cases)).count()
    assert flagged.where(F.col("patient_id").isNull()).agg(F.max("first_diagnosis")).first()[0] == 0


def test_funnel_on_cases(cases):
    funnel = progression.patient_funnel(patient_summary(select_cohort(cases))).collect()
    assert [(r.step, r.stage, r.patients) for r in funnel] == [
        (1, "cohort", 9),
        (2, "metastatic", 8),
        (3, "not_metastatic_at_first_diagnosis", 7),
        (4, "progressed_after_six_months", 2),
    ]


def test_funnel_on_empty_input_is_four_zeros(spark):
    empty = rows.medical(spark, [])
    funnel = progression.patient_funnel(patient_summary(select_cohort(empty))).collect()
    assert [r.patients for r in funnel] == [0, 0, 0, 0]
    assert cohorts.cohort_size(empty).first()["patients"] == 0


def test_metastatic_excluding_late_onset_keeps_undated(cases):
    got = {r["patient_id"] for r in cohorts.metastatic_excluding_late_onset(select_cohort(cases), "2021-01-14").collect()}
    assert got == {"C", "I"}


def test_not_in_with_null_in_list_returns_nothing(spark):
    pats = spark.createDataFrame([("A",), ("B",), (None,)], "patient_id string")
    assert not_in(pats, "patient_id", rows.patient_list(spark, ["A", None])).count() == 0


def test_not_in_with_empty_list_keeps_non_null_rows(spark):
    pats = spark.createDataFrame([("A",), ("B",)], "patient_id string")
    assert not_in(pats, "patient_id", rows.patient_list(spark, [])).count() == 2


def test_not_in_excludes_listed(spark):
    pats = spark.createDataFrame([("A",), ("B",), (None,)], "patient_id string")
    got = [r[0] for r in not_in(pats, "patient_id", rows.patient_list(spark, ["A"])).collect()]
    assert got == ["B"]


def test_unlisted_metastatic_patients(cases, spark):
    summary = patient_summary(select_cohort(cases))
    assert progression.unlisted_metastatic_patients(summary, rows.patient_list(spark, ["X"])).first()[0] == 1
    assert progression.unlisted_metastatic_patients(summary, rows.patient_list(spark, ["E"])).first()[0] == 0
    assert progression.unlisted_metastatic_patients(summary, rows.patient_list(spark, [None])).first()[0] == 0


@pytest.mark.parametrize(
    "text,value",
    [
        ("1234.50", "1234.50"), ("$1,234.50", "1234.50"), ("  343.88", "343.88"), ("12", "12.00"),
        ("1,234", "1234.00"), ("$0.5", "0.50"), ("", None), ("N/A", None), (None, None),
        ("1,23.00", None), ("12.345", None), ("-5.00", None), ("$ 5", None), ("1234,567", None),
    ],
)
def test_parse_charge(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_charge("t")).first()[0]
    assert (None if got is None else str(got)) == value


def test_diagnosis_pairs_are_distinct_and_ordered(spark):
    claims = rows.medical(spark, [
        {"patient_id": "A", "diagnosis_array": ["C73", "I10", "I10", None, "E119"]},
        {"patient_id": "A", "diagnosis_array": ["C73"]},
        {"patient_id": "B", "diagnosis_array": ["I10", "C73"]},
    ])
    got = {(r.code_a, r.code_b): (r.lines, r.patients) for r in reports.diagnosis_pair_counts(claims).collect()}
    assert got == {("C73", "I10"): (2, 2), ("C73", "E119"): (1, 1), ("E119", "I10"): (1, 1)}


def test_exact_codes_only(spark):
    claims = rows.medical(spark, [
        {"patient_id": "A", "diagnosis_code_1": "c73"},
        {"patient_id": "B", "diagnosis_code_1": " C73"},
        {"patient_id": "C", "diagnosis_code_1": "C75.0"},
        {"patient_id": "D", "diagnosis_code_1": "C750"},
    ])
    assert cohorts.cohort_size(claims).first()[0] == 1


def _months_brute(a: dt.date, b: dt.date) -> int:
    """Completed months by stepping whole months from the earlier date."""
    sign, lo, hi = (1, a, b) if b >= a else (-1, b, a)
    k = 0
    while True:
        y, m = divmod(lo.month - 1 + k + 1, 12)
        y, m = lo.year + y, m + 1
        # The (k+1)-th month is complete once the later date reaches the same day number
        # in that month (or the month's end when the day does not exist).
        if (y, m) > (hi.year, hi.month) or ((y, m) == (hi.year, hi.month) and hi.day < lo.day):
            return sign * k
        k += 1


def test_completed_months_against_stepping(spark):
    import random

    rnd = random.Random(7)
    base = dt.date(2014, 1, 1)
    pairs = [(base + dt.timedelta(days=rnd.randrange(4000)), base + dt.timedelta(days=rnd.randrange(4000))) for _ in range(3000)]
    pairs += [(dt.date(2020, 1, 31), dt.date(2020, 2, 29)), (dt.date(2020, 2, 29), dt.date(2020, 3, 29))]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r[0] for r in df.select(completed_months("a", "b")).collect()]
    assert got == [_months_brute(a, b) for a, b in pairs]


def test_large_charges_count_in_full_and_none_vanishes(spark):
    texts = ["$" + "1" + "0" * 17, "5.00\n", " 5.00 ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_charge("t")).collect()] == [10**17, None, 5, None]
    with pytest.raises(Exception, match="out of range"):
        spark.createDataFrame([("9" * 60,)], "t string").select(parse_charge("t")).collect()


def test_neuroendocrine_sites(spark):
    lines = rows.medical(spark, [{"patient_id": c, "diagnosis_code_2": c} for c in ("C7B01", "C7B02", "C7B03", "C7B09")])
    found = {r["diagnosis_code_2"]: r["site"] for r in lines.select("diagnosis_code_2", metastatic_site().alias("site")).collect()}
    assert found == {"C7B01": "lymph_nodes", "C7B02": "liver", "C7B03": "bone", "C7B09": "other"}


def test_persistence_needs_supply_on_the_day(spark):
    # P: two fills 17 months apart, so nothing on any of the days.  Q: supplied on day 90
    # only.  R starts 100 days before the data end, so only day 90 counts.
    day = rows.d
    data = [("P", "2020-01-01", 30), ("P", "2021-06-01", 30), ("Q", "2020-01-01", 100), ("R", "2021-02-21", 91), ("R", "2021-03-01", None)]
    fills = spark.createDataFrame([(p, "LENVIMA", day(d), n) for p, d, n in data],
                                  "patient_id string, ndc_proprietaryname string, date_of_service date, days_supply int")
    got = {r["days"]: (r["patients"], r["persisting"]) for r in therapy_persistence(fills).collect()}
    assert got == {90: (3, 2), 180: (2, 0), 365: (2, 0)}


def test_metastatic_site_sequence(spark):
    # P: lymph nodes, then lung and liver on the same day (alphabetical), lymph nodes again.
    # Q: only an undated lung line and a non-metastatic line.  R: bone then other.
    # A NULL patient and a non-cohort primary code are left out.
    lines = rows.medical(
        spark,
        [
            {"patient_id": "P", "service_from_date": rows.d("2021-01-10"), "diagnosis_code_2": "C770"},
            {"patient_id": "P", "service_from_date": rows.d("2021-03-01"), "diagnosis_code_2": "C787"},
            {"patient_id": "P", "service_from_date": rows.d("2021-03-01"), "diagnosis_code_2": "C780"},
            {"patient_id": "P", "service_from_date": rows.d("2021-05-01"), "diagnosis_code_2": "C771"},
            {"patient_id": "Q", "service_from_date": None, "diagnosis_code_2": "C780"},
            {"patient_id": "Q", "service_from_date": rows.d("2021-01-10"), "diagnosis_code_2": "E039"},
            {"patient_id": "R", "service_from_date": rows.d("2020-06-30"), "diagnosis_code_2": "C7951"},
            {"patient_id": "R", "service_from_date": rows.d("2020-07-01"), "diagnosis_code_2": "C792"},
            {"patient_id": None, "service_from_date": rows.d("2020-06-30"), "diagnosis_code_2": "C770"},
            {"patient_id": "S", "service_from_date": rows.d("2020-06-30"), "diagnosis_code_2": "C770",
             "diagnosis_code_1": "E039"},
        ],
    )
    got = {(r.sequence, r.sites): r.patients for r in reports.metastatic_site_sequence(select_cohort(lines)).collect()}
    assert got == {("lymph_nodes>liver>lung", 3): 1, ("bone>other", 2): 1}
    by_year = reports.metastatic_site_sequence_by_year(select_cohort(lines)).collect()
    got = {(r.year, r.sequence, r.sites): r.patients for r in by_year}
    assert got == {(2021, "lymph_nodes>liver>lung", 3): 1, (2020, "bone>other", 2): 1}


def test_claim_restatement_audit(spark):
    # Claim line K1/1: delivered twice in one file (a copy), then restated with the same
    # charge, then with a new charge, then without one.  K2/1: a first delivery with no
    # receipt date sorts first, then a restatement with the same text.  K3/1: delivered once.
    def line(claim, received, month, charge):
        return {"vendor_claim_number": claim, "service_number": "1", "vendor_received_date": rows.d(received),
                "vendorfilemonth": month, "vendorfilename": f"/landing/{month}/file.parquet",
                "total_claim_charge_amount_vendor": charge}

    lines = rows.medical(
        spark,
        [
            line("K1", "2021-01-05", "202101", "$1,200.00"),
            line("K1", "2021-01-05", "202101", "$1,200.00"),
            line("K1", "2021-02-05", "202102", "1200"),
            line("K1", "2021-03-05", "202103", "1250.5"),
            line("K1", "2021-04-05", "202104", None),
            line("K2", None, "202101", "30"),
            line("K2", "2021-02-05", "202102", " 30 "),
            line("K3", "2021-02-05", "202102", "99"),
        ],
    )
    got = {r.vendorfilemonth: (r.restated_lines, r.charge_changed) for r in quality.claim_restatement_audit(lines).collect()}
    assert got == {"202102": (2, 0), "202103": (1, 1), "202104": (1, 1)}
