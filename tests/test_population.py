"""Lines of therapy, population comparisons, list membership and charges on small rows made
up for the tests, and against plain Python over the copy with NULLs and repeats."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from cohortkit.functions.codes import COHORT, METASTATIC, THERAPIES
from cohortkit.jobs import analyses
from cohortkit.operators.ranking import rank_in_groups
from cohortkit.plans import charges, population, regimens, review_lists
from tests.rows import medical, pharmacy

START = dt.date(2020, 1, 1)


def day(k: int | None) -> dt.date | None:
    return None if k is None else START + dt.timedelta(days=k)


def table(spark, data_root, folder, name):
    return spark.read.parquet(f"{data_root}/{folder}/{name}.parquet").collect()


def test_lines_start_with_a_drug_outside_the_regimen(spark):
    fills = [
        ("a", 0, "LENVIMA"), ("a", 0, "LENVIMA"), ("a", 27, "NEXAVAR"), ("a", 28, "LENVIMA"), ("a", 900, "NEXAVAR"), ("a", 901, "SUTENT"),
        ("a", 905, "LENVIMA"),   # joins the second line, as it comes within 28 days of its start
        ("b", 0, "LENVIMA"), ("b", 28, "NEXAVAR"), ("b", 60, "LENVIMA"),
        ("c", 5, "SUTENT"), (None, 0, "SUTENT"), ("d", None, "SUTENT")]
    given = pharmacy(spark, [{"patient_id": p, "date_of_service": day(k), "ndc_proprietaryname": drug} for p, k, drug in fills])
    billed = medical(spark, [{"patient_id": p, "service_from_date": day(k), "ndc_druginformation": drug} for p, k, drug in [
        ("c", 3, "KEYTRUDA"), ("c", 3, "keytruda"), ("c", 4, "OTHER"), ("e", 7, "KEYTRUDA"), (None, 7, "KEYTRUDA")]])
    rows = regimens.lines_of_therapy(regimens.treatments(given, billed)).collect()
    assert sorted((r[0], r[1], r[2], (r[3] - START).days, (r[4] - START).days, r[5]) for r in rows) == [
        ("a", 1, ["LENVIMA", "NEXAVAR"], 0, 900, 4), ("a", 2, ["LENVIMA", "SUTENT"], 901, 905, 2),
        ("b", 1, ["LENVIMA"], 0, 0, 1), ("b", 2, ["NEXAVAR"], 28, 28, 1), ("b", 3, ["LENVIMA"], 60, 60, 1),
        ("c", 1, ["KEYTRUDA", "SUTENT"], 3, 5, 2), ("e", 1, ["KEYTRUDA"], 7, 7, 1)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_lines_of_therapy_equal_a_plain_walk(spark, data_root, folder):
    rx, days = table(spark, data_root, folder, "pharmacy_claims"), defaultdict(lambda: defaultdict(set))
    reversed_ids = {r["original_claim_id"] for r in rx if r["claim_status"] == "REVERSED"}
    for r in rx:
        if r["claim_status"] == "PAID" and r["claim_id"] not in reversed_ids and r["ndc_proprietaryname"] in THERAPIES:
            days[r["patient_id"]][r["date_of_service"]].add(r["ndc_proprietaryname"])
    for r in table(spark, data_root, folder, "medical_claims"):
        if r["ndc_druginformation"] in THERAPIES:
            days[r["patient_id"]][r["service_from_date"]].add(r["ndc_druginformation"])
    want = set()
    for patient, given in days.items():
        left, line = sorted(d for d in given if d), 0
        while left and patient is not None:
            start, line = left[0], line + 1
            regimen = set().union(*(given[d] for d in left if (d - start).days < 28))
            own = next((k for k, d in enumerate(left) if (d - start).days >= 28 and given[d] - regimen), len(left))
            want.add((patient, line, tuple(sorted(regimen)), start, left[own - 1], own))
            left = left[own:]
    got = [(r[0], r[1], tuple(r[2]), *r[3:]) for r in analyses.lines_of_therapy(spark, f"{data_root}/{folder}").collect()]
    assert len(got) == len(want) > 0 and set(got) == want


def test_odds_ratios_equal_a_plain_solver(spark, data_root):
    people = {r["patient_id"]: r for r in table(spark, data_root, "sf0.01", "patient_demographics")}
    seen = defaultdict(list)
    for r in table(spark, data_root, "sf0.01", "medical_claims"):
        if r["diagnosis_code_1"] in COHORT and r["patient_id"] and r["service_from_date"]:
            seen[r["patient_id"]].append((r["service_from_date"], r["diagnosis_code_2"] in METASTATIC, r["diagnosis_code_1"]))
    x, y = [], []
    for patient, lines in seen.items():
        first, person = min(lines)[0], people.get(patient)
        met = [d for d, metastatic, _ in lines if metastatic]
        if first > dt.date(2021, 12, 31) or first in met or not person or person["sex"] not in ("F", "M") or person["birth_year"] is None:
            continue
        age = first.year - person["birth_year"]
        if 0 <= age <= 120:
            x.append([1, age / 10, person["sex"] == "M", any(d == first and code == "Z85850" for d, _, code in lines)])
            y.append(any((d - first).days <= 730 for d in met))
    x, y, b = np.array(x, float), np.array(y, float), np.zeros(4)
    for _ in range(50):  # Newton's method on single patients
        p = 1 / (1 + np.exp(-x @ b))
        ridge = np.diag([0.0, 1, 1, 1])
        b -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (p - y) + ridge @ b)
    got = {r["term"]: r["odds_ratio"] for r in analyses.progression_risk_factors(spark, f"{data_root}/sf0.01").collect()}
    assert list(got) == ["intercept", "age_decades", "male", "history"]
    assert np.allclose(list(got.values()), np.exp(b), rtol=1e-9)


def test_equal_outcomes_give_no_odds(spark):
    people = spark.createDataFrame([("a", 1950, "F"), ("b", 1960, "M")], "patient_id string, birth_year int, sex string")
    lines = medical(spark, [{"patient_id": p, "service_from_date": day(0)} for p in "ab"])
    assert population.progression_risk_factors(lines, people).count() == 0
    assert population.progression_risk_factors(lines.limit(0), people).count() == 0


def test_large_groups_are_ranked_in_several_tasks(spark):
    rows = spark.range(5000).selectExpr("cast(pmod(id * 7919, 5000) as string) as id", "if(id < 4000, 'big', null) as g")
    ranked = rank_in_groups(rows, ["g"], "id")
    want = defaultdict(list)
    for r in rows.collect():
        want[r["g"]].append(r["id"])
    assert {(r["g"], r["id"], r["rank"]) for r in ranked.collect()} == {(g, i, k) for g, ids in want.items() for k, i in enumerate(sorted(ids), 1)}
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "row_number()" in line and "Window" in line]
    assert windows and all("_range" in line.split("row_number()")[1] for line in windows)


def test_membership_with_removal_and_return(spark):
    added = spark.createDataFrame([("a", "x", day(0)), ("a", "x", day(0)), ("a", "x", day(40)), ("b", "x", day(5)), ("c", "y", day(5)), (None, "x", day(500))],
                                  "patient_id string, list_name string, added_on date")
    removed = spark.createDataFrame([
        ("a", "x", day(10), None), ("a", "x", day(70), None),      # back in February, off in March
        ("b", "x", day(5), None),                                  # removed on the day it was added: not on the list
        ("b", "x", day(1), None), ("b", "x", day(1), None),        # before it was added: stray, twice
        ("c", "x", day(100), None), (None, "x", day(400), None)], "patient_id string, list_name string, removed_on date, reason string")
    got = sorted((r[0], (r[1] - START).days, *r[2:]) for r in review_lists.list_membership_history(added, removed).collect())
    assert got == [("x", 0, 0, 0, 0, 2), ("x", 31, 1, 1, 0, 0), ("x", 60, 0, 0, 1, 0), ("x", 91, 0, 0, 0, 1), ("y", 0, 1, 1, 0, 0)]


def test_charges_by_period(spark):
    met = {"diagnosis_code_2": "C770", "patient_id": "a", "service_from_date": day(100)}
    other = {"diagnosis_code_1": "J45", "patient_id": "a"}
    lines = medical(spark, [
        {**met, "vendor_claim_number": "m", "total_claim_charge_amount_vendor": " $1,000.50 "},
        {**other, "vendor_claim_number": "n", "service_from_date": day(99), "total_claim_charge_amount_vendor": "10"},
        {**other, "vendor_claim_number": "n", "service_from_date": day(99), "total_claim_charge_amount_vendor": "20",
         "vendor_received_date": dt.date(2023, 6, 1)},                                                    # restated: counts once
        {**other, "vendor_claim_number": "o", "service_from_date": day(70), "total_claim_charge_amount_vendor": "N/A"},
        {**other, "vendor_claim_number": "p", "service_from_date": day(69), "total_claim_charge_amount_vendor": "7"},
        {**other, "vendor_claim_number": "q", "service_from_date": day(460), "total_claim_charge_amount_vendor": "9"},
        {**met, "patient_id": "b", "vendor_claim_number": "r"}])
    rows = charges.charges_around_metastasis(lines, lines.where("diagnosis_code_1 = 'C73'")).collect()
    assert [r["period"] for r in sorted(rows)] == list(range(-12, 12))
    assert {r["period"]: (r["claims"], float(r["total_charge"]), r["charge_per_patient"]) for r in rows if r["claims"]} == {
        0: (2, 1000.5, 500.25), -1: (2, 20.0, 10.0), -2: (1, 7.0, 3.5)}
    assert charges.charges_around_metastasis(lines, lines.limit(0)).count() == 0


def test_incidence_counts_overlapping_periods_once(spark):
    people = spark.createDataFrame([("a", 1990, "F"), ("b", 1930, "M"), ("c", 2021, "F"), ("d", None, "F")], "patient_id string, birth_year int, sex string")
    periods = spark.createDataFrame([("a", day(0), day(9)), ("a", day(5), day(19)), ("a", day(5), day(19)), ("b", day(10), day(19)),
                                     ("b", day(366), day(367)), ("c", day(0), day(9)), ("d", day(0), None)],
                                    "patient_id string, enrolled_from date, enrolled_to date")
    lines = medical(spark, [{"patient_id": "a", "service_from_date": day(19)}, {"patient_id": "b", "service_from_date": day(20)}])
    (y2020, y2021) = sorted(population.age_sex_adjusted_incidence(lines, people, periods).collect())
    assert (y2020["year"], y2020["new_patients"]) == (2020, 1) and math.isclose(y2020["person_years"], 30 / 365.25)
    assert math.isclose(y2020["crude_rate"], 1e5 / (30 / 365.25))
    # 20 days of women below 40 (one new), 12 of men of 80 and above over both years (none)
    assert math.isclose(y2020["adjusted_rate"], 20 / 32 * 1e5 / (20 / 365.25))
    assert (y2021["year"], y2021["new_patients"], y2021["adjusted_rate"]) == (2021, 0, 0)
