"""Therapy switches, paths to metastasis, study extracts, clean claims and late deliveries
against plain Python, and on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortkit.functions.codes import COHORT, METASTATIC, THERAPIES
from cohortkit.jobs import analyses, tables
from cohortkit.operators.skew import join_spread
from cohortkit.operators.therapy import therapy_fills
from cohortkit.plans import completion, hazards, paths, release, standard
from tests.rows import d, medical, pharmacy

PEOPLE = "patient_id string, birth_year int, sex string"


def table(spark, data_root, folder, name):
    return spark.read.parquet(f"{data_root}/{folder}/{name}.parquet").collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_switch_hazards_equal_a_solver_on_single_patients(spark, data_root, folder):
    rx, days = table(spark, data_root, folder, "pharmacy_claims"), defaultdict(lambda: defaultdict(set))
    reversed_ids = {r["original_claim_id"] for r in rx if r["claim_status"] == "REVERSED"}
    for r in rx:
        if (r["claim_status"] == "PAID" and r["claim_id"] not in reversed_ids and r["ndc_proprietaryname"] in THERAPIES
                and r["patient_id"] and r["date_of_service"]):
            days[r["patient_id"]][r["date_of_service"]].add(r["ndc_proprietaryname"])
    people = {r["patient_id"]: r for r in table(spark, data_root, folder, "patient_demographics")}
    others, found = [t for t in THERAPIES if t != "LENVIMA"], []
    for patient, given in days.items():
        start, person = min(given), people.get(patient)
        if len(given[start]) > 1 or not person or person["sex"] not in ("F", "M") or person["birth_year"] is None:
            continue
        age, (own,) = start.year - person["birth_year"], given[start]
        switch = min((day for day, brands in given.items() if brands - {own}), default=None)
        if 0 <= age <= 120:
            found.append((own, ((switch or max(given)) - start).days, switch is not None, [age / 10, person["sex"] == "M", *(own == t for t in others)]))
    times, events, x = np.array([f[1] for f in found]), np.array([f[2] for f in found]), np.array([f[3] for f in found], float)
    b = np.zeros(x.shape[1])
    for _ in range(30):
        slope, curve, risk = -b, np.eye(len(b)), np.exp(x @ b)
        for k in np.flatnonzero(events):
            share = np.where(times >= times[k], risk, 0) / risk[times >= times[k]].sum()
            mean = share @ x
            slope, curve = slope + x[k] - mean, curve + (x * share[:, None]).T @ x - np.outer(mean, mean)
        b = b + np.linalg.solve(curve, slope)
    ratios = {"LENVIMA": 1.0} | dict(zip(others, np.exp(b[2:])))
    got = {r["therapy"]: r for r in analyses.therapy_switch_hazards(spark, f"{data_root}/{folder}").collect()}
    assert {t: (r["patients"], r["switches"]) for t, r in got.items()} == {
        t: (n, sum(f[0] == t and f[2] for f in found)) for t, n in Counter(f[0] for f in found).items()}
    assert all(np.isclose(r["hazard_ratio"], ratios[t], rtol=1e-8) for t, r in got.items())


def test_without_switches_all_ratios_are_one(spark):
    people = spark.createDataFrame([("a", 1950, "F"), ("b", 1960, "M"), ("c", 1960, "M")], PEOPLE)
    fills = therapy_fills(pharmacy(spark, [{"patient_id": p, "date_of_service": d(day), "ndc_proprietaryname": brand} for p, day, brand in [
        ("a", "2020-01-01", "SUTENT"), ("a", "2020-03-01", "SUTENT"), ("b", "2020-01-01", "LENVIMA"),
        ("c", "2020-01-01", "LENVIMA"), ("c", "2020-01-01", "SUTENT")]]))   # two at once: left out
    assert sorted(map(tuple, hazards.therapy_switch_hazards(fills, people).collect())) == [("LENVIMA", 1, 0, 1.0), ("SUTENT", 1, 0, 1.0)]
    assert hazards.therapy_switch_hazards(fills.limit(0), people).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_paths_equal_a_plain_count(spark, data_root, folder):
    onset, care = {}, defaultdict(lambda: defaultdict(set))
    lines = [r for r in table(spark, data_root, folder, "medical_claims") if r["patient_id"] and r["service_from_date"]]
    for r in lines:
        if r["diagnosis_code_1"] in COHORT and r["diagnosis_code_2"] in METASTATIC:
            onset[r["patient_id"]] = min(r["service_from_date"], onset.get(r["patient_id"], dt.date.max))
    for r in lines:
        if r["patient_id"] in onset and r["procedure_code"] is not None and 1 <= (onset[r["patient_id"]] - r["service_from_date"]).days <= 365:
            care[r["patient_id"]][r["service_from_date"]].add(r["procedure_code"])
    ordered = [[codes for _, codes in sorted(days.items())] for days in care.values()]

    def follows(days, path):
        days = iter(days)
        return all(any(code in codes for codes in days) for code in path)

    codes, want, longer = {c for days in ordered for own in days for c in own}, {}, [()]
    while longer:
        counts = {(*path, c): sum(follows(days, (*path, c)) for days in ordered) for path, c in itertools.product(longer, codes)}
        found = {path: n for path, n in counts.items() if n >= 2 and 10 * n >= len(onset)}
        want, longer = want | found, list(found)
    got = analyses.frequent_paths_to_metastasis(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len(want) > 0 and {tuple(r["path"]): r["patients"] for r in got} == want


def test_codes_of_one_day_are_no_path(spark):
    lines = medical(spark, [{"patient_id": p, "service_from_date": d(day), "procedure_code": code, "diagnosis_code_2": second} for p in "ab" for day, code, second in [
        ("2019-12-31", "early", None), ("2020-06-01", "x", None), ("2020-06-01", "y", None), ("2020-12-31", "late", "C770")]])
    assert sorted((r["path"], r["patients"]) for r in paths.frequent_paths(lines, lines).collect()) == [(["x"], 2), (["y"], 2)]
    assert paths.frequent_paths(lines, lines.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_holds_the_lines_of_patients_with_others_alike(spark, data_root, folder):
    key = b"made up for the test" * 4
    people = {r["patient_id"]: r for r in table(spark, data_root, folder, "patient_demographics")}
    lines = defaultdict(list)
    for r in table(spark, data_root, folder, "medical_claims"):
        if r["diagnosis_code_1"] in COHORT and r["patient_id"]:
            lines[r["patient_id"]].append(r)
    groups = {}
    for patient, own in lines.items():
        if dates := [r["service_from_date"] for r in own if r["service_from_date"]]:
            person = people.get(patient) or {"sex": None, "birth_year": None}
            age = None if person["birth_year"] is None else min(dates).year - person["birth_year"]
            groups[patient] = (person["sex"], None if age is None or age < 0 else release.AGE_GROUPS[min(age // 20, 4)], min(dates))
    alike = Counter(g[:2] for g in groups.values())
    want = Counter()
    for patient, (sex, ages, first) in groups.items():
        if alike[sex, ages] >= 5:
            name = hmac.new(key, patient.encode(), hashlib.sha256).hexdigest()
            want.update((name, sex, ages, r["service_from_date"] and (r["service_from_date"] - first).days, tuple(r["diagnosis_array"]),
                         r["procedure_code"], r["ndc_druginformation"]) for r in lines[patient])
    got = Counter((*r[:4], tuple(r[4]), *r[5:]) for r in tables.deidentified_study_extract(spark, f"{data_root}/{folder}", key=key).collect())
    assert got == want and want


def test_extracts_without_a_key_cannot_be_linked(spark):
    lines = medical(spark, [{"patient_id": f"p{k}", "service_from_date": d("2020-01-01")} for k in range(6)])
    people = spark.createDataFrame([(f"p{k}", 1950, "F") for k in range(5)], PEOPLE)
    one, two = ({r["study_id"] for r in release.study_extract(lines, people).collect()} for _ in range(2))
    assert len(one) == len(two) == 5 and not one & two   # the sixth patient has no one alike
    keyed = release.study_extract(lines, people, b"Kept out of plans")
    plan = keyed._jdf.queryExecution().toString()
    pads = [bytes(x ^ y for x in b"Kept") for y in (0x36, 0x5C)]
    assert "Kept" not in plan and not any(pad.hex() in plan.lower() or pad.decode("latin-1") in plan for pad in pads)


def test_join_spreads_hot_keys(spark):
    rows = spark.range(1000).selectExpr("if(id < 900, 'hot', cast(id as string)) as k", "id")
    per_key = spark.createDataFrame([("hot", 1), ("950", 2), ("none", 3)], "k string, v int")
    got = join_spread(rows, per_key, "k", bucket_rows=100).collect()
    assert sorted(tuple(r) for r in got) == sorted([("hot", k, 1) for k in range(900)] + [("950", 950, 2)])


def test_clean_claims_keep_the_last_version_in_one_form(spark):
    line = {"vendor_claim_number": "1", "vendor_received_date": d("2023-01-01"), "diagnosis_code_1": " c73 ", "diagnosis_code_2": ".-", "diagnosis_code_3": "C77.0",
            "vendor_payer_state": "ny"}
    clean = standard.standardize_claims(medical(spark, [
        {**line, "total_claim_charge_amount_vendor": "1"}, {**line, "total_claim_charge_amount_vendor": " $1,234.5 ", "vendor_received_date": d("2023-02-01")},
        {**line, "vendor_claim_number": "2", "total_claim_charge_amount_vendor": "9" * 37},
        {**line, "vendor_claim_number": "3", "total_claim_charge_amount_vendor": "9" * 36}]))
    first, second, third = clean.orderBy("vendor_claim_number").collect()
    assert (first["diagnosis_code_1"], first["diagnosis_code_2"], first["diagnosis_array"], first["vendor_payer_state"]) == ("C73", None, ["C73", "C770"], "NY")
    assert float(first["claim_charge"]) == 1234.5 and second["claim_charge"] is None and int(third["claim_charge"]) == int("9" * 36)
    assert standard.standardize_claims(clean.drop("claim_charge")).orderBy("vendor_claim_number").collect() == [first, second, third]


def test_drug_codes_match_in_any_form(spark):
    directory = spark.createDataFrame([("1234567890", "A"), ("0123456789", "B"), ("1023456789", "C")], "nationaldrugcode string, proprietaryname string")
    rx = pharmacy(spark, [{"national_drug_code": code, "ndc_proprietaryname": name} for code, name in [
        ("01234567890", None), ("01234567890", "A"), ("12345-6789-00", None), ("12345 67890", None), ("unknown", None)]])
    billed = medical(spark, [{"vendor_national_drug_code": code} for code in ("01023456789", "10123456789", "00123456789", None)])
    got = {r["submitted_code"]: tuple(r)[2:] for r in standard.match_drug_codes(rx, billed, directory).collect()}
    assert got == {"01234567890": (1, "1234567890", "A", 2, 1), "12345-6789-00": (1, "1234567890", "A", 1, 1), "12345 67890": (1, "1234567890", "A", 1, 1),
                   "unknown": (0, None, None, 1, 0), "01023456789": (1, "1023456789", "C", 1, 1), "10123456789": (0, None, None, 1, 0),
                   "00123456789": (1, "0123456789", "B", 1, 1)}


def test_recent_months_grow_as_earlier_ones_did(spark):
    # Two claims a month, one of them a month late: each known claim of the last month stands for two.
    made = [{"vendor_claim_number": f"{month}{late}", "service_from_date": dt.date(2020, month, 5), "vendor_received_date": dt.date(2020, month + late, 9)}
            for month in (8, 9, 10) for late in (0, 1)]
    rows = completion.estimated_final_claims(medical(spark, made), dt.date(2020, 10, 1)).collect()
    assert sorted(map(tuple, rows)) == [(dt.date(2020, 8, 1), 2, 2.0, 2), (dt.date(2020, 9, 1), 2, 2.0, 2), (dt.date(2020, 10, 1), 1, 2.0, 2)]
