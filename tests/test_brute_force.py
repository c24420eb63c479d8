"""Independent brute-force checks in plain Python on the copy with NULLs and repeats."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from cohortkit.functions.codes import COHORT, METASTATIC
from cohortkit.jobs import analyses


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def lines(spark, odd):
    return [r.asDict() for r in spark.read.parquet(os.path.join(odd, "medical_claims.parquet")).collect()]


def _months(a: dt.date, b: dt.date) -> int:
    m = 12 * (b.year - a.year) + b.month - a.month
    return m - 1 if b >= a and b.day < a.day else (m + 1 if b < a and b.day > a.day else m)


def _per_patient(lines):
    out = defaultdict(lambda: {"dates": [], "met": [], "has_met": False})
    for r in lines:
        if r["diagnosis_code_1"] not in COHORT or r["patient_id"] is None:
            continue
        p = out[r["patient_id"]]
        met = r["diagnosis_code_2"] in METASTATIC
        p["has_met"] |= met
        if r["service_from_date"] is not None:
            p["dates"].append(r["service_from_date"])
            if met:
                p["met"].append(r["service_from_date"])
    return out


def test_care_episodes(spark, odd, lines):
    want = {}
    for pid, p in _per_patient(lines).items():
        ep, prev = 0, None
        for d in sorted(p["dates"]):
            if prev is None or (d - prev).days > 90:
                ep += 1
                want[(pid, ep)] = [d, d, 0]
            want[(pid, ep)][1] = d
            want[(pid, ep)][2] += 1
            prev = d
    got = {(r.patient_id, r.episode): [r.start_date, r.end_date, r.lines] for r in analyses.care_episodes(spark, odd).collect()}
    assert got == want


def test_time_to_metastasis_curve(spark, odd, lines):
    subjects = []
    for p in _per_patient(lines).values():
        if not p["dates"]:
            continue
        first = min(p["dates"])
        if p["met"]:
            subjects.append((_months(first, min(p["met"])), 1))
        elif not p["has_met"]:
            subjects.append((_months(first, max(p["dates"])), 0))
    times = sorted({t for t, _ in subjects})
    surv, want = 1.0, {}
    for t in times:
        at_risk = sum(1 for s, _ in subjects if s >= t)
        events = sum(e for s, e in subjects if s == t)
        censored = sum(1 - e for s, e in subjects if s == t)
        surv *= 1 - events / at_risk
        want[t] = (at_risk, events, censored, surv)
    got = {r.months: (r.at_risk, r.events, r.censored, r.survival) for r in analyses.time_to_metastasis_curve(spark, odd).collect()}
    assert set(got) == set(want)
    for t in want:
        assert got[t][:3] == want[t][:3]
        assert math.isclose(got[t][3], want[t][3], rel_tol=1e-9, abs_tol=1e-12)


def test_progression_gap_quantiles(spark, odd, lines):
    by_year = defaultdict(list)
    for p in _per_patient(lines).values():
        if p["dates"] and p["met"]:
            first = min(p["dates"])
            by_year[first.year].append(_months(first, min(p["met"])))
    want = {}
    for y, gaps in by_year.items():
        gaps.sort()
        n = len(gaps)
        want[y] = (n, *[gaps[math.ceil(q * n) - 1] for q in (0.25, 0.5, 0.75)])
    got = {r.year: (r.patients, int(r.p25), int(r.p50), int(r.p75)) for r in analyses.progression_gap_quantiles(spark, odd).collect()}
    assert got == want


CHARGE = re.compile(r"\$?(\d+|\d{1,3}(,\d{3})+)(\.\d{1,2})?")


def test_claim_charge_totals(spark, odd, lines):
    claims = {}
    for r in lines:
        key = (r["vendorfilemonth"], r["vendorfilename"], r["vendor_claim_number"])
        text = r["total_claim_charge_amount_vendor"]
        # A line missing the charge does not hide the claim's charge carried by its other lines.
        if key not in claims or (text is not None and (claims[key] is None or text > claims[key])):
            claims[key] = text
    want = defaultdict(lambda: [0, 0, 0, None])
    for (month, _, _), text in claims.items():
        w = want[month]
        w[0] += 1
        t = None if text is None else text.strip(" ")
        if t is not None and CHARGE.fullmatch(t):
            w[1] += 1
            v = Decimal(t.replace("$", "").replace(",", ""))
            w[3] = v if w[3] is None else w[3] + v
        else:
            w[2] += 1
    got = {r.vendorfilemonth: [r.claims, r.parsed_claims, r.unparsed_claims, r.total_charge] for r in analyses.claim_charge_totals(spark, odd).collect()}
    assert got.keys() == want.keys()
    for m, w in want.items():
        assert got[m][:3] == w[:3]
        assert (got[m][3] is None and w[3] is None) or Decimal(got[m][3]) == w[3]


def test_latest_claim_versions(spark, odd, lines):
    best = {}
    for r in lines:
        k = (r["vendor_claim_number"], r["service_number"])
        rank = (r["vendor_received_date"], r["vendorfilename"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    got = {(r.vendor_claim_number, r.service_number): r.asDict() for r in analyses.latest_claim_versions(spark, odd).collect()}
    assert got.keys() == best.keys()
    for k, (_, r) in best.items():
        assert got[k] == r


@pytest.fixture(scope="module")
def fills(spark, odd):
    from cohortkit.functions.codes import THERAPIES

    rx = [r.asDict() for r in spark.read.parquet(os.path.join(odd, "pharmacy_claims.parquet")).collect()]
    reversed_ids = {r["original_claim_id"] for r in rx if r["claim_status"] == "REVERSED"}
    return [
        r for r in rx
        if r["claim_status"] == "PAID" and r["claim_id"] not in reversed_ids and r["patient_id"] is not None
        and r["date_of_service"] is not None and r["ndc_proprietaryname"] in THERAPIES
    ]


def _first_fills(fills):
    first = {}
    for r in fills:
        k = (r["patient_id"], r["ndc_proprietaryname"])
        first[k] = min(first.get(k, r["date_of_service"]), r["date_of_service"])
    seq = defaultdict(list)
    for (pid, brand), d in first.items():
        seq[pid].append((d, brand))
    return {pid: [b for _, b in sorted(v)] for pid, v in seq.items()}, first


def test_therapy_sequence_and_switches(spark, odd, fills):
    seqs, first = _first_fills(fills)
    got = {r.patient_id: list(r.therapies) for r in analyses.therapy_sequence(spark, odd).collect()}
    assert got == seqs
    pairs = defaultdict(set)
    for pid, s in seqs.items():
        for a, b in zip(s, s[1:]):
            pairs[(a, b)].add(pid)
    got_pairs = {(r.from_therapy, r.to_therapy): r.patients for r in analyses.therapy_switches(spark, odd).collect()}
    assert got_pairs == {k: len(v) for k, v in pairs.items()}


def test_therapy_duration(spark, odd, fills):
    per = defaultdict(list)
    for r in fills:
        per[(r["patient_id"], r["ndc_proprietaryname"])].append(r)
    want = {}
    for k, rs in per.items():
        dates = [r["date_of_service"] for r in rs]
        last = max(dates)
        supplies = [r["days_supply"] for r in rs if r["days_supply"] is not None]
        on_last = [r["days_supply"] for r in rs if r["date_of_service"] == last and r["days_supply"] is not None]
        covered = last + dt.timedelta(days=max(on_last) - 1) if on_last else None
        want[k] = (min(dates), last, len(rs), sum(supplies) if supplies else None, covered)
    got = {
        (r.patient_id, r.therapy): (r.first_fill_date, r.last_fill_date, r.fills, r.days_supplied, r.covered_until)
        for r in analyses.therapy_duration(spark, odd).collect()
    }
    assert got == want


def test_treated_after_metastasis(spark, odd, lines, fills):
    onset = {pid: min(p["met"]) for pid, p in _per_patient(lines).items() if p["met"]}
    want = {}
    for r in fills:
        pid = r["patient_id"]
        if pid in onset and r["date_of_service"] >= onset[pid]:
            cand = (r["date_of_service"], r["ndc_proprietaryname"])
            want[pid] = min(want.get(pid, cand), cand)
    got = {
        r.patient_id: (r.metastatic_date, r.first_therapy_date, r.therapy, r.days_to_therapy)
        for r in analyses.treated_after_metastasis(spark, odd).collect()
    }
    assert got == {pid: (onset[pid], d, b, (d - onset[pid]).days) for pid, (d, b) in want.items()}
