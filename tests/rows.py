"""Hand-made claim lines for edge cases (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.schemas import MEDICAL_CLAIMS, PATIENT_LIST, PHARMACY_CLAIMS


def d(s: str | None):
    return None if s is None else dt.date.fromisoformat(s)


def medical(spark: SparkSession, lines: list[dict]) -> DataFrame:
    """Claim lines from dicts; unspecified columns are NULL, except a few required ones."""
    defaults = {
        "service_number": "1",
        "vendor_claim_number": "X",
        "vendor_received_date": d("2023-01-01"),
        "vendorcompany": "Test Vendor",
        "vendorfilemonth": "202301",
        "vendorfilename": "/landing/test/202301/file.parquet",
        "vendorname": "TV",
        "diagnosis_code_1": "C73",
    }
    rows = []
    for i, line in enumerate(lines):
        row = {**defaults, "vendor_claim_number": f"X{i}", **line}
        if "diagnosis_array" not in row:
            row["diagnosis_array"] = [
                row.get(f"diagnosis_code_{k}") for k in range(1, 6) if row.get(f"diagnosis_code_{k}") is not None
            ]
        rows.append(tuple(row.get(f.name) for f in MEDICAL_CLAIMS.fields))
    return spark.createDataFrame(rows, MEDICAL_CLAIMS)


def pharmacy(spark: SparkSession, claims: list[dict]) -> DataFrame:
    defaults = {"claim_status": "PAID", "fill_number": 0, "national_drug_code": "0000000000",
                "pharmacy_id": "RX1", "quantity_dispensed": None,
                "adjudicated_at": dt.datetime(2023, 1, 1, 12, 0, 0)}
    rows = []
    for i, c in enumerate(claims):
        row = {**defaults, "claim_id": i + 1, **c}
        rows.append(tuple(row.get(f.name) for f in PHARMACY_CLAIMS.fields))
    return spark.createDataFrame(rows, PHARMACY_CLAIMS)


def patient_list(spark: SparkSession, ids: list[str | None], name: str = "metastatic_review") -> DataFrame:
    return spark.createDataFrame([(i, name, d("2023-01-01")) for i in ids], PATIENT_LIST)


def journey_cases(spark: SparkSession) -> DataFrame:
    """Patients A-I and a NULL patient; a star (C770 as second code) marks metastatic lines.

    A: 2021-01-15, 2021-08-15*      exactly seven months
    B: 2021-01-15, 2021-08-14*      one day short
    C: 2020-07-31, 2021-02-28*      month end
    D: 2021-01-15, 2021-07-14*      exactly 180 days
    E: 2021-01-15*                  metastatic at first diagnosis
    F: 2021-01-15 twice, 2022-01-15*  a tie on the first date
    G: 2021-01-15                   never metastatic
    H: 2021-01-15, undated*         undated metastatic line
    I: undated*                     no dated line
    NULL: 2020-01-15, 2021-01-15*   missing patient id
    """
    spec = [
        ("A", "2021-01-15", False), ("A", "2021-08-15", True),
        ("B", "2021-01-15", False), ("B", "2021-08-14", True),
        ("C", "2020-07-31", False), ("C", "2021-02-28", True),
        ("D", "2021-01-15", False), ("D", "2021-07-14", True),
        ("E", "2021-01-15", True),
        ("F", "2021-01-15", False), ("F", "2021-01-15", False), ("F", "2022-01-15", True),
        ("G", "2021-01-15", False),
        ("H", "2021-01-15", False), ("H", None, True),
        ("I", None, True),
        (None, "2020-01-15", False), (None, "2021-01-15", True),
    ]
    return medical(
        spark,
        [
            {"patient_id": p, "service_from_date": d(s), "diagnosis_code_2": "C770" if m else None}
            for p, s, m in spec
        ],
    )
