"""Shared pieces of the reference SQL, written in a portable SQL dialect."""

from __future__ import annotations

from cohortkit.functions.codes import COHORT, METASTATIC, THERAPIES, sql_list

COHORT_IN = sql_list(COHORT)
METASTATIC_IN = sql_list(METASTATIC)
THERAPIES_IN = sql_list(THERAPIES)


def months_sql(start: str, end: str) -> str:
    """Completed calendar months from ``start`` to ``end`` as a SQL expression."""
    return (
        f"(12 * (year({end}) - year({start})) + (month({end}) - month({start})) - "
        f"CASE WHEN {end} >= {start} AND day({end}) < day({start}) THEN 1 "
        f"WHEN {end} < {start} AND day({end}) > day({start}) THEN -1 ELSE 0 END)"
    )


# Cohort lines: primary diagnosis exactly one of the funnel cohort codes.
COHORT_CTE = f"cohort AS (SELECT * FROM medical_claims WHERE diagnosis_code_1 IN ({COHORT_IN}))"

# Each non-null patient's earliest dated cohort line.
FIRST_CTE = (
    "firsts AS (SELECT patient_id, min(service_from_date) AS first_date FROM cohort "
    "WHERE patient_id IS NOT NULL AND service_from_date IS NOT NULL GROUP BY patient_id)"
)

# Cohort lines on their patient's first date, ties and repeats kept.
FIRST_LINES_CTE = (
    "first_lines AS (SELECT c.* FROM cohort c JOIN firsts f "
    "ON c.patient_id = f.patient_id AND c.service_from_date = f.first_date)"
)

# Metastatic cohort lines.
MET_CTE = f"met AS (SELECT * FROM cohort WHERE diagnosis_code_2 IN ({METASTATIC_IN}))"

# Progression rows: patients with a dated cohort line and a metastatic line.
PROGRESSION_CTE = (
    "progression AS (SELECT f.patient_id, f.first_date AS first_diagnosis_date, "
    "m.met_date AS secondary_diagnosis_date, "
    f"CAST({months_sql('f.first_date', 'm.met_date')} AS DECIMAL(38,2)) AS month_difference "
    "FROM firsts f JOIN (SELECT patient_id, min(service_from_date) AS met_date FROM met "
    "WHERE patient_id IS NOT NULL GROUP BY patient_id) m ON f.patient_id = m.patient_id)"
)

# Therapy fills: paid, never reversed, dated, of a known patient and a targeted brand.
FILLS_CTE = (
    "fills AS (SELECT * FROM pharmacy_claims p WHERE claim_status = 'PAID' "
    "AND patient_id IS NOT NULL AND date_of_service IS NOT NULL "
    f"AND ndc_proprietaryname IN ({THERAPIES_IN}) "
    "AND NOT EXISTS (SELECT 1 FROM pharmacy_claims r WHERE r.claim_status = 'REVERSED' "
    "AND r.original_claim_id = p.claim_id))"
)


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
