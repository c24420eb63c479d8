"""Code sets and exact code matching.

Codes are matched exactly as stored: case, surrounding spaces and dots all matter.
Every analysis takes its code set as an argument; these tuples are the defaults.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Primary diagnoses of the thyroid-cancer cohort used by the patient funnel
# (ICD-9 193, ICD-10 C73, C75.0 and the history code Z85.850, all without dots).
COHORT = ("193", "C73", "C750", "Z85850")

# Primary diagnoses of the exploratory cohort queries, as first written there.
COHORT_EARLY = ("193", "C73", "C75", "Z85.85")

# Secondary (metastatic) diagnosis codes: ICD-9 196-198 and ICD-10 C77-C79 and C7B.
METASTATIC = (
    "1969", "197", "19889",
    "C770", "C771", "C772", "C773", "C774", "C775", "C776", "C777", "C778", "C779",
    "C780", "C7800", "C7801", "C7802", "C781", "C782", "C783", "C7830", "C7839",
    "C784", "C785", "C786", "C787", "C788", "C7880", "C7889", "C789",
    "C7900", "C7901", "C7902", "C7910", "C7911", "C7919", "C792", "C7931", "C7932",
    "C7940", "C7949", "C7951", "C7952", "C7960", "C7961", "C7962", "C7970", "C7971",
    "C7972", "C7981", "C7982", "C7989", "C799",
    "C7B00", "C7B01", "C7B02", "C7B03", "C7B04", "C7B09", "C7B1", "C7B8",
)

# LIKE patterns for secondary diagnoses; "C7B" has no wildcard and matches only itself.
METASTATIC_PATTERNS = ("196%", "197%", "198%", "C77%", "C78%", "C79%", "C7B")

# National Drug Codes of the targeted drug as carried on medical claims.
DRUG_NDC = (
    "5041939001", "5041939101", "5041939201", "5041939302",
    "7177739001", "7177739101", "7177739201",
)

# Drug codes searched on pharmacy claims.
PHARMACY_NDC = ("5024221060", "5024221083", "5024221090")

# Brand names of targeted therapies.
THERAPIES = (
    "AFINITOR", "CABOMETYX", "COMETRIQ", "GAVRETO", "INLYTA", "KEYTRUDA",
    "KOSELUGO", "LENVIMA", "MEKINIST", "NEXAVAR", "RETEVMO", "ROZLYTREK",
    "SUTENT", "TAFINLAR", "VITRAKVI", "VOTRIENT", "ZELBORAF",
)


def _checked(codes: Iterable[str]) -> list[str]:
    values = list(codes)
    if not values:
        raise ValueError("a code set must hold at least one code")
    return values


def in_codes(column: str | Column, codes: Iterable[str]) -> Column:
    """Exact membership test; NULL is never a member (the predicate yields NULL, i.e. false)."""
    col = F.col(column) if isinstance(column, str) else column
    return col.isin(_checked(codes))


def like_any(column: str | Column, patterns: Iterable[str]) -> Column:
    """True when the value matches any SQL LIKE pattern; repeated patterns are harmless."""
    col = F.col(column) if isinstance(column, str) else column
    return reduce(lambda a, b: a | b, [col.like(p) for p in dict.fromkeys(_checked(patterns))])


def sql_list(codes: Iterable[str]) -> str:
    """Render a code set as a SQL literal list, for reference queries."""
    return ", ".join("'" + c.replace("'", "''") + "'" for c in _checked(codes))
