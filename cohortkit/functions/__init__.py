"""Column-level helpers: code sets, date arithmetic, money parsing and 0/1 flags."""

from cohortkit.functions.codes import (
    COHORT,
    COHORT_EARLY,
    DRUG_NDC,
    METASTATIC,
    METASTATIC_PATTERNS,
    PHARMACY_NDC,
    THERAPIES,
    in_codes,
    like_any,
)
from cohortkit.functions.dates import completed_months, utc_date
from cohortkit.functions.flags import flag
from cohortkit.functions.money import CHARGE_PATTERN, parse_charge

__all__ = [
    "COHORT",
    "COHORT_EARLY",
    "DRUG_NDC",
    "METASTATIC",
    "METASTATIC_PATTERNS",
    "PHARMACY_NDC",
    "THERAPIES",
    "CHARGE_PATTERN",
    "completed_months",
    "flag",
    "in_codes",
    "like_any",
    "parse_charge",
    "utc_date",
]
