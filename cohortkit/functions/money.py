"""Parsing of delivered money text such as ``$1,234.50``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional dollar sign, then plain digits or digits grouped by commas in threes, then an
# optional decimal point with one or two digits.  Applied after trimming spaces.
CHARGE_PATTERN = r"^\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?\z"


MOST_DIGITS = 36   # before the point; decimal(38,2) holds no more


def charge_or_null(text: str | Column) -> Column:
    """The amount as decimal(38,2), or NULL when the text is NULL, not money or too large."""
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(col)
    whole = F.regexp_replace(F.substring_index(trimmed, ".", 1), r"[$,]", "")
    return F.when(trimmed.rlike(CHARGE_PATTERN) & (F.length(whole) <= MOST_DIGITS), F.regexp_replace(trimmed, r"[$,]", "").try_cast("decimal(38,2)"))


def parse_charge(text: str | Column) -> Column:
    """The amount as decimal(38,2), or NULL when the text is NULL, empty or not money.
    An amount of more than 36 digits before the point fails the job: no total could hold it."""
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(col)
    amount = F.regexp_replace(trimmed, r"[$,]", "").try_cast("decimal(38,2)")
    too_large = F.raise_error(F.concat(F.lit("amount out of range: "), trimmed)).cast("decimal(38,2)")
    return F.when(trimmed.rlike(CHARGE_PATTERN), F.coalesce(amount, too_large))
