"""Date arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def completed_months(start: str | Column, end: str | Column) -> Column:
    """Signed number of completed calendar months from ``start`` to ``end``.

    12 * (year difference) + (month difference), less one when the end lies after the
    start but on a smaller day of the month, plus one in the mirror case.  2021-01-15 to
    2021-08-14 gives 6, to 2021-08-15 gives 7, and 2020-07-31 to 2021-02-28 gives 6.
    Built from year, month and day only, so it is the same in every session time zone.
    NULL when either date is NULL.
    """
    s, e = _col(start), _col(end)
    raw = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    return (
        F.when((e >= s) & (F.dayofmonth(e) < F.dayofmonth(s)), raw - 1)
        .when((e < s) & (F.dayofmonth(e) > F.dayofmonth(s)), raw + 1)
        .otherwise(raw)
    )


def utc_date(ts: str | Column) -> Column:
    """Calendar date in UTC of a timestamp instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
