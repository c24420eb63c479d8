"""Lines of therapy: which drugs patients take together, and when they move on to others."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.codes import THERAPIES
from cohortkit.operators.cohort import PATIENT, SERVICE_DATE
from cohortkit.operators.therapy import BRAND, FILL_DATE

REGIMEN_DAYS = 28   # drugs started within so many days belong together
_LINE = "struct<regimen:array<string>,start_date:date,end_date:date,treatment_days:int>"


def treatments(fills: DataFrame, claims: DataFrame, therapies: Iterable[str] = THERAPIES) -> DataFrame:
    """The days on which patients got targeted drugs, from pharmacy ``fills`` and from drugs
    billed on medical ``claims``: ``patient_id``, ``date`` and the day's ``drugs``."""
    billed = claims.where(F.col("ndc_druginformation").isin(list(therapies)))
    given = fills.select(PATIENT, F.col(FILL_DATE).alias("date"), F.col(BRAND).alias("drug")).unionByName(
        billed.select(PATIENT, F.col(SERVICE_DATE).alias("date"), F.col("ndc_druginformation").alias("drug")))
    return given.where(F.col(PATIENT).isNotNull() & F.col("date").isNotNull()).groupBy(PATIENT, "date").agg(F.collect_set("drug").alias("drugs"))


def _next_day(lines: Column, day: Column) -> Column:
    """``lines`` after a day of treatment: the last one goes on, or a new one starts."""
    last = F.element_at(lines, -1)
    together = F.datediff(day["date"], last["start_date"]) < REGIMEN_DAYS
    started = F.struct(day["drugs"].alias("regimen"), day["date"].alias("start_date"), day["date"].alias("end_date"), F.lit(1).alias("treatment_days"))
    continued = F.struct(
        F.when(together, F.array_union(last["regimen"], day["drugs"])).otherwise(last["regimen"]).alias("regimen"),
        last["start_date"].alias("start_date"), day["date"].alias("end_date"), (last["treatment_days"] + 1).alias("treatment_days"))
    goes_on = together | (F.size(F.array_except(day["drugs"], last["regimen"])) == 0)
    return F.when(F.size(lines) == 0, F.array(started)).when(
        goes_on, F.concat(F.slice(lines, 1, F.size(lines) - 1), F.array(continued))).otherwise(F.concat(lines, F.array(started)))


def lines_of_therapy(days: DataFrame) -> DataFrame:
    """Each patient's lines of therapy from their days of treatment (see ``treatments``).

    A line starts with the first drug, or with the first one outside the regimen of the
    line before.  Its regimen are the drugs given within ``REGIMEN_DAYS`` days from its
    start; taking any of these again, after whatever pause, continues the line.

    A patient's days are walked through in one array, which holds one entry per calendar
    day with treatment at most, however many claims a patient has.
    """
    ordered = days.groupBy(PATIENT).agg(F.array_sort(F.collect_list(F.struct("date", "drugs"))).alias("days"))
    lines = F.aggregate("days", F.array().cast(f"array<{_LINE}>"), lambda lines, day: _next_day(lines, day).cast(f"array<{_LINE}>"))
    return ordered.select(PATIENT, F.posexplode(lines).alias("at", "own")).select(
        PATIENT, (F.col("at") + 1).alias("line"), F.array_sort("own.regimen").alias("regimen"), "own.start_date", "own.end_date", "own.treatment_days")
