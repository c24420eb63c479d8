"""How soon patients switch away from their first targeted therapy, allowing for age and sex."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.codes import THERAPIES
from cohortkit.operators.therapy import BRAND, FILL_DATE, PATIENT
from cohortkit.plans.population import OLDEST, known_people
from cohortkit.session import run_dir

BASELINE = "LENVIMA"   # the therapy that others are compared with
CONVERGED = 1e-11      # change of a coefficient at which the fit ends


def first_therapies(fills: DataFrame) -> DataFrame:
    """Each patient's first therapy: ``therapy``, ``start``, ``days`` until the first fill of
    another one, else until the last fill, and whether there was a ``switch``.  Patients who
    started with several therapies on one day are left out."""
    brands = fills.groupBy(PATIENT, BRAND).agg(F.min(FILL_DATE).alias("first"), F.max(FILL_DATE).alias("last"))
    ordered = brands.groupBy(PATIENT).agg(  # a row per therapy at most
        F.array_sort(F.collect_list(F.struct("first", BRAND))).alias("started"), F.max("last").alias("last")).withColumns(
        {"start": F.col("started")[0]["first"], "other": F.get("started", F.lit(1))["first"]})
    return ordered.where("other is null or other > start").select(
        PATIENT, F.col("started")[0][BRAND].alias("therapy"), "start", F.datediff(F.coalesce("other", "last"), "start").alias("days"),
        F.col("other").isNotNull().alias("switch"))


def fit_hazards(groups: DataFrame, therapies: list[str]) -> np.ndarray:
    """Coefficients for age in decades, men, and each of ``therapies``, of a proportional
    hazards regression (ties after Breslow, half the sum of squares as penalty).

    ``groups`` has patients' counts ``n`` and ``switches`` by ``days``, ``therapy``, ``male``
    and ``age``.  Every Newton step sums them in Spark to one row for each day, therapy and
    sex, and takes the sums over patients still at risk from these.
    """
    place = {t: k + 2 for k, t in enumerate(therapies)}

    def derivatives(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The penalised loss at ``b``, its slope and its curvature."""
        weight = F.col("n") * F.exp(F.col("age") / 10 * float(b[0]))
        rows = groups.groupBy("days", "therapy", "male").agg(
            F.sum(weight), F.sum(weight * F.col("age") / 10), F.sum(weight * F.col("age") * F.col("age") / 100),
            F.sum("switches"), F.sum(F.col("switches") * F.col("age") / 10)).orderBy("days", "therapy", "male").collect()
        days, therapy, male, risk, ages, squares, switches, switch_ages = zip(*rows)
        x = np.zeros((len(rows), len(b)))
        risk, ages, squares, switches = (np.array(v, float) for v in (risk, ages, squares, switches))
        x[:, 0], x[:, 1] = ages / risk, male
        for row, name in enumerate(therapy):
            if name in place:
                x[row, place[name]] = 1
        own = np.exp(x[:, 1:] @ b[1:])
        spread = own * (squares - ages * x[:, 0])     # of ages within a row
        risk = risk * own

        starts = np.flatnonzero(np.diff(days, prepend=-1))   # the first row of each day
        left = lambda values: np.cumsum(np.add.reduceat(values, starts, axis=0)[::-1], axis=0)[::-1]
        at_risk, events = left(risk), np.add.reduceat(switches, starts)
        means = left(risk[:, None] * x) / at_risk[:, None]
        hazard = np.repeat(np.cumsum(events / at_risk), np.diff(starts, append=len(rows)))   # up to a row's day
        seen = switches @ x
        seen[0] = sum(switch_ages)
        loss = events @ np.log(at_risk) - seen @ b + b @ b / 2
        slope = (risk * hazard) @ x - seen + b
        curve = (x * (risk * hazard)[:, None]).T @ x - (means * events[:, None]).T @ means + np.eye(len(b))
        curve[0, 0] += spread @ hazard
        return loss, slope, curve

    b = np.zeros(len(therapies) + 2)
    loss, slope, curve = derivatives(b)
    while True:
        step = np.linalg.solve(curve, slope)
        while np.abs(step).max() > CONVERGED:
            found = derivatives(b - step)
            if found[0] <= loss + 1e-12 * abs(loss):
                break
            step = step / 2
        else:
            return b
        b, (loss, slope, curve) = b - step, found


def therapy_switch_hazards(fills: DataFrame, demographics: DataFrame) -> DataFrame:
    """Per first therapy: patients, how many switched, and how likely they were to switch at
    any time compared with equal patients on LENVIMA.

    Patients of unknown sex or age are left out.  Without switches every ratio is 1.
    """
    spark = fills.sparkSession
    known = first_therapies(fills).join(known_people(demographics), PATIENT).withColumns(
        {"age": F.year("start") - F.col("birth_year"), "male": (F.col("sex") == "M").cast("int")}).where(F.col("age").between(0, OLDEST))
    path = run_dir(spark, "therapy_switches")  # read by each step of the fit
    known.groupBy("days", "therapy", "male", "age").agg(F.count(F.lit(1)).alias("n"), F.count_if("switch").alias("switches")).write.parquet(path)
    groups = spark.read.parquet(path)
    counts = groups.groupBy("therapy").agg(F.sum("n"), F.sum("switches")).orderBy("therapy").collect()
    others = [t for t in THERAPIES if t != BASELINE and any(t == row[0] for row in counts)]
    fitted = fit_hazards(groups, others) if any(row[2] for row in counts) else np.zeros(len(others) + 2)
    ratios = dict(zip(others, np.exp(fitted[2:]).tolist()))
    return spark.createDataFrame([(*row, ratios.get(row[0], 1.0)) for row in counts],
                                 "therapy string, patients long, switches long, hazard_ratio double")
