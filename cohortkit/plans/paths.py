"""Sequences of procedures that many patients go through before metastatic onset."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.cohort import PATIENT, SERVICE_DATE
from cohortkit.plans.therapy import metastatic_onset
from cohortkit.session import run_dir

DAYS_BEFORE = 365
SHARE = 0.1          # of all patients with an onset who follow a listed path
FEWEST = 2           # patients at least


def care_before_onset(claims: DataFrame, onset: DataFrame) -> DataFrame:
    """Each patient's procedure codes in the year before onset: ``days``, an array of each
    day's codes in the order of days.  Patients without any have no row."""
    coded = claims.where(F.col("procedure_code").isNotNull()).select(PATIENT, SERVICE_DATE, "procedure_code").distinct()  # a hot patient shrinks here
    before = F.datediff("metastatic_date", SERVICE_DATE)
    days = coded.join(onset, PATIENT).where(before.between(1, DAYS_BEFORE)).groupBy(PATIENT, SERVICE_DATE).agg(
        F.sort_array(F.collect_list("procedure_code")).alias("codes"))
    return days.groupBy(PATIENT).agg(F.array_sort(F.collect_list(F.struct(SERVICE_DATE, "codes"))).alias("days")).select(
        PATIENT, F.col("days.codes").alias("days"))


def frequent_paths(claims: DataFrame, cohort_lines: DataFrame, share: float = SHARE) -> DataFrame:
    """Paths of procedures, each on a later day than the one before, that at least ``share`` of
    all patients with a metastatic onset went through in the year before it, and two at least.

    Other care may lie between the steps of a path.
    """
    spark, onset = claims.sparkSession, metastatic_onset(cohort_lines)
    path = run_dir(spark, "care_before_onset")  # read once for each step of the search
    care_before_onset(claims, onset).select("days").write.parquet(path)
    care = spark.read.parquet(path)
    patients, with_care = onset.count(), care.count()
    least = max(FEWEST, math.ceil(round(share * patients, 6)))
    if with_care < least:
        return spark.createDataFrame([], "path array<string>, patients long")
    miner = PrefixSpan(minSupport=(least - 0.5) / with_care, maxPatternLength=2**31 - 1, sequenceCol="days")
    found = miner.findFrequentSequentialPatterns(care)
    return found.where(F.forall("sequence", lambda codes: F.size(codes) == 1)).select(
        F.flatten("sequence").alias("path"), F.col("freq").alias("patients"))
