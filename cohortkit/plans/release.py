"""Claim lines for people outside: without patient tokens, dates or patients who stand out."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.cohort import PATIENT, SERVICE_DATE, first_dates
from cohortkit.operators.skew import join_spread

AGE_GROUPS = ("0-19", "20-39", "40-59", "60-79", "80+")
FEWEST_ALIKE = 5     # patients who share a sex and age group


def keyed_digest(spark: SparkSession, column: str, key: bytes) -> Column:
    """The HMAC-SHA256 of a string column in hex.

    The key reaches the executors as data and not as part of the expression, so that it
    doesn't show in query plans and event logs.
    """
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (bytes(b ^ pad for b in block) for pad in (0x36, 0x5C))
    pads = spark.createDataFrame([(bytearray(inner), bytearray(outer))], "inner binary, outer binary")
    pad = lambda name: pads.select(name).scalar()
    return F.sha2(F.concat(pad("outer"), F.unhex(F.sha2(F.concat(pad("inner"), F.col(column).cast("binary")), 256))), 256)


def study_extract(cohort_lines: DataFrame, demographics: DataFrame, key: bytes | None = None) -> DataFrame:
    """The cohort's claim lines by ``study_id``, with days since the first diagnosis for dates.

    Patients who share their sex and age group with fewer than four others are left out, as
    are those without a dated line.  Unknown sexes and ages are groups of their own.

    Study ids follow from the patient and ``key``.  By default each extract has a new random
    key that is kept nowhere, so that extracts can't be linked; whoever passes a key must keep
    it secret, and gets equal ids again.
    """
    age = F.year("first_date") - F.col("birth_year")
    group = F.when(age >= 0, F.get(F.array(*map(F.lit, AGE_GROUPS)), F.least(F.floor(age / 20), F.lit(4)).cast("int")))
    patients = first_dates(cohort_lines).join(demographics, PATIENT, "left").select(PATIENT, "first_date", "sex", group.alias("age_group"))
    alike = patients.groupBy("sex", "age_group").agg(F.count(F.lit(1)).alias("patients")).where(F.col("patients") >= FEWEST_ALIKE)
    kept = patients.alias("p").join(F.broadcast(alike.alias("a")), F.col("p.sex").eqNullSafe(F.col("a.sex"))  # some twenty groups
                                    & F.col("p.age_group").eqNullSafe(F.col("a.age_group")), "left_semi")
    named = kept.withColumn("study_id", keyed_digest(cohort_lines.sparkSession, PATIENT, key or secrets.token_bytes(32)))
    lines = cohort_lines.select(PATIENT, SERVICE_DATE, F.col("diagnosis_array").alias("diagnosis_codes"), "procedure_code",
                                F.col("ndc_druginformation").alias("drug"))
    return join_spread(lines, named, PATIENT).select(
        "study_id", "sex", "age_group", F.datediff(SERVICE_DATE, "first_date").alias("day"), "diagnosis_codes", "procedure_code", "drug")
