"""Pharmacy building blocks: paid fills net of reversals and first fills per brand."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.codes import THERAPIES
from cohortkit.operators.joins import drop_matching

PATIENT = "patient_id"
FILL_DATE = "date_of_service"
BRAND = "ndc_proprietaryname"


def reversed_claim_ids(rx: DataFrame) -> DataFrame:
    """Claim ids cancelled by a REVERSED transaction, one column ``claim_id``."""
    return (
        rx.where((F.col("claim_status") == "REVERSED") & F.col("original_claim_id").isNotNull())
        .select(F.col("original_claim_id").alias("claim_id"))
        .distinct()
    )


def net_paid(rx: DataFrame) -> DataFrame:
    """PAID claims that no REVERSED transaction cancels; all columns unchanged.

    A shuffled anti join on the unique claim id: no key is hot, and the reversal list,
    which grows with the data, is never broadcast by force.
    """
    paid = rx.where(F.col("claim_status") == "PAID")
    return drop_matching(paid, reversed_claim_ids(rx), "claim_id")


def therapy_fills(rx: DataFrame, therapies: Iterable[str] = THERAPIES) -> DataFrame:
    """Net paid, dated fills of known patients whose brand is exactly in ``therapies``."""
    candidates = rx.where(
        (F.col("claim_status") == "PAID")
        & F.col(PATIENT).isNotNull()
        & F.col(FILL_DATE).isNotNull()
        & F.col(BRAND).isin(list(therapies))
    )
    return drop_matching(candidates, reversed_claim_ids(rx), "claim_id")


def first_fills(fills: DataFrame) -> DataFrame:
    """Per patient and brand: ``therapy``, ``first_fill_date`` and ``fills``."""
    return fills.groupBy(PATIENT, F.col(BRAND).alias("therapy")).agg(
        F.min(FILL_DATE).alias("first_fill_date"), F.count(F.lit(1)).alias("fills")
    )
