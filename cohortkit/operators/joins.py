"""Filtering joins that keep the left side's columns in their original order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def keep_matching(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left rows whose key has a match on the right, never multiplied (left semi join)."""
    return left.join(right, on, "left_semi").select(*left.columns)


def drop_matching(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left rows whose key has no match on the right (left anti join; NULL keys kept)."""
    return left.join(right, on, "left_anti").select(*left.columns)
