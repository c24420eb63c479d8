"""Exclusion by a list of keys with SQL ``NOT IN`` semantics, without broadcasting the list.

``k NOT IN (SELECT k FROM list)`` returns no row at all when the list holds a NULL,
keeps every row when the list is empty, and never keeps a NULL outer key.  Spark's
native form broadcasts the list, which grows with the data.  This form is a shuffled
``left_anti`` join plus a one-row check of the list, evaluated as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.joins import drop_matching


def not_in(rows: DataFrame, key: str, keys: DataFrame, keys_column: str | None = None) -> DataFrame:
    """Rows whose ``key`` is not in ``keys[keys_column]``, with SQL ``NOT IN`` semantics."""
    other = keys_column or key
    listed = keys.select(F.col(other).alias(key))
    list_has_null = listed.select(F.coalesce(F.max(F.col(key).isNull()), F.lit(False))).scalar()
    keys_present = listed.where(F.col(key).isNotNull()).distinct()
    kept = drop_matching(rows.where(F.col(key).isNotNull()), keys_present, key)
    return kept.where(~list_has_null)
