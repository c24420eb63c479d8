"""0/1 integer flags from predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(predicate: Column) -> Column:
    """1 when the predicate is true, else 0; an unknown (NULL) predicate gives 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0)).cast("int")
