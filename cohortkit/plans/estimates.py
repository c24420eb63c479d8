"""Fast estimates with bounded error, for trend reports over very large inputs.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``): one pass,
a fixed few kilobytes of state per group (an object buffer, so the per-row update stays
cheap), merged across partitions, independent of input order.  The sketches are
mergeable, so stored per-day sketches can later be combined with ``hll_union_agg``.
Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``), whose
answers are actual input values with a rank error of at most ``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.codes import COHORT_EARLY
from cohortkit.operators.cohort import PATIENT, SERVICE_DATE

# Sketch size: 2^14 registers, a relative standard error of about 0.8% (5% is six sigma).
HLL_LG_K = 14

# Rank accuracy of the quantile summaries: rank error at most 1/1000 of the group size.
QUANTILE_ACCURACY = 1000


def _approx_patients() -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(PATIENT, HLL_LG_K)).cast("long").alias("patients")


def approx_cohort_size(cohort_lines: DataFrame) -> DataFrame:
    """One row: estimated distinct non-NULL patients of the cohort lines."""
    return cohort_lines.agg(_approx_patients())


def approx_patients_per_year(cohort_lines: DataFrame, codes=COHORT_EARLY) -> DataFrame:
    """Per calendar year (exact set of years): estimated patients with a dated line
    whose primary code is also in ``codes``."""
    lines = cohort_lines.where(F.col("diagnosis_code_1").isin(list(codes)) & F.col(SERVICE_DATE).isNotNull())
    return lines.groupBy(F.year(SERVICE_DATE).alias("year")).agg(_approx_patients())


def approx_procedure_patients(first_lines: DataFrame) -> DataFrame:
    """Per first-date procedure code (NULL a group): estimated distinct patients."""
    return first_lines.groupBy("procedure_code").agg(_approx_patients())


def approx_progression_gap_quantiles(intervals: DataFrame) -> DataFrame:
    """Per year of first diagnosis: estimated median and 90th percentile of the gap."""
    gaps = intervals.where(F.col("month_difference").isNotNull())
    q = F.percentile_approx("month_difference", [0.5, 0.9], QUANTILE_ACCURACY)
    per_year = gaps.groupBy(F.year("first_diagnosis_date").alias("year")).agg(q.alias("q"))
    return per_year.select(
        "year",
        F.col("q")[0].cast("decimal(38,2)").alias("p50"),
        F.col("q")[1].cast("decimal(38,2)").alias("p90"),
    )
