"""cohortkit: cohort and patient-journey analytics over medical and pharmacy claims on Spark.

Layers, from the bottom up:

* ``functions``  column expressions: code sets, completed months, money parsing, flags.
* ``sources``    table readers with declared schemas, and table maintenance (external
  tables, create-as-select, versioned rewrites, inserts, merges, incremental appends).
* ``operators``  reusable DataFrame building blocks: cohort selection, first dates,
  flags, per-patient summaries, null-aware exclusion, deduplication, episodes,
  survival curves, quantiles.
* ``plans``      the analyses, each a function from DataFrames to a DataFrame, with the
  reference SQL that states its result.
* ``jobs``       entry points taking ``(spark, data_dir)`` that read the tables and run
  one analysis or table job.
* ``streaming``  Structured Streaming versions of the per-patient state.
"""

__version__ = "0.1.0"
