"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortkit.operators import skew
from cohortkit.operators.skew import hot_keys
from cohortkit.session import RECOMMENDED_CONF, apply_recommended_conf, checkpoint_dir, run_dir


def test_checkpoint_dir_comes_from_the_session(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert checkpoint_dir(spark) == configured
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(configured)


def test_recommended_conf_keeps_explicit_settings(spark):
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        apply_recommended_conf(spark)
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "false"
        assert spark.conf.get("spark.sql.adaptive.enabled") == RECOMMENDED_CONF["spark.sql.adaptive.enabled"]
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


@pytest.mark.parametrize("size", [20_000, 80_000])
def test_hot_keys_have_buckets_of_bounded_rows(spark, monkeypatch, size):
    # Keys follow a steep made-up distribution: key k holds about 1/(k+1) of the weight.
    rows = spark.range(size).select((F.floor(F.lit(1) / (F.rand(3) + F.lit(0.0005))) % 500).cast("string").alias("k"))
    counts, limit = {r.k: r["count"] for r in rows.groupBy("k").count().collect()}, 400
    hot = hot_keys(rows, "k", limit).collect()
    assert {r.k for r in hot} == {k for k, n in counts.items() if n > limit}
    assert all(counts[r.k] / r._buckets <= limit and r._buckets == math.ceil(counts[r.k] / limit) for r in hot)
    monkeypatch.setattr(skew, "MOST_KEYS", 5)   # the list stays short however many keys are large
    assert 0 < hot_keys(rows, "k", limit).count() <= 5
