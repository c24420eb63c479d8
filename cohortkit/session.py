"""Session settings the analyses rely on, and the shared working folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings for large inputs: adaptive execution re-plans joins at run time, splits
# skewed join partitions (a single patient token can hold a tenth of all lines) and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended settings that the session has not set explicitly."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` when the cluster names one.  Otherwise the
    session's warehouse folder is used (where Spark keeps managed tables), and a folder
    in it is registered for ``DataFrame.checkpoint`` when none is set.  On a cluster, a
    warehouse on the local disk is an error, as other machines would not see its files.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured
    if not sc.master.startswith("local") and spark.conf.get("spark.sql.warehouse.dir").startswith(("/", "file:")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    base = os.path.join(_strip_scheme(spark.conf.get("spark.sql.warehouse.dir")), "_cohortkit")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return base


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return os.path.join(checkpoint_dir(spark), job, uuid.uuid4().hex)
