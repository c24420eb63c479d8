"""Running keyed streaming aggregations into an exactly-once changelog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortkit.sources.tables import list_folders, path_has_data

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_file_stream(
    spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def start_changelog(
    aggregated: DataFrame,
    changelog: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``aggregated`` (a streaming aggregation) in update mode.

    Each micro-batch's changed rows go to ``changelog/batch_id=<id>``.  A batch replayed
    after a restart adds the same values again, which ``latest_state`` counts once.
    """
    spark = aggregated.sparkSession
    _use_rocksdb(spark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").option("compression", "snappy").parquet(f"{changelog}/batch_id={batch_id}")

    writer = aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        write_batch
    )
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _snapshots(spark: SparkSession, changelog: str) -> list[int]:
    """Batches that a completely written snapshot reaches through to."""
    root = f"{changelog.rstrip('/')}_snapshots"
    names = [n for n in list_folders(spark, root) if n.startswith("through=") and path_has_data(spark, f"{root}/{n}/_SUCCESS")]
    return sorted(int(n.split("=", 1)[1]) for n in names)


def latest_state(spark: SparkSession, changelog: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The current value per key: its row from the latest batch in the changelog.

    Reads the newest compacted snapshot, if any, plus the batches after it; partition
    pruning on ``batch_id`` skips the batches the snapshot already covers.
    """
    values = [c for c in schema.names if c not in keys]
    parts = []
    snaps = _snapshots(spark, changelog)
    through = snaps[-1] if snaps else -1
    if snaps:
        snap = spark.read.parquet(f"{changelog.rstrip('/')}_snapshots/through={through}")
        parts.append(snap.select(F.lit(through).cast("int").alias("batch_id"), *schema.names))
    if path_has_data(spark, changelog):
        log = spark.read.parquet(changelog).where(F.col("batch_id") > through)
        parts.append(log.select(F.col("batch_id").cast("int"), *schema.names))
    if not parts:
        return spark.createDataFrame([], schema)
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    best = merged.groupBy(*keys).agg(
        F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in values])).alias("_s")
    )
    return best.select(*[F.col(c) if c in keys else F.col(f"_s.{c}").alias(c) for c in schema.names])


def compact_changelog(spark: SparkSession, changelog: str, keys: Sequence[str], schema: T.StructType) -> int | None:
    """Write the current state as a snapshot through the latest batch, so that later
    reads skip the batches before it.  Returns the batch id covered, or None."""
    if not path_has_data(spark, changelog):
        return None
    latest = spark.read.parquet(changelog).agg(F.max("batch_id")).first()[0]
    if latest is None or latest in _snapshots(spark, changelog):
        return latest
    state = latest_state(spark, changelog, keys, schema)
    state.write.mode("append").option("compression", "snappy").parquet(
        f"{changelog.rstrip('/')}_snapshots/through={latest}"
    )
    return latest
