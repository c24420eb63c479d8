"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the one before it
kept, and returns the columns of ``docs``; the last one returns packed pieces.  ``run``
applies the stages to the documents of a folder, writing each result as Parquet to the
cluster's shared folder and reading it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import overlap, packing, secret_scan, toxicity
from cohortkit.llm.jobs import tokenizer_file
from cohortkit.llm.storage import free_name, settle


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a severity model fitted to the folder's labels doesn't find toxic.
    NULL and empty texts stay, and each copy of a repeated row is judged alike."""
    model = toxicity.fit_severity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    severity, toxic = free_name(docs, "severity"), free_name(docs, "toxic")
    return model.score(docs, severity, toxic).where(~F.col(toxic)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies (five-word sequences, similarity 0.8): the one
    with the smallest ``doc_id``.  Each row counts by itself, also if it shares its
    ``doc_id`` with others or has none."""
    number = free_name(docs, "row_number")
    rows = settle(docs.withColumn(number, F.monotonically_increasing_id()), "corpus-rows")
    groups = overlap.near_duplicates(rows.select(F.col(number).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(number), "component_id").join(rows.select(number, "doc_id"), number)
    kept = groups.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", number)).alias("first")).select(f"first.{number}")
    dropped = groups.join(kept, number, "left_anti").select(number)
    return rows.join(dropped, number, "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars`` brought up to date.
    NULL texts stay NULL, and repeated rows stay repeated."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens as pieces of 4096-token sequences.  A NULL text counts as empty,
    and each copy of a repeated row is packed."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [("toxicity", drop_toxic), ("near_copies", drop_near_copies), ("secrets", hide_secrets), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
