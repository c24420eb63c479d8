"""Entry points over a folder of corpus tables: ``job(spark, data_dir)``.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names on
the driver and every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import decontamination, licenses, overlap, packing, secret_scan, shards, subwords, toxicity, vectors, whitening


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subword ids of all documents, and whether decoding them gives the text back."""
    return subwords.encode_documents(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text").withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return shards.assign_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known licence text or notice in the documents."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"), licenses.known_licenses(spark))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of 4096-token sequences, with a checksum of each piece."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents found toxic, with their expected severity from 0 to 2."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_severity(docs, _table(spark, data_dir, "labels"))
    return model.score(docs).where("toxic").select("doc_id", "severity")


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups among embeddings of one label with a cosine of 0.98 or more."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings"), 0.98)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in each document: counts by kind, and where they are."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    kinds = F.array(*(F.lit(rule.kind) for rule in secret_scan.RULES))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word sequences."""
    return overlap.near_duplicates(_table(spark, data_dir, "documents"), n=4, percent=85)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on up to 32 uncorrelated components of equal variance, with how far each
    lies from the mean and how well the whitening worked."""
    given = _table(spark, data_dir, "embeddings").select("vec_id", whitening.fixed_point("embedding", 64, 1_000_000).alias("vector"))
    model = whitening.fit_whitening(given)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    return model.apply(given).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "at").alias("explained"), F.lit(model.identity_error(given)).alias("identity_error"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which ones."""
    found = decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
