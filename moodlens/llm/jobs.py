"""Corpus jobs over a data folder: each reads its table and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm import bpe, licenses, outliers, packing, secrets, sharding, simhash, suffixes, topk, toxicity, whitening


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 40 equal shards that stay stable when one is added."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"), shards=40)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most three bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), words_per_shingle=3, radius=3)


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to byte-level BPE ids, decode them again and digest both."""
    return bpe.token_digests(_table(spark, data_dir, "documents"), _ranks())


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject documents whose text statistics lie far outside those of their language and source."""
    return outliers.quality_verdicts(_table(spark, data_dir, "documents"))


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences of 2048 tokens as best-fit finds."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _ranks())


def closest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    return topk.top_products(_table(spark, data_dir, "embeddings"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document by a network that never sees a third of the labels."""
    documents, labels = (_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    network = toxicity.fit(documents, labels.where(~held_out))
    return toxicity.score_documents(documents, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key-like string of the documents, with the forest's verdict."""
    return secrets.scan_secrets(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when passages that an earlier one has are cut."""
    return suffixes.repeat_report(_table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or quotes, and where their names stand."""
    own = F.filter("licenses", lambda found: found["template"] < len(licenses.PHRASES))
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")
    return licenses.scan_licenses(_table(spark, data_dir, "documents")).withColumn("own", own).select(
        "doc_id", "n_words", F.size("own").cast("long").alias("n_base"),
        F.array_min(F.col("own.start")).alias("first_word"), F.array_max(F.col("own.start")).alias("last_word"),
        labels(F.col("own")).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.col("licenses.share")), F.lit(0.0)).alias("score"),
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their eight strongest components, in standard deviations.

    ``deviation`` is null where it exceeds 64 bits; ``exact_deviation`` always holds it.
    """
    rows = whitening.whitened_embeddings(_table(spark, data_dir, "embeddings")).withColumnRenamed("deviation", "exact_deviation")
    return rows.select(
        "vec_id", "component", "n", F.expr("try_cast(exact_deviation as bigint)").alias("deviation"),
        "whitened", "explained", "identity_error", "exact_deviation",
    )
