"""From raw documents to packed training sequences, in five stages.

Every stage reads what its predecessor kept.  ``run`` applies them to a folder's
documents and stores each result before the next stage reads it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm import packing, secrets, simhash, suffixes, toxicity
from moodlens.session import written


KEY = "_text_hash"


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below 0.7 for toxicity, by a network fitted on the labelled ones."""
    network = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    kept = toxicity.with_scores(docs, network, "_toxicity").where("_toxicity < 0.7").select(*docs.columns)
    return written(spark, kept, "harmless-documents")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of the smallest id in each group of near copies.

    Of rows with one id and one fingerprint, one stays; unrelated texts under one
    id all stay.  Rows without an id cannot be named by a group and stay as they are.
    """
    groups = simhash.near_duplicates(docs, words_per_shingle=3, radius=3)
    first = groups.where("doc_id = component_id").groupBy("doc_id", "fingerprint").agg(F.min("text_hash").alias("text_hash"))
    same = (docs["doc_id"] == first["doc_id"]) & (F.xxhash64(docs["text"]) == first["text_hash"])
    kept = docs.join(first, same, "left_semi").withColumn(KEY, F.xxhash64("text")).dropDuplicates(["doc_id", KEY]).drop(KEY)
    return kept.unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that a document of smaller id also has."""
    return _recounted(suffixes.without_repeats(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their secrets masked."""
    return _recounted(secrets.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all token pieces in sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
