"""Rendezvous shards: stability, weights, gapless slots."""

import zlib

from pyspark.sql import functions as F

from moodlens.llm import sharding


def test_growth_moves_rows_only_into_the_new_shard(spark):
    rows = [(i, f"text {i % 7}", 0) for i in range(4000)] + [(None, None, 1), (5, "", 1), (5, "", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = sharding.shard_documents(df, shards=10).collect()
    assert len(got) == len(rows)
    assert all(r.grown_shard in (r.shard, 10) for r in got)
    moved = sum(r.grown_shard == 10 for r in got)
    assert 250 < moved < 500
    for shard in range(10):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
        assert 300 < len(slots) < 500
    again = {r.doc_id: r.grown_shard for r in got}
    eleven = sharding.shard_documents(df, shards=11).collect()
    assert all(again[r.doc_id] == r.shard for r in eleven)
    one = next(r for r in got if r.doc_id == 3)
    assert (one.size, one.text_crc32) == (len("text 3") + 16, zlib.crc32(b"text 3"))
    empty = next(r for r in got if r.doc_id is None)
    assert (empty.size, empty.text_crc32) == (16, 0)


def test_weights_set_the_shares(spark):
    df = spark.range(20_000).select(sharding.shard_of(F.col("id"), [1.0, 3.0]).alias("s"))
    share = df.where("s = 1").count() / 20_000
    assert 0.73 < share < 0.77


def test_slots_are_gapless_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 100)
    df = spark.range(3000).selectExpr("id % 3 as g", "id")
    got = sharding.number_within(df, "g", ["id"]).groupBy("g").agg(
        F.countDistinct("slot").alias("n"), F.max("slot").alias("top")
    )
    assert {(r.g, r.n, r.top) for r in got.collect()} == {(0, 1000, 999), (1, 1000, 999), (2, 1000, 999)}


def test_empty_table(spark):
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
