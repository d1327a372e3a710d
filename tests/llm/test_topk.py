"""Exact top-k against brute force, with ties, repeated and unsound vectors."""

import math

import numpy as np

from moodlens.llm import topk


def brute(rows, k, every):
    sound = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in sound:
        if q % every == 0:
            scores = [(-sum(a * b for a, b in zip(sound[q], v)), i) for i, v in sound.items() if i != q]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_matches_brute_force_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 100)
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=12) * rng.choice([0.1, 1, 3])], 0) for i in range(600)]
    rows += [(i, rows[7][1], 0) for i in range(600, 700)] + [(i, [0.0] * 12, 0) for i in range(700, 720)]
    rows += [(800, None, 0), (810, [1.0, None], 0), (820, [math.nan], 0), (830, [math.inf], 0), (840, [], 0),
             (850, [5.0, -2.0], 0), (None, [1.0], 0), rows[3], rows[10]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    got = topk.top_products(df, every=10, lead=4).collect()
    assert sorted(map(tuple, got)) == brute(rows, 5, 10)


def test_small_and_empty_tables(spark):
    df = spark.createDataFrame([(0, [1.0]), (50, [2.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, topk.top_products(df).collect())) == [(0, 1, 50, 256 * 512), (50, 1, 0, 256 * 512)]
    assert topk.top_products(df.where("false")).count() == 0
