"""The recurrent network: exact gradients, windows, held-out accuracy on made-up texts."""

import random
import tracemalloc

import numpy as np
import pytest

from moodlens.llm import toxicity
from moodlens.llm.jobs import toxic_documents


def corpus(n, seed):
    """Random words; class 1 has words of a stem that class 0 lacks, with endings never seen before."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 7)))
    texts, labels = [], []
    for i in range(n):
        words = [word() for _ in range(rng.randint(10, 300))]
        if i % 3 == 0:
            for at in range(rng.randint(0, 5), len(words), 20):
                words[at] = "zork" + word()
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    return texts, labels


def test_gradient_matches_differences():
    rng = np.random.default_rng(1)
    words = ["one", "two", "threes", ""]
    windows = np.array([[0, 1, 2, 3, 1, -1], [2, 2, -1, -1, -1, -1], [3, 0, 1, 1, 0, 2]])
    labels = np.array([1.0, 0, 1])
    h, w = toxicity.HIDDEN, toxicity.WIDTH
    shapes = [(toxicity.BUCKETS + 1, w), (2, w, 3 * h), (2, h, 3 * h), (2, 3 * h), (2 * h,), (2 * h + 1,), (4,)]
    net = toxicity.Network(*(rng.normal(0, 0.4, s).astype(np.float64) for s in shapes))
    net.table[-1] = 0
    _, grads = toxicity.gradients(net, words, windows, labels)
    for a, g in zip(net[:-1], grads[:-1], strict=True):
        for _ in range(4):
            at = np.unravel_index(rng.choice(np.flatnonzero(g)), g.shape)
            old = a[at]
            a[at] = old + 1e-2
            up = toxicity.gradients(net, words, windows, labels)[0]
            a[at] = old - 1e-2
            down = toxicity.gradients(net, words, windows, labels)[0]
            a[at] = old
            assert (up - down) / 2e-2 == pytest.approx(g[at], rel=0.05, abs=2e-4)


def test_windows_cover_every_word():
    for n in (0, 1, 63, 64, 65, 100, 500):
        windows = toxicity._windows(np.arange(n))
        assert set(windows[windows >= 0].tolist()) == set(range(n))


def test_held_out_accuracy_and_odd_rows(spark):
    texts, labels = corpus(900, 1)
    rows = [(i, t, 0.0) for i, t in enumerate(texts)] + [(5000, None, 0.0), (5001, "", 0.0), (None, texts[1], 0.0), (1, texts[1], 0.0),
            (5002, texts[1] * 300, 0.0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score double")
    marks = spark.createDataFrame([(i, y) for i, y in enumerate(labels) if i % 4], "doc_id long, toxic int")
    net = toxicity.fit(df, marks)
    got = toxicity.score_documents(df, net).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held = [(r.score >= 0.7) == labels[r.doc_id] for r in got if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 4 == 0]
    assert np.mean(held) > 0.93
    assert toxicity.score_documents(df.where("false"), net).count() == 0
    for few in (marks.where("toxic = 0"), marks.where("false")):
        taught_nothing = toxicity.fit(df, few)
        assert {r.score for r in toxicity.score_documents(df, taught_nothing).limit(9).collect()} == {0.5}


def test_very_long_texts_do_not_end_the_sample(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_CHARS", 5000)
    texts = ["word " * (1200 if i % 10 == 0 else 20) for i in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marks = spark.createDataFrame([(i, i // 20) for i in range(40)], "doc_id long, toxic int")
    sample = sorted((r.toxic, r.text) for r in toxicity.labelled_sample(df, marks).collect())
    assert sample == [(0, "word " * 20)] * 18 + [(1, "word " * 20)] * 18


def test_job_over_empty_tables_and_rows_without_id(spark, tmp_path):
    for name, rows, marks in (("none", [], []), ("some", [(None, "a text"), (1, None)], [(1, 1)])):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame(marks, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        got = toxic_documents(spark, f"{tmp_path}/{name}").collect()
        assert len(got) == len(rows) and all(r.held_out is not None and r.predicted == 0 for r in got)


def test_memory_of_scoring_does_not_grow_with_the_texts():
    texts, _ = corpus(1500, 2)
    scorer = toxicity.Scorer(toxicity.starting_network(np.random.default_rng(1)))
    tracemalloc.start()
    try:
        scores = scorer.scores(texts)
        peak = tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()
    assert len(scores) == 1500 and peak < 45
