"""Suffix order against plain sorting, removed passages against brute force."""

import hashlib
import random
import tracemalloc

import numpy as np
import pandas as pd

from moodlens.llm import suffixes
from moodlens.session import written


def brute(rows):
    """Bytes, removed bytes, runs and digest of the rest for each (id, text)."""
    low = {}
    data = [(suffixes.LAST if i is None else i, (t or "").encode()) for i, t in rows]
    for i, t in data:
        for at in range(len(t) - 49):
            low[t[at : at + 50]] = min(i, low.get(t[at : at + 50], i))
    out = []
    for (i, t), (doc_id, _) in zip(data, rows):
        gone = [False] * len(t)
        for at in range(len(t) - 49):
            if low[t[at : at + 50]] < i:
                gone[at : at + 50] = [True] * 50
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((doc_id, len(t), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    return sorted(out, key=str)


def test_suffix_order_and_common_prefixes():
    rng = random.Random(1)
    for letters in ("ab", "a", "abcdefgh\x00"):
        for n in (1, 2, 9, 400):
            text = "".join(rng.choices(letters, k=n)).encode()
            order = suffixes.suffix_order(np.frombuffer(text, np.uint8), 500)
            assert order.tolist() == sorted(range(n), key=lambda i: text[i:])
            shared = suffixes.common_prefixes(np.frombuffer(text, np.uint8), order, 500)
            for k in range(1, n):
                a, b = text[order[k - 1] :], text[order[k] :]
                own = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
                # Behind the end, texts count as filled with zero bytes.
                assert shared[k] == own or (b"\x00" in text and shared[k] > own)


def texts(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(rng.randint(8, 60))) for _ in range(6)]
    rows = []
    for i in rng.sample(range(1000), 150):
        parts = [" ".join(word() for _ in range(rng.randint(0, 40)))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            a = rng.randint(0, len(p) // 2)
            parts += [p[a : a + rng.randint(20, 400)], word()]
        rows.append((i, rng.choice(["", " "]).join(parts)))
    return rows + [(2000, None), (2001, ""), (2002, "a" * 700), (2003, "ab" * 200 + "a" * 60), (2004, "a" * 50), (2005, "x" * 49),
                   (None, rows[0][1]), rows[1], (rows[2][0], rows[3][1]), (3000, "long " + rows[4][1] * 20)]


def test_removed_passages_match_brute_force(spark, monkeypatch):
    rows = texts(3)
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, removed string").repartition(5)
    assert sorted(map(tuple, suffixes.repeat_report(df).collect()), key=str) == brute(rows)
    monkeypatch.setattr(suffixes, "CROWDED", 3)
    assert sorted(map(tuple, suffixes.repeat_report(df).collect()), key=str) == brute(rows)
    kept = suffixes.without_repeats(df).collect()
    assert {r.doc_id for r in kept} == {i for i, _ in rows} and len(kept) == len(rows)
    assert next(r.text for r in kept if r.doc_id == 2004) == "" and next(r.text for r in kept if r.doc_id == 2000) is None


def test_empty_table(spark):
    assert suffixes.repeat_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_hashing_many_texts_takes_little_memory():
    rng = np.random.default_rng(3)
    texts = [rng.integers(97, 123, 20_000, np.uint8).tobytes() for _ in range(200)]
    whole = suffixes._segments(texts)
    tracemalloc.start()
    try:
        parts = suffixes.segments(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert all(np.array_equal(a, b) for a, b in zip(parts, whole, strict=True))
    assert peak < 25 * sum(map(len, texts))


def test_python_tasks_get_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [int(batch["text"].map(len).sum())]})

    texts = spark.range(0, 400, 1, 1).selectExpr("repeat(cast(id % 10 as string), 100000) as text")
    found = written(spark, texts.mapInPandas(sizes, "size long"), "batch-sizes").toPandas()["size"]
    assert found.sum() == 40_000_000 and found.max() < 10_000_000
