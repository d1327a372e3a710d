"""Periodic runs against a plain search over made-up texts."""

import hashlib
import random

from moodlens.llm import periodic


def plain_runs(words):
    """Every longest stretch that keeps a period, by trying all periods in order."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if i > start and length >= max(24, 3 * q):
                found.setdefault((start, length), q)
            i += i == start or i < len(words) - q
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    size, kinds = rng.choice([0, 1, 23, 24, 25, 60, 150, 400]), rng.choice([1, 2, 3, 20, 500])
    words = [f"w{rng.randrange(kinds)}" for _ in range(size)]
    for _ in range(rng.randint(0, 3)):
        if size > 30:
            start = rng.randrange(size)
            period = rng.randint(1, max(1, (size - start) // 3))
            for i in range(start + period, rng.randint(start, size)):
                words[i] = words[i - period]
    return words


def test_runs_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(periodic, "GRID_POINTS", 700)
    rng = random.Random(3)
    texts = [made_up_words(rng) for _ in range(400)]
    rows = [(i, " \n".join(words), "x") for i, words in enumerate(texts)]
    rows += [(400, None, "x"), (None, "a b " * 20, "x"), rows[5], (401, "é é " * 30 + "  end", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(map(tuple, periodic.run_report(df).collect()), key=str)
    expected = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        digest = lambda data: hashlib.sha256(data).hexdigest()
        expected.append((
            doc_id, len(runs), *((*best, 1000 * best[1] // best[2]) if best else (None,) * 4),
            digest("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()), digest(b" ".join(w for i, w in enumerate(words) if i not in dropped)),
        ))
    assert got == sorted(expected, key=str) and sum(r[1] for r in got) > 50


def test_copies_and_long_texts_share_a_grammar(spark):
    long = " ".join(f"w{i % 70_000}" for i in range(250_000))
    df = spark.createDataFrame([(i, "one two three " * 9) for i in range(500)] + [(500, long)], "doc_id long, text string")
    got = {r.doc_id: r for r in periodic.periodic_runs(df).collect()}
    assert all(got[i].collapsed == "one two three" and got[i].runs[0][:] == (0, 27, 3) for i in range(500))
    assert [tuple(r) for r in got[500].runs] == [(0, 250_000, 70_000)] and got[500].n_words == 250_000


def test_empty_table(spark):
    assert periodic.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_table_may_end_with_a_full_batch_of_words(spark, monkeypatch):
    monkeypatch.setattr(periodic, "BATCH_WORDS", 5)
    df = spark.createDataFrame([(1, "a b"), (2, "c d e"), (3, "a b c d e")], "doc_id long, text string").coalesce(1)
    assert sorted((r.doc_id, r.n_words, r.collapsed) for r in periodic.periodic_runs(df).collect()) == [
        (1, 2, "a b"), (2, 3, "c d e"), (3, 5, "a b c d e"),
    ]
