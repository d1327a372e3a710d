"""SimHash groups against a word-by-word fingerprint and brute-force links."""

import re

import numpy as np
import xxhash

from moodlens.llm import simhash


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(rows):
    """Smallest id per component of [(id, fingerprint)], by flooding."""
    label = {i: r[0] for i, r in enumerate(rows)}
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(rows):
            for j, b in enumerate(rows):
                if (a[1] ^ b[1]).bit_count() <= 3 and label[j] < label[i]:
                    label[i], changed = label[j], True
    return sorted((r[0], label[i]) for i, r in enumerate(rows))


def test_fingerprint_matches_the_plain_one():
    for text in [None, "", " \n\t", "One", "one two", "A b C", "É È a b c d", "x " * 70_000, "a\x1cb c\x0bd e f"]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_masks_cover_every_triple():
    from itertools import combinations

    for level in range(3):
        masks = simhash.covering_masks(3, level)
        for chosen in combinations(range(0, 64, 3), 3):
            bits = sum(1 << i for i in chosen)
            assert any(not bits & m for m in masks)


def test_components_match_brute_force(spark):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(50)]
    rows = []
    for i in range(60):
        text = list(rng.choice(words, 120))
        rows.append((3 * i + 1, " ".join(text), "x"))
        text[5] = "changed"
        rows.append((3 * i, " ".join(text), "x"))
    rows += [(500, None, "x"), (501, "", "x"), (502, " \n", "x"), (1, rows[0][1], "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = simhash.near_duplicates(df).collect()
    brute = brute_components([(r[0], plain_fingerprint(r[1])) for r in rows])
    assert sorted((r.doc_id, r.component_id) for r in got) == brute
    assert {r.fingerprint for r in got if r.doc_id >= 500} == {"0" * 16}


def test_crowded_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 20)
    rng = np.random.default_rng(2)
    values = {0}
    while len(values) < 300:  # random walks of one to three bits, and steps too wide to link
        base = int(rng.choice(list(values)))
        for b in rng.choice(40, int(rng.integers(1, 7)), replace=False):
            base ^= 1 << int(b)
        values.add(base)
    values = sorted(values)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fp long")).collect()
    assert all((r.a ^ r.b).bit_count() <= 3 for r in links)
    label = {v: v for v in values}
    for _ in range(len(values)):
        before = dict(label)
        for r in links:
            label[r.a] = label[r.b] = min(label[r.a], label[r.b])
        if label == before:
            break
    assert sorted(label.items()) == brute_components([(v, v) for v in values])


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
