"""Vector best-fit packing: capacities, gapless sequences, whole documents."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from moodlens.llm import packing
from moodlens.llm.packing import Capacity


def filled(counts, plan):
    """Lengths in each sequence, by offset; checks that every piece has one place."""
    sequences, seen = {}, {n: set() for n in counts}
    for p in plan:
        for i in range(p.count):
            assert p.first + i not in seen[p.length]
            seen[p.length].add(p.first + i)
            sequences.setdefault(p.sequence + i, []).append((p.offset, p.length, p.place))
    assert {n: len(s) for n, s in seen.items()} == dict(counts)
    for pieces in sequences.values():
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(q[1] for q in pieces[:i]) for i in range(len(pieces))]
        assert [p[2] for p in pieces] == list(range(len(pieces)))
    return [[p[1] for p in pieces] for pieces in sequences.values()]


def test_best_fit_fills_sequences_and_keeps_every_capacity():
    rng = random.Random(3)
    counts = {n: rng.randint(1, 40) for n in rng.sample(range(1, 257), 120)}
    total = sum(n * c for n, c in counts.items())
    loose = filled(counts, packing.best_fit(counts, Capacity(256, 256, 256 * 256)))
    assert len(loose) <= 1.05 * total / 256
    tight = filled(counts, packing.best_fit(counts, Capacity(256, 3, 40_000 + 256 * 100)))
    assert all(sum(s) <= 256 and len(s) <= 3 and sum(n * n for n in s) <= 65_600 for s in tight)
    assert packing.best_fit({}) == []
    assert len(filled({1: 1000}, packing.best_fit({1: 1000}, Capacity(100, 50, 10_000)))) == 20
    with pytest.raises(ValueError):
        packing.best_fit({300: 1}, Capacity(256, 1, 10**6))


def test_pieces_hold_the_librarys_ids(spark):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = [(i, "some words go here " * (i % 9), "x") for i in range(60)]
    rows += [(100, None, "x"), (101, "", "x"), (3, rows[3][1], "x"), (102, "long text " * 400, "x"), (None, "no id", "x")]
    rows += [(9001, "one<|endoftext|>two", "x"), (9002, "<|endoftext|>", "x"), (9003, "a <|endoftext|><|endoftext|> b", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, length string")
    got = packing.pack_documents(df, os.path.join(folder, "byte_bpe_50k.tiktoken"), Capacity(64, 64, 64 * 64)).collect()
    sequences, texts = {}, {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        texts.setdefault(r.doc_id, set()).add((r.piece, r.start, r.length, r.ids_crc32))
    for pieces in sequences.values():
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(q[1] for q in pieces[:i]) for i in range(len(pieces))]
        assert sum(p[1] for p in pieces) <= 64
    assert len(sequences) <= 1.02 * sum(r.length for r in got) / 64 + 1
    for doc_id, text, _ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        assert texts[doc_id] == {
            (i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
        }
    assert packing.pack_documents(df.where("false"), os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0
