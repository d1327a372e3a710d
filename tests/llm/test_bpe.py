"""Byte-level BPE against the public library with the same vocabulary."""

import hashlib
import os
import random

import pytest
import tiktoken

from moodlens.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def both():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as f:
        codec = bpe.Codec.load(f.read())
    return codec, tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def odd_texts():
    rng = random.Random(5)
    bits = ["'s", "'", "'ll", "'re", "'v", "l", "S", " ", "  ", "\n", "\t", " ", "　", "1", "23", "½", "é", "ß",
            "!", "...", "-", "word", "Ünder", "日本", "🙂", "\x1c", "\x1f", "\x85", "​", "́", "<|endoftext|>", "\r\n"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 30))) for _ in range(4000)]
    return [*texts, "", " ", "'s's'st", "a" * 3000, "ab" * 2000 + "!", "=" * 1500, "x y " * 20_000, None, texts[0]]


def test_ids_and_pieces_match_the_library(both, monkeypatch):
    codec, library = both
    monkeypatch.setattr(bpe, "MEMORY_PIECES", 3000)
    texts = odd_texts()
    for text, (ids, starts) in zip(texts, codec.encode_batch(texts), strict=True):
        assert ids.tolist() == library.encode_ordinary(text or ""), repr(text)
        assert codec.decode(ids.tolist()) == (text or "").encode()
        assert len(starts) == 0 or (starts[0] == 0 and (starts[1:] > starts[:-1]).all())


def test_every_common_character_has_the_librarys_class(both):
    codec, library = both
    # Behind a letter and before a digit, a character's class decides where the text is cut.
    texts = [f"a{chr(c)}1{chr(c)} {chr(c)}b" for c in range(0x3000) if chr(c).isprintable() or c < 0x100]
    for text, (ids, _) in zip(texts, codec.encode_batch(texts), strict=True):
        assert ids.tolist() == library.encode_ordinary(text), repr(text)


def test_table_of_digests(spark, both):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = [(1, "It's a test, isn't it?", "x"), (2, None, "x"), (2, "", "x"), (None, "a  b\n", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = bpe.token_digests(df, path).collect()
    assert len(got) == 4
    for r, (doc_id, text, _) in zip(got, rows, strict=True):
        ids = both[1].encode_ordinary(text or "")
        assert (r.doc_id, r.n_tokens) == (doc_id, len(ids))
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.token_digests(df.where("false"), path).count() == 0
