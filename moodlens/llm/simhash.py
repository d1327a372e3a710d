"""Near-duplicate groups by 64-bit SimHash and covering hash tables.

Two fingerprints at most three bits apart must agree on all bits outside three
positions.  Every bit position gets a non-zero vector of four bits; table ``v``
(one for each of the 15 non-zero vectors) keeps the positions whose vector has
odd overlap with ``v``.  Any three vectors are orthogonal to some ``v``, and
that table ignores all three positions, so the pair shares its bucket there:
no pair within the radius is missed, whatever the data.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.components import connected_components
from moodlens.session import ship_package, written

BITS = 64
# Buckets up to this size are compared directly; larger ones are split again.
BUCKET = 512


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """SimHash of a text as an unsigned integer; 0 for a text without words."""
    # Byte-wise, lower() changes A-Z only and split() cuts at the six ASCII spaces only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(words_per_shingle, len(words))
    spans = map(slice, starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())
    n = len(words) - k + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(42)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, n, 65_536):
        bits = np.unpackbits(hashes[part : part + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(documents: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id``, signed 64-bit ``fp`` and ``text_hash`` of every row; only ``doc_id`` and ``text`` are read."""
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = np.array([fingerprint(t, words_per_shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fp": fps.view(np.int64), "text_hash": batch["text_hash"]})

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text"), F.xxhash64("text").alias("text_hash"))
    return rows.mapInPandas(run, "doc_id long, fp long, text_hash long")


def covering_masks(radius: int = 3, level: int = 0) -> list[int]:
    """Bit masks of which at least one misses any ``radius`` chosen positions.

    ``level`` deals the position vectors anew, so that masks of two levels cut
    across each other and together leave about a quarter of the positions free.
    """
    vectors = (1 << (radius + 1)) - 1
    at = [i % vectors + 1 for i in range(BITS)]
    random.Random(level).shuffle(at)
    return [
        sum(1 << i for i in range(BITS) if bin(at[i] & v).count("1") % 2) for v in range(1, vectors + 1)
    ]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_links(fps: DataFrame, radius: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct ``fp`` within ``radius`` bits of each other.

    Every pair within the radius is connected through the links returned; a
    bucket yields a forest, not all its pairs.  A bucket over ``BUCKET`` is dealt
    again by another set of masks over the bits it has not fixed yet, which
    halves the free bits each time.  With ``f`` free bits a bucket has at most
    ``2**f`` distinct members, so a few levels end every bucket.
    """
    spark = fps.sparkSession
    ship_package(spark)
    rows = fps.select("fp", F.lit(0).cast("long").alias("fixed"))
    found = None
    for level in range(8):
        masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(radius, level)])
        dealt = (
            rows.select("fp", F.explode(masks).alias("mask"), "fixed")
            .select("fp", F.col("fixed").bitwiseOR(F.col("mask")).alias("fixed"))
            .select("fp", "fixed", F.col("fp").bitwiseAND(F.col("fixed")).alias("key"))
        )
        if level:
            dealt = dealt.distinct()
        sizes = dealt.groupBy("fixed", "key").agg(F.count("*").alias("n"), F.min("fp").alias("low"), F.max("fp").alias("high"))
        sizes = written(spark, sizes.where("n > 1"), "simhash-buckets")
        pairs = sizes.where("n = 2").where(f"bit_count(low ^ high) <= {radius}").select(
            F.col("low").alias("a"), F.col("high").alias("b")
        )
        small = dealt.join(sizes.where(f"n > 2 and n <= {BUCKET}").select("fixed", "key"), ["fixed", "key"])
        small = small.groupBy("fixed", "key").agg(F.collect_list("fp").alias("members")).select("members")

        def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ends = [_forest(np.sort(np.asarray(m, np.int64)), radius) for m in batch["members"]]
                yield pd.DataFrame(np.concatenate(ends) if ends else np.empty((0, 2), np.int64), columns=["a", "b"])

        links = written(spark, pairs.union(small.mapInPandas(compare, "a long, b long")).distinct(), "simhash-links")
        found = links if found is None else found.union(links)
        large = sizes.where(f"n > {BUCKET}").select("fixed", "key")
        if large.isEmpty():
            return found
        rows = written(spark, dealt.join(large, ["fixed", "key"]).select("fp", "fixed"), "simhash-large")
    raise AssertionError("distinct fingerprints cannot fill a bucket without free bits")


def _forest(members: np.ndarray, radius: int) -> np.ndarray:
    """Links of a spanning forest of the members within ``radius`` bits of each other."""
    near = np.bitwise_count(members[:, None] ^ members[None, :]) <= radius
    waiting = np.ones(len(members), bool)
    links = []
    for root in range(len(members)):
        if not waiting[root]:
            continue
        waiting[root] = False
        front = [root]
        while front:
            at = front.pop()
            new = np.flatnonzero(near[at] & waiting)
            waiting[new] = False
            links += [(members[at], members[x]) for x in new]
            front += new.tolist()
    return np.array(links, np.int64).reshape(-1, 2)


def near_duplicates(documents: DataFrame, words_per_shingle: int = 3, radius: int = 3) -> DataFrame:
    """Near-duplicate component of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``, the
    smallest ``doc_id`` reachable over links of at most ``radius`` differing bits,
    and ``text_hash``, the text's XXH64, which tells rows of one id apart.
    Null and wordless texts have fingerprint zero and link like any other.  Rows
    of equal id or text each give a row; a null id gives a row but never names a
    component.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    docs = written(spark, fingerprints(documents, words_per_shingle), "simhash-fingerprints")
    distinct = written(spark, docs.groupBy("fp").agg(F.min("doc_id").alias("low")), "simhash-distinct")
    parts = connected_components(near_links(distinct, radius), "simhash-components")
    rooted = distinct.join(parts.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "low", F.coalesce("root", "fp").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    labels = rooted.join(names, "root").select("fp", "component_id")
    return docs.join(labels, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "text_hash"
    )
