"""Removal of passages that repeat across documents, by two-stage suffix sorting.

A passage is removed where every string of ``LENGTH`` bytes in it also starts in a
document with a smaller id.  To bring equal strings together without moving all
suffixes, each string is keyed by the smallest hash of the ``GRAM``-byte grams in
it; neighbouring strings mostly share their key and travel as one segment.

Of equal whole texts only the one of the smallest id takes part; the others go.

1. Keys are compared across blocks of documents; those of a single document go.
2. Segments with the remaining keys are cut out, and equal ones counted once.
3. The suffixes of segments with a common key are sorted in two stages: only those
   smaller than their successor directly, the others induced from them.  Adjacent
   common prefixes show equal strings, whose smallest id is noted.
4. Each document drops what a smaller id covers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.session import bounded_broadcast, discard, ship_package, written

LENGTH = 50
GRAM = 24
# Bytes of text worked on at once; bytes of segments sorted at once.
BLOCK_BYTES = 4_000_000
SORT_BYTES = 1_000_000
# Bytes of text hashed at once: each takes about 40 bytes of memory meanwhile.
HASH_BYTES = 500_000
# Bytes of text per bucket of keys.
BUCKET_BYTES = 32_000_000
# A key with more distinct segments is replaced by the strings themselves.
CROWDED = 100_000
# Texts with copies whose digests are broadcast at most; more are joined by a shuffle.
MAX_COPIES = 1_000_000
LAST = np.iinfo(np.int64).max


def string_keys(data: np.ndarray) -> np.ndarray:
    """Key of the ``LENGTH``-byte string at each position: 44 bits of its smallest gram hash."""
    part, width, factor = data.astype(np.uint64), 1, 0x9E3779B97F4A7C15
    grams, have = part[:0], 0
    while width <= GRAM:  # hashes of doubled width, joined where GRAM has a binary digit
        if GRAM & width:
            size = len(data) - have - width + 1
            grams = part[have : have + size] + (grams[:size] * np.uint64(factor) if have else np.uint64(0))
            have += width
        if 2 * width <= GRAM:
            part = part[:-width] * np.uint64(factor) + part[width:]
            factor = factor * factor % (1 << 64)
        width *= 2
    grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams >>= np.uint64(20)
    span, have = LENGTH - GRAM + 1, 1
    while have < span:
        step = min(have, span - have)
        grams = np.minimum(grams[:-step], grams[step:])
        have += step
    return grams


def segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, text number, first string and number of strings of each segment of the texts.

    Some texts are hashed at a time, so that only the segments are held for all.
    """
    group = np.cumsum([len(t) for t in texts]) // HASH_BYTES
    heads = np.flatnonzero(np.diff(group, prepend=-1)).tolist() or [0]
    parts = []
    for head, end in zip(heads, [*heads[1:], len(texts)], strict=True):
        keys, owner, starts, counts = _segments(texts[head:end])
        parts.append((keys, owner + head, starts, counts))
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def _segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The segments of a few texts, hashed together."""
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    if not len(sizes) or sizes.max() < LENGTH:
        return (np.empty(0, np.int64),) * 4
    keys = string_keys(np.frombuffer(b"".join(texts), np.uint8))
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(keys)]
    whole = np.repeat(ends, sizes)[: len(keys)] - np.arange(len(keys)) >= LENGTH
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]) | ~whole[:-1]
    begins = np.flatnonzero(fresh & whole)
    stops = np.flatnonzero(np.append(fresh[1:] | ~whole[1:], True) & whole)
    counts = stops - begins + 1
    most = LENGTH - GRAM + 1  # longer runs, of periodic text, are cut
    pieces = -(-counts // most)
    part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(begins, pieces) + part * most
    counts = np.minimum(np.repeat(stops, pieces) - starts + 1, most)
    return keys[starts].astype(np.int64), owner[starts], starts - (ends - sizes)[owner[starts]], counts


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """Rows in groups of about ``BLOCK_BYTES`` of text, with their texts."""
    for batch in batches:
        texts = [bytes(t) for t in batch["text"]]
        block = np.cumsum([len(t) for t in texts]) // BLOCK_BYTES
        for b in np.unique(block):
            at = np.flatnonzero(block == b)
            yield batch.iloc[at], texts[at[0] : at[-1] + 1]


def shared_keys(rows: DataFrame, buckets: int) -> DataFrame:
    """``id`` and ``key`` of all keys that strings of two or more ids have.

    A block sends each key once, however many of its documents have it; they are
    already known to share it.  So no bucket receives more than one entry per key
    and block.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, texts in _blocks(batches):
            keys, owner, _, _ = segments(texts)
            if not len(keys):
                continue
            ids, owner_id = np.unique(block["id"].to_numpy(), return_inverse=True)
            pairs = np.unique(keys.astype(np.uint64) << np.uint64(20) | owner_id[owner].astype(np.uint64))
            keys, owner = pairs >> np.uint64(20), (pairs & np.uint64((1 << 20) - 1)).astype(np.int64)
            first = np.append(True, keys[1:] != keys[:-1])
            shared = ~first | np.append(~first[1:], False)
            bucket = keys % np.uint64(buckets)
            order = np.flatnonzero(first)[np.argsort(bucket[first], kind="stable")]
            known = np.array([keys[shared].astype(np.int64), ids[owner[shared]]])
            used, cuts = np.unique(bucket[order], return_index=True)
            cuts = np.append(cuts, len(order))
            rows = []
            for i, b in enumerate(used.tolist()):
                own = order[cuts[i] : cuts[i + 1]]
                # A bucket gets the ids of its own keys only, so what is sent grows with the keys.
                members, at = np.unique(owner[own], return_inverse=True)
                numbered = keys[own] << np.uint64(20) | at.astype(np.uint64)
                rows.append((b, numbered.tobytes(), ids[members].tobytes(), known[:, i :: len(used)].tobytes()))
            yield pd.DataFrame(rows, columns=["bucket", "pairs", "ids", "known"])

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        pairs = [np.frombuffer(p, np.uint64) for p in group["pairs"]]
        ids = np.concatenate([
            np.frombuffer(i, np.int64)[(p & np.uint64((1 << 20) - 1)).astype(np.int64)]
            for i, p in zip(group["ids"], pairs, strict=True)
        ])
        keys = np.concatenate(pairs)
        keys >>= np.uint64(20)
        keys = keys.view(np.int64)
        order = np.argsort(keys)
        ordered = keys[order]
        same = ordered[1:] == ordered[:-1]
        met = order[np.append(same, False) | np.append(False, same)]
        known = np.concatenate([np.frombuffer(k, np.int64).reshape(2, -1) for k in group["known"]], axis=1)
        return pd.DataFrame({"id": np.append(ids[met], known[1]), "key": np.append(keys[met], known[0])})

    sent = rows.select("id", "text").mapInPandas(scan, "bucket int, pairs binary, ids binary, known binary")
    return sent.groupBy("bucket").applyInPandas(meet, "id long, key long")


def cut_segments(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Segments of every row under the given keys of its id: ``key``, ``start`` and ``content``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, texts in _blocks(batches):
            found, owner, starts, counts = segments(texts)
            wanted = [np.asarray(k, np.int64) for k in block["keys"]]
            pairs = np.concatenate(wanted), np.repeat(np.arange(len(wanted)), [len(k) for k in wanted])
            mix = np.int64(0x5851F42D4C957F2D)
            keep = np.flatnonzero(np.isin(found * mix + owner, pairs[0] * mix + pairs[1]))
            at = owner[keep]
            contents = [
                texts[o][s : s + n + LENGTH - 1]
                for o, s, n in zip(at.tolist(), starts[keep].tolist(), counts[keep].tolist(), strict=True)
            ]
            yield pd.DataFrame({
                "id": block["id"].to_numpy()[at], "mark": block["mark"].to_numpy()[at], "start": starts[keep],
                "key": found[keep], "content": contents,
            })

    listed = keys.groupBy("id").agg(F.collect_set("key").alias("keys"))
    return rows.join(listed, "id").mapInPandas(cut, "id long, mark long, start long, key long, content binary")


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number."""
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    for width in (1, 2, 4):
        padded = padded[:-width] << np.uint64(8 * width) | padded[width:]
    return padded[: len(data)]


def suffix_order(data: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """All suffixes by their first ``depth`` bytes at least, in two stages.

    Suffixes smaller than their successor are sorted directly.  Each other one
    starts with a byte no smaller than its successor's, so scanning the buckets of
    first bytes in ascending order meets every successor before its predecessor,
    and appends the predecessors to their buckets in their final order.
    """
    n = len(data)
    change = np.flatnonzero(np.append(data[1:] != data[:-1], True))
    until = change[np.searchsorted(change, np.arange(n))]  # last byte of the run each position is in
    rises = np.append(data, 0)[until + 1] > data
    rises[until == n - 1] = False
    direct = np.flatnonzero(rises)
    words = np.append(_words(data), np.zeros(depth + 8, np.uint64))
    direct = direct[np.lexsort([words[direct + at] for at in range((depth - 1) // 8 * 8, -1, -8)])]
    direct = direct[np.argsort(data[direct], kind="stable")]
    cuts = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    order = []

    def before(found: np.ndarray) -> np.ndarray:
        back = found[found > 0] - 1
        return back[~rises[back]]

    for byte in range(256):
        induced = waiting[byte]
        for found in induced:  # grows while predecessors begin with the same byte
            back = before(found)
            same = back[data[back] == byte]
            if len(same):
                induced.append(same)
        bucket = np.concatenate([*induced, direct[cuts[byte] : cuts[byte + 1]]])
        if not len(bucket):
            continue
        order.append(bucket)
        back = before(bucket)
        back = back[data[back] > byte]
        back = back[np.argsort(data[back], kind="stable")]
        heads = np.flatnonzero(np.diff(data[back], prepend=-1) != 0) if len(back) else []
        for part in np.split(back, heads[1:]) if len(back) else []:
            waiting[data[part[0]]].append(part)
    return np.concatenate(order)


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before it, ``depth`` at most."""
    words = np.append(_words(data), np.zeros(depth + 8, np.uint64))
    out = np.zeros(len(order), np.int64)
    alive = np.arange(1, len(order))
    for at in range(0, depth, 8):
        differ = words[order[alive] + at] ^ words[order[alive - 1] + at]
        bits = np.frexp((differ >> np.uint64(8)).astype(float))[1] + 8  # of the highest differing bit
        out[alive] += np.where(differ == 0, 8, np.where(differ < 256, 7, (64 - bits) // 8))
        alive = alive[differ == 0]
    return np.minimum(out, depth)


def smallest_ids(contents: list[bytes], lows: np.ndarray) -> list[np.ndarray]:
    """For each string of each content, the smallest of ``lows`` of all contents that hold it."""
    data = np.frombuffer(b"".join(contents), np.uint8)
    sizes = np.array([len(c) for c in contents], np.int64)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
    order = suffix_order(data)
    order = order[left[order] >= LENGTH]
    heads = np.flatnonzero(common_prefixes(data, order) < LENGTH)
    owner = np.repeat(np.arange(len(contents)), sizes)
    least = np.zeros(len(data), np.int64)
    smallest = np.minimum.reduceat(lows[owner[order]], heads)
    least[order] = np.repeat(smallest, np.diff(heads, append=len(order)))
    return [part[: 1 - LENGTH] for part in np.split(least, np.cumsum(sizes)[:-1])]


def string_owners(distinct: DataFrame) -> DataFrame:
    """For each distinct segment, runs of its strings with the smallest id that has them.

    ``distinct`` has ``key``, ``content``, its hash ``same`` and the smallest id
    ``low``.  Rows come sorted by key; a sort takes whole keys.
    """

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["key"].to_numpy()
        contents = [bytes(c) for c in rows["content"]]
        lows = rows["low"].to_numpy()
        alone = np.append(True, keys[1:] != keys[:-1]) & np.append(keys[1:] != keys[:-1], True)
        runs: list = [[(0, len(c) - LENGTH + 1, low)] for c, low in zip(contents, lows.tolist(), strict=True)]
        several = np.flatnonzero(~alone)
        if len(several):
            for i, least in zip(several.tolist(), smallest_ids([contents[i] for i in several], lows[several]), strict=True):
                heads = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
                runs[i] = list(zip(heads.tolist(), np.diff(heads, append=len(least)).tolist(), least[heads].tolist()))
        return pd.DataFrame({
            "key": keys, "same": rows["same"].to_numpy(),
            "runs": [[{"at": a, "n": n, "low": low} for a, n, low in r] for r in runs],
        })

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            waiting.append(batch)
            size += batch["content"].map(len).sum()
            if size >= SORT_BYTES:
                rows = pd.concat(waiting)
                last = rows["key"].to_numpy() == rows["key"].iloc[-1]
                if not last.all():
                    yield solve(rows[~last])
                waiting, size = [rows[last]], rows["content"][last].map(len).sum() if not last.all() else 0
        if waiting and sum(map(len, waiting)):
            yield solve(pd.concat(waiting))

    dealt = distinct.repartition("key").sortWithinPartitions("key")
    return dealt.mapInPandas(run, "key long, same long, runs array<struct<at:long,n:long,low:long>>")


def _with_copies(rows: DataFrame) -> DataFrame:
    """``rows`` with ``low``, the smallest id that has the same whole text; null where no other row has it."""
    digest = F.md5("text")
    copies = rows.groupBy("mark", digest.alias("digest")).agg(F.min("id").alias("low"), F.count("*").alias("n"))
    copies = written(rows.sparkSession, copies.where("n > 1").drop("n"), "copies")
    return rows.withColumn("digest", digest).join(bounded_broadcast(copies, MAX_COPIES), ["mark", "digest"], "left").drop("digest")


def repeated_strings(documents: DataFrame, name: str = "removed") -> DataFrame:
    """``documents`` with ``name``: starts and numbers of strings that a smaller id also has.

    A null text counts as empty.  A null id counts as larger than all others, and
    rows of equal id never repeat each other.  Texts shorter than ``LENGTH`` bytes
    are left alone.  A whole text that a smaller id has too is removed as such;
    only the first copy takes part in the search.
    """
    spark = documents.sparkSession
    ship_package(spark)
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST)))
    rows = documents.select(number.alias("id"), body.alias("text"), F.xxhash64(body).alias("mark")).where(
        F.octet_length("text") >= LENGTH
    )
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = _with_copies(rows)
    whole = rows.where("id > low").selectExpr(
        "id", "mark", f"array(struct(0L as at, cast(octet_length(text) - {LENGTH - 1} as long) as n)) as removed"
    )
    first = rows.where("low is null or id = low").select("id", "text", "mark")
    keys = written(spark, shared_keys(first, max(8, total // BUCKET_BYTES)), "shared-keys")
    cut = written(spark, cut_segments(first, keys).withColumn("same", F.xxhash64("content")), "segments")
    discard(spark, keys)

    def distinct(found: DataFrame) -> DataFrame:
        return found.groupBy("key", "same").agg(F.min("id").alias("low"), F.any_value("content").alias("content"))

    once = written(spark, distinct(cut), "distinct-segments")
    crowded = once.groupBy("key").count().where(f"count > {CROWDED}").select("key")
    if not crowded.isEmpty():
        # Here each string becomes a segment and a key of its own, and equal ones meet by that.
        single = cut.join(crowded, "key").selectExpr(
            "id", "mark", "start", "content", f"explode(sequence(0, octet_length(content) - {LENGTH})) as at"
        ).selectExpr("id", "mark", "start + at as start", f"substring(content, at + 1, {LENGTH}) as content")
        single = single.withColumns({"same": F.xxhash64("content"), "key": F.xxhash64(F.lit("string"), "content")})
        both = written(spark, cut.join(crowded, "key", "left_anti").unionByName(single), "segments")
        discard(spark, cut, once)
        cut, once = both, written(spark, distinct(both), "distinct-segments")
    owners = written(spark, string_owners(once), "string-owners")
    discard(spark, once)
    covered = (
        cut.select("id", "mark", "start", "key", "same")
        .join(owners, ["key", "same"])
        .selectExpr("id", "mark", "transform(filter(runs, r -> r.low < id), r -> struct(start + r.at as at, r.n as n)) as removed")
        .where("size(removed) > 0")
        .groupBy("id", "mark")
        .agg(F.flatten(F.collect_list("removed")).alias("removed"))
    )
    covered = written(spark, covered.union(whole), "removed-strings")
    discard(spark, cut, owners)
    found = covered.dropDuplicates(["id", "mark"]).select("id", "mark", F.col("removed").alias(name))
    return documents.join(found, (number == found["id"]) & (F.xxhash64(body) == found["mark"]), "left").select(
        *(documents[f"`{c}`"] for c in documents.columns), found[name]
    )


def free_name(rows: DataFrame) -> str:
    """A column name that ``rows`` does not use."""
    return "_" + max(map(str.lower, rows.columns), key=len)


def keep_rest(text: bytes, removed: list | None) -> tuple[bytes, int]:
    """What is left of a text, and how many runs of bytes went."""
    if removed is None or not len(removed):
        return text, 0
    edge = np.zeros(len(text) + 1, np.int64)
    for r in removed:
        edge[r["at"]] += 1
        edge[r["at"] + r["n"] + LENGTH - 1] -= 1
    gone = np.cumsum(edge[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())


def repeat_report(documents: DataFrame) -> DataFrame:
    """Per row: bytes, removed bytes and runs, and a digest of the rest."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, removed in zip(batch["text"], batch["removed"], strict=True):
                text = bytes(text)
                rest, spans = keep_rest(text, removed)
                rows.append((len(text), len(text) - len(rest), spans, hashlib.sha256(rest).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])
            yield out.assign(doc_id=batch["doc_id"].astype("Int64").to_numpy())

    found = repeated_strings(documents.select("doc_id", "text")).withColumn("text", F.coalesce("text", F.lit("")).cast("binary"))
    return found.mapInPandas(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``; all rows and columns stay.

    A character that a cut splits goes as a whole.  Columns of any name are kept as
    they are; an empty table gives no rows.
    """

    @F.pandas_udf("string")
    def rest(text: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([keep_rest(t.encode(), r)[0].decode("utf-8", "ignore") for t, r in zip(text, removed)], dtype=object)

    strings = free_name(documents)
    found = repeated_strings(documents, strings)
    text = F.when(F.col(strings).isNull(), F.col("text")).otherwise(rest(F.coalesce("text", F.lit("")), strings))
    return found.withColumn("text", text).select(*documents.columns)
