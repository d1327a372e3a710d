"""Packing token pieces into training sequences by vector best-fit.

A sequence has several capacities: tokens, documents and attention cost (the sum
of squared piece lengths).  Pieces of equal length are alike, so best-fit runs on
the counts per length, longest first, and moves whole ranges of alike sequences
at once.  Its plan has at most a few rows per length whatever the corpus size;
the pieces then find their places by a join on their number within their length.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm import bpe
from moodlens.llm.sharding import number_within
from moodlens.session import ship_package, written


# Marks that the vocabulary holds as tokens of their own, with their ids.
MARKS = {"<|endoftext|>": 50256}


class Capacity(NamedTuple):
    """What a sequence can hold."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048


class Placement(NamedTuple):
    """Pieces ``first`` to ``first + count - 1`` of a length go to as many sequences from ``sequence`` on."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int
    place: int


def best_fit(
    counts: Mapping[int, int], capacity: Capacity = Capacity(), weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
) -> list[Placement]:
    """Places for ``counts[length]`` pieces of each length, longest pieces first.

    Among the open sequences with room in every capacity, the one with the
    smallest weighted norm of what would be left is taken; capacities are scaled
    to 1 for this.  A new sequence is opened only if none has room.
    """
    most = np.array(capacity, float)
    scale = np.array(weights) / most
    room = np.empty((0, 3))  # per range of alike sequences: what is left of each capacity
    ranges: list[tuple[int, int]] = []  # first sequence and how many
    plan, opened = [], 0
    for length in sorted((n for n, count in counts.items() if count), reverse=True):
        need = np.array([length, 1, length * length], float)
        if (need > most).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        waiting, first = counts[length], 0
        while waiting:
            left = room - need
            fits = np.flatnonzero((left >= 0).all(axis=1))
            if len(fits):
                at = int(fits[np.argmin((np.square(left[fits] * scale)).sum(axis=1))])
                sequence, size = ranges[at]
                count = min(waiting, size)
                before = room[at].copy()
            else:
                at, sequence, before = -1, opened, most
                # New sequences take as many alike pieces as they can, so open only what is needed.
                per = int(min(most // need))
                count = size = -(-waiting // per)
                opened += count
            plan.append(
                Placement(length, first, count, sequence, int(most[0] - before[0]), int(most[1] - before[1]))
            )
            if at >= 0:
                if count == size:
                    room = np.delete(room, at, axis=0)
                    del ranges[at]
                else:
                    ranges[at] = (sequence + count, size - count)
            if before[0] > length:
                room = np.vstack([room, before - need])
                ranges.append((sequence, count))
            waiting -= count
            first += count
    return plan


def encode_marked(coder: bpe.Codec, texts: list[str | None]) -> list[np.ndarray]:
    """Ids of each text, in which every one of ``MARKS`` is a single id and parts the rest."""
    split = re.compile("(" + "|".join(map(re.escape, MARKS)) + ")")
    parts = [split.split(t) if t and any(mark in t for mark in MARKS) else [t or ""] for t in texts]
    ids = iter(coder.encode_batch([p for own in parts for p in own[::2]]))
    whole = []
    for own in parts:
        found = [next(ids)[0]]
        for mark in own[1::2]:
            found += [np.array([MARKS[mark]], "<u4"), next(ids)[0]]
        whole.append(np.concatenate(found).astype("<u4") if len(found) > 1 else found[0])
    return whole


def token_pieces(documents: DataFrame, ranks_path: str, tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``tokens`` ids of every document, each document closed by ``end_id``.

    Only a longer document is cut; its first piece takes what the full ones
    leave.  Null texts count as empty and give one piece with the end id.
    """
    ship_package(documents.sparkSession)
    name = bpe.rank_file(documents, ranks_path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = bpe.codec(name)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode_marked(coder, batch["text"].tolist()), strict=True):
                data = np.append(ids, np.array([end_id], "<u4"))
                cuts = [0, *range(len(data) % tokens or tokens, len(data) + 1, tokens)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(data[a:b].tobytes())))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text"))
    return rows.mapInPandas(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, ranks_path: str, capacity: Capacity = Capacity(), end_id: int = 0) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Reads ``doc_id`` and ``text`` only.  Offsets count tokens and leave no gaps;
    ``place`` is the piece's number within its sequence.  Repeated rows are
    packed as documents of their own; an empty table gives no rows.
    """
    spark = documents.sparkSession
    pieces = written(spark, token_pieces(documents, ranks_path, capacity.tokens, end_id), "pieces")
    # One count per length: at most as many rows as a sequence has tokens.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        best_fit(counts, capacity), "length long, first long, count long, sequence long, offset long, place int"
    )
    numbered = number_within(pieces, "length", ["doc_id", "piece", "ids_crc32"])
    return (
        numbered.join(plan, "length")
        .where("slot >= first and slot < first + count")
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("sequence") + F.col("slot") - F.col("first")).alias("sequence_id"), "offset", "place",
        )
    )
