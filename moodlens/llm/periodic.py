"""Periodic runs of words, found with a recompressed grammar.

A batch of texts becomes one sequence of word numbers with a mark of its own
between texts.  Recompression alternates two steps until no symbol repeats or
every text is a single one:
equal neighbours become one symbol with a count, then symbols of one half of
the alphabet take in a following symbol of the other half.  Equal stretches of
text are cut alike except at their edges, so the longest common extension of
two places is read off by climbing the levels while symbols agree and coming
down where they first differ.

A run of period ``q`` with three or more rounds holds a point of a grid of step
``2q`` whose neighbour ``q`` words on belongs to the run as well.  So the grids
of all periods, together a harmonic series, name every run, and two extensions
from a grid point give its exact ends.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.session import ship_package

# A run has this many words or more, and this many rounds of its period.
SHORTEST = 24
ROUNDS = 3
# Words of short texts that share one grammar, and grid points examined at once.
BATCH_WORDS = 500_000
GRID_POINTS = 2_000_000

RUNS = "array<struct<start: long, length: long, period: long>>"


class Level(NamedTuple):
    """Symbols of one level and how the next one groups them."""

    symbols: np.ndarray
    above: np.ndarray  # symbol of the next level that each one belongs to
    first: np.ndarray  # first symbol of each group, and the end of the last one
    counted: bool  # groups are repeats of one symbol, else one or two different ones


def _grouped(symbols: np.ndarray, starts: np.ndarray, counted: bool) -> Level:
    return Level(symbols, np.cumsum(starts) - 1, np.append(np.flatnonzero(starts), len(symbols)), counted)


def _named(level: Level, free: int) -> tuple[np.ndarray, int]:
    """The next level's symbols: new names for groups of several symbols, equal ones for equal groups."""
    sizes, names = np.diff(level.first), level.symbols[level.first[:-1]].copy()
    several = np.flatnonzero(sizes > 1)
    second = sizes[several] if level.counted else level.symbols[level.first[several] + 1]
    _, new = np.unique(names[several] * (int(second.max(initial=0)) + 1) + second, return_inverse=True)
    names[several] = free + new
    return names, free + int(new.max(initial=-1)) + 1


def _halves(symbols: np.ndarray, salt: int) -> np.ndarray:
    """A side for each symbol, mixed anew with every ``salt``."""
    mixed = (symbols.astype(np.uint64) + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(63)).astype(bool)


def grammar(symbols: np.ndarray, marks: int) -> list[Level]:
    """Levels of the recompressed sequence; symbols below ``marks`` occur once and stay alone."""
    levels, free = [], int(symbols.max()) + 1
    while True:
        open_ = symbols >= marks
        inner = np.sort(symbols[open_])
        if not ((inner[1:] == inner[:-1]).any() and (open_[1:] & open_[:-1]).any()):
            return levels + [Level(symbols, np.arange(len(symbols)), np.arange(len(symbols) + 1), False)]
        levels.append(_grouped(symbols, np.append(True, symbols[1:] != symbols[:-1]), True))
        symbols, free = _named(levels[-1], free)
        side, open_ = _halves(symbols, len(levels)), symbols >= marks
        inside = open_[1:] & open_[:-1]
        pairs = max((inside & (side[:-1] > side[1:]), inside & (side[:-1] < side[1:])), key=np.count_nonzero)
        levels.append(_grouped(symbols, np.append(True, ~pairs), False))
        symbols, free = _named(levels[-1], free)


def mirrored(levels: Sequence[Level]) -> list[Level]:
    """The grammar of the reversed sequence."""
    return [
        Level(x.symbols[::-1], len(x.first) - 2 - x.above[::-1], len(x.symbols) - x.first[::-1], x.counted) for x in levels
    ]


def common_extension(levels: Sequence[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from each of the places ``a`` and ``b`` (different ones) agree."""
    begin, a, b = a, a.copy(), b.copy()
    stopped: list[np.ndarray] = []  # queries that found their first difference, by level
    active = np.arange(len(a))
    for level in levels:
        symbols, above, first, _ = level
        x, y = a[active], b[active]
        same = symbols[x] == symbols[y]
        stopped.append(active[~same])
        active, x, y = active[same], x[same], y[same]
        if not len(active):
            break
        # Where one of the places lies inside its group, agree on the rest of that group first.
        up_x, up_y = above[x], above[y]
        inside = (first[up_x] != x) | (first[up_y] != y)
        left_x, left_y = first[up_x + 1] - x, first[up_y + 1] - y
        step = np.where(inside, np.minimum(left_x, left_y), 0)
        x, y = x + step, y + step
        uneven = inside & (left_x != left_y)
        a[active], b[active] = np.where(uneven, x, above[x]), np.where(uneven, y, above[y])
        stopped[-1] = np.concatenate([stopped[-1], active[uneven]])
        active = active[~uneven]
    down = np.empty(0, np.int64)
    for depth in range(len(stopped) - 1, -1, -1):
        symbols, _, first, counted = levels[depth]
        if len(down):
            x, y = first[a[down]], first[b[down]]
            sizes = np.minimum(first[a[down] + 1] - x, first[b[down] + 1] - y) if counted else 1
            step = np.where(symbols[x] == symbols[y], sizes, 0)
            a[down], b[down] = x + step, y + step
        down = np.concatenate([down, stopped[depth]])
    return a - begin


def _counting(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner and number from 0 of each of ``sizes`` things."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def batch_runs(rows: Sequence[np.ndarray]) -> np.ndarray:
    """Runs of the texts given as word numbers: rows of text, start, length and smallest period.

    Ordered by text, start and period.
    """
    sizes = np.array([len(r) for r in rows], np.int64)
    marks = len(rows) + 1
    own, at = _counting(sizes)
    starts = np.cumsum(sizes + 1) - sizes  # after the mark before each text
    sequence = np.arange(-1, len(own) + marks - 1)
    sequence[np.append(0, starts + sizes)] = np.arange(marks)
    sequence[starts[own] + at] = np.concatenate([*rows, np.empty(0, np.int64)]) + marks
    found = []
    levels: list[Level] = []
    own, at = _counting(np.where(sizes >= SHORTEST, sizes // ROUNDS, 0))
    period, begin, size = at + 1, starts[own], sizes[own]
    step = np.maximum(SHORTEST, ROUNDS * period) - period
    points = (size - period + step - 1) // step
    full = np.searchsorted(np.cumsum(points), np.arange(GRID_POINTS, points.sum(), GRID_POINTS)) + 1
    bounds = np.unique(np.concatenate([[0], full, [len(points)]]))
    for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
        which, number = _counting(points[lo:hi])
        which += lo
        a = begin[which] + number * step[which]
        b = a + period[which]
        hit = sequence[a] == sequence[b]
        a, b, which = a[hit], b[hit], which[hit]
        if not len(a):
            continue
        if not levels:
            levels = grammar(sequence, marks)
            back = mirrored(levels)
        last = len(sequence) - 1
        end = b + common_extension(levels, a, b)
        start = a + 1 - common_extension(back, last - a, last - b)
        long = end - start >= np.maximum(SHORTEST, ROUNDS * period[which])
        which = which[long]
        found.append(np.stack([own[which], start[long] - begin[which], (end - start)[long], period[which]], axis=1))
    if not found:
        return np.empty((0, 4), np.int64)
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Multiples of the smallest period name the same stretch of words.
    runs = runs[np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(axis=1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def kept_words(size: int, runs: np.ndarray) -> np.ndarray:
    """Which of a text's words stay when every run keeps its first round only."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 1] + runs[:, 3], 1)
    np.add.at(change, runs[:, 1] + runs[:, 2], -1)
    return np.cumsum(change[:-1]) == 0


def _numbered(texts: Sequence[list[bytes]]) -> list[np.ndarray]:
    names: dict[bytes, int] = {}
    return [np.array([names.setdefault(w, len(names)) for w in words], np.int64) for words in texts]


def periodic_runs(documents: DataFrame) -> DataFrame:
    """One row per document: ``n_words``, its ``runs`` and the ``collapsed`` text.

    A run is a longest stretch of words in which words ``period`` apart are
    equal, with ``SHORTEST`` or more words and ``ROUNDS`` or more rounds;
    ``period`` is the smallest one.  ``collapsed`` joins the words with single
    spaces after every run is cut to its first round.  Words are parted by the
    six ASCII white-space characters.  Only ``doc_id`` and ``text`` are read; a
    null text counts as empty, repeated rows are treated alike, and an empty
    table gives no rows.
    """
    ship_package(documents.sparkSession)

    def groups(texts: Sequence[str | None]) -> Iterator[list[list[bytes]]]:
        group, size = [], 0
        for text in texts:
            # Byte-wise, split() cuts at the six ASCII spaces only.
            group.append((text or "").encode("utf-8", "surrogatepass").split())
            size += len(group[-1])
            if size >= BATCH_WORDS:
                yield group
                group, size = [], 0
        if group:
            yield group

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for group in groups(batch["text"].tolist()):
                runs = batch_runs(_numbered(group))
                ends = np.searchsorted(runs[:, 0], np.arange(len(group) + 1))
                own, texts = [], []
                for i, words in enumerate(group):
                    part = runs[ends[i] : ends[i + 1]]
                    own.append([{"start": s, "length": n, "period": p} for _, s, n, p in part.tolist()])
                    kept = words if not len(part) else [words[k] for k in np.flatnonzero(kept_words(len(words), part))]
                    texts.append(b" ".join(kept).decode("utf-8", "surrogatepass"))
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[done : done + len(group)].astype("Int64").reset_index(drop=True),
                    "n_words": [len(words) for words in group], "runs": own, "collapsed": texts,
                })
                done += len(group)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text"))
    return rows.mapInPandas(run, f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most rounds, and digests of all runs and of the collapsed text.

    The run with the greatest exact length / period is shown, ties to the
    smallest start and then period; without runs these four columns are null.
    """
    best = F.expr("array_max(transform(runs, r -> struct(r.length / r.period as rounds, -r.start as start, -r.period as period, r.length as length)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return periodic_runs(documents).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
