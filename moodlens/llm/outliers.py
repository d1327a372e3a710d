"""Quality rules: robust multivariate outliers per language and source.

Each document becomes a vector of text statistics.  For every language and
source the minimum-covariance-determinant estimate finds the centre and shape of
the tightest three quarters of the vectors, so junk cannot hide by inflating the
spread it is measured with.  Documents far outside, by Mahalanobis distance, are
rejected.  All estimates are sums over all rows, refined by concentration steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.session import bounded_broadcast, ship_package, written

SYMBOLS = "#*$%&|<>"
FEATURES = ("word_length", "symbol_share", "repeated_lines", "repeated_words")
PAIRS = list(combinations_with_replacement(range(len(FEATURES)), 2))
# Spread below which a difference in a feature is of no interest.
LEAST_SPREAD = (0.05, 0.08, 0.12, 0.12)
# Estimates of so many groups at most are broadcast.
MAX_GROUPS = 50_000
SPACES = " \t\n\r\x0b\x0c"


def text_counts(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, characters in them, symbols, repeated lines, words in repeated 3-word windows, lines.

    Words are what ASCII white space separates.  A null text has none.
    """
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    n = len(words)
    repeated = 0
    if n > 3:
        h = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
        windows = h[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ h[1:-1]
        windows = (windows ^ windows >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) ^ h[2:]
        order = np.argsort(windows)
        same = np.diff(windows[order]) == 0
        twice = np.zeros(n - 2, bool)
        twice[order[:-1][same]] = twice[order[1:][same]] = True
        covered = np.zeros(n, bool)
        for shift in range(3):
            covered[shift : n - 2 + shift] |= twice
        repeated = int(covered.sum())
    return (
        n,
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
    )


def document_statistics(documents: DataFrame) -> DataFrame:
    """Counts of every row, with its ``lang`` and ``source``."""
    ship_package(documents.sparkSession)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([text_counts(t) for t in batch["text"]], columns=names)
            out[["lang", "source"]] = batch[["lang", "source"]].to_numpy()
            out["doc_id"] = batch["doc_id"].astype("Int64").to_numpy()
            yield out

    rows = documents.select(F.col("doc_id").cast("long"), "text", "lang", "source")
    return rows.mapInPandas(run, ", ".join(f"{n} long" for n in names) + ", lang string, source string, doc_id long")


def _features() -> list[Column]:
    """Transformed statistics: a log and square roots of shares, which tame their long tails."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log((F.col("word_chars") + 1) / words),
        F.sqrt(F.col("n_symbols") / words),
        F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        F.sqrt(F.col("n_repeat_words") / words),
    ]


def chi_square(p: int, share: float) -> float:
    """Chi-square quantile by the Wilson-Hilferty approximation."""
    return p * (1 - 2 / (9 * p) + NormalDist().inv_cdf(share) * (2 / (9 * p)) ** 0.5) ** 3


def _estimates(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Centre and inverse covariance of the ``x`` vectors of each group, from sums alone."""
    x = [F.col("x")[i] for i in range(len(FEATURES))]
    sums = rows.groupBy(*keys).agg(
        F.array(F.count("*").cast("double"), *map(F.sum, x), *(F.sum(x[i] * x[j]) for i, j in PAIRS)).alias("sums")
    )
    p = len(FEATURES)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            centres, shapes = [], []
            for s in batch["sums"]:
                centre = np.array(s[1 : p + 1]) / s[0]
                cov = np.diag(np.square(LEAST_SPREAD))
                for (i, j), both in zip(PAIRS, s[p + 1 :], strict=True):
                    c = both / s[0] - centre[i] * centre[j]
                    cov[i, j] += c
                    if i != j:
                        cov[j, i] += c
                centres.append(centre)
                shapes.append(np.linalg.inv(cov).ravel())
            yield batch[keys].assign(centre=centres, shape=shapes)

    kinds = dict(rows.dtypes)
    return sums.mapInPandas(run, ", ".join(f"{k} {kinds[k]}" for k in keys) + ", centre array<double>, shape array<double>")


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from its group's estimate."""
    p = len(FEATURES)
    d = [F.col("x")[i] - F.col("centre")[i] for i in range(p)]
    return sum(((1 if i == j else 2) * d[i] * d[j] * F.col("shape")[i * p + j] for i, j in PAIRS), F.lit(0.0))


def robust_distances(rows: DataFrame, fit: Column, keys: list[str], core: float = 0.75, steps: int = 6) -> DataFrame:
    """``rows`` with ``distance``: how far each ``x`` lies from the core of its group.

    Only rows that ``fit`` holds for shape the estimates.  The search for the
    minimum covariance determinant starts from the vectors nearest to the
    coordinate-wise medians and repeats concentration steps: estimate from the
    ``core`` share of nearest vectors, measure all again.  No step raises the
    determinant.  Where the core is tighter than a normal distribution's,
    distances are scaled by their median.  Groups without fitting rows get null.
    """
    spark = rows.sparkSession
    p = len(FEATURES)
    fitting = written(spark, rows.where(fit).select(*keys, "x"), "robust-rows")
    estimate = fitting.groupBy(*keys).agg(
        F.array(*(F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(p))).alias("centre")
    )
    start = np.diag(1 / np.square(LEAST_SPREAD)).ravel().tolist()
    estimate = written(spark, estimate.withColumn("shape", F.array(*map(F.lit, start))), "robust-estimates")
    for step in range(steps + 1):
        # One small row per group: sent to all rows, so that no large group meets in one task.
        near = fitting.join(bounded_broadcast(estimate, MAX_GROUPS), keys).withColumn("distance", _distance())
        limits = near.groupBy(*keys).agg(F.percentile_approx("distance", [core, 0.5], 1000).alias("limits"))
        limits = bounded_broadcast(written(spark, limits, "robust-limits"), MAX_GROUPS)
        if step < steps:
            inner = near.join(limits, keys).where(F.col("distance") <= F.col("limits")[0])
            estimate = written(spark, _estimates(inner, keys), "robust-estimates")
    scale = F.greatest(F.lit(1.0), F.col("limits")[1] / chi_square(p, 0.5))
    final = estimate.join(limits.select(*keys, scale.alias("scale")), keys)
    return rows.join(bounded_broadcast(final, MAX_GROUPS), keys, "left").withColumn("distance", _distance() / F.col("scale")).drop(
        "centre", "shape", "scale"
    )


def quality_verdicts(documents: DataFrame, least_words: int = 50, most_repeated: int = 50, share: float = 1 - 1e-9) -> DataFrame:
    """Statistics and verdict of every document.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them in repeated 3-word windows.  The others are
    ``kept`` unless their squared distance exceeds the ``share`` quantile of the
    normal case.  Estimates use the documents that pass the base rules, for each
    language and source by itself, however small.  Null languages or sources
    count as empty ones.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    failed = F.expr(f"n_words < {least_words} or 100 * n_repeat_words > {most_repeated} * n_words")
    counts = document_statistics(documents).withColumns({
        "x": F.array(*_features()), "base_failed": failed,
        "lang": F.coalesce("lang", F.lit("")), "source": F.coalesce("source", F.lit("")),
    })
    counts = written(spark, counts, "text-statistics")
    inside = F.coalesce(F.col("distance") <= chi_square(len(FEATURES), share), F.lit(True))
    return robust_distances(counts, ~F.col("base_failed"), ["lang", "source"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & inside).alias("kept"), "distance",
    )
