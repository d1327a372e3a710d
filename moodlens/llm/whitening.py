"""Whitened embeddings by principal components from contour integration.

Spark sums the covariance and projects the vectors; only the covariance, whose
size is that of one vector squared, is solved on the driver.  Its largest
eigenvalues are taken interval by interval.  Solving the covariance shifted by
points on a circle around an interval, and adding the solutions with quadrature
weights, leaves of any vectors the part that belongs to eigenvalues inside.
Rayleigh-Ritz then reads the components off the remaining subspace, and the
inertia of the shifted covariance tells how many there must be.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.session import ship_package, written

COMPONENTS = 8
NODES = 16
# Eigenvalues below this share of the largest one are rounding errors of zero.
NO_VARIANCE = 1e-13
# Whole numbers are squared in two parts, the lower one below this.
HALF = 1 << 24


class Moments(NamedTuple):
    """Number of vectors, their exact sums per dimension, and their covariance."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


class Spectrum:
    """Counts eigenvalues of a symmetric matrix by the inertia of its shifted tridiagonal form."""

    def __init__(self, matrix: np.ndarray) -> None:
        a = matrix.copy()
        for k in range(len(a) - 2):  # Householder reflections keep the eigenvalues
            v = a[k + 1 :, k].copy()
            v[0] += np.copysign(np.linalg.norm(v), v[0])
            if (size := np.linalg.norm(v)) > 0:
                v /= size
                a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
                a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        self.diagonal, self.beside = np.diag(a), np.append(0, np.diag(a, 1))
        self.top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * (1 + 1e-12)

    def above(self, shift: float) -> int:
        """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix."""
        count, pivot = 0, 1.0
        for d, b in zip(self.diagonal, self.beside, strict=True):
            pivot = d - shift - b * b / pivot
            if pivot == 0:
                pivot = -1e-300
            count += pivot > 0
        return count

    def largest(self, k: int) -> float:
        """The ``k``-th largest eigenvalue by bisection."""
        low, high = -self.top, self.top
        while (middle := (low + high) / 2) not in (low, high) and high - low > 1e-14 * self.top:
            low, high = (middle, high) if self.above(middle) >= k else (low, middle)
        return (low + high) / 2


def components_within(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, and their unit eigenvectors as columns."""
    size = len(matrix)
    angles, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (angles + 1)) * (high - low) / 2
    space = np.random.default_rng(7).normal(size=(size, min(size, 2 * count + 4)))
    best = np.inf
    for _ in range(50):
        inside = np.zeros_like(space)
        for turn, weight in zip(turns, weights, strict=True):
            shifted = ((low + high) / 2 + turn) * np.eye(size) - matrix
            inside += weight / 2 * (turn * np.linalg.solve(shifted, space.astype(complex))).real
        basis = np.linalg.qr(inside)[0]
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ mixed
        own = np.flatnonzero((values > low) & (values < high))
        error = np.abs(matrix @ space[:, own] - space[:, own] * values[own]).max(initial=0)
        if len(own) == count and error >= best / 2:
            return values[own], space[:, own]
        best = min(best, error) if len(own) == count else np.inf
    raise ArithmeticError(f"{len(own)} of {count} components found between {low} and {high}")


def principal_components(matrix: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` eigenvalues, falling, and their unit eigenvectors; only those above zero."""
    if not matrix.any():
        return np.empty(0), np.empty((len(matrix), 0))
    spectrum = Spectrum(matrix)
    count = min(count, spectrum.above(NO_VARIANCE * spectrum.largest(1)))
    # The last interval ends in a gap, so that equal eigenvalues stay together.
    found = count
    while found < len(matrix) and spectrum.largest(found) - spectrum.largest(found + 1) <= 1e-9 * spectrum.top:
        found += 1
    end = (spectrum.largest(found) + (spectrum.largest(found + 1) if found < len(matrix) else 0)) / 2
    vectors, high = [], spectrum.top
    while high > end:
        low = max(high / 4, end)
        if inside := spectrum.above(low) - spectrum.above(high):
            vectors.append(components_within(matrix, low, high, inside)[1])
        high = low
    basis = np.linalg.qr(np.concatenate(vectors, axis=1))[0]
    values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:count], (basis @ mixed)[:, ::-1][:, :count]


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole 1024ths above -100000; incomplete vectors are left out."""
    complete = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    return embeddings.where((F.size("embedding") > 0) & complete).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("x"))


def _matrix(x: pa.Array, size: int) -> np.ndarray:
    return pc.list_flatten(x).to_numpy(zero_copy_only=False).reshape(-1, size)


def moments(vectors: DataFrame) -> Moments:
    """Moments of ``x`` over all vectors of the most common number of dimensions.

    The covariance is summed from whole numbers around the rounded mean, so its
    sums are exact and do not depend on how the rows are dealt to tasks.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for x in (batch.column("x") for batch in batches):
            sizes = pc.list_value_length(x)
            for size in pc.unique(sizes).to_pylist():
                own = _matrix(x.filter(pc.equal(sizes, size)), size)
                totals[size] = totals.get(size, 0) + np.append(own.sum(axis=0), len(own))
        rows = [(size, at, value) for size, total in totals.items() for at, value in enumerate(total.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.int64()))], ["size", "at", "total"])

    sums = vectors.select("x").mapInArrow(add, "size int, at int, total long").groupBy("size", "at").agg(F.sum("total").alias("total"))
    common = sums.where("size = at").orderBy(F.desc("total"), F.desc("size")).first()
    if common is None:
        return Moments(0, np.empty(0, np.int64), np.empty((0, 0)))
    size, n = common["size"], common["total"]
    total = np.array([r["total"] for r in sums.where(f"size = {size} and at < size").orderBy("at").collect()], np.int64)
    middle = np.round(total / n).astype(np.int64)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            own = (_matrix(batch.column("x"), size) - middle).astype(float)
            products += own.T @ own
        at = np.arange(size * size)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(products.ravel())], ["at", "total"])

    products = vectors.where(F.size("x") == size).select("x").mapInArrow(multiply, "at long, total double")
    rows = products.groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()  # the size of one vector squared
    rest = total / n - middle
    return Moments(n, total, np.array([r["total"] for r in rows]).reshape(size, size) / n - np.outer(rest, rest))


def whitened_embeddings(embeddings: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """One row per complete vector and principal component.

    ``whitened`` is the centred vector's share of the component in standard
    deviations, ``explained`` the component's part of all variance, ``n`` the
    number of vectors fitted (all of them), ``deviation`` the exact squared
    distance of ``n`` times the vector from the sum of all, and
    ``identity_error`` how far the covariance of ``whitened`` is from the
    identity anywhere.  Vectors are measured in whole 1024ths.  Null vectors and those
    with null or non-finite entries take no part, nor do vectors of an uncommon number of dimensions.
    A component without variance explains 0 and has a null ``whitened``.
    Repeated rows count and return each by itself; an empty table gives no rows.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    vectors = whole_vectors(embeddings)
    n, sums, covariance = moments(vectors)
    values, components = principal_components(covariance, count)
    size, wanted = len(sums), min(count, len(sums))
    scaled = components / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), size)
            white = (x - sums / n) @ scaled
            # The squares of n * x - sums can exceed 64 bits; their halves do not.
            high, low = np.divmod(n * x - sums, HALF)
            parts = [(a * b).sum(axis=1) for a, b in ((high, high), (high, low), (low, low))]
            rows = pa.FixedSizeListArray.from_arrays(pa.array(white.ravel()), len(values)) if len(values) else pa.array([[]] * len(x), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), rows.cast(pa.list_(pa.float64())), *map(pa.array, parts)], ["vec_id", "white", "hh", "hl", "ll"])

    own = vectors.where(F.size("x") == size)
    white = written(spark, own.mapInArrow(project, "vec_id long, white array<double>, hh long, hl long, ll long"), "whitened")
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    measured = white.agg(F.count("*"), *(F.covar_pop(F.col("white")[i], F.col("white")[j]) for i, j in pairs)).first()[1:]
    error = max((abs(c - (i == j)) for c, (i, j) in zip(measured, pairs, strict=True) if c is not None), default=None)
    trace = float(np.trace(covariance))
    explained = [float(v) / trace for v in values] + [0.0] * (wanted - len(values))
    deviation = f"cast(hh as decimal(20,0)) * {HALF * HALF}BD + cast(hl as decimal(20,0)) * {2 * HALF}BD + ll"
    return white.select("vec_id", F.expr(deviation).cast("decimal(38,0)").alias("deviation"), F.posexplode(
        F.transform(F.sequence(F.lit(0), F.lit(max(wanted, 1) - 1)), lambda i: F.get("white", i))
    ).alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, explained or [0.0])), F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )
