"""Whitened embeddings against numpy's eigenvectors, on made-up vectors."""

import numpy as np
import pytest

from moodlens.llm import whitening
from moodlens.llm.jobs import whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, x int"


@pytest.mark.parametrize("spread", [np.ones(12), 2.0 ** -np.arange(12), np.array([1e3, 1e3, 1, 1, 1, 1, 1, 1, 1, 1, 0, 0])])
def test_components_equal_those_of_a_full_solution(spread):
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    matrix = turn @ np.diag(spread) @ turn.T
    values, vectors = whitening.principal_components((matrix + matrix.T) / 2)
    assert np.allclose(values, np.sort(spread)[::-1][:8], rtol=1e-10)
    assert np.allclose(vectors.T @ vectors, np.eye(8), atol=1e-12) and np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * spread.max())


def test_inertia_counts_eigenvalues():
    a = np.random.default_rng(3).normal(size=(30, 30))
    values = np.linalg.eigvalsh(a + a.T)
    assert [whitening.Spectrum(a + a.T).above(s) for s in (-3.0, 0.0, 5.0)] == [(values > s).sum() for s in (-3.0, 0.0, 5.0)]


def test_all_columns_against_numpy(spark, tmp_path):
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(700, 10)) @ rng.normal(size=(10, 10)) / 5 + 3).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(data)] + [(0, data[0].tolist(), 1), (None, data[1].tolist(), None)]
    odd = [(900, None, 1), (901, [], 1), (902, [1.0] * 9 + [None], 1), (903, [float("nan")] * 10, 1), (904, [float("-inf")] * 10, 1), (905, [1.0] * 3, 1)]
    spark.createDataFrame(rows + odd, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_vectors(spark, str(tmp_path)).collect()
    x = np.floor(np.array([r[1] for r in rows]) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh((x - sums / n).T @ (x - sums / n) / n)
    white = (x - sums / n) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    exact = ((n * x - sums) ** 2).sum(axis=1)
    assert len(got) == 8 * n and {r.n for r in got} == {n}
    by_key = {(r.vec_id, r.component): r for r in got}
    for c in range(8):
        mine = np.array([by_key[r[0], c + 1].whitened for r in rows])
        assert min(np.abs(mine - white[:, c]).max(), np.abs(mine + white[:, c]).max()) < 1e-8
        assert abs(by_key[5, c + 1].explained - values[::-1][c] / values.sum()) < 1e-12
    assert all(by_key[r[0], 1].deviation == e for r, e in zip(rows, exact, strict=True))
    assert all(r.identity_error < 1e-9 for r in got)


def test_no_variance_and_no_rows(spark):
    got = whitening.whitened_embeddings(spark.createDataFrame([(1, [1.0, 2.0, 3.0], 0)] * 2, SCHEMA)).collect()
    assert [(r.component, r.whitened, r.explained, int(r.deviation)) for r in got] == [(c, None, 0.0, 0) for c in (1, 2, 3)] * 2
    flat = whitening.whitened_embeddings(spark.createDataFrame([(i, [float(i), 2.0], 0) for i in range(4)], SCHEMA)).collect()
    assert sorted((r.vec_id, r.component, r.whitened is None) for r in flat) == [(i, c, c == 2) for i in range(4) for c in (1, 2)]
    assert whitening.whitened_embeddings(spark.createDataFrame([(1, None, 0)], SCHEMA)).count() == 0
    assert whitening.whitened_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
