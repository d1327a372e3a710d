"""Comparison of a Spark job's result with reference SQL run on DuckDB."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import numpy as np
import pandas as pd

TABLES = ["fear_greed", "trade_fills", "scenarios"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET threads = 1")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (pd.Timestamp, datetime)):
        t = pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
        if t.hour == t.minute == t.second == t.microsecond == 0:
            return t.date().isoformat()
        return t.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def _sortable(x):
    if x is None:
        return (0, "")
    if isinstance(x, float) and not math.isinf(x):
        return (1, f"{x:.4g}")
    if isinstance(x, tuple):
        return (2, tuple(_sortable(y) for y in x))
    return (1, repr(x))


def _key(row):
    return tuple(_sortable(x) for x in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(
    actual: pd.DataFrame,
    expected: pd.DataFrame,
    columns: list[str] | None = None,
    rel: float = 1e-6,
    abs_tol: float = 1e-6,
) -> None:
    """Both frames hold the same multiset of rows over ``columns`` (floats close)."""
    cols = columns or list(expected.columns)
    assert list(actual.columns)[: len(cols)] == cols or set(cols) <= set(actual.columns), (
        f"columns differ: {list(actual.columns)} vs {cols}"
    )
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a_rows = sorted((tuple(_norm(v) for v in r) for r in actual[cols].itertuples(index=False)), key=_key)
    e_rows = sorted((tuple(_norm(v) for v in r) for r in expected[cols].itertuples(index=False)), key=_key)
    for i, (a, e) in enumerate(zip(a_rows, e_rows)):
        assert _close(a, e, rel, abs_tol), f"row {i} differs:\n spark {a}\n sql   {e}"
