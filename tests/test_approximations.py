"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from moodlens.operators.daily import enrich_trades
from moodlens.operators.segments import _pair_sums
from moodlens.plans import days, inputs


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_daily_unique_accounts_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    approx = days.approx_daily_unique_accounts(spark, data_dir)
    exact = days.daily_trade_metrics(spark, data_dir).select("date", "unique_accounts")
    rows = approx.join(exact, "date", "full").collect()
    assert rows
    for r in rows:
        a, e = r["approx_accounts"], r["unique_accounts"]
        if e < 100:
            assert a == e, r
        else:
            assert abs(a - e) <= 0.05 * e, r


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pnl_quantiles_rank_within_one_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = days.approx_trade_pnl_quantiles(spark, data_dir).collect()
    enriched = enrich_trades(inputs.trades(spark, data_dir), inputs.index(spark, data_dir))
    values = (
        enriched.where(F.col("classification").isNotNull() & F.col("closed_pnl").isNotNull())
        .select("classification", "closed_pnl")
        .toPandas()
    )
    for r in got:
        x = np.sort(values[values.classification == r["classification"]].closed_pnl.to_numpy())
        n = len(x)
        assert r["n"] == n
        lo = np.searchsorted(x, r["value"], side="left")
        hi = np.searchsorted(x, r["value"], side="right")
        target = r["p"] * n
        # Some position of the returned value in the sorted list is within 0.01 n of p n.
        assert lo <= target + 0.01 * n and hi >= target - 0.01 * n, r


def test_sampled_silhouette_holds_few_distances_at_once():
    rng = np.random.default_rng(0)
    points = pd.DataFrame({"account": [f"a{i}" for i in range(6_000)], "cluster": rng.integers(0, 3, 6_000), "x": rng.normal(size=6_000)})
    tracemalloc.start()
    sums = _pair_sums(points.head(5_000), points, ["x"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300e6
    gap = np.abs(points["x"].to_numpy()[0] - points["x"].to_numpy())
    first = sums[sums["account"] == "a0"].set_index("other")
    for cluster, rows in points.groupby("cluster"):
        assert first.loc[cluster, "n"] == len(rows)
        assert abs(first.loc[cluster, "dist_sum"] - gap[rows.index].sum()) < 1e-4
