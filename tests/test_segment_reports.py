"""Segment reports recomputed with pandas from the clustering the jobs return."""

from __future__ import annotations

import math
import os

import numpy as np

from moodlens.plans import days, segments


def _round2(x):
    return float(np.rint(x * 100.0) / 100.0)


def test_segment_reports_match_pandas(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    clusters = segments.kmeans_account_segments(spark, data_dir).toPandas()
    profiles = days.account_profiles(spark, data_dir).toPandas()
    merged = profiles.merge(clusters[["account", "cluster"]], on="account")
    assert len(merged) == len(profiles) == len(clusters)

    summary = {r["cluster"]: r for r in segments.segment_summary(spark, data_dir).collect()}
    for c, grp in merged.groupby("cluster"):
        r = summary[c]
        assert r["accounts"] == len(grp)
        assert math.isclose(r["avg_total_pnl"], _round2(grp.total_pnl.mean()), abs_tol=0.011)
        assert math.isclose(r["sum_num_trades"], _round2(grp.num_trades.sum()), abs_tol=0.011)
        assert math.isclose(r["avg_buy_percentage"], _round2(grp.buy_percentage.mean()), abs_tol=0.011)

    median = float(np.median(merged.total_volume))
    personas = {r["cluster"]: r for r in segments.segment_personas(spark, data_dir).collect()}
    for c, grp in merged.groupby("cluster"):
        want = "High-Volume Traders" if grp.total_volume.mean() > median else "Conservative Traders"
        assert personas[c]["persona"] == want
        mean = grp.total_pnl.mean()
        perf = "Profitable" if mean > 0 else "Unprofitable" if mean < 0 else "Break-even"
        assert personas[c]["performance"] == perf

    boxes = {r["cluster"]: r for r in segments.cluster_pnl_box_stats(spark, data_dir).collect()}
    for c, grp in merged.groupby("cluster"):
        x = grp.avg_pnl.dropna().to_numpy()
        q1, med, q3 = np.quantile(x, [0.25, 0.5, 0.75])
        assert math.isclose(boxes[c]["median"], med, rel_tol=1e-9, abs_tol=1e-12)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert boxes[c]["outliers"] == int(((x < lo) | (x > hi)).sum())

    table = segments.trader_segments(spark, data_dir).toPandas().merge(
        clusters[["account", "cluster"]], on="account"
    )
    assert (table.cluster_kmeans == table.cluster).all()
    for _, row in table.iterrows():
        assert row.persona == personas[row.cluster_kmeans]["persona"]
