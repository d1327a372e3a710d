"""Operators compared with direct single-machine versions on random small inputs."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from moodlens.operators import evaluation as ev
from moodlens.operators.density import dbscan
from moodlens.operators.segments import kmeans_segments, sampled_silhouette, silhouette
from moodlens.operators.strategy import strategy_detail, strategy_summary


def stepwise_backtest(rows, strategy, capital=100000.0):
    """Outcome for one account, one day after the other.

    Capital changes only on the day a holding ends; an account without capital
    never buys again.
    """
    start, holding, entry, buys, profits, curve = capital, False, capital, 0, [], []
    for band, change, pnl, volume in rows:
        if strategy == "extreme_fear_buy":
            signal = {"Extreme Fear": 1, "Greed": -1, "Extreme Greed": -1}.get(band, 0)
        else:
            signal = 0 if abs(change or 0) <= 10 else change
        if holding and signal < 0:
            capital *= 1 + (pnl / max(abs(volume), 1.0) if volume else 0.0)
            profits.append(capital - entry)
            holding = False
        elif signal > 0 and not holding and capital > 0:
            holding, entry, buys = True, capital, buys + 1
        curve.append(capital)
    worth = pd.Series(curve)
    returns = worth.pct_change()[worth.shift() != 0].dropna()
    spread = returns.std()
    share = worth * 100 / start
    return {
        "final_capital": capital,
        "sharpe_ratio": returns.mean() / spread * math.sqrt(252) if spread > 0 else 0.0,
        "max_drawdown": (share - share.cummax()).min(),
        "num_trades": buys + len(profits),
        "completed_trades": len(profits),
        "win_trades": sum(p > 0 for p in profits),
    }


def random_series(rng, n, account):
    bands = ["Extreme Fear", "Fear", "Neutral", "Greed", "Extreme Greed"]
    value, rows = 50, []
    for i in range(n):
        new = int(np.clip(value + rng.integers(-25, 26), 0, 100))
        change = None if i == 0 else new - value
        value = new
        pnl = float(rng.normal(0, 50))
        vol = float(rng.choice([0.0, 100.0, 1000.0, 5000.0]))
        rows.append((account, date.fromordinal(738000 + i), value, bands[min(4, value // 20)], pnl, vol, change))
    return rows


def test_strategies_match_sequential_loop_keyed_and_alone(spark):
    rng = np.random.default_rng(7)
    rows = random_series(rng, 80, "x") + random_series(rng, 60, "y") + random_series(rng, 3, "z")
    days = spark.createDataFrame(
        rows,
        "account string, date date, value int, classification string, total_pnl double, "
        "total_volume double, sentiment_change int",
    )
    keyed = {
        (r["account"], r["strategy"]): r
        for r in strategy_summary(strategy_detail(days, by=("account",)), by=("account",)).collect()
    }
    for account in ("x", "y", "z"):
        series = [(c, ch, p, v) for a, _, _, c, p, v, ch in rows if a == account]
        alone = {
            r["strategy"]: r
            for r in strategy_summary(strategy_detail(days.where(F.col("account") == account))).collect()
        }
        for strategy in ("extreme_fear_buy", "sentiment_momentum"):
            want = stepwise_backtest(series, strategy)
            for got in (keyed[(account, strategy)], alone[strategy]):
                for k, v in want.items():
                    assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-9), (account, strategy, k)


def test_auc_and_curve_match_pair_counting(spark):
    rng = np.random.default_rng(3)
    rows = []
    for model in ("a", "b"):
        for _ in range(300):
            label = int(rng.random() < 0.4)
            prob = float(np.round(rng.random() * 0.5 + 0.3 * label, 2))
            rows.append((model, label, int(prob > 0.5), prob))
    preds = spark.createDataFrame(rows, "model string, label int, prediction int, probability double")
    got = {r["model"]: r["roc_auc"] for r in ev.roc_auc(preds).collect()}
    for model in ("a", "b"):
        pos = [p for m, l, _, p in rows if m == model and l == 1]
        neg = [p for m, l, _, p in rows if m == model and l == 0]
        wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
        assert math.isclose(got[model], wins / (len(pos) * len(neg)), rel_tol=1e-12)
    curve = ev.roc_curve(preds).where("model = 'a'").orderBy(F.desc("threshold")).collect()
    fprs = [r["fpr"] for r in curve]
    assert fprs == sorted(fprs) and fprs[-1] == 1.0


def test_silhouette_exact_and_sampled_match_brute_force(spark):
    rng = np.random.default_rng(11)
    x = np.concatenate([rng.normal(0, 1, (40, 2)), rng.normal(5, 1, (30, 2)), [[20.0, 20.0]]])
    labels = np.array([0] * 40 + [1] * 30 + [2])
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    scores = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        scores.append((b - a) / max(a, b))
    pdf = pd.DataFrame({"account": [f"p{i}" for i in range(len(x))], "cluster": labels, "u": x[:, 0], "v": x[:, 1]})
    pts = spark.createDataFrame(pdf).withColumn("cluster", F.col("cluster").cast("int"))
    exact = silhouette(pts, cols=["u", "v"], block=16).first()
    assert exact["accounts"] == len(x) and math.isclose(exact["silhouette"], np.mean(scores), rel_tol=1e-9)
    sampled = sampled_silhouette(pts, anchors=1000, cols=["u", "v"]).first()
    assert math.isclose(sampled["silhouette"], np.mean(scores), rel_tol=1e-9)
    fixture = spark.createDataFrame(
        pd.DataFrame({"account": list("abcd"), "cluster": [0, 0, 1, 1], "u": [0.0, 1.0, 4.0, 5.0]})
    ).withColumn("cluster", F.col("cluster").cast("int"))
    assert math.isclose(silhouette(fixture, cols=["u"]).first()["silhouette"], 0.746032, rel_tol=1e-6)


def test_kmeans_laws(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(c, 0.5, (25, 2)) for c in (0, 4, 8)])
    pdf = pd.DataFrame({"account": [f"p{i}" for i in range(len(x))], "u": x[:, 0], "v": x[:, 1]})
    out, centres, _ = kmeans_segments(spark.createDataFrame(pdf), k=3, n_init=3, cols=["u", "v"])
    res = out.toPandas()
    c = np.array(centres)
    for k in range(3):
        members = res[res["cluster"] == k][["u", "v"]].to_numpy()
        assert len(members) > 0
        assert np.allclose(members.mean(0), c[k], atol=1e-9)
    pts = res[["u", "v"]].to_numpy()
    dist = np.sqrt(((pts[:, None] - c[None]) ** 2).sum(-1))
    own = dist[np.arange(len(pts)), res["cluster"].to_numpy()]
    assert np.all(own <= dist.min(1) + 1e-9)


def check_density(spark, x, eps):
    """Clusters of the points ``x`` equal those of a search from point to point."""
    pdf = pd.DataFrame(x, columns=[f"x{i}" for i in range(x.shape[1])])
    pdf["account"] = [f"q{i}" for i in range(len(pdf))]
    res = dbscan(spark.createDataFrame(pdf), [f"x{i}" for i in range(x.shape[1])], eps=eps, min_points=5, block=32)
    res = res.toPandas().set_index("account")
    assert len(res) == len(x)
    within = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1)) <= eps
    core = within.sum(1) >= 5
    assert all(res.loc[f"q{i}", "is_core"] == core[i] for i in range(len(x)))
    label = -np.ones(len(x), int)
    nxt = 0
    for i in range(len(x)):
        if core[i] and label[i] < 0:
            stack, label[i] = [i], nxt
            while stack:
                u = stack.pop()
                for v in np.nonzero(within[u] & core)[0]:
                    if label[v] < 0:
                        label[v] = nxt
                        stack.append(v)
            nxt += 1
    got = [res.loc[f"q{i}", "cluster"] for i in range(len(x))]
    mapping = {}
    for i in np.flatnonzero(core):
        assert mapping.setdefault(label[i], got[i]) == got[i]
    assert len(set(mapping.values())) == len(mapping)
    for i in np.flatnonzero(~core):
        assert got[i] in ({mapping[label[j]] for j in np.flatnonzero(within[i] & core)} or {-1})


def test_density_clusters_match_brute_force(spark):
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(0, 0.3, (80, 3)), rng.normal(3, 0.2, (60, 3)), rng.uniform(-5, 8, (30, 3))])
    check_density(spark, np.concatenate([x, x[:3]]), eps=0.3)  # identical points count separately


def test_crowded_places_are_joined_only_where_points_are_near(spark):
    rng = np.random.default_rng(2)
    # Slabs of far more points than one block, a little under and a little over eps apart, and many equal points.
    left, near, far = (rng.uniform((start, 0), (start + 0.2, 0.3), (300, 2)) for start in (0, 1.19, 2.41))
    gaps = np.array([[0.2, 0.15], [1.19, 0.15], [1.39, 0.1], [2.41, 0.1]])
    same = np.repeat([[8.0, 8.0], [8.0, 9.0], [8.0, 10.01]], 70, axis=0)
    check_density(spark, np.concatenate([left, near, far, gaps, same]), eps=1.0)


def test_points_without_a_place_are_noise(spark):
    rows = [("a", None), ("b", float("nan")), ("c", float("inf")), *((f"d{i}", 0.1 * i) for i in range(5))]
    df = spark.createDataFrame(rows, "account string, x double")
    got = {r.account: (r.is_core, r.cluster) for r in dbscan(df, ["x"]).collect()}
    assert got == {a: (False, -1) if a in "abc" else (True, 0) for a, _ in rows}
    assert dbscan(df.where("false"), ["x"]).count() == 0
