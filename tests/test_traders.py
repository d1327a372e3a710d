"""Trader analyses against plain loops, on made-up rows."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from moodlens.operators import forecast, roundtrips, traders
from moodlens.operators.models import load_models
from moodlens.operators.strategy import strategy_detail, strategy_summary
from moodlens.session import fresh_folder

START = date(2024, 1, 1)
DAYS = "account string, date date, value int, classification string, total_pnl double, total_volume double, sentiment_change int"


def account_days(rng, accounts=9, days=70):
    rows = []
    for a in range(accounts):
        for d in sorted(rng.sample(range(days), rng.randint(3, days))):
            pnl = -900.0 if a == 3 and rng.random() < 0.3 else rng.uniform(-40, 50)  # account 3 loses more than it has
            rows.append((f"a{a}", START + timedelta(d), 50, "Neutral", pnl, rng.choice([0.0, 0.5, 100.0, 800.0]), rng.randint(-25, 25)))
    return rows


def plain_run(days, entry, leave):
    capital, inside, exits = 100_000.0, False, 0
    for *_, pnl, volume, change in days:
        if capital > 0 and change > entry:
            inside = True
        elif inside and change < -leave:
            capital *= 1 + (pnl / max(volume, 1.0) if volume else 0.0)
            inside, exits = False, exits + 1
    return (capital - 100_000) / 1000, exits


def test_threshold_sweep_equals_single_backtests(spark):
    rows = account_days(random.Random(4))
    df = spark.createDataFrame(rows, DAYS)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 11)  # accounts go on in the next batch
    try:
        got = {(r.entry, r.exit, r.period): r for r in traders.threshold_sweep(df).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    dates = sorted(r[1] for r in rows)
    split = next(d for d in dates if 5 * sum(x <= d for x in dates) >= 4 * len(dates))
    assert len(got) == 800 and traders.split_date(df) == split
    for (entry, leave, period), r in got.items():
        own = [x for x in rows if (x[1] <= split) == (period == "earlier")]
        runs = [plain_run([x for x in own if x[0] == a], entry, leave) for a in sorted({x[0] for x in own})]
        assert (r.accounts, r.completed_trades) == (len(runs), sum(n for _, n in runs))
        assert math.isclose(r.mean_return, np.mean([p for p, _ in runs]), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.gaining_share, np.mean([p > 0 for p, _ in runs]))
    early = df.where(F.col("date") <= F.lit(split))
    for level in (3, 10):
        single = strategy_summary(strategy_detail(early, by=("account",), threshold=level), by=("account",)).where("strategy = 'sentiment_momentum'")
        total = single.agg(F.sum("completed_trades"), F.avg("total_return")).first()
        assert got[level, level, "earlier"].completed_trades == total[0] and math.isclose(got[level, level, "earlier"].mean_return, total[1], rel_tol=1e-9)


def test_positions_within_large_groups(spark):
    rows = [("big" if i % 10 else "small", float(i * 7919 % 500), f"k{i}") for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, v double, k string")
    got = traders.position_within(df, "g", [F.desc("v"), F.col("k")]).collect()
    for group in ("big", "small"):
        own = sorted((r for r in rows if r[0] == group), key=lambda r: (-r[1], r[2]))
        assert {(r.k, r.position, r.members) for r in got if r.g == group} == {(r[2], i, len(own)) for i, r in enumerate(own)}


def samples(spark, flip_tests=False):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(1500):
        inputs = rng.normal(size=(10, 5))
        inputs[:, 4] = 3.0
        day = int(rng.integers(0, 100))
        label = int(inputs[0, 1] + inputs[9, 2] + rng.normal() > 0)
        rows.append((f"a{i}", START + timedelta(day), 1 - label if flip_tests and day > 85 else label, inputs.tolist()))
    return rows, spark.createDataFrame(rows, "account string, date date, label int, features array<array<double>>")


def test_forecast_reaches_the_minimum_and_never_sees_later_labels(spark):
    rows, df = samples(spark)
    folder = fresh_folder(spark, "test-forecast")
    got = {r.account: r for r in forecast.forecast_profit(df, folder).collect()}
    split = traders.split_date(df)
    assert set(got) == {r[0] for r in rows if r[1] > split}
    flipped = forecast.forecast_profit(samples(spark, flip_tests=True)[1], fresh_folder(spark, "test-forecast")).collect()
    assert {r.account: r.probability for r in flipped} == {a: r.probability for a, r in got.items()}
    assert spark.read.parquet(f"{folder}/metrics").first().roc_auc > 0.8
    # The minimum by Newton's method.
    x = np.array([np.ravel(r[3]) for r in rows if r[1] <= split])
    y = np.array([r[2] for r in rows if r[1] <= split])
    deviation = x.std(axis=0)
    x = np.column_stack([(x - x.mean(axis=0)) / np.where(deviation > 1e-12, deviation, 1), np.ones(len(x))])
    penalty = np.append(np.ones(50), 0) / len(x)

    def value(w):
        return np.mean(np.logaddexp(0, x @ w) - y * (x @ w)) + (penalty * w * w).sum() / 2

    w = np.zeros(51)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + np.diag(penalty + 1e-12), x.T @ (p - y) / len(x) + penalty * w)
    kept = load_models(spark, f"{folder}/model").models[forecast.MODEL]
    assert value(np.append(kept.coefficients.toArray(), kept.intercept)) <= value(w) * 1.001


def test_forecast_without_two_labels_or_later_days_gives_no_rows(spark):
    _, df = samples(spark)
    for part in (df.where("label = 1"), df.withColumn("date", F.lit(START)), df.where("false")):
        assert forecast.forecast_profit(part, fresh_folder(spark, "test-forecast")).count() == 0


def test_contrasts_of_one_account_or_equal_differences_have_no_test(spark):
    rows = [("a", "Fear", 3.0), ("a", "Greed", 1.0), ("a", "Neutral", 0.0), ("b", "Fear", 5.0), ("b", "Greed", 3.0), ("c", "Greed", 9.0)]
    got = {(r.regime_a, r.regime_b): r for r in traders.regime_contrasts(spark.createDataFrame(rows, "account string, classification string, mean_pnl double")).collect()}
    assert set(got) == {("Fear", "Greed"), ("Fear", "Neutral"), ("Greed", "Neutral")}
    both = got["Fear", "Greed"]
    assert (both.accounts, both.mean_diff, both.t_stat, both.p_value, both.significant, both.df) == (2, 2.0, None, None, None, 1)
    assert (got["Fear", "Neutral"].accounts, got["Fear", "Neutral"].t_stat) == (1, None)


def test_tokens_are_paired_in_the_order_they_were_traded(spark):
    rng = random.Random(8)
    rows = []
    for i in range(900):  # two books, one with most of the legs
        book, side = ("a", "X") if rng.random() < 0.9 else ("b", "Y"), rng.choice(["Buy", "Sell", "Open Long", "Settlement"])
        ts = datetime(2024, 1, 1) + timedelta(minutes=rng.randint(0, 5000))
        rows.append((*book, side, i, rng.choice([1.0, 2.5, float("nan")]), rng.choice([0.0, 0.1, 0.25, 3.0, float("inf")]), ts, "Fear"))
    df = spark.createDataFrame(rows, "account string, coin string, direction string, trade_id long, execution_price double, size_tokens double, ts timestamp_ntz, classification string")
    got = {}
    for r in roundtrips.paired_legs(roundtrips.legs(df)).collect():
        key = (r.account, r.bought.ts, r.bought.price, r.sold.ts, r.sold.price)
        got[key] = got.get(key, 0) + r.tokens
    expected = {}
    for account in "ab":
        lines = []
        for sides in (("Buy", "Open Long"), ("Sell",)):
            own = [r for r in rows if r[0] == account and r[2] in sides and r[4] == r[4] and 0 < r[5] < math.inf]
            lines.append([[r[6], r[4], Decimal(str(r[5]))] for r in sorted(own, key=lambda r: (r[6], r[3]))])
        bought, sold = lines
        while bought and sold:
            tokens = min(bought[0][2], sold[0][2])
            key = (account, *bought[0][:2], *sold[0][:2])
            expected[key] = expected.get(key, 0) + tokens
            for line in lines:
                line[0][2] -= tokens
                if not line[0][2]:
                    line.pop(0)
    assert got == expected and len(got) > 150


def test_equity_curve_brings_each_traders_rows_together_once(spark):
    rows = [("a", "X", "Buy", 1, 2.0, 3.0, 0.1, datetime(2024, 1, 1), START), ("a", "Y", "Sell", 2, 5.0, 1.0, 0.0, datetime(2024, 1, 3), date(2024, 1, 3)),
            ("a", "X", "Sell", 3, 4.0, 3.0, 0.0, datetime(2024, 1, 3), date(2024, 1, 3))]
    fills = spark.createDataFrame(rows, "account string, coin string, direction string, trade_id long, execution_price double, size_tokens double, fee double, ts timestamp_ntz, date date")
    index = spark.createDataFrame([(START + timedelta(d),) for d in range(5)], "date date")
    curve = roundtrips.equity_curve(fills, index)
    got = [tuple(r) for r in curve.orderBy("date").collect()]
    assert got == [("a", START, -0.1, 6.0, -0.1), ("a", START + timedelta(1), -0.1, 6.0, -0.1), ("a", START + timedelta(2), 5.9, 5.0, 0.0)]
    plan = curve._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
