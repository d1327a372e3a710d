"""Edge cases of the operators on small tables built in the tests."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

import builders
from moodlens.functions.bands import analysis_band, score_flags
from moodlens.functions.stats import pearson, student_t_two_sided_p
from moodlens.functions.timeparse import parse_day_first_time
from moodlens.operators import evaluation as ev
from moodlens.operators import regimes
from moodlens.operators.daily import account_profiles, enrich_trades, sentiment_days
from moodlens.operators.prepare import chronological_split, sequences, stratified_split
from moodlens.operators.strategy import strategy_detail, strategy_summary, trade_ledger
from moodlens.sources.fills import clean_trades, fill_quality, keyed_trades, quarantine
from moodlens.sources.sentiment import clean_sentiment_index, upsert_sentiment_index


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_day_first_time_parsing(spark):
    cases = {
        "01-01-2024 00:05": "2024-01-01 00:05:00",
        "2-1-2024 9:30": "2024-01-02 09:30:00",
        "9-1-2023 7:36": "2023-01-09 07:36:00",
        "31-02-2024 10:00": None,
        "01-13-2024 10:00": None,
        "01-01-2024 25:00": None,
        "01-01-2024 10:61": None,
        "2024-03-05 09:30": None,
        "05/03/2024 09:30": None,
        "N/A": None,
        "": None,
        " 01-01-2024 00:05": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_day_first_time("t").alias("ts")).collect()}
    for text, want in cases.items():
        value = got[text]
        assert (value.isoformat(sep=" ") if value else None) == want, text


def test_quarantine_reasons_and_quality_counts(spark):
    raw = builders.fills(
        spark,
        [
            ("a", None, "BUY", 1.0, 1.0),
            ("a", "   ", "BUY", 1.0, 1.0),
            ("a", "31-02-2024 10:00", "BUY", 1.0, 1.0),
            ("a", "1-1-2024 1:00", "buy", 0.0, float("nan")),
            ("a", "1-1-2024 1:00", "buy", 0.0, float("nan")),
        ],
    )
    reasons = sorted(r["reason"] for r in quarantine(raw).collect())
    assert reasons == ["bad_time", "missing_time", "missing_time"]
    counts = {r["check"]: r["rows"] for r in fill_quality(raw).collect()}
    assert counts["missing_time"] == 2 and counts["bad_time"] == 1
    assert counts["unpadded_time"] == 2 and counts["side_not_canonical"] == 2
    assert counts["pnl_missing"] == 2 and counts["size_missing_or_zero"] == 2
    # The two last rows differ only in trade_id (made distinct by the builder).
    assert counts["repeated_row"] == 0


def test_exact_repeats_with_nan_count_once(spark):
    row = ("a", "1-1-2024 1:00", "BUY", 5.0, float("nan"), 7)
    raw = builders.fills(spark, [row, row]).withColumn("trade_id", F.lit(1))
    trades = clean_trades(raw).collect()
    assert len(trades) == 1 and trades[0]["closed_pnl"] is None


def test_rows_that_differ_in_any_raw_column_are_kept(spark):
    first = ("a", "AAA", 1.0, 1.0, 5.0, "BUY", "1-1-2024 1:00", 0.0, "Buy", 5.0, "0x00", 7, True, 0.0, 1, 0)
    rows = [first]
    for i, value in enumerate(first):
        other = not value if isinstance(value, bool) else "2-1-2024 1:00" if i == 6 else value + type(value)(1)
        rows += [(*first[:i], other, *first[i + 1:])] + ([(*first[:i], None, *first[i + 1:])] if i != 6 else [])
    # Equal numbers on either side of a null, and zeros and NaN in two spellings.
    rows += [(*first[:4], None, *first[5:]), (*first[:7], -0.0, *first[8:]), (*first[:9], float("nan"), *first[10:])]
    rows += [(*first[:9], -float("nan"), *first[10:])]
    raw = spark.createDataFrame(rows, builders.FILL_SCHEMA)
    assert len(rows) == 36 and clean_trades(raw).count() == raw.distinct().count() == 33
    assert keyed_trades(raw.union(raw)).count() == 33
    assert {r["check"]: r["rows"] for r in fill_quality(raw).collect()}["repeated_row"] == 3


def test_hand_fixture_days(spark):
    trades = clean_trades(builders.fills(spark, builders.HAND_FILLS))
    index = clean_sentiment_index(builders.sentiment(spark, builders.HAND_SENTIMENT)).index
    days = {r["date"]: r for r in sentiment_days(trades, index).collect()}
    assert set(days) == set(builders.HAND_DAYS)
    for d, want in builders.HAND_DAYS.items():
        for k, v in want.items():
            assert close(days[d][k], v), (d, k, days[d][k], v)


def test_hand_fixture_strategies(spark):
    trades = clean_trades(builders.fills(spark, builders.HAND_FILLS))
    index = clean_sentiment_index(builders.sentiment(spark, builders.HAND_SENTIMENT)).index
    detail = strategy_detail(sentiment_days(trades, index)).cache()
    summary = {r["strategy"]: r for r in strategy_summary(detail).collect()}
    c, m = summary["extreme_fear_buy"], summary["sentiment_momentum"]
    assert close(c["final_capital"], 110000) and close(c["sharpe_ratio"], 7.937254)
    assert close(c["max_drawdown"], 0.0)
    assert close(m["final_capital"], 95000) and close(m["sharpe_ratio"], -7.937254)
    assert close(m["max_drawdown"], -5.0)
    ledger = trade_ledger(detail).orderBy("strategy", "date").collect()
    got = [(r["strategy"], r["date"].day, r["action"]) for r in ledger]
    assert got == [
        ("extreme_fear_buy", 1, "BUY"),
        ("extreme_fear_buy", 4, "SELL"),
        ("extreme_fear_buy", 6, "BUY"),
        ("sentiment_momentum", 4, "BUY"),
        ("sentiment_momentum", 6, "SELL"),
    ]


def test_ruin_freezes_the_run(spark):
    rows = [
        (date(2024, 1, 1), 10, "Extreme Fear", 0.0, 100.0, None),
        (date(2024, 1, 2), 80, "Greed", -200.0, 100.0, 70),
        (date(2024, 1, 3), 10, "Extreme Fear", 50.0, 100.0, -70),
        (date(2024, 1, 4), 80, "Greed", 50.0, 100.0, 70),
    ]
    days = spark.createDataFrame(
        rows,
        "date date, value int, classification string, total_pnl double, total_volume double, "
        "sentiment_change int",
    )
    detail = strategy_detail(days).where(F.col("strategy") == "extreme_fear_buy")
    s = strategy_summary(detail).first()
    assert s["ruined"] and close(s["final_capital"], -100000.0)
    assert s["num_trades"] == 2 and s["completed_trades"] == 1
    values = [r["portfolio_value"] for r in detail.orderBy("date").collect()]
    assert values[1:] == [-100000.0, -100000.0, -100000.0]


def test_sentiment_index_latest_row_wins_and_rejects(spark):
    raw = builders.sentiment(
        spark,
        [
            ("2024-01-01", 20, "Extreme Fear"),
            ("2024-01-01", 20, "Extreme Fear"),
            ("2024-01-02", 30, "Fear"),
            ("2024-01-02", 60, "Greed"),
            ("2024-1-3", 40, "Fear"),
            ("2024-01-04", 101, "Extreme Greed"),
        ],
    )
    load = clean_sentiment_index(raw)
    idx = {r["date"]: (r["value"], r["classification"]) for r in load.index.collect()}
    assert idx == {date(2024, 1, 1): (20, "Extreme Fear"), date(2024, 1, 2): (60, "Greed")}
    assert sorted(r["reason"] for r in load.rejected.collect()) == ["bad_date", "value_out_of_range"]
    stats = load.date_stats.first()
    assert stats["repeated_dates"] == 2 and stats["corrected_dates"] == 1
    batch = builders.sentiment(spark, [("2024-01-02", 10, "Extreme Fear"), ("2024-01-05", 50, "Neutral")])
    once = upsert_sentiment_index(load.index, batch).index
    twice = upsert_sentiment_index(once, batch).index
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r["date"]: r["value"] for r in once.collect()}[date(2024, 1, 2)] == 10


def test_account_profiles_need_ten_pnl_records(spark):
    rows = [("nine", f"{d}-1-2024 1:00", "BUY", 1.0, 1.0) for d in range(1, 10)]
    rows += [("ten", f"{d}-1-2024 1:00", "SELL", 1.0, 1.0) for d in range(1, 11)]
    rows += [("ten", "11-1-2024 1:00", "SELL", 1.0, None)]
    trades = clean_trades(builders.fills(spark, rows))
    index = clean_sentiment_index(builders.sentiment(spark, [("2024-01-01", 50, "Neutral")])).index
    prof = account_profiles(enrich_trades(trades, index)).collect()
    assert [r["account"] for r in prof] == ["ten"]
    assert prof[0]["num_trades"] == 10 and close(prof[0]["avg_sentiment"], 50.0)


def test_bands_and_score_flags(spark):
    scores = [24, 25, 44, 45, 54, 55, 74, 75]
    df = spark.createDataFrame([(float(s),) for s in scores], "s double")
    bands = [r[0] for r in df.select(analysis_band("s")).collect()]
    assert bands == ["Extreme Fear", "Fear", "Fear", "Neutral", "Neutral", "Greed", "Greed", "Extreme Greed"]
    flags = df.select(*[e.alias(n) for n, e in score_flags("s").items()]).collect()
    assert [tuple(r) for r in flags][3] == (0, 0, 0, 0)
    assert [tuple(r) for r in flags][7] == (0, 0, 0, 1)


def test_pearson_pairwise_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 5.0), (None, 9.0), (7.0, None), (4.0, 3.0)], "x double, y double")
    assert close(df.agg(pearson("x", "y")).first()[0], 0.327327)
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    assert const.agg(pearson("x", "y")).first()[0] is None


def test_ttest_fixture(spark):
    days = spark.createDataFrame(
        [("Extreme Fear", 1.0), ("Extreme Fear", 3.0), ("Extreme Greed", 4.0), ("Extreme Greed", 6.0)],
        "classification string, total_pnl double",
    )
    r = regimes.regime_ttest(days).first()
    assert close(r["t_stat"], -2.121320) and r["df"] == 2 and close(r["p_value"], 0.167950)
    df = spark.createDataFrame([(1.0, 1), (2.0, 2)], "t double, d long")
    p = [r[0] for r in df.select(student_t_two_sided_p("t", "d")).collect()]
    # Closed forms: 1 df -> 1 - 2 atan(t) / pi; 2 df -> 1 - t / sqrt(2 + t^2).
    assert close(p[0], 1 - 2 * math.atan(1.0) / math.pi) and close(p[1], 1 - 2.0 / math.sqrt(6.0))


def test_auc_fixture_and_ties(spark):
    preds = spark.createDataFrame(
        [("m", 1, 1, 0.9), ("m", 1, 1, 0.6), ("m", 0, 1, 0.6), ("m", 1, 0, 0.5), ("m", 0, 0, 0.2)],
        "model string, label int, prediction int, probability double",
    )
    assert close(ev.roc_auc(preds).first()["roc_auc"], 0.75)
    one = preds.where("label = 1")
    assert ev.roc_auc(one).first()["roc_auc"] is None
    curve = ev.roc_curve(preds).orderBy(F.desc("threshold")).collect()
    assert curve[0]["threshold"] == float("inf") and curve[-1]["fpr"] == 1.0 and curve[-1]["tpr"] == 1.0


def test_stratified_split_sizes(spark):
    rows = [(date(2020, 1, 1 + i % 28).replace(month=1 + i // 28), 1 if i % 3 else 0) for i in range(101)]
    df = spark.createDataFrame(rows, "date date, profitable_day int")
    split = stratified_split(df).groupBy("split", "profitable_day").count().collect()
    counts = {(r["split"], r["profitable_day"]): r["count"] for r in split}
    assert counts[("test", 0)] + counts[("test", 1)] == 21
    # 34 zeros and 67 ones: shares 7.07 and 13.93, the leftover goes to class 1.
    assert counts[("test", 0)] == 7 and counts[("test", 1)] == 14
    again = stratified_split(df).where("split = 'test'").select("date").collect()
    first = stratified_split(df.repartition(5)).where("split = 'test'").select("date").collect()
    assert sorted(again) == sorted(first)


def test_sequences_and_chronological_split(spark):
    def days(n):
        return spark.createDataFrame(
            [(date.fromordinal(730000 + i), i, 1.0, 2.0, 3.0, 4.0, 5.0, i % 2) for i in range(n)],
            "date date, sentiment_numeric int, num_trades double, total_volume double, "
            "avg_trade_size double, buy_percentage double, sentiment_ma_7 double, profitable_day int",
        )

    seqs = sequences(days(60)).orderBy("date").collect()
    assert len(seqs) == 50
    first = seqs[0]["features"]
    assert [row[0] for row in first] == [float(i) for i in range(10)]
    split = chronological_split(sequences(days(60))).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in split} == {"train": 32, "validation": 8, "test": 10}
    assert chronological_split(sequences(days(59))).count() == 0


def test_pnl_by_regime_rounds_share_first(spark):
    days = spark.createDataFrame(
        [("Fear", 1.0, 1), ("Fear", -1.0, 0), ("Fear", 2.0, 1)],
        "classification string, total_pnl double, profitable_day int",
    )
    r = regimes.pnl_by_regime(days).first()
    assert r["win_rate"] == 67.0 and r["median_pnl"] == 1.0 and r["days"] == 3


def test_exact_quantile_matches_numpy_with_ties(spark):
    import numpy as np

    from moodlens.operators.quantiles import exact_median, exact_quantile

    rng = np.random.default_rng(8)
    values = np.concatenate([rng.normal(0, 1, 3001), np.full(1500, 0.25), [None] * 5])
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "x double")
    clean = np.array([v for v in values if v is not None], dtype=float)
    for p in (0.0, 0.25, 0.5, 0.9, 1.0):
        assert math.isclose(exact_quantile(df, "x", p), float(np.quantile(clean, p)), rel_tol=1e-12)
    assert exact_median(df.where("x is null"), "x") is None
    even = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    assert exact_median(even, "x") == 2.5


def test_day_table_does_not_depend_on_partitioning(spark, data_root):
    import os

    from moodlens.plans import inputs

    data_dir = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "19"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = inputs.days(spark, data_dir).orderBy("date").collect()
            results.append(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    a, b = results
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        assert ra["date"] == rb["date"] and ra["profitable_day"] == rb["profitable_day"]
        assert ra["total_pnl"] == rb["total_pnl"]
        for k in ("avg_pnl", "std_pnl", "total_volume", "sentiment_ma_7", "pnl_ma_7"):
            assert close(ra[k], rb[k], 1e-9), k


def test_group_quantiles_match_numpy_for_small_large_and_tied_groups(spark):
    import numpy as np

    from moodlens.operators import quantiles

    rng = np.random.default_rng(12)
    rows = [("a", float(v)) for v in rng.normal(0, 1, 2000)]
    rows += [("b", float(v)) for v in np.concatenate([rng.uniform(0, 1, 700), np.full(600, 0.5)])]
    rows += [("c", float(v)) for v in rng.normal(5, 2, 30)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = quantiles.exact_group_quantiles(df, "g", "x", [0.25, 0.5, 0.75])
    for g in ("a", "b", "c"):
        x = np.array([v for k, v in rows if k == g])
        n, qs = got[g]
        assert n == len(x)
        for q, p in zip(qs, [0.25, 0.5, 0.75]):
            assert math.isclose(q, float(np.quantile(x, p)), rel_tol=1e-12, abs_tol=1e-12)


def test_time_text_with_a_final_newline_is_invalid(spark):
    from moodlens.functions.timeparse import is_padded_time, parse_day_first_time

    df = spark.createDataFrame([("09-01-2023 07:36",), ("09-01-2023 07:36\n",)], "t string")
    rows = df.select(parse_day_first_time("t").isNotNull().alias("valid"), is_padded_time("t").alias("padded")).collect()
    assert [(r.valid, r.padded) for r in rows] == [(True, True), (False, False)]


def test_repeated_merge_changes_nothing_and_still_refreshes_its_days(spark, tmp_path):
    from builders import fills

    from moodlens.operators.incremental import merge_fill_export, refresh_daily_table
    from moodlens.sources.versions import VersionedTable

    table, bad, daily = (str(tmp_path / name) for name in ("trades", "bad", "daily"))
    export = fills(spark, [("a", "09-01-2023 07:36", "BUY", 10.0, 1.0), ("b", "10-01-2023 07:36", "SELL", 5.0, 2.0),
                           ("a", "N/A", "BUY", 1.0, 1.0), ("a", None, "BUY", 1.0, 1.0)])
    merge_fill_export(spark, table, export, bad)  # stopped before its days were refreshed
    again = merge_fill_export(spark, table, export, bad)
    assert again.added.count() == 0
    assert spark.read.parquet(table).count() == 2 and spark.read.parquet(bad).count() == 2
    refresh_daily_table(spark, spark.read.parquet(table), again.touched_dates, VersionedTable(spark, daily))
    assert VersionedTable(spark, daily).read().count() == 2
