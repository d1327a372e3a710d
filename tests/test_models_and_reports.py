"""Model, scoring and report behaviour on small tables built in the tests."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

import oracle
from moodlens.operators.evaluation import leaderboard
from moodlens.operators.report import RUN_STAMP_FORMAT, executive_summary, export_tables
from moodlens.plans import inputs, reporting
from moodlens.session import checkpoint_root


def planted_days(spark, n=2000, seed=42):
    """Made-up day rows whose label is the score above 50, with 5% of labels flipped."""
    rng = np.random.default_rng(seed)
    score = rng.integers(0, 101, n)
    label = (score > 50).astype(int)
    flip = rng.random(n) < 0.05
    label[flip] = 1 - label[flip]
    bands = np.select(
        [score < 25, score < 45, score < 55, score < 75],
        ["Extreme Fear", "Fear", "Neutral", "Greed"],
        "Extreme Greed",
    )
    pdf = pd.DataFrame(
        {
            "date": [date.fromordinal(700000 + i) for i in range(n)],
            "profitable_day": label,
            "sentiment_numeric": score,
            "is_extreme_fear": (bands == "Extreme Fear").astype(int),
            "is_fear": (bands == "Fear").astype(int),
            "is_greed": (bands == "Greed").astype(int),
            "is_extreme_greed": (bands == "Extreme Greed").astype(int),
            "num_trades": rng.integers(1, 500, n),
            "total_volume": rng.uniform(0, 1e6, n),
            "avg_trade_size": rng.uniform(0, 1e4, n),
            "buy_percentage": rng.uniform(0, 100, n),
            "sentiment_ma_7": score + rng.normal(0, 15, n),
            "sentiment_ma_30": rng.uniform(0, 100, n),
            "sentiment_change": rng.integers(-30, 30, n),
            "pnl_volatility": rng.uniform(0, 100, n),
        }
    )
    return spark.createDataFrame(pdf)


def test_export_reads_back_and_names_the_run(spark):
    days = planted_days(spark, n=50).withColumn("total_pnl", F.lit(1.0))
    run = datetime(2026, 5, 4, 3, 2, 1)
    root = f"{checkpoint_root(spark)}/moodlens/test-exports"
    manifest = export_tables(spark, {"executive_summary": executive_summary(days, run)}, root, run)
    row = manifest.first()
    assert row["table_name"] == "executive_summary" and row["row_count"] == 1
    assert row["path"].rstrip("/").endswith(f"{run.strftime(RUN_STAMP_FORMAT)}/executive_summary")
    assert run.strftime(RUN_STAMP_FORMAT) == "20260504_030201"


def test_executive_summary_matches_sql(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    actual = reporting.executive_summary(spark, data_dir).toPandas()
    expected = oracle.run_sql(data_dir, reporting.EXECUTIVE_SUMMARY_SQL)
    cols = list(expected.columns)
    oracle.assert_same_rows(actual[cols], expected, cols)
    assert actual["generated_at"].notna().all()
