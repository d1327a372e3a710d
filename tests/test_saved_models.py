"""Saved models score the same in another application, and new files lead to new results."""

import os
import shutil
import subprocess
import sys
from moodlens.plans import inputs

COLUMNS = [
    "scenario_id", "sentiment_value", "num_trades", "total_volume", "avg_trade_size", "buy_percentage",
    "sentiment_ma_7", "sentiment_ma_30", "sentiment_change", "pnl_volatility",
]
SCORE = """
import sys
from pyspark.sql import SparkSession
from moodlens.operators.classify import score_with_all
from moodlens.operators.models import load_models
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
folder = sys.argv[1]
score_with_all(load_models(spark, folder + "/models"), spark.read.parquet(folder + "/scenarios")).write.parquet(folder + "/scores")
"""


def test_the_stamp_of_the_raw_tables_follows_their_files(spark, data_root, tmp_path):
    for name in (inputs.SENTIMENT_TABLE, inputs.FILLS_TABLE):
        source = inputs.table_path(os.path.join(data_root, "sf0.001"), name)
        os.makedirs(f"{tmp_path}/{name}.parquet")
        shutil.copy(source, f"{tmp_path}/{name}.parquet/a.parquet")
    first = inputs.state(spark, str(tmp_path))
    assert first == inputs.state(spark, str(tmp_path))
    shutil.copy(f"{tmp_path}/{inputs.FILLS_TABLE}.parquet/a.parquet", f"{tmp_path}/{inputs.FILLS_TABLE}.parquet/b.parquet")
    assert first != inputs.state(spark, str(tmp_path))
