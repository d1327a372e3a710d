"""Small input tables built inside the tests.

All rows here are made up for the tests; accounts, hashes and prices are
placeholders, not real trading data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

FILL_SCHEMA = (
    "account string, coin string, execution_price double, size_tokens double, size_usd double, "
    "side string, timestamp_ist string, start_position double, direction string, closed_pnl double, "
    "transaction_hash string, order_id bigint, crossed boolean, fee double, trade_id bigint, timestamp bigint"
)

SENTIMENT_SCHEMA = "date string, value int, classification string, timestamp bigint"


def fills(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Fill rows from (account, timestamp_ist, side, size_usd, closed_pnl[, order_id]) tuples."""
    full = []
    for i, r in enumerate(rows):
        account, ts, side, size, pnl = r[:5]
        order_id = r[5] if len(r) > 5 else i
        full.append(
            (account, "AAA", 1.0, 1.0, size, side, ts, 0.0, "Buy", pnl, "0x00", order_id, True, 0.0, i, 0)
        )
    return spark.createDataFrame(full, FILL_SCHEMA)


def sentiment(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Index rows from (date, value, classification) tuples, with file positions."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(d, v, c, 0) for d, v, c in rows], SENTIMENT_SCHEMA)
    return df.withColumn("_file", F.lit("part-0")).withColumn("_row", F.monotonically_increasing_id())


# The worked example: a sentiment day without trades, a trade without sentiment,
# an unpadded time, a lower-case and a missing side, missing PnL, a change of
# exactly +10 and a position left open.
HAND_SENTIMENT = [
    ("2024-01-01", 20, "Extreme Fear"),
    ("2024-01-02", 30, "Fear"),
    ("2024-01-03", 50, "Neutral"),
    ("2024-01-04", 60, "Greed"),
    ("2024-01-05", 80, "Extreme Greed"),
    ("2024-01-06", 24, "Extreme Fear"),
]

HAND_FILLS = [
    ("a", "01-01-2024 00:05", "BUY", 100.0, 10.0),
    ("b", "01-01-2024 23:59", "SELL", 300.0, -4.0),
    ("a", "2-1-2024 9:30", "buy", 200.0, 0.0),
    ("a", "04-01-2024 10:00", "SELL", 600.0, 100.0),
    ("b", "04-01-2024 11:00", "BUY", 400.0, None),
    ("b", "05-01-2024 12:00", None, 50.0, None),
    ("a", "06-01-2024 08:00", "SELL", 500.0, -25.0),
    ("c", "07-01-2024 08:00", "BUY", 10.0, 1.0),
]

HAND_DAYS = {
    date(2024, 1, 1): dict(total_pnl=6, avg_pnl=3, std_pnl=9.899495, num_trades=2, total_volume=400,
                           unique_accounts=2, buy_percentage=50, sentiment_ma_7=20, sentiment_change=None),
    date(2024, 1, 2): dict(total_pnl=0, avg_pnl=0, std_pnl=None, num_trades=1, total_volume=200,
                           unique_accounts=1, buy_percentage=0, sentiment_ma_7=25, sentiment_change=10),
    date(2024, 1, 4): dict(total_pnl=100, avg_pnl=100, std_pnl=None, num_trades=1, total_volume=1000,
                           unique_accounts=2, buy_percentage=50, sentiment_ma_7=36.666667, sentiment_change=30),
    date(2024, 1, 5): dict(total_pnl=0, avg_pnl=None, std_pnl=None, num_trades=0, total_volume=50,
                           unique_accounts=1, buy_percentage=0, sentiment_ma_7=47.5, sentiment_change=20),
    date(2024, 1, 6): dict(total_pnl=-25, avg_pnl=-25, std_pnl=None, num_trades=1, total_volume=500,
                           unique_accounts=1, buy_percentage=0, sentiment_ma_7=42.8, sentiment_change=-56),
}
