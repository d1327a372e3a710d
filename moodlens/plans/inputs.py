"""Reading the raw tables of a data folder into the library's logical tables.

A data folder holds one Parquet table per raw input: ``fear_greed`` (the index
as published), ``trade_fills`` (the exchange export) and ``scenarios`` (what-if
inputs).  Jobs read them here and derive everything else with Spark, so their
work grows with the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlens.operators.daily import sentiment_days
from moodlens.session import checkpoint_root, table_state
from moodlens.sources.fills import clean_trades, read_fills
from moodlens.sources.sentiment import clean_sentiment_index, read_sentiment_raw

SENTIMENT_TABLE = "fear_greed"
FILLS_TABLE = "trade_fills"
SCENARIOS_TABLE = "scenarios"


def table_path(data_dir: str, name: str) -> str:
    """Path of a raw table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fill export as delivered."""
    checkpoint_root(spark)
    return read_fills(spark, table_path(data_dir, FILLS_TABLE))


def raw_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published index rows with their file positions."""
    checkpoint_root(spark)
    return read_sentiment_raw(spark, table_path(data_dir, SENTIMENT_TABLE))


def state(spark: SparkSession, data_dir: str) -> tuple:
    """A stamp of both raw tables: results kept under it are of the present files."""
    return data_dir, *(table_state(spark, table_path(data_dir, name)) for name in (SENTIMENT_TABLE, FILLS_TABLE))


def scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The what-if scenarios to score."""
    checkpoint_root(spark)
    return spark.read.parquet(table_path(data_dir, SCENARIOS_TABLE))


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid fills as trades (see :func:`moodlens.sources.fills.clean_trades`)."""
    return clean_trades(raw_fills(spark, data_dir))


def index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean index: one row per date, latest publication wins."""
    return clean_sentiment_index(raw_sentiment(spark, data_dir)).index


def days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined day table with its engineered features."""
    return sentiment_days(trades(spark, data_dir), index(spark, data_dir))


# Reference SQL (DuckDB) for the same logical tables, used by the tests to check
# the jobs.  Each constant is a list of common table expressions; a job's own
# reference SQL appends its final SELECT.

# Trades: distinct raw rows with a valid day-first time, NaN money as null.
TRADES_CTE_SQL = r"""
trades AS (
    SELECT account,
           try_strptime(timestamp_ist, '%d-%m-%Y %H:%M') AS ts,
           CAST(try_strptime(timestamp_ist, '%d-%m-%Y %H:%M') AS DATE) AS date,
           coin, side, direction,
           CASE WHEN isnan(size_usd) THEN NULL ELSE size_usd END AS size_usd,
           CASE WHEN isnan(closed_pnl) THEN NULL ELSE closed_pnl END AS closed_pnl,
           CASE WHEN isnan(fee) THEN NULL ELSE fee END AS fee,
           order_id, trade_id
    FROM (SELECT DISTINCT * FROM trade_fills) f
    WHERE regexp_full_match(timestamp_ist, '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}')
      AND try_strptime(timestamp_ist, '%d-%m-%Y %H:%M') IS NOT NULL
)"""

# Index: valid rows, the latest row of each date in file order.
INDEX_CTE_SQL = r"""
fg_rows AS (
    SELECT *, row_number() OVER () AS file_pos FROM fear_greed
),
fg_valid AS (
    SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, value, classification, file_pos
    FROM fg_rows
    WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
      AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
      AND value IS NOT NULL AND value BETWEEN 0 AND 100
),
idx AS (
    SELECT date, arg_max(value, file_pos) AS value,
           arg_max(classification, file_pos) AS classification
    FROM fg_valid GROUP BY date
)"""

# Daily metrics over all trades.
DAILY_CTE_SQL = r"""
daily AS (
    SELECT date,
           coalesce(CAST(sum(CAST(closed_pnl AS DECIMAL(28,8))) AS DOUBLE), 0) AS total_pnl,
           avg(closed_pnl) AS avg_pnl,
           stddev_samp(closed_pnl) AS std_pnl,
           CAST(count(closed_pnl) AS BIGINT) AS num_trades,
           coalesce(sum(size_usd), 0) AS total_volume,
           avg(size_usd) AS avg_trade_size,
           CAST(count(DISTINCT account) AS BIGINT) AS unique_accounts,
           CAST(count(*) FILTER (WHERE side = 'BUY') AS DOUBLE) / count(*) * 100 AS buy_percentage
    FROM trades GROUP BY date
)"""

# The joined day table with its features.
DAYS_CTE_SQL = r"""
joined AS (
    SELECT d.*, i.value, i.classification FROM daily d JOIN idx i USING (date)
),
days AS (
    SELECT date, total_pnl, avg_pnl, std_pnl, num_trades, total_volume, avg_trade_size,
           unique_accounts, buy_percentage, value, classification,
           CAST(total_pnl > 0 AS INTEGER) AS profitable_day,
           value AS sentiment_numeric,
           CAST(coalesce(classification = 'Extreme Fear', false) AS INTEGER) AS is_extreme_fear,
           CAST(coalesce(classification = 'Fear', false) AS INTEGER) AS is_fear,
           CAST(coalesce(classification = 'Neutral', false) AS INTEGER) AS is_neutral,
           CAST(coalesce(classification = 'Greed', false) AS INTEGER) AS is_greed,
           CAST(coalesce(classification = 'Extreme Greed', false) AS INTEGER) AS is_extreme_greed,
           CASE WHEN num_trades = 0 THEN NULL ELSE total_pnl / num_trades END AS pnl_per_trade,
           CASE WHEN unique_accounts = 0 THEN NULL ELSE total_volume / unique_accounts END
               AS volume_per_account,
           avg(value) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sentiment_ma_7,
           avg(value) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS sentiment_ma_30,
           avg(total_pnl) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS pnl_ma_7,
           CAST(value - lag(value) OVER (ORDER BY date) AS INTEGER) AS sentiment_change,
           coalesce(std_pnl, 0) AS pnl_volatility
    FROM joined
)"""


def with_ctes(*ctes: str, select: str) -> str:
    """A full reference query from common table expressions and a final SELECT."""
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n" + select.strip() + "\n"


DAYS_SQL_PREFIX = (TRADES_CTE_SQL, INDEX_CTE_SQL, DAILY_CTE_SQL, DAYS_CTE_SQL)
