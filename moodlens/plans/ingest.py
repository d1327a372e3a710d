"""Loading jobs: the clean index, the trade table, the quarantine and data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlens.operators.regimes import band_audit, value_counts
from moodlens.plans import inputs
from moodlens.plans.inputs import INDEX_CTE_SQL, TRADES_CTE_SQL, with_ctes
from moodlens.session import fresh_folder
from moodlens.sources.fills import (
    TRADE_COLUMNS,
    fill_quality,
    keyed_trades,
    quarantine,
    read_trade_table,
    write_trade_table,
)
from moodlens.sources.sentiment import clean_sentiment_index, write_sentiment_index


def load_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the published index, write it with its rejects and date counts, read it back."""
    load = clean_sentiment_index(inputs.raw_sentiment(spark, data_dir))
    paths = write_sentiment_index(load, fresh_folder(spark, "sentiment-index"))
    return spark.read.parquet(paths["index"]).select("date", "value", "classification")


def load_trade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trade table by trade day and the quarantine; return the loaded trades."""
    raw = inputs.raw_fills(spark, data_dir)
    folder = fresh_folder(spark, "trade-history")
    write_trade_table(keyed_trades(raw), f"{folder}/trades")
    quarantine(raw).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return read_trade_table(spark, f"{folder}/trades").select(*TRADE_COLUMNS)


def quarantined_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fills whose time is missing or invalid, with the reason."""
    return quarantine(inputs.raw_fills(spark, data_dir))


def fill_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each data check of the fill export."""
    return fill_quality(inputs.raw_fills(spark, data_dir))


def sentiment_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published band against the analysis band of each clean index row."""
    return band_audit(inputs.index(spark, data_dir))


def regime_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published days per band over the whole clean index."""
    return value_counts(inputs.index(spark, data_dir), "classification", "days")


def side_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades per exact side text; null sides left out."""
    return value_counts(inputs.trades(spark, data_dir), "side", "trades")


LOAD_SENTIMENT_INDEX_SQL = with_ctes(
    INDEX_CTE_SQL, select="SELECT date, value, classification FROM idx"
)

LOAD_TRADE_HISTORY_SQL = with_ctes(
    TRADES_CTE_SQL,
    select="""
SELECT account, ts, date, coin, side, direction, size_usd, closed_pnl, fee, order_id, trade_id
FROM trades""",
)

QUARANTINED_FILLS_SQL = r"""
SELECT account, timestamp_ist, order_id, trade_id,
       CASE WHEN timestamp_ist IS NULL OR regexp_full_match(timestamp_ist, '\s*')
            THEN 'missing_time' ELSE 'bad_time' END AS reason
FROM trade_fills
WHERE NOT coalesce(regexp_full_match(timestamp_ist, '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}')
                   AND try_strptime(timestamp_ist, '%d-%m-%Y %H:%M') IS NOT NULL, false)
"""

FILL_QUALITY_REPORT_SQL = r"""
WITH flags AS (
    SELECT timestamp_ist IS NULL OR regexp_full_match(timestamp_ist, '\s*') AS blank,
           coalesce(regexp_full_match(timestamp_ist, '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}')
                    AND try_strptime(timestamp_ist, '%d-%m-%Y %H:%M') IS NOT NULL, false) AS valid,
           coalesce(regexp_full_match(timestamp_ist, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}'), false) AS padded,
           side, closed_pnl, size_usd
    FROM trade_fills
),
total AS (SELECT count(*) AS n FROM trade_fills),
checks AS (
    SELECT 'missing_time' AS "check", count(*) FILTER (WHERE blank) AS rows FROM flags
    UNION ALL SELECT 'bad_time', count(*) FILTER (WHERE NOT blank AND NOT valid) FROM flags
    UNION ALL SELECT 'unpadded_time', count(*) FILTER (WHERE valid AND NOT padded) FROM flags
    UNION ALL SELECT 'side_not_canonical',
                     count(*) FILTER (WHERE NOT coalesce(side IN ('BUY', 'SELL'), false)) FROM flags
    UNION ALL SELECT 'pnl_missing', count(*) FILTER (WHERE closed_pnl IS NULL OR isnan(closed_pnl))
              FROM flags
    UNION ALL SELECT 'size_missing_or_zero',
                     count(*) FILTER (WHERE size_usd IS NULL OR isnan(size_usd) OR size_usd = 0)
              FROM flags
    UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM trade_fills)
                     - (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_fills))
)
SELECT "check", CAST(rows AS BIGINT) AS rows, CAST(rows AS DOUBLE) / (SELECT n FROM total) AS share
FROM checks
"""

SENTIMENT_BAND_AUDIT_SQL = with_ctes(
    INDEX_CTE_SQL,
    select="""
SELECT date, value, classification,
       CASE WHEN value < 25 THEN 'Extreme Fear' WHEN value < 45 THEN 'Fear'
            WHEN value < 55 THEN 'Neutral' WHEN value < 75 THEN 'Greed'
            ELSE 'Extreme Greed' END AS analysis_band,
       coalesce(classification = (CASE WHEN value < 25 THEN 'Extreme Fear' WHEN value < 45 THEN 'Fear'
            WHEN value < 55 THEN 'Neutral' WHEN value < 75 THEN 'Greed'
            ELSE 'Extreme Greed' END), false) AS agrees
FROM idx""",
)

REGIME_DISTRIBUTION_SQL = with_ctes(
    INDEX_CTE_SQL,
    select="""
SELECT classification, CAST(count(*) AS BIGINT) AS days,
       count(*) / sum(count(*)) OVER () AS share
FROM idx WHERE classification IS NOT NULL GROUP BY classification""",
)

SIDE_DISTRIBUTION_SQL = with_ctes(
    TRADES_CTE_SQL,
    select="""
SELECT side, CAST(count(*) AS BIGINT) AS trades, count(*) / sum(count(*)) OVER () AS share
FROM trades WHERE side IS NOT NULL GROUP BY side""",
)
