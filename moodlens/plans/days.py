"""Day-level and account-level jobs: daily metrics, day features, enriched trades,
account profiles and per-account day series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.operators.combine import side_by_side
from moodlens.operators.daily import (
    DAY_FEATURE_COLUMNS,
    account_day_features as account_day_features_op,
    account_profiles as account_profiles_op,
    daily_metrics,
    enrich_trades,
)
from moodlens.operators.prepare import ACCOUNT_SEQUENCE_FEATURES, day_feature_matrix as matrix_op
from moodlens.operators.prepare import sequences
from moodlens.operators.regimes import latest_days, regime_slice, sentiment_pnl_series as series_op
from moodlens.plans import inputs
from moodlens.plans.inputs import (
    DAILY_CTE_SQL,
    DAYS_SQL_PREFIX,
    INDEX_CTE_SQL,
    TRADES_CTE_SQL,
    with_ctes,
)
from moodlens.session import MAX_DAY_ROWS, bounded_broadcast, fresh_folder

# Relative standard error target of the distinct-account sketches (log2 of K).
SKETCH_LG_K = 14
# Rank accuracy of the approximate quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
PNL_QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def daily_trade_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trade day: profit, activity, accounts and buying of all accounts."""
    return daily_metrics(inputs.trades(spark, data_dir))


def sentiment_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined day table with features, written as a table and read back."""
    folder = fresh_folder(spark, "day-features")
    inputs.days(spark, data_dir).select(*DAY_FEATURE_COLUMNS).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def enriched_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade with its profit flag and its day's score and band."""
    return enrich_trades(inputs.trades(spark, data_dir), inputs.index(spark, data_dir))


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active account (at least ten PnL records): profit, activity, mood, buying."""
    enriched = enrich_trades(inputs.trades(spark, data_dir), inputs.index(spark, data_dir))
    return account_profiles_op(enriched)


def account_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and trading day with an index row: metrics and own windows."""
    return account_day_features_op(inputs.trades(spark, data_dir), inputs.index(spark, data_dir))


def account_regime_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and band: trading days, mean and total daily PnL, win rate."""
    adf = account_day_features_op(inputs.trades(spark, data_dir), inputs.index(spark, data_dir))
    return (
        adf.where(F.col("classification").isNotNull())
        .groupBy("account", "classification")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("total_pnl").alias("mean_pnl"),
            F.sum("total_pnl").alias("total_pnl"),
            (F.avg("profitable_day") * 100.0).alias("win_rate"),
        )
    )


def account_day_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-row feature sequences and labels within each account's own day series."""
    adf = account_day_features_op(inputs.trades(spark, data_dir), inputs.index(spark, data_dir))
    seqs = sequences(adf, cols=ACCOUNT_SEQUENCE_FEATURES, length=10, by=("account",))
    return seqs.select("account", "date", "label", "features")


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined days and their range beside trade and trader counts of all trades."""
    trades = inputs.trades(spark, data_dir)
    days = daily_metrics(trades).join(
        bounded_broadcast(inputs.index(spark, data_dir).select("date"), MAX_DAY_ROWS), "date"
    )
    day_part = days.agg(
        F.count(F.lit(1)).alias("joined_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    trade_part = trades.agg(
        F.count(F.lit(1)).alias("total_trades"),
        F.count_distinct("account").alias("unique_traders"),
    )
    return side_by_side(day_part, trade_part)


def day_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen model features (missing as 0) and the label of each day."""
    return matrix_op(inputs.days(spark, data_dir))


def latest_days_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most recent joined days."""
    return latest_days(inputs.days(spark, data_dir), 20)


def sentiment_pnl_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-ordered score and PnL with a Profit/Loss marker."""
    return series_op(inputs.days(spark, data_dir))


def extreme_regime_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PnL of the Extreme Fear and Extreme Greed days."""
    return regime_slice(inputs.days(spark, data_dir))


def approx_daily_unique_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accounts per trade day from mergeable HLL sketches.

    Each task builds one small sketch per day and the sketches merge in the
    final aggregation, so no (day, account) pairs are shuffled.  Below a few
    thousand accounts the sketch still holds every hashed account and its
    estimate is exact.
    """
    trades = inputs.trades(spark, data_dir)
    sketch = F.hll_sketch_agg("account", SKETCH_LG_K)
    return trades.groupBy("date").agg(
        F.hll_sketch_estimate(sketch).cast("long").alias("approx_accounts")
    )


def approx_trade_pnl_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1%, 25%, 50%, 75% and 99% points of per-fill PnL by band."""
    enriched = enrich_trades(inputs.trades(spark, data_dir), inputs.index(spark, data_dir))
    vals = enriched.where(F.col("classification").isNotNull() & F.col("closed_pnl").isNotNull())
    agg = vals.groupBy("classification").agg(
        F.percentile_approx("closed_pnl", PNL_QUANTILES, QUANTILE_ACCURACY).alias("q"),
        F.count(F.lit(1)).alias("n"),
    )
    ps = F.array(*[F.lit(p) for p in PNL_QUANTILES])
    return agg.select(
        "classification", "n", F.inline(F.arrays_zip(ps.alias("p"), F.col("q").alias("value")))
    ).select("classification", "p", "value", "n")


DAILY_TRADE_METRICS_SQL = with_ctes(TRADES_CTE_SQL, DAILY_CTE_SQL, select="SELECT * FROM daily")

SENTIMENT_DAY_FEATURES_SQL = with_ctes(*DAYS_SQL_PREFIX, select="SELECT * FROM days")

ENRICHED_TRADES_SQL = with_ctes(
    TRADES_CTE_SQL,
    INDEX_CTE_SQL,
    select="""
SELECT t.account, t.ts, t.date, t.side, t.size_usd, t.closed_pnl,
       CAST(coalesce(t.closed_pnl > 0, false) AS INTEGER) AS profitable_trade,
       i.value, i.classification
FROM trades t LEFT JOIN idx i USING (date)""",
)

ACCOUNT_PROFILES_SQL = with_ctes(
    TRADES_CTE_SQL,
    INDEX_CTE_SQL,
    select="""
SELECT t.account,
       coalesce(CAST(sum(CAST(closed_pnl AS DECIMAL(28,8))) AS DOUBLE), 0) AS total_pnl,
       avg(closed_pnl) AS avg_pnl, stddev_samp(closed_pnl) AS pnl_std,
       CAST(count(closed_pnl) AS BIGINT) AS num_trades,
       coalesce(sum(size_usd), 0) AS total_volume, avg(size_usd) AS avg_trade_size,
       avg(i.value) AS avg_sentiment,
       CAST(count(*) FILTER (WHERE side = 'BUY') AS DOUBLE) / count(*) * 100 AS buy_percentage
FROM trades t LEFT JOIN idx i USING (date)
GROUP BY t.account HAVING count(closed_pnl) >= 10""",
)

ACCOUNT_DAY_CTE_SQL = r"""
acct_daily AS (
    SELECT account, date,
           coalesce(CAST(sum(CAST(closed_pnl AS DECIMAL(28,8))) AS DOUBLE), 0) AS total_pnl,
           CAST(count(closed_pnl) AS BIGINT) AS num_trades,
           coalesce(sum(size_usd), 0) AS total_volume,
           CAST(count(*) FILTER (WHERE side = 'BUY') AS DOUBLE) / count(*) * 100 AS buy_percentage
    FROM trades GROUP BY account, date
),
acct_days AS (
    SELECT a.account, a.date, a.total_pnl, a.num_trades, a.total_volume, a.buy_percentage,
           i.value, i.classification,
           CAST(a.total_pnl > 0 AS INTEGER) AS profitable_day,
           avg(i.value) OVER w7 AS sentiment_ma_7,
           avg(a.total_pnl) OVER w7 AS pnl_ma_7,
           CAST(i.value - lag(i.value) OVER (PARTITION BY a.account ORDER BY a.date) AS INTEGER)
               AS sentiment_change
    FROM acct_daily a JOIN idx i USING (date)
    WINDOW w7 AS (PARTITION BY a.account ORDER BY a.date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)"""

ACCOUNT_DAY_FEATURES_SQL = with_ctes(
    TRADES_CTE_SQL, INDEX_CTE_SQL, ACCOUNT_DAY_CTE_SQL, select="SELECT * FROM acct_days"
)

ACCOUNT_REGIME_PERFORMANCE_SQL = with_ctes(
    TRADES_CTE_SQL,
    INDEX_CTE_SQL,
    ACCOUNT_DAY_CTE_SQL,
    select="""
SELECT account, classification, CAST(count(*) AS BIGINT) AS days,
       avg(total_pnl) AS mean_pnl, sum(total_pnl) AS total_pnl,
       avg(profitable_day) * 100 AS win_rate
FROM acct_days WHERE classification IS NOT NULL GROUP BY account, classification""",
)

DATASET_OVERVIEW_SQL = with_ctes(
    *DAYS_SQL_PREFIX,
    select="""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM days) AS joined_days,
       (SELECT min(date) FROM days) AS first_date,
       (SELECT max(date) FROM days) AS last_date,
       (SELECT CAST(count(*) AS BIGINT) FROM trades) AS total_trades,
       (SELECT CAST(count(DISTINCT account) AS BIGINT) FROM trades) AS unique_traders""",
)

DAY_FEATURE_MATRIX_SQL = with_ctes(
    *DAYS_SQL_PREFIX,
    select="""
SELECT date,
       [coalesce(CAST(sentiment_numeric AS DOUBLE), 0), coalesce(CAST(is_extreme_fear AS DOUBLE), 0),
        coalesce(CAST(is_fear AS DOUBLE), 0), coalesce(CAST(is_greed AS DOUBLE), 0),
        coalesce(CAST(is_extreme_greed AS DOUBLE), 0), coalesce(CAST(num_trades AS DOUBLE), 0),
        coalesce(total_volume, 0), coalesce(avg_trade_size, 0), coalesce(buy_percentage, 0),
        coalesce(sentiment_ma_7, 0), coalesce(sentiment_ma_30, 0),
        coalesce(CAST(sentiment_change AS DOUBLE), 0), coalesce(pnl_volatility, 0)] AS features,
       profitable_day AS label
FROM days""",
)

LATEST_DAYS_PREVIEW_SQL = with_ctes(
    *DAYS_SQL_PREFIX,
    select="""
SELECT date, value, classification, total_pnl, num_trades, total_volume, profitable_day
FROM days ORDER BY date DESC LIMIT 20""",
)

SENTIMENT_PNL_SERIES_SQL = with_ctes(
    *DAYS_SQL_PREFIX,
    select="""
SELECT date, value, total_pnl, CASE WHEN total_pnl > 0 THEN 'Profit' ELSE 'Loss' END AS outcome
FROM days ORDER BY date""",
)

EXTREME_REGIME_DAYS_SQL = with_ctes(
    *DAYS_SQL_PREFIX,
    select="""
SELECT date, classification, total_pnl FROM days
WHERE classification IN ('Extreme Fear', 'Extreme Greed')""",
)

ACCOUNT_DAY_SEQUENCES_SQL = with_ctes(
    TRADES_CTE_SQL,
    INDEX_CTE_SQL,
    ACCOUNT_DAY_CTE_SQL,
    """
numbered AS (
    SELECT account, date, profitable_day AS label,
           row_number() OVER (PARTITION BY account ORDER BY date) AS rn,
           [coalesce(CAST(value AS DOUBLE), 0), coalesce(CAST(num_trades AS DOUBLE), 0),
            coalesce(total_volume, 0), coalesce(buy_percentage, 0), coalesce(sentiment_ma_7, 0)] AS f
    FROM acct_days
)""",
    select="""
SELECT a.account, a.date, a.label, list(b.f ORDER BY b.rn) AS features
FROM numbered a JOIN numbered b ON a.account = b.account AND b.rn BETWEEN a.rn - 10 AND a.rn - 1
WHERE a.rn > 10
GROUP BY a.account, a.date, a.label""",
)
