"""Trader jobs: trading costs, persistence of skill, results across regimes, threshold sweeps and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlens.operators import forecast, roundtrips, traders
from moodlens.plans import days, inputs
from moodlens.plans.days import ACCOUNT_DAY_CTE_SQL
from moodlens.plans.inputs import DAILY_CTE_SQL, DAYS_CTE_SQL, INDEX_CTE_SQL, TRADES_CTE_SQL, with_ctes
from moodlens.session import fresh_folder
from moodlens.sources.fills import distinct_valid_fills


def trading_cost_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band and liquidity side: fills, volume, fees and slippage in basis points."""
    fills = distinct_valid_fills(inputs.raw_fills(spark, data_dir), traders.COST_COLUMNS)
    return traders.trading_costs(fills, inputs.index(spark, data_dir))


def trader_skill_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How traders move between profit quintiles from one month to the next."""
    return traders.skill_persistence(inputs.trades(spark, data_dir))


def trader_regime_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trader's mean daily PnL in one band against another, tested over all traders."""
    return traders.regime_contrasts(days.account_regime_performance(spark, data_dir))


def trader_retention_by_start_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether traders who start in greed quit sooner or lose more than those who start in fear."""
    return traders.retention(days.enriched_trades(spark, data_dir))


def sentiment_jump_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traders' buying, volume and success in the week before and after the mood jumps or drops."""
    return traders.jump_response(inputs.days(spark, data_dir), days.account_day_features(spark, data_dir))


def round_trip_returns_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns of tokens bought and sold again, by the bands of both days."""
    fills = distinct_valid_fills(inputs.raw_fills(spark, data_dir), roundtrips.LEG_COLUMNS)
    return roundtrips.round_trip_returns(fills, inputs.index(spark, data_dir))


def trader_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trader's worth day by day, with open positions at market prices."""
    fills = distinct_valid_fills(inputs.raw_fills(spark, data_dir), [*roundtrips.LEG_COLUMNS, "fee"])
    return roundtrips.equity_curve(fills, inputs.index(spark, data_dir))


def strategy_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The momentum rule under 400 pairs of thresholds, on earlier and on later days."""
    return traders.threshold_sweep(days.account_day_features(spark, data_dir).checkpoint())


def account_profit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model on all accounts' earlier ten-day sequences, keep it and score the later ones."""
    return forecast.forecast_profit(days.account_day_sequences(spark, data_dir), fresh_folder(spark, "profit-forecast"))


TRADING_COST_BY_REGIME_SQL = with_ctes(
    INDEX_CTE_SQL,
    r"""
fills AS (
    SELECT coin, crossed, side, CAST(try_strptime(timestamp_ist, '%d-%m-%Y %H:%M') AS DATE) AS date,
           CASE WHEN NOT isnan(execution_price) AND execution_price > 0 AND NOT isnan(size_tokens) AND size_tokens > 0
                THEN execution_price END AS price,
           size_tokens, CASE WHEN NOT isnan(size_usd) THEN size_usd END AS usd, CASE WHEN NOT isnan(fee) THEN fee END AS fee
    FROM (SELECT DISTINCT * FROM trade_fills)
    WHERE regexp_full_match(timestamp_ist, '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}')
      AND try_strptime(timestamp_ist, '%d-%m-%Y %H:%M') IS NOT NULL
)""",
    """
means AS (
    SELECT coin, date, sum(price * size_tokens) / sum(size_tokens) AS p FROM fills WHERE price IS NOT NULL GROUP BY coin, date
)""",
    """
slips AS (
    SELECT f.*, classification,
           CASE WHEN usd > 0 THEN CASE side WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 END * (price - p) / p END AS slip
    FROM fills f JOIN idx USING (date) LEFT JOIN means m ON f.coin = m.coin AND f.date = m.date
    WHERE classification IS NOT NULL
)""",
    select="""
SELECT classification, crossed, CAST(count(*) AS BIGINT) AS fills, coalesce(sum(usd), 0) AS volume,
       10000 * sum(fee) FILTER (WHERE usd > 0) / sum(usd) FILTER (WHERE usd > 0 AND fee IS NOT NULL) AS fee_bps,
       10000 * sum(slip * usd) / sum(usd) FILTER (WHERE slip IS NOT NULL) AS slippage_bps
FROM slips GROUP BY classification, crossed""",
)

TRADER_SKILL_PERSISTENCE_SQL = with_ctes(
    TRADES_CTE_SQL,
    """
active AS (
    SELECT date_trunc('month', date) AS month, account, sum(CAST(closed_pnl AS DECIMAL(28,8))) AS profit
    FROM trades WHERE account IS NOT NULL GROUP BY ALL HAVING count(closed_pnl) >= 10
)""",
    """
ranked AS (
    SELECT month, account, 1 + (5 * (row_number() OVER (PARTITION BY month ORDER BY profit DESC, account) - 1))
           // count(*) OVER (PARTITION BY month) AS quintile
    FROM active
)""",
    """
moves AS (
    SELECT a.quintile, coalesce(b.quintile, 0) AS next_quintile
    FROM ranked a LEFT JOIN ranked b ON a.account = b.account AND b.month = a.month + INTERVAL 1 MONTH
    WHERE a.month < (SELECT date_trunc('month', max(date)) FROM trades)
)""",
    select="""
SELECT CAST(quintile AS INTEGER) AS quintile, CAST(next_quintile AS INTEGER) AS next_quintile,
       CAST(count(*) AS BIGINT) AS account_months, count(*) / sum(count(*)) OVER (PARTITION BY quintile) AS share
FROM moves GROUP BY quintile, next_quintile""",
)

# Without p_value and significant: DuckDB has no Student t distribution.
TRADER_REGIME_CONTRASTS_SQL = with_ctes(
    TRADES_CTE_SQL,
    INDEX_CTE_SQL,
    ACCOUNT_DAY_CTE_SQL,
    """
means AS (
    SELECT account, classification, avg(total_pnl) AS m FROM acct_days WHERE classification IS NOT NULL GROUP BY ALL
)""",
    select="""
SELECT a.classification AS regime_a, b.classification AS regime_b, CAST(count(*) AS BIGINT) AS accounts, avg(a.m - b.m) AS mean_diff,
       CASE WHEN stddev_samp(a.m - b.m) > 0 THEN avg(a.m - b.m) / (stddev_samp(a.m - b.m) / sqrt(count(*))) END AS t_stat,
       CAST(count(*) - 1 AS BIGINT) AS df
FROM means a JOIN means b ON a.account = b.account AND a.classification < b.classification
GROUP BY a.classification, b.classification""",
)

TRADER_RETENTION_BY_START_REGIME_SQL = with_ctes(
    TRADES_CTE_SQL,
    INDEX_CTE_SQL,
    """
tagged AS (
    SELECT account, date, classification, coalesce(closed_pnl, 0) AS pnl
    FROM trades JOIN idx USING (date) WHERE classification IS NOT NULL
)""",
    """
periods AS (
    SELECT account, start, start_regime, unnest(range((latest - start + 1) // 30)) AS period
    FROM (SELECT account, min(date) AS start, arg_min(classification, date) AS start_regime FROM tagged GROUP BY account),
         (SELECT max(date) AS latest FROM tagged)
)""",
    """
results AS (
    SELECT start_regime, p.account, period, sum(pnl) AS profit, bool_or(date - start >= 30 * period) AS active
    FROM periods p JOIN tagged t ON p.account = t.account AND date - start < 30 * (period + 1)
    GROUP BY ALL
)""",
    select="""
SELECT start_regime, CAST(period AS INTEGER) AS period, CAST(count(*) AS BIGINT) AS accounts,
       CAST(count(*) FILTER (WHERE active) AS BIGINT) AS active, count(*) FILTER (WHERE active) / count(*) AS retention,
       avg(profit) AS mean_profit
FROM results GROUP BY start_regime, period""",
)

SENTIMENT_JUMP_RESPONSE_SQL = with_ctes(
    TRADES_CTE_SQL,
    INDEX_CTE_SQL,
    DAILY_CTE_SQL,
    DAYS_CTE_SQL,
    ACCOUNT_DAY_CTE_SQL,
    """
jumps AS (
    SELECT date AS jump, CASE WHEN sentiment_change > 0 THEN 'up' ELSE 'down' END AS direction FROM days WHERE abs(sentiment_change) > 10
)""",
    """
relative AS (SELECT *, avg(total_volume) OVER (PARTITION BY account) AS usual FROM acct_days)""",
    select="""
SELECT direction, CAST(date - jump AS INTEGER) AS day_offset, CAST(count(DISTINCT jump) AS BIGINT) AS jumps,
       CAST(count(*) AS BIGINT) AS trader_days, avg(buy_percentage) AS buy_percentage, 100 * avg(profitable_day) AS win_rate,
       avg(total_volume / usual) FILTER (WHERE usual > 0) AS relative_volume
FROM jumps JOIN relative ON date - jump BETWEEN -7 AND 7 GROUP BY ALL""",
)

# Purchases and sales with a price and a size.
LEGS_CTE_SQL = r"""
legs AS (
    SELECT account, coin, try_strptime(timestamp_ist, '%d-%m-%Y %H:%M') AS ts, trade_id, execution_price AS price, size_tokens,
           CASE WHEN isnan(fee) THEN 0 ELSE coalesce(fee, 0) END AS fee,
           direction IN ('Open Long', 'Close Short', 'Buy', 'Short > Long') AS bought, CAST(size_tokens AS DECIMAL(28,8)) AS tokens
    FROM (SELECT DISTINCT * FROM trade_fills)
    WHERE regexp_full_match(timestamp_ist, '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}')
      AND try_strptime(timestamp_ist, '%d-%m-%Y %H:%M') IS NOT NULL
      AND isfinite(execution_price) AND isfinite(size_tokens) AND size_tokens > 0
      AND direction IN ('Open Long', 'Close Short', 'Buy', 'Short > Long', 'Open Short', 'Close Long', 'Sell', 'Long > Short')
)"""

ROUND_TRIP_RETURNS_BY_REGIME_SQL = with_ctes(
    INDEX_CTE_SQL,
    LEGS_CTE_SQL,
    """
filled AS (
    SELECT l.*, classification, sum(tokens) OVER (
        PARTITION BY account, coin, bought ORDER BY ts, trade_id, price, size_tokens ROWS UNBOUNDED PRECEDING) AS upto
    FROM legs l LEFT JOIN idx ON CAST(ts AS DATE) = idx.date
)""",
    """
pairs AS (
    SELECT CAST(least(b.upto, s.upto) - greatest(b.upto - b.tokens, s.upto - s.tokens) AS DOUBLE) AS tokens, b.ts <= s.ts AS long,
           b.price AS paid, s.price AS got, b.classification AS buy_regime, s.classification AS sale_regime, abs(epoch(s.ts) - epoch(b.ts)) / 86400 AS days
    FROM filled b JOIN filled s ON b.account = s.account AND b.coin = s.coin AND b.bought AND NOT s.bought
     AND b.upto - b.tokens < s.upto AND s.upto - s.tokens < b.upto
    WHERE b.classification IS NOT NULL AND s.classification IS NOT NULL
)""",
    """
trips AS (SELECT *, tokens * CASE WHEN long THEN paid ELSE got END AS value FROM pairs)""",
    select="""
SELECT CASE WHEN long THEN 'long' ELSE 'short' END AS position, CASE WHEN long THEN buy_regime ELSE sale_regime END AS entry_regime,
       CASE WHEN long THEN sale_regime ELSE buy_regime END AS exit_regime, sum(value) AS entry_value, sum(tokens * (got - paid)) AS profit,
       100 * sum(tokens * (got - paid)) / sum(value) AS return_pct, sum(days * value) / sum(value) AS holding_days
FROM trips GROUP BY ALL""",
)

TRADER_EQUITY_CURVE_SQL = with_ctes(
    INDEX_CTE_SQL,
    LEGS_CTE_SQL,
    """
flows AS (
    SELECT account, coin, CAST(ts AS DATE) AS day, CASE WHEN bought THEN tokens ELSE -tokens END AS change, tokens,
           tokens * price AS worth, CAST(CASE WHEN bought THEN -tokens * price ELSE tokens * price END - fee AS DECIMAL(28,8)) AS cash
    FROM legs
)""",
    """
prices AS (SELECT coin, day, CAST(sum(worth) AS DOUBLE) / sum(tokens) AS price FROM flows GROUP BY coin, day)""",
    """
grid AS (
    SELECT account, idx.date FROM (SELECT account, min(day) AS first FROM flows GROUP BY account)
    JOIN idx ON idx.date BETWEEN first AND (SELECT max(day) FROM flows)
)""",
    """
books AS (
    SELECT g.account, g.date, coin, CAST(sum(change) AS DOUBLE) AS held, sum(cash) AS cash
    FROM grid g JOIN flows f ON f.account = g.account AND f.day <= g.date GROUP BY ALL
)""",
    """
curve AS (
    SELECT account, date, CAST(round(round(sum(cash + CAST(held * price AS DECIMAL(28,8))), 6), 2) AS DOUBLE) AS equity,
           CAST(round(round(sum(CAST(abs(held * price) AS DECIMAL(28,8))), 6), 2) AS DOUBLE) AS exposure
    FROM books b ASOF JOIN prices p ON b.coin = p.coin AND b.date >= p.day GROUP BY account, date
)""",
    select="""
SELECT *, round(equity - greatest(0, max(equity) OVER (PARTITION BY account ORDER BY date)), 2) AS drawdown FROM curve""",
)
