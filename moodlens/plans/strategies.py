"""Strategy evaluation jobs: signals, equity curves, ledgers and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlens.operators import strategy as ops
from moodlens.operators.daily import account_day_features as account_day_features_op
from moodlens.plans import inputs
from moodlens.plans.days import ACCOUNT_DAY_CTE_SQL
from moodlens.plans.inputs import (
    DAYS_SQL_PREFIX,
    INDEX_CTE_SQL,
    TRADES_CTE_SQL,
    with_ctes,
)


def strategy_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per strategy and day: signal, position (no ruin) and exit-day return."""
    sig = ops.signals(inputs.days(spark, data_dir))
    return sig.select("strategy", "date", "signal", "position", "exit_return")


def strategy_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per strategy and day: position, portfolio value and drawdown."""
    return ops.equity_curve(ops.strategy_detail(inputs.days(spark, data_dir)))


def strategy_trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and exits of both strategies with value and round-trip profit."""
    return ops.trade_ledger(ops.strategy_detail(inputs.days(spark, data_dir)))


def strategy_backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per strategy: final capital, return, Sharpe, drawdown, trades, win rate, ruin."""
    return ops.strategy_summary(ops.strategy_detail(inputs.days(spark, data_dir)))


def account_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both strategies run separately on every account's own day series."""
    adf = account_day_features_op(inputs.trades(spark, data_dir), inputs.index(spark, data_dir))
    detail = ops.strategy_detail(adf, by=("account",))
    return ops.strategy_summary(detail, by=("account",)).drop("initial_capital")


STRATEGY_SIGNALS_SQL = with_ctes(
    *DAYS_SQL_PREFIX,
    """
sig AS (
    SELECT 'extreme_fear_buy' AS strategy, date, total_pnl, total_volume,
           CASE WHEN classification = 'Extreme Fear' THEN 1
                WHEN classification IN ('Greed', 'Extreme Greed') THEN 0 END AS signal
    FROM days
    UNION ALL
    SELECT 'sentiment_momentum', date, total_pnl, total_volume,
           CASE WHEN sentiment_change > 10 THEN 1 WHEN sentiment_change < -10 THEN 0 END
    FROM days
)""",
    select="""
SELECT strategy, date, CAST(signal AS INTEGER) AS signal,
       CAST(coalesce(last_value(signal IGNORE NULLS) OVER (
           PARTITION BY strategy ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
           AS INTEGER) AS position,
       CASE WHEN total_volume = 0 THEN 0.0
            ELSE total_pnl / greatest(abs(total_volume), 1) END AS exit_return
FROM sig""",
)


def _strategy_ctes(source: str, keys: tuple[str, ...] = ()) -> str:
    """Reference CTEs from a day table ``source`` to ``eq``: one row per run and day."""
    k = "".join(f"{c}, " for c in keys)
    part = f"PARTITION BY {k}strategy ORDER BY date"
    return f"""
sig AS (
    SELECT {k}'extreme_fear_buy' AS strategy, date, value, total_pnl, total_volume,
           CASE WHEN classification = 'Extreme Fear' THEN 1
                WHEN classification IN ('Greed', 'Extreme Greed') THEN 0 END AS signal
    FROM {source}
    UNION ALL
    SELECT {k}'sentiment_momentum', date, value, total_pnl, total_volume,
           CASE WHEN sentiment_change > 10 THEN 1 WHEN sentiment_change < -10 THEN 0 END
    FROM {source}
),
pos AS (
    SELECT *, coalesce(last_value(signal IGNORE NULLS) OVER (
                  {part} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS position
    FROM sig
),
ex AS (
    SELECT *, coalesce(lag(position) OVER ({part}), 0) = 1 AND position = 0 AS is_exit,
           CASE WHEN total_volume = 0 THEN 0.0
                ELSE total_pnl / greatest(abs(total_volume), 1) END AS r
    FROM pos
),
rawv AS (
    SELECT *, 100000 * product(CASE WHEN is_exit THEN 1 + r ELSE 1.0 END) OVER (
                  {part} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS raw_value
    FROM ex
),
ruin AS (SELECT *, is_exit AND raw_value <= 0 AS ruin_here FROM rawv),
fz AS (
    SELECT *,
           coalesce(max(CAST(ruin_here AS INTEGER)) OVER (
               {part} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 1 AS frozen,
           first_value(CASE WHEN ruin_here THEN raw_value END IGNORE NULLS) OVER (
               {part} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ruin_value
    FROM ruin
),
eq0 AS (
    SELECT {k}strategy, date, value AS sentiment,
           CAST(CASE WHEN frozen THEN 0 ELSE position END AS INTEGER) AS position,
           CASE WHEN frozen THEN ruin_value ELSE raw_value END AS portfolio_value,
           frozen OR ruin_here AS ruined
    FROM fz
),
eq AS (
    SELECT *,
           (portfolio_value / 100000 - 1) * 100 - max((portfolio_value / 100000 - 1) * 100) OVER (
               {part} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS drawdown,
           CASE WHEN coalesce(lag(position) OVER ({part}), 0) = 0 AND position = 1 THEN 'BUY'
                WHEN coalesce(lag(position) OVER ({part}), 0) = 1 AND position = 0 THEN 'SELL'
           END AS action,
           portfolio_value - lag(portfolio_value) OVER ({part}) AS change,
           CASE WHEN lag(portfolio_value) OVER ({part}) <> 0
                THEN portfolio_value / lag(portfolio_value) OVER ({part}) - 1 END AS day_return
    FROM eq0
)"""


def _summary_select(keys: tuple[str, ...] = (), with_initial: bool = True) -> str:
    k = "".join(f"{c}, " for c in keys)
    initial = "100000.0 AS initial_capital, " if with_initial else ""
    return f"""
SELECT {k}strategy, {initial}
       arg_max(portfolio_value, date) AS final_capital,
       (arg_max(portfolio_value, date) - 100000) / 100000 * 100 AS total_return,
       CASE WHEN stddev_samp(day_return) > 0
            THEN avg(day_return) / stddev_samp(day_return) * sqrt(252) ELSE 0.0 END AS sharpe_ratio,
       min(drawdown) AS max_drawdown,
       CAST(count(action) AS BIGINT) AS num_trades,
       CAST(count(*) FILTER (WHERE action = 'SELL') AS BIGINT) AS completed_trades,
       CAST(count(*) FILTER (WHERE action = 'SELL' AND change > 0) AS BIGINT) AS win_trades,
       count(*) FILTER (WHERE action = 'SELL' AND change > 0) * 100.0
           / greatest(count(*) FILTER (WHERE action = 'SELL'), 1) AS win_rate,
       bool_or(ruined) AS ruined
FROM eq GROUP BY {k}strategy"""


STRATEGY_EQUITY_CURVE_SQL = with_ctes(
    *DAYS_SQL_PREFIX,
    _strategy_ctes("days"),
    select="SELECT strategy, date, sentiment, position, portfolio_value, drawdown FROM eq",
)

STRATEGY_TRADE_LEDGER_SQL = with_ctes(
    *DAYS_SQL_PREFIX,
    _strategy_ctes("days"),
    select="""
SELECT strategy, date, action, sentiment, portfolio_value AS value,
       CASE WHEN action = 'SELL' THEN coalesce(change, 0.0) ELSE 0.0 END AS pnl,
       CASE WHEN action = 'SELL' THEN coalesce(change, 0.0) > 0 END AS profitable
FROM eq WHERE action IS NOT NULL""",
)

STRATEGY_BACKTEST_SUMMARY_SQL = with_ctes(
    *DAYS_SQL_PREFIX, _strategy_ctes("days"), select=_summary_select()
)

ACCOUNT_STRATEGY_BACKTEST_SQL = with_ctes(
    TRADES_CTE_SQL,
    INDEX_CTE_SQL,
    ACCOUNT_DAY_CTE_SQL,
    _strategy_ctes("acct_days", ("account",)),
    select=_summary_select(("account",), with_initial=False),
)
