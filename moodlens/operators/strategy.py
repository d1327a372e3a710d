"""Rule-based sentiment strategies evaluated with windows, many series at once.

Two rules trade an all-in/flat position over a day series:

* ``extreme_fear_buy`` enters on an ``Extreme Fear`` day and exits on a
  ``Greed`` or ``Extreme Greed`` day;
* ``sentiment_momentum`` enters when the score rose by more than a threshold
  (10) since the previous row and exits when it fell by more than it.

A day's *signal* is 1 (entry condition), 0 (exit condition) or null; the two
conditions never hold on the same day.  The position is the latest non-null
signal so far (flat at the start), which is the same as "enter only when flat,
exit only when holding".

A round trip earns only its exit day's ``total_pnl / max(|total_volume|, 1)``
(0 when the volume is 0).  This is a sentiment-timing score on the traders'
aggregate result, not an asset return: there are no prices, fees or marking to
market, and an open position is valued at cost.  If an exit leaves the capital
at or below zero the run is *ruined*: its value stays there and no later trade
happens.

Every operator is a window over ``(series keys, strategy)`` ordered by date.  A
partition holds one series of one strategy, at most one row per calendar day, so
the evaluation spreads across the cluster as the number of series grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRATEGIES = ("extreme_fear_buy", "sentiment_momentum")
INITIAL_CAPITAL = 100_000.0
MOMENTUM_THRESHOLD = 10
PERIODS_PER_YEAR = 252


def contrarian_signal() -> Column:
    """1 on Extreme Fear, 0 on Greed or Extreme Greed, else null."""
    c = F.col("classification")
    return F.when(c == "Extreme Fear", F.lit(1)).when(c.isin("Greed", "Extreme Greed"), F.lit(0))


def momentum_signal(threshold: float = MOMENTUM_THRESHOLD) -> Column:
    """1 when the change exceeds +threshold, 0 below -threshold, else null."""
    if threshold < 0:
        raise ValueError("the momentum threshold must not be negative")
    ch = F.col("sentiment_change")
    return F.when(ch > threshold, F.lit(1)).when(ch < -threshold, F.lit(0))


def exit_return() -> Column:
    """total_pnl / max(|total_volume|, 1), or 0 when the volume is 0."""
    vol = F.col("total_volume")
    return (
        F.when(vol == 0, F.lit(0.0))
        .otherwise(F.col("total_pnl") / F.greatest(F.abs(vol), F.lit(1.0)))
        .cast("double")
    )


def signals(days: DataFrame, by: Sequence[str] = (), threshold: float = MOMENTUM_THRESHOLD) -> DataFrame:
    """Per series, strategy and day: signal, position (no ruin) and exit return.

    ``days`` needs ``date``, ``value``, ``classification``, ``total_pnl``,
    ``total_volume`` and ``sentiment_change`` (plus the series keys).
    """
    keys = [F.col(k) for k in by]
    base = [*keys, "date", "value", "total_pnl", "total_volume"]
    rules = days.select(
        *base,
        F.inline(
            F.array(
                F.struct(F.lit(STRATEGIES[0]).alias("strategy"), contrarian_signal().alias("signal")),
                F.struct(F.lit(STRATEGIES[1]).alias("strategy"), momentum_signal(threshold).alias("signal")),
            )
        ),
    )
    w = Window.partitionBy(*by, "strategy").orderBy("date")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    return rules.select(
        *[F.col(k) for k in by],
        "strategy",
        "date",
        "value",
        "total_pnl",
        "total_volume",
        F.col("signal").cast("int").alias("signal"),
        F.coalesce(F.last("signal", ignorenulls=True).over(so_far), F.lit(0))
        .cast("int")
        .alias("position"),
        exit_return().alias("exit_return"),
    )


def strategy_detail(
    days: DataFrame,
    by: Sequence[str] = (),
    capital: float = INITIAL_CAPITAL,
    threshold: float = MOMENTUM_THRESHOLD,
) -> DataFrame:
    """Day-by-day state of every run, with ruin applied.

    Columns: keys, ``strategy``, ``date``, ``sentiment``, ``position``,
    ``portfolio_value``, ``drawdown``, ``action`` ('BUY', 'SELL' or null),
    ``trade_pnl``, ``day_return`` (relative change from the
    previous row's value) and ``ruined`` (an exit on or before this day left
    the capital at or below zero).
    """
    sig = signals(days, by, threshold)
    w = Window.partitionBy(*by, "strategy").orderBy("date")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    prev_pos = F.coalesce(F.lag("position").over(w), F.lit(0))
    step1 = sig.withColumn("_exit", (prev_pos == 1) & (F.col("position") == 0))
    factor = F.when(F.col("_exit"), 1.0 + F.col("exit_return")).otherwise(F.lit(1.0))
    step2 = step1.withColumn("_raw_value", F.lit(capital) * F.product(factor).over(so_far))
    step3 = step2.withColumn("_ruin_here", F.col("_exit") & (F.col("_raw_value") <= 0))
    ruined_before = F.coalesce(F.max(F.col("_ruin_here").cast("int")).over(before), F.lit(0)) == 1
    ruin_value = F.first(F.when(F.col("_ruin_here"), F.col("_raw_value")), ignorenulls=True).over(so_far)
    step4 = step3.select(
        "*",
        ruined_before.alias("_frozen"),
        ruin_value.alias("_ruin_value"),
    )
    value = F.when(F.col("_frozen"), F.col("_ruin_value")).otherwise(F.col("_raw_value"))
    position = F.when(F.col("_frozen"), F.lit(0)).otherwise(F.col("position"))
    step5 = step4.select(
        *[F.col(k) for k in by],
        "strategy",
        "date",
        F.col("value").alias("sentiment"),
        position.cast("int").alias("position"),
        value.alias("portfolio_value"),
        (F.col("_frozen") | F.col("_ruin_here")).alias("ruined"),
    )
    cum_return = (F.col("portfolio_value") / F.lit(capital) - 1.0) * 100.0
    prev_eff = F.coalesce(F.lag("position").over(w), F.lit(0))
    prev_value = F.lag("portfolio_value").over(w)
    action = F.when((prev_eff == 0) & (F.col("position") == 1), F.lit("BUY")).when(
        (prev_eff == 1) & (F.col("position") == 0), F.lit("SELL")
    )
    out = step5.select(
        "*",
        (cum_return - F.max(cum_return).over(so_far)).alias("drawdown"),
        action.alias("action"),
        (F.try_divide(F.col("portfolio_value"), prev_value) - 1.0).alias("day_return"),
        F.coalesce(F.col("portfolio_value") - prev_value, F.lit(0.0)).alias("_change"),
    )
    return out.select(
        *[F.col(k) for k in by],
        "strategy",
        "date",
        "sentiment",
        "position",
        "portfolio_value",
        "drawdown",
        "action",
        F.when(F.col("action") == "SELL", F.col("_change"))
        .when(F.col("action") == "BUY", F.lit(0.0))
        .alias("trade_pnl"),
        "day_return",
        "ruined",
    )


def equity_curve(detail: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Daily position, portfolio value and drawdown per run."""
    return detail.select(
        *by, "strategy", "date", "sentiment", "position", "portfolio_value", "drawdown"
    )


def trade_ledger(detail: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per entry (BUY) and exit (SELL) of every run.

    ``value`` is the capital invested at entry or the capital after the exit;
    ``pnl`` is 0 on entries and exit value minus entry value on exits;
    ``profitable`` is null on entries.
    """
    return detail.where(F.col("action").isNotNull()).select(
        *by,
        "strategy",
        "date",
        "action",
        "sentiment",
        F.col("portfolio_value").alias("value"),
        F.col("trade_pnl").alias("pnl"),
        F.when(F.col("action") == "SELL", F.col("trade_pnl") > 0).alias("profitable"),
    )


def strategy_summary(
    detail: DataFrame,
    by: Sequence[str] = (),
    capital: float = INITIAL_CAPITAL,
    periods: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """Per run: final capital, return, Sharpe ratio, drawdown, trades and win rate.

    The Sharpe ratio is mean / sample deviation of the day-to-day relative
    changes of the portfolio value, flat days included, times sqrt(periods);
    0 when the deviation is 0 or undefined.
    """
    completed = F.count_if(F.col("action") == "SELL")
    wins = F.count_if((F.col("action") == "SELL") & (F.col("trade_pnl") > 0))
    agg = detail.groupBy(*by, "strategy").agg(
        F.max_by("portfolio_value", "date").alias("final_capital"),
        F.avg("day_return").alias("_mean"),
        F.stddev_samp("day_return").alias("_sd"),
        F.min("drawdown").alias("max_drawdown"),
        F.count_if(F.col("action").isNotNull()).alias("num_trades"),
        completed.alias("completed_trades"),
        wins.alias("win_trades"),
        F.max(F.col("ruined").cast("int")).alias("_ruined"),
    )
    sharpe = F.when(
        F.col("_sd").isNotNull() & (F.col("_sd") > 0),
        F.col("_mean") / F.col("_sd") * F.lit(float(periods) ** 0.5),
    ).otherwise(F.lit(0.0))
    return agg.select(
        *by,
        "strategy",
        F.lit(float(capital)).alias("initial_capital"),
        "final_capital",
        ((F.col("final_capital") - capital) / capital * 100.0).alias("total_return"),
        sharpe.alias("sharpe_ratio"),
        "max_drawdown",
        "num_trades",
        "completed_trades",
        "win_trades",
        (F.col("win_trades") * 100.0 / F.greatest(F.col("completed_trades"), F.lit(1))).alias(
            "win_rate"
        ),
        (F.col("_ruined") == 1).alias("ruined"),
    )
