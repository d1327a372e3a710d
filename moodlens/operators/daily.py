"""Day- and account-level metrics, the index joins and the engineered features.

Trades collapse to one row per day (or per series key and day) before anything
else, so the large work is a single partial-then-final aggregation over the
trade table.  The index has one row per calendar date, a size bounded by the
calendar, so it is broadcast after a row-count check and trades are never
shuffled to meet it.

Series keys (``by``) are the one generalisation over a single market-wide
series: with ``by=()`` the results describe all accounts together; with
``by=("account",)`` every account gets its own day series, and the windows
partition by account.  Either way a window partition holds at most one row per
calendar day, so a hot account cannot make one task large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.functions.bands import band_flags
from moodlens.session import MAX_DAY_ROWS, bounded_broadcast

DAILY_COLUMNS = [
    "date",
    "total_pnl",
    "avg_pnl",
    "std_pnl",
    "num_trades",
    "total_volume",
    "avg_trade_size",
    "unique_accounts",
    "buy_percentage",
]

DAY_FEATURE_COLUMNS = DAILY_COLUMNS + [
    "value",
    "classification",
    "profitable_day",
    "sentiment_numeric",
    "is_extreme_fear",
    "is_fear",
    "is_neutral",
    "is_greed",
    "is_extreme_greed",
    "pnl_per_trade",
    "volume_per_account",
    "sentiment_ma_7",
    "sentiment_ma_30",
    "pnl_ma_7",
    "sentiment_change",
    "pnl_volatility",
]

ENRICHED_COLUMNS = [
    "account",
    "ts",
    "date",
    "side",
    "size_usd",
    "closed_pnl",
    "profitable_trade",
    "value",
    "classification",
]

ACCOUNT_PROFILE_COLUMNS = [
    "account",
    "total_pnl",
    "avg_pnl",
    "pnl_std",
    "num_trades",
    "total_volume",
    "avg_trade_size",
    "avg_sentiment",
    "buy_percentage",
]

# Money is summed as a fixed-point decimal so that a day's total, and with it
# the sign that labels the day, does not depend on the order in which
# partitions are combined.
EXACT_MONEY = "decimal(28,8)"


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a double money column; 0 when all are null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col.cast(EXACT_MONEY)).cast("double"), F.lit(0.0))


def buy_percentage(side: Column | str = "side") -> Column:
    """Aggregate: percent of all rows whose side is exactly ``BUY``."""
    s = F.col(side) if isinstance(side, str) else side
    return F.count_if(s == F.lit("BUY")) / F.count(F.lit(1)) * F.lit(100.0)


def _window(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by).orderBy("date") if by else Window.orderBy("date")


def daily_metrics(trades: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per day (and series key): profit, activity, accounts and buying.

    ``num_trades`` counts non-null PnL; ``total_pnl`` and ``total_volume`` are 0
    when nothing is summed; ``std_pnl`` is the sample deviation, null below two
    values; ``buy_percentage`` is over all the day's trades.
    """
    keys = [*by, "date"]
    keyed = trades.where(F.col("date").isNotNull())
    for k in by:
        keyed = keyed.where(F.col(k).isNotNull())
    return keyed.groupBy(*keys).agg(
        exact_sum("closed_pnl").alias("total_pnl"),
        F.avg("closed_pnl").alias("avg_pnl"),
        F.stddev_samp("closed_pnl").alias("std_pnl"),
        F.count("closed_pnl").alias("num_trades"),
        F.coalesce(F.sum("size_usd"), F.lit(0.0)).alias("total_volume"),
        F.avg("size_usd").alias("avg_trade_size"),
        F.count_distinct("account").alias("unique_accounts"),
        buy_percentage().alias("buy_percentage"),
    )


def join_daily_sentiment(daily: DataFrame, index: DataFrame) -> DataFrame:
    """Inner join of daily metrics to the index on date."""
    idx = bounded_broadcast(index.select("date", "value", "classification"), MAX_DAY_ROWS)
    return daily.join(idx, "date", "inner")


def day_features(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Label, band flags, ratios, moving averages, change and volatility per day.

    Windows count rows, not calendar days, over the joined days in date order:
    ``sentiment_ma_7``/``_30`` and ``pnl_ma_7`` average the last n rows
    including the current one; ``sentiment_change`` is the difference from the
    previous row, null on the first.
    """
    w = _window(by)

    def trailing(n: int) -> Window:
        return w.rowsBetween(1 - n, 0)

    flags = band_flags("classification")
    out = days.select(
        *[F.col(k) for k in by],
        *DAILY_COLUMNS,
        "value",
        "classification",
        (F.col("total_pnl") > 0).cast("int").alias("profitable_day"),
        F.col("value").alias("sentiment_numeric"),
        *[expr.alias(name) for name, expr in flags.items()],
        F.try_divide(F.col("total_pnl"), F.col("num_trades")).alias("pnl_per_trade"),
        F.try_divide(F.col("total_volume"), F.col("unique_accounts")).alias("volume_per_account"),
        F.avg("value").over(trailing(7)).alias("sentiment_ma_7"),
        F.avg("value").over(trailing(30)).alias("sentiment_ma_30"),
        F.avg("total_pnl").over(trailing(7)).alias("pnl_ma_7"),
        (F.col("value") - F.lag("value").over(w)).alias("sentiment_change"),
        F.coalesce(F.col("std_pnl"), F.lit(0.0)).alias("pnl_volatility"),
    )
    return out


def sentiment_days(trades: DataFrame, index: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The joined day table: daily metrics, index and features."""
    return day_features(join_daily_sentiment(daily_metrics(trades, by), index), by)


def enrich_trades(trades: DataFrame, index: DataFrame) -> DataFrame:
    """Each trade with its profit flag and its day's score and band (left join)."""
    idx = bounded_broadcast(index.select("date", "value", "classification"), MAX_DAY_ROWS)
    joined = trades.join(idx, "date", "left")
    return joined.select(
        "account",
        "ts",
        "date",
        "side",
        "size_usd",
        "closed_pnl",
        F.coalesce((F.col("closed_pnl") > 0).cast("int"), F.lit(0)).alias("profitable_trade"),
        "value",
        "classification",
    )


def account_profiles(enriched: DataFrame, min_trades: int = 10) -> DataFrame:
    """Per account with at least ``min_trades`` PnL records: profit, activity, mood, buying.

    The aggregation combines partial results map-side, so an account holding a
    large share of all fills still reduces to one row per task before the
    shuffle.
    """
    profiles = (
        enriched.where(F.col("account").isNotNull())
        .groupBy("account")
        .agg(
            exact_sum("closed_pnl").alias("total_pnl"),
            F.avg("closed_pnl").alias("avg_pnl"),
            F.stddev_samp("closed_pnl").alias("pnl_std"),
            F.count("closed_pnl").alias("num_trades"),
            F.coalesce(F.sum("size_usd"), F.lit(0.0)).alias("total_volume"),
            F.avg("size_usd").alias("avg_trade_size"),
            F.avg("value").alias("avg_sentiment"),
            buy_percentage().alias("buy_percentage"),
        )
    )
    return profiles.where(F.col("num_trades") >= min_trades)


def account_day_features(trades: DataFrame, index: DataFrame) -> DataFrame:
    """Per account and trade day with an index row: metrics, label and own windows."""
    per_day = (
        trades.where(F.col("account").isNotNull())
        .groupBy("account", "date")
        .agg(
            exact_sum("closed_pnl").alias("total_pnl"),
            F.count("closed_pnl").alias("num_trades"),
            F.coalesce(F.sum("size_usd"), F.lit(0.0)).alias("total_volume"),
            buy_percentage().alias("buy_percentage"),
        )
    )
    idx = bounded_broadcast(index.select("date", "value", "classification"), MAX_DAY_ROWS)
    joined = per_day.join(idx, "date", "inner")
    w = Window.partitionBy("account").orderBy("date")
    return joined.select(
        "account",
        "date",
        "total_pnl",
        "num_trades",
        "total_volume",
        "buy_percentage",
        "value",
        "classification",
        (F.col("total_pnl") > 0).cast("int").alias("profitable_day"),
        F.avg("value").over(w.rowsBetween(-6, 0)).alias("sentiment_ma_7"),
        F.avg("total_pnl").over(w.rowsBetween(-6, 0)).alias("pnl_ma_7"),
        (F.col("value") - F.lag("value").over(w)).alias("sentiment_change"),
    )
