"""What traders bought and sold: round trips at real prices, and the worth of what is still held."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.operators.daily import EXACT_MONEY
from moodlens.operators.traders import MAX_BLOCKS
from moodlens.session import MAX_DAY_ROWS, bounded_broadcast
from moodlens.sources.fills import nan_to_null

# Raw fill columns that round trips are made of.
LEG_COLUMNS = ["account", "coin", "direction", "trade_id", "execution_price", "size_tokens"]
PURCHASES = ("Open Long", "Close Short", "Buy", "Short > Long")
SALES = ("Open Short", "Close Long", "Sell", "Long > Short")
BOOK = ["account", "coin"]


def _in_blocks(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` dealt by range to blocks numbered in ``order``, so that no trader's coin is left to one task."""
    return rows.repartitionByRange(*order).withColumn("_block", F.spark_partition_id()).checkpoint()


def legs(fills: DataFrame) -> DataFrame:
    """Fills that bought or sold at a price, with their ``side`` and their ``tokens`` to 8 decimals."""
    finite = lambda c: F.abs(F.col(c)) < math.inf  # false for NaN, which is greater than all
    side = F.when(F.col("direction").isin(*PURCHASES), "bought").when(F.col("direction").isin(*SALES), "sold")
    tokens = F.when(finite("size_tokens"), F.col("size_tokens")).try_cast("decimal(28,8)")
    return fills.where(finite("execution_price")).withColumns({"side": side, "tokens": tokens}).where("side is not null and tokens > 0")


def _filled(rows: DataFrame) -> DataFrame:
    """``rows`` with ``end``: tokens of the same trader, coin and side up to and including each leg."""
    line, order = [*BOOK, "side"], ["ts", "trade_id", "execution_price", "size_tokens"]
    blocks = _in_blocks(rows, *line, *order)
    sums = blocks.groupBy(*line, "_block").agg(F.sum("tokens").alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy(*line).orderBy("_block").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_sum")
    offsets = bounded_broadcast(sums.select(*line, "_block", before.alias("_before")), MAX_BLOCKS)
    own = F.sum("tokens").over(Window.partitionBy(*line, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return blocks.withColumn("_own", own).join(offsets, [*line, "_block"]).withColumn("end", (F.col("_own") + F.col("_before")).cast("decimal(38,8)"))


def paired_legs(rows: DataFrame) -> DataFrame:
    """``account``, ``coin``, ``tokens`` and the legs ``bought`` and ``sold`` that each stretch of tokens belongs to.

    ``rows`` are :func:`legs` with the ``classification`` of their day.

    The nth token bought goes with the nth one sold.  The ends of all legs cut a
    trader's tokens of a coin into stretches; each belongs to the next purchase
    and the next sale to end.  Tokens without a counterpart are left out.
    """
    leg = F.struct("ts", F.col("execution_price").alias("price"), "classification")
    of = lambda side: F.max(F.when(F.col("side") == side, leg)).alias(side)
    blocks = _in_blocks(_filled(rows).groupBy(*BOOK, "end").agg(of("bought"), of("sold")), *BOOK, "end")
    # The last leg to end so far, from the highest end down, is the next one to end.
    down = Window.partitionBy(*BOOK, "_block").orderBy(F.desc("end"))
    later = Window.partitionBy(*BOOK).orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    first = lambda side: F.min_by(side, F.when(F.col(side).isNotNull(), F.col("end"))).alias(side)
    edges = blocks.groupBy(*BOOK, "_block").agg(F.max("end").alias("_last"), first("bought"), first("sold")).select(
        *BOOK, "_block", F.lag("_last").over(Window.partitionBy(*BOOK).orderBy("_block")).alias("_from"),
        *(F.last(side, ignorenulls=True).over(later).alias(f"_{side}") for side in ("bought", "sold")),
    )
    start = F.coalesce("_start", "_from", F.lit(0))
    following = (F.last(side, ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, 0)).alias(side) for side in ("bought", "sold"))
    stretches = blocks.select(*BOOK, "_block", "end", F.lead("end").over(down).alias("_start"), *following)
    return stretches.join(bounded_broadcast(edges, MAX_BLOCKS), [*BOOK, "_block"]).select(
        *BOOK, (F.col("end") - start).alias("tokens"), *(F.coalesce(side, f"_{side}").alias(side) for side in ("bought", "sold"))
    ).where("bought is not null and sold is not null")


def round_trip_returns(fills: DataFrame, index: DataFrame) -> DataFrame:
    """What round trips returned, by position and the sentiment bands they were entered and left in.

    ``fills`` are distinct valid fills with ``LEG_COLUMNS``.  A position is long
    where the purchase came first, or at the same time.  Pairs with a leg on a day
    without a band are left out.
    """
    long = F.col("bought.ts") <= F.col("sold.ts")
    entry, leave = F.when(long, F.col("bought")).otherwise(F.col("sold")), F.when(long, F.col("sold")).otherwise(F.col("bought"))
    tokens = F.col("tokens").cast("double")
    seconds = (leave["ts"] - entry["ts"]).cast("interval second").cast("decimal(18,6)")  # of wall-clock times, in no time zone
    days = bounded_broadcast(index.select("date", "classification"), MAX_DAY_ROWS)
    trips = paired_legs(legs(fills).join(days, "date", "left")).select(
        F.when(long, "long").otherwise("short").alias("position"), entry["classification"].alias("entry_regime"), leave["classification"].alias("exit_regime"),
        (tokens * entry["price"]).alias("value"), (tokens * (F.col("sold.price") - F.col("bought.price"))).alias("profit"), (seconds / 86400).cast("double").alias("days"),
    ).where("entry_regime is not null and exit_regime is not null")
    return trips.groupBy("position", "entry_regime", "exit_regime").agg(
        F.sum("value").alias("entry_value"), F.sum("profit").alias("profit"), F.try_divide(F.sum("profit") * 100, F.sum("value")).alias("return_pct"),
        F.try_divide(F.sum(F.col("days") * F.col("value")), F.sum("value")).alias("holding_days"),
    )


def _each_day(changes: DataFrame, last: date, *keys: str) -> DataFrame:
    """``changes`` repeated for every day until the next change of the same ``keys``, the last one until ``last``."""
    following = F.lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(last))
    return changes.withColumn("_until", until).withColumn("date", F.explode(F.sequence("date", "_until"))).drop("_until")


def equity_curve(fills: DataFrame, index: DataFrame) -> DataFrame:
    """Worth of every trader on every index date since their first trade, open positions included.

    ``fills`` are distinct valid fills with ``LEG_COLUMNS`` and ``fee``.  Traders
    start with nothing.  ``equity`` is what sales brought, less purchases and fees,
    plus holdings at the coin's mean price of the day or of the latest earlier day
    with trades; ``exposure`` adds up the holdings' absolute worth; ``drawdown`` is
    the distance from the highest equity so far, zero included.  Fills shrink to
    one row per trader, coin and day first; only open holdings are valued each day.
    """
    worth = F.col("tokens").cast("double") * F.col("execution_price")
    sold = F.col("side") == "sold"
    money = lambda column: F.sum(column.cast(EXACT_MONEY))  # stays decimal, so that cents round alike however rows are dealt
    traded = legs(fills).groupBy(*BOOK, "date").agg(
        F.sum(F.when(sold, -F.col("tokens")).otherwise(F.col("tokens"))).alias("change"), F.sum(worth).alias("worth"), F.sum("tokens").alias("tokens"),
        money(F.when(sold, worth).otherwise(-worth) - F.coalesce(nan_to_null("fee"), F.lit(0.0))).alias("cash"),
    ).checkpoint()
    last = traded.agg(F.max("date")).first()[0]
    dates = bounded_broadcast(index.select("date"), MAX_DAY_ROWS)
    prices = traded.groupBy("coin", "date").agg((F.sum("worth") / F.sum("tokens").cast("double")).alias("price"))
    prices = _each_day(prices, last, "coin").join(dates, "date").checkpoint()
    # A trader's rows meet in one task once; the days without trades are filled in and added up there.
    rows = traded.select(*BOOK, "date", "change", "cash").repartition("account")
    ordered, book = Window.partitionBy("account").orderBy("date", "coin"), Window.partitionBy(*BOOK).orderBy("date")
    until = lambda following: F.coalesce(F.date_sub(following, 1), F.lit(last)).alias("until")
    rows = rows.withColumns({
        "cash": F.sum("cash").over(ordered.rowsBetween(Window.unboundedPreceding, 0)), "next": F.lead("date").over(ordered),
        "held": F.sum("change").over(book), "next_of_coin": F.lead("date").over(book),
    })
    nothing = lambda column: F.lit(None).cast(rows.schema[column].dataType).alias(column)
    holding = F.when(F.col("held") != 0, F.struct("coin", "held", nothing("cash"), until("next_of_coin")))
    # The last row of a trader's day has the cash of all coins.
    balance = F.when(F.col("next").isNull() | (F.col("next") > F.col("date")), F.struct(nothing("coin"), nothing("held"), "cash", until("next")))
    spans = rows.select("account", "date", F.explode(F.array_compact(F.array(holding, balance))).alias("span")).select("account", "date", "span.*")
    each = spans.withColumn("date", F.explode(F.sequence("date", "until"))).join(dates, "date")
    value = F.col("held").cast("double") * F.col("price")
    cents = lambda amount: F.round(F.round(amount, 6), 2).cast("double")  # noise in the last digits must not tip half a cent
    curve = each.join(bounded_broadcast(prices, MAX_BLOCKS), ["coin", "date"], "left").groupBy("account", "date").agg(
        F.max("cash").alias("cash"), F.coalesce(money(value), F.lit(0)).alias("value"), F.coalesce(money(F.abs(value)), F.lit(0)).alias("exposure")
    ).select("account", "date", cents(F.col("cash") + F.col("value")).alias("equity"), cents("exposure").alias("exposure"))
    highest = F.max("equity").over(Window.partitionBy("account").orderBy("date"))
    return curve.withColumn("drawdown", F.round(F.col("equity") - F.greatest(highest, F.lit(0.0)), 2))
