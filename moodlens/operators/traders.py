"""What traders pay, whether they keep their rank, and how mood changes their own results."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.functions.stats import student_t_two_sided_p
from moodlens.operators.daily import exact_sum
from moodlens.operators.strategy import INITIAL_CAPITAL, exit_return
from moodlens.session import MAX_DAY_ROWS, bounded_broadcast, ship_package
from moodlens.sources.fills import nan_to_null

# Months times sort blocks of the ranking; a larger table of offsets is joined by shuffle.
MAX_BLOCKS = 1_000_000
GRID = 20
# Raw fill columns that trading costs are made of.
COST_COLUMNS = ["coin", "side", "crossed", "execution_price", "size_tokens", "size_usd", "fee"]


def trading_costs(fills: DataFrame, index: DataFrame) -> DataFrame:
    """Per published band and liquidity side: fills, volume, fees and slippage in hundredths of a percent.

    ``fills`` are distinct valid fills with ``COST_COLUMNS`` at least.  Slippage is measured
    against the day's mean price of the coin, weighted by tokens.  That price is
    one number for a coin and day, so each such group only hands on sums: fills
    are never joined back to it, and a busy coin is summed by many tasks.
    """
    price, tokens, size, fee = (nan_to_null(c) for c in ("execution_price", "size_tokens", "size_usd", "fee"))
    priced, sized = (price > 0) & (tokens > 0), size > 0
    way = F.when(F.col("side") == "BUY", 1.0).when(F.col("side") == "SELL", -1.0)
    slips = priced & sized & way.isNotNull()
    total = lambda value, rows: F.coalesce(F.sum(F.when(rows, value)), F.lit(0.0))
    groups = fills.groupBy("coin", "date", "crossed").agg(
        F.count("*").alias("fills"), F.coalesce(F.sum(size), F.lit(0.0)).alias("volume"),
        total(fee, sized).alias("fees"), total(size, sized & fee.isNotNull()).alias("fee_volume"),
        total(price * tokens, priced).alias("paid"), total(tokens, priced).alias("tokens"),
        total(size * way * price, slips).alias("signed_paid"), total(size * way, slips).alias("signed_volume"),
        total(size, slips).alias("slip_volume"),
    )
    day = Window.partitionBy("coin", "date")
    mean_price = F.try_divide(F.sum("paid").over(day), F.sum("tokens").over(day))
    slipped = F.when(F.col("slip_volume") > 0, F.col("signed_paid") / F.col("mean_price") - F.col("signed_volume"))
    days = bounded_broadcast(index.where("classification is not null").select("date", "classification"), MAX_DAY_ROWS)
    return groups.withColumn("mean_price", mean_price).withColumn("slipped", slipped).join(days, "date").groupBy("classification", "crossed").agg(
        F.sum("fills").alias("fills"), F.sum("volume").alias("volume"),
        (F.try_divide(F.sum("fees"), F.sum("fee_volume")) * 10_000).alias("fee_bps"),
        (F.try_divide(F.sum("slipped"), F.sum("slip_volume")) * 10_000).alias("slippage_bps"),
    )


def position_within(rows: DataFrame, group: str, order: list[Column], name: str = "position") -> DataFrame:
    """``rows`` with their place from 0 within each ``group``, and the group's size as ``members``.

    Rows are dealt to blocks by range, so a group of any size is sorted by many tasks.
    """
    blocks = rows.repartitionByRange(group, *order).withColumn("_block", F.spark_partition_id()).checkpoint()
    sizes = blocks.groupBy(group, "_block").agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(group)
    before = F.sum("_n").over(whole.orderBy("_block").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")
    offsets = sizes.select(group, "_block", before.alias("_before"), F.sum("_n").over(whole).alias("members"))
    own = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order)) - 1
    ranked = blocks.withColumn("_own", own).join(bounded_broadcast(offsets, MAX_BLOCKS), [group, "_block"])
    return ranked.withColumn(name, F.col("_before") + F.col("_own")).drop("_block", "_before", "_own")


def skill_persistence(trades: DataFrame, least: int = 10) -> DataFrame:
    """How often traders of each profit quintile of a month are in each quintile of the next.

    An account takes part in a month with ``least`` or more trades of known PnL.
    ``next_quintile`` is 0 for those that do not take part in the following month.
    The last month with trades is only followed into.
    """
    months = trades.groupBy(F.trunc("date", "month").alias("month"), "account").agg(
        F.count("closed_pnl").alias("n"), exact_sum("closed_pnl").alias("profit")
    ).checkpoint()
    last = months.agg(F.max("month")).first()[0]
    active = position_within(months.where((F.col("n") >= least) & F.col("account").isNotNull()), "month", [F.desc("profit"), F.col("account")])
    ranked = active.select("account", "month", (F.floor(5 * F.col("position") / F.col("members")) + 1).cast("int").alias("quintile")).checkpoint()
    later = ranked.select("account", F.add_months("month", -1).alias("month"), F.col("quintile").alias("next_quintile"))
    moves = ranked.where(F.col("month") < F.lit(last)).join(later, ["account", "month"], "left")
    counts = moves.groupBy("quintile", F.coalesce("next_quintile", F.lit(0)).alias("next_quintile")).agg(F.count("*").alias("account_months"))
    return counts.withColumn("share", F.col("account_months") / F.sum("account_months").over(Window.partitionBy("quintile")))


def regime_contrasts(performance: DataFrame) -> DataFrame:
    """Paired t-test of accounts' mean daily PnL for every two bands that some account traded in.

    ``performance`` has one row per account and band.  An account counts once per
    pair, and only with its own two means.
    """
    bands = performance.groupBy("account").agg(F.sort_array(F.collect_list(F.struct("classification", "mean_pnl"))).alias("bands"))
    pairs = "flatten(transform(bands, (a, i) -> transform(slice(bands, i + 2, size(bands)), b -> struct(a.classification as regime_a, b.classification as regime_b, a.mean_pnl - b.mean_pnl as diff))))"
    out = bands.select(F.inline(F.expr(pairs))).groupBy("regime_a", "regime_b").agg(
        F.count("*").alias("accounts"), F.avg("diff").alias("mean_diff"), F.stddev_samp("diff").alias("deviation")
    )
    t = F.when(F.col("deviation") > 0, F.col("mean_diff") / (F.col("deviation") / F.sqrt("accounts")))
    out = out.withColumn("t_stat", t).withColumn("df", F.col("accounts") - 1)
    out = out.withColumn("p_value", student_t_two_sided_p("t_stat", "df"))
    return out.select("regime_a", "regime_b", "accounts", "mean_diff", "t_stat", "df", "p_value", (F.col("p_value") < 0.05).alias("significant"))


def retention(enriched: DataFrame, days: int = 30) -> DataFrame:
    """Per sentiment band of traders' first day and period since then: who still trades, and their mean profit so far.

    Trades without a band are left out.  Periods have ``days`` days each; a trader
    counts in those that have ended by the last trade of all, also after quitting.
    Trades shrink to one row per trader and day, then to one per first day and
    period, whose number depends on the calendar alone; only those are spread over
    the later periods that they count in.
    """
    daily = enriched.where("classification is not null").groupBy("account", "date").agg(
        F.coalesce(exact_sum("closed_pnl"), F.lit(0.0)).alias("profit"), F.first("classification").alias("classification")
    )
    own = Window.partitionBy("account").orderBy("date")
    since = daily.withColumns({"start": F.first("date").over(own), "start_regime": F.first("classification").over(own)})
    period = F.floor(F.datediff("date", "start") / days).cast("int")
    each = since.groupBy("account", "start", "start_regime", period.alias("period")).agg(F.sum("profit").alias("profit"), F.max("date").alias("date"))
    groups = each.groupBy("start", "start_regime", "period").agg(
        F.count("*").alias("traders"), F.sum("profit").alias("profit"), F.max("date").alias("date")
    )
    ended = F.floor((F.datediff(F.max("date").over(Window.partitionBy()), "start") + 1) / days).cast("int")
    spread = groups.withColumn("ended", ended).where("period < ended").select(
        "start_regime", "traders", "profit", F.col("period").alias("traded"), F.explode(F.expr("sequence(period, ended - 1)")).alias("period")
    )
    return spread.groupBy("start_regime", "period").agg(
        F.sum(F.when(F.col("traded") == 0, F.col("traders"))).alias("accounts"),
        F.coalesce(F.sum(F.when(F.col("traded") == F.col("period"), F.col("traders"))), F.lit(0)).alias("active"),
        F.sum("profit").alias("profit"),
    ).select(
        "start_regime", "period", "accounts", "active", (F.col("active") / F.col("accounts")).alias("retention"),
        (F.col("profit") / F.col("accounts")).alias("mean_profit"),
    )


def jump_response(market_days: DataFrame, account_days: DataFrame, least: int = 10, reach: int = 7) -> DataFrame:
    """How traders buy, trade and succeed around days on which the mood moved by more than ``least`` points.

    Every trader-day within ``reach`` days of a jump weighs the same, and counts
    once for each such jump.  ``relative_volume`` measures a trader-day's volume
    against the account's own mean.  Trader-days are summed by date before they
    meet the jumps, so that overlapping jumps do not multiply them.
    """
    usual = F.avg("total_volume").over(Window.partitionBy("account"))  # one row per calendar day at most
    relative = F.when(usual > 0, F.col("total_volume") / usual)
    dates = account_days.select("date", "buy_percentage", "profitable_day", relative.alias("relative")).groupBy("date").agg(
        F.count("*").alias("trader_days"), F.sum("buy_percentage").alias("buying"), F.sum("profitable_day").alias("winning"),
        F.sum("relative").alias("relative"), F.count("relative").alias("related"),
    )
    direction = F.when(F.col("sentiment_change") > least, "up").when(F.col("sentiment_change") < -least, "down")
    offsets = F.explode(F.sequence(F.lit(-reach), F.lit(reach)))
    near = market_days.select(F.col("date").alias("jump"), direction.alias("direction")).where("direction is not null").select("*", offsets.alias("day_offset"))
    near = near.select("direction", "day_offset", F.date_add("jump", F.col("day_offset")).alias("date"))
    return near.join(dates, "date").groupBy("direction", "day_offset").agg(
        F.count("*").alias("jumps"), F.sum("trader_days").alias("trader_days"), (F.sum("buying") / F.sum("trader_days")).alias("buy_percentage"),
        (F.sum("winning") * 100 / F.sum("trader_days")).alias("win_rate"), F.try_divide(F.sum("relative"), F.sum("related")).alias("relative_volume"),
    )


def split_date(rows: DataFrame):
    """The earliest date with at least 80% of all rows on or before it; None without rows."""
    per_day = rows.groupBy("date").agg(F.count("*").alias("n"))  # one row per calendar day
    so_far = F.sum("n").over(Window.orderBy("date"))
    reached = per_day.select("date", so_far.alias("so_far"), F.sum("n").over(Window.partitionBy()).alias("total"))
    return reached.where("5 * so_far >= 4 * total").agg(F.min("date")).first()[0]


def _sweep(changes: np.ndarray, returns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Final capital and exits of one series under all pairs of thresholds from 1 to ``GRID``."""
    entry, leave = np.arange(1, GRID + 1)[:, None], np.arange(1, GRID + 1)[None, :]
    capital, exits = np.full((GRID, GRID), INITIAL_CAPITAL), np.zeros((GRID, GRID), np.int64)
    inside = np.zeros((GRID, GRID), bool)
    for change, gain in zip(changes, returns, strict=True):
        if change > 1:
            inside |= (change > entry) & (capital > 0)  # a ruined run never enters again
        elif change < -1:
            leaving = inside & (change < -leave)
            capital[leaving] *= 1 + gain
            exits += leaving
            inside &= ~leaving
    return capital, exits


def threshold_sweep(account_days: DataFrame) -> DataFrame:
    """The momentum rule over every account's days for 400 pairs of thresholds, on earlier and later days.

    Each account's rows are read once: a pass carries the state of all pairs.  A
    task adds up its accounts, so it hands on one row per pair and period.
    """
    ship_package(account_days.sparkSession)
    split = split_date(account_days)
    period = F.when(F.col("date") <= F.lit(split), "earlier").otherwise("later")
    rows = account_days.select("account", period.alias("period"), "date", F.col("sentiment_change").cast("double").alias("change"), exit_return().alias("gain"))
    names = ["accounts", "completed_trades", "returns", "gaining"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {p: np.zeros((4, GRID, GRID)) for p in ("earlier", "later")}

        def add(part: pd.DataFrame) -> None:
            for (_, own), days in part.groupby(["account", "period"], sort=False):
                capital, exits = _sweep(days["change"].to_numpy(), days["gain"].to_numpy())
                percent = (capital - INITIAL_CAPITAL) / INITIAL_CAPITAL * 100
                sums[own] += np.stack([np.ones_like(capital), exits, percent, percent > 0])

        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch])
            if len(batch):
                last = batch["account"] == batch["account"].iloc[-1]  # its rows may go on in the next batch
                add(batch[~last])
                rest = batch[last]
        if rest is not None:
            add(rest)
        entry, leave = np.indices((GRID, GRID)) + 1
        for own, total in sums.items():
            if total[0, 0, 0]:
                columns = {name: values.ravel() for name, values in zip(names, total, strict=True)}
                yield pd.DataFrame({"entry": entry.ravel(), "exit": leave.ravel(), "period": own, **columns})

    dealt = rows.repartition("account").sortWithinPartitions("account", "date")
    sums = dealt.mapInPandas(run, "entry int, exit int, period string, accounts double, completed_trades double, returns double, gaining double")
    return sums.groupBy("entry", "exit", "period").agg(*(F.sum(name).alias(name) for name in names)).select(
        "entry", "exit", "period", F.col("accounts").cast("long").alias("accounts"), F.col("completed_trades").cast("long").alias("completed_trades"),
        (F.col("returns") / F.col("accounts")).alias("mean_return"), (F.col("gaining") / F.col("accounts")).alias("gaining_share"),
    )
