"""Comparisons of the joined day table across sentiment regimes.

Every operator here aggregates the day table (one row per trade day with an
index row) by ``classification``, the published band, compared exactly.  The
day table has at most one row per calendar day, so these aggregates are small;
where a small result is ranked or compared (best regime, shares) the window runs
over the aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.functions.bands import analysis_band
from moodlens.functions.rounding import round_half_even
from moodlens.functions.stats import pearson, student_t_two_sided_p
from moodlens.session import bounded_broadcast

# Group statistics are joined back to their rows by broadcast; groups here are
# bands or clusters, far fewer than this.
MAX_GROUPS = 100_000

EXTREME_BANDS = ("Extreme Fear", "Extreme Greed")

# The nine day measures of the correlation matrix, in order.
CORRELATION_MEASURES = [
    "value",
    "total_pnl",
    "avg_pnl",
    "num_trades",
    "total_volume",
    "avg_trade_size",
    "buy_percentage",
    "sentiment_ma_7",
    "pnl_ma_7",
]


def _by_regime(days: DataFrame) -> DataFrame:
    return days.where(F.col("classification").isNotNull()).groupBy("classification")


def pnl_by_regime(days: DataFrame) -> DataFrame:
    """Mean, median, total and count of daily PnL, and percent profitable days.

    Money is rounded half to even at two decimals; the profitable share is
    rounded at two decimals before it becomes a percent, then at one.
    """
    agg = _by_regime(days).agg(
        F.avg("total_pnl").alias("mean_pnl"),
        F.median("total_pnl").alias("median_pnl"),
        F.sum("total_pnl").alias("total_pnl"),
        F.count(F.lit(1)).alias("days"),
        F.avg("profitable_day").alias("share"),
    )
    return agg.select(
        "classification",
        round_half_even("mean_pnl", 2).alias("mean_pnl"),
        round_half_even("median_pnl", 2).alias("median_pnl"),
        round_half_even("total_pnl", 2).alias("total_pnl"),
        "days",
        round_half_even(round_half_even("share", 2) * 100.0, 1).alias("win_rate"),
    )


def win_rate_by_regime(days: DataFrame) -> DataFrame:
    """Days and 100 x mean profitable_day per regime, unrounded."""
    return _by_regime(days).agg(
        F.count(F.lit(1)).alias("days"),
        (F.avg("profitable_day") * 100.0).alias("win_rate"),
    )


def activity_by_regime(days: DataFrame) -> DataFrame:
    """Mean daily trade count and mean daily volume per regime."""
    return _by_regime(days).agg(
        F.avg("num_trades").alias("avg_num_trades"),
        F.avg("total_volume").alias("avg_total_volume"),
    )


def buy_pressure(days: DataFrame) -> DataFrame:
    """Unweighted mean daily buy percentage per regime, highest first, with rank."""
    agg = _by_regime(days).agg(F.avg("buy_percentage").alias("avg_buy_percentage"))
    order = Window.orderBy(F.desc_nulls_last("avg_buy_percentage"), F.asc("classification"))
    ranked = agg.withColumn("rank", F.row_number().over(order))
    return ranked.orderBy("rank")


def overall_win_rate(days: DataFrame) -> DataFrame:
    """Profitable days, all days and their percentage."""
    return days.agg(
        F.coalesce(F.sum("profitable_day"), F.lit(0)).cast("long").alias("profitable_days"),
        F.count(F.lit(1)).alias("total_days"),
    ).select(
        "profitable_days",
        "total_days",
        F.try_divide(F.col("profitable_days") * 100.0, F.col("total_days")).alias("win_rate"),
    )


def market_mood(days: DataFrame) -> DataFrame:
    """Mean score over the days and its analysis band."""
    return days.agg(F.avg("value").alias("avg_sentiment")).select(
        "avg_sentiment", analysis_band("avg_sentiment").alias("mood")
    )


def _regime_means(days: DataFrame) -> DataFrame:
    return _by_regime(days).agg(
        F.avg("total_pnl").alias("mean_pnl"),
        (F.avg("profitable_day") * 100.0).alias("win_rate"),
        F.count(F.lit(1)).alias("days"),
    )


def _first_by(df: DataFrame, metric: str, descending: bool) -> DataFrame:
    """The row with the highest (or lowest) metric, ties to the first band name."""
    order_metric = F.desc_nulls_last(metric) if descending else F.asc_nulls_last(metric)
    w = Window.orderBy(order_metric, F.asc("classification"))
    return df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1).drop("_pos")


def regime_extremes(days: DataFrame) -> DataFrame:
    """Best and worst regime by mean daily PnL, and the best by win rate."""
    means = _regime_means(days)
    best = _first_by(means, "mean_pnl", True).select(
        F.lit("best_mean_pnl").alias("finding"), "classification", F.col("mean_pnl").alias("metric")
    )
    worst = _first_by(means, "mean_pnl", False).select(
        F.lit("worst_mean_pnl").alias("finding"), "classification", F.col("mean_pnl").alias("metric")
    )
    rate = _first_by(means, "win_rate", True).select(
        F.lit("best_win_rate").alias("finding"), "classification", F.col("win_rate").alias("metric")
    )
    return best.unionByName(worst).unionByName(rate)


def recommended_regime(days: DataFrame) -> DataFrame:
    """The regime with the highest unrounded mean daily PnL, ties by name."""
    return _first_by(_regime_means(days), "mean_pnl", True).select(
        "classification", "mean_pnl", "days"
    )


def insights(days: DataFrame) -> DataFrame:
    """Six findings: best and worst regime, best win rate, overall rate, mood, correlation."""
    means = _regime_means(days)
    best = _first_by(means, "mean_pnl", True).select(
        F.lit("best_regime").alias("finding"),
        F.col("classification").alias("detail"),
        F.col("mean_pnl").alias("metric"),
    )
    worst = _first_by(means, "mean_pnl", False).select(
        F.lit("worst_regime").alias("finding"),
        F.col("classification").alias("detail"),
        F.col("mean_pnl").alias("metric"),
    )
    rate = _first_by(means, "win_rate", True).select(
        F.lit("highest_win_rate").alias("finding"),
        F.col("classification").alias("detail"),
        F.col("win_rate").alias("metric"),
    )
    overall = days.agg(
        F.coalesce(F.sum("profitable_day"), F.lit(0)).cast("long").alias("p"),
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mood"),
        pearson("value", "total_pnl").alias("corr"),
    )
    overall_rows = overall.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("overall_win_rate").alias("finding"),
                    F.format_string("%d/%d", F.col("p"), F.col("n")).alias("detail"),
                    F.try_divide(F.col("p") * 100.0, F.col("n")).alias("metric"),
                ),
                F.struct(
                    F.lit("market_mood").alias("finding"),
                    analysis_band("mood").alias("detail"),
                    F.col("mood").cast("double").alias("metric"),
                ),
                F.struct(
                    F.lit("sentiment_pnl_correlation").alias("finding"),
                    F.lit(None).cast("string").alias("detail"),
                    F.col("corr").alias("metric"),
                ),
            )
        )
    )
    return best.unionByName(worst).unionByName(rate).unionByName(overall_rows)


def value_counts(df: DataFrame, col: str, count_name: str) -> DataFrame:
    """Count and share of each non-null value, largest first, ties by value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.select(
        col, count_name, (F.col(count_name) / total).alias("share")
    ).orderBy(F.desc(count_name), F.asc(col))


def regime_slice(days: DataFrame, regimes: Sequence[str] = EXTREME_BANDS) -> DataFrame:
    """Daily PnL of the days whose band is one of ``regimes`` (exact names)."""
    return days.where(F.col("classification").isin(list(regimes))).select(
        "date", "classification", "total_pnl"
    )


def sentiment_pnl_series(days: DataFrame) -> DataFrame:
    """Date-ordered score and PnL with a Profit/Loss marker (zero is a loss)."""
    return days.select(
        "date",
        "value",
        "total_pnl",
        F.when(F.col("total_pnl") > 0, F.lit("Profit")).otherwise(F.lit("Loss")).alias("outcome"),
    ).orderBy("date")


def latest_days(days: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` latest days with their headline metrics (a top-k report)."""
    return (
        days.select(
            "date",
            "value",
            "classification",
            "total_pnl",
            "num_trades",
            "total_volume",
            "profitable_day",
        )
        .orderBy(F.desc("date"))
        .limit(n)
    )


def band_audit(index: DataFrame) -> DataFrame:
    """Published band against the analysis band of the same score."""
    band = analysis_band("value")
    return index.select(
        "date",
        "value",
        "classification",
        band.alias("analysis_band"),
        F.coalesce(F.col("classification") == band, F.lit(False)).alias("agrees"),
    )


def box_stats(df: DataFrame, group: str, col: str) -> DataFrame:
    """Box-plot statistics of ``col`` per ``group``.

    Quartiles are exact linear-interpolation percentiles (position p(n - 1)),
    computed without holding a large group in one task
    (:func:`moodlens.operators.quantiles.exact_group_quantiles`); whiskers are
    the most extreme values within 1.5 IQR of the quartiles and ``outliers``
    counts values beyond them.  Nulls are ignored.
    """
    from moodlens.operators.quantiles import exact_group_quantiles

    vals = df.where(F.col(col).isNotNull() & F.col(group).isNotNull()).select(group, col)
    quartiles = exact_group_quantiles(vals, group, col, [0.25, 0.5, 0.75])
    gtype = vals.schema[group].dataType.simpleString()
    stats = df.sparkSession.createDataFrame(
        [(g, n, q[0], q[1], q[2]) for g, (n, q) in quartiles.items()],
        f"{group} {gtype}, n bigint, q1 double, median double, q3 double",
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = stats.select(
        group,
        (F.col("q1") - 1.5 * F.col("iqr")).alias("_lo"),
        (F.col("q3") + 1.5 * F.col("iqr")).alias("_hi"),
    )
    x = F.col(col)
    whiskers = (
        vals.join(bounded_broadcast(fences, MAX_GROUPS), group)
        .groupBy(group)
        .agg(
            F.min(F.when(x >= F.col("_lo"), x)).alias("lower_whisker"),
            F.max(F.when(x <= F.col("_hi"), x)).alias("upper_whisker"),
            F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).alias("outliers"),
        )
    )
    return stats.join(whiskers, group).select(
        group,
        "n",
        "q1",
        "median",
        "q3",
        F.col("lower_whisker").cast("double").alias("lower_whisker"),
        F.col("upper_whisker").cast("double").alias("upper_whisker"),
        "outliers",
    )


def density_by_group(df: DataFrame, group: str, col: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density of ``col`` per group on an even grid of ``points``.

    Bandwidth h = 1.059 x min(sample sd, IQR / 1.349) x n^-0.2 with linear
    quartiles; the grid runs from the group's minimum to its maximum.  Groups
    whose bandwidth is zero or undefined give no rows.  The grid (groups x
    points rows) is broadcast and every value meets only its own group's grid,
    so the work is linear in the data.
    """
    vals = df.where(F.col(col).isNotNull() & F.col(group).isNotNull()).select(
        group, F.col(col).cast("double").alias("_x")
    )
    stats = vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("_x").alias("sd"),
        F.percentile("_x", F.array(F.lit(0.25), F.lit(0.75))).alias("q"),
        F.min("_x").alias("lo"),
        F.max("_x").alias("hi"),
    )
    iqr = F.col("q")[1] - F.col("q")[0]
    h = 1.059 * F.least(F.col("sd"), iqr / 1.349) * F.pow(F.col("n").cast("double"), -0.2)
    grid = (
        stats.withColumn("h", h)
        .where(F.col("h").isNotNull() & (F.col("h") > 0))
        .select(
            group,
            "h",
            F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_i", "point"),
            "lo",
            "hi",
        )
        .select(
            group,
            "h",
            "point",
            (F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("point") / float(points - 1)).alias(
                "x"
            ),
        )
    )
    z = (F.col("x") - F.col("_x")) / F.col("h")
    kernel = F.exp(-0.5 * z * z) / (F.col("h") * F.lit((2.0 * 3.141592653589793) ** 0.5))
    return (
        vals.join(bounded_broadcast(grid, MAX_GROUPS * points), group)
        .groupBy(group, "point", "x")
        .agg(F.avg(kernel).alias("density"))
        .select(group, F.col("point").cast("int").alias("point"), "x", "density")
    )


def correlation_matrix(days: DataFrame, cols: Sequence[str] = CORRELATION_MEASURES) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` in one pass, as rows."""
    aggs: list[Column] = []
    pairs: list[tuple[str, str, str]] = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            name = f"c_{i}_{j}"
            aggs.append(pearson(a, b).alias(f"{name}_r"))
            aggs.append(
                F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull()).alias(f"{name}_n")
            )
            pairs.append((a, b, name))
    wide = days.agg(*aggs)
    structs = []
    for a, b, name in pairs:
        r = F.when(F.col(f"{name}_n") >= 2, F.col(f"{name}_r"))
        structs.append(
            F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), r.alias("corr"), F.col(f"{name}_n").alias("n"))
        )
        if a != b:
            structs.append(
                F.struct(F.lit(b).alias("x"), F.lit(a).alias("y"), r.alias("corr"), F.col(f"{name}_n").alias("n"))
            )
    return wide.select(F.inline(F.array(*structs)))


def sentiment_correlations(days: DataFrame) -> DataFrame:
    """Correlation of the score with daily PnL, trade count and volume."""
    measures = ["total_pnl", "num_trades", "total_volume"]
    wide = days.agg(*[pearson("value", m).alias(m) for m in measures])
    return wide.select(
        F.inline(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("corr")) for m in measures])
        )
    )


def trend_by_regime(days: DataFrame, x: str = "value", y: str = "total_pnl") -> DataFrame:
    """Least-squares line y = intercept + slope x per regime, with r2 and n.

    Slope, intercept and r2 are null when x is constant within the regime.
    """
    yc, xc = F.col(y).cast("double"), F.col(x).cast("double")
    agg = _by_regime(days).agg(
        F.regr_sxy(yc, xc).alias("sxy"),
        F.regr_sxx(yc, xc).alias("sxx"),
        F.regr_avgx(yc, xc).alias("mx"),
        F.regr_avgy(yc, xc).alias("my"),
        pearson(xc, yc).alias("r"),
        F.regr_count(yc, xc).alias("n"),
    )
    slope = F.when(F.col("sxx") > 0, F.try_divide(F.col("sxy"), F.col("sxx")))
    return agg.select(
        "classification",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(F.col("sxx") > 0, F.col("r") * F.col("r")).alias("r2"),
        F.col("n").cast("long").alias("n"),
    )


def regime_ttest(
    days: DataFrame,
    a: str = "Extreme Fear",
    b: str = "Extreme Greed",
    col: str = "total_pnl",
    alpha: float = 0.05,
) -> DataFrame:
    """Pooled-variance two-sided t-test of ``col`` between two regimes, in one pass.

    No row when either group is empty; t and p are null when the pooled
    deviation or the degrees of freedom are zero.
    """
    cls = F.col("classification")
    va = F.when(cls == a, F.col(col))
    vb = F.when(cls == b, F.col(col))
    g = days.agg(
        F.count(va).alias("n_a"),
        F.count(vb).alias("n_b"),
        F.avg(va).alias("m_a"),
        F.avg(vb).alias("m_b"),
        F.var_samp(va).alias("v_a"),
        F.var_samp(vb).alias("v_b"),
    ).where((F.col("n_a") > 0) & (F.col("n_b") > 0))
    df_ = F.col("n_a") + F.col("n_b") - 2
    pooled = F.try_divide(
        (F.col("n_a") - 1) * F.coalesce(F.col("v_a"), F.lit(0.0))
        + (F.col("n_b") - 1) * F.coalesce(F.col("v_b"), F.lit(0.0)),
        df_.cast("double"),
    )
    s = F.sqrt(pooled)
    se = s * F.sqrt(1.0 / F.col("n_a") + 1.0 / F.col("n_b"))
    t = F.when((df_ > 0) & (s > 0), F.try_divide(F.col("m_a") - F.col("m_b"), se))
    with_t = g.select(
        "n_a", "n_b", t.alias("t_stat"), df_.cast("long").alias("df")
    )
    p = student_t_two_sided_p("t_stat", "df")
    return with_t.select(
        "n_a",
        "n_b",
        "t_stat",
        "df",
        p.alias("p_value"),
        (p < alpha).alias("significant"),
    )


def instrument_regime_performance(trades: DataFrame, index: DataFrame) -> DataFrame:
    """Per traded instrument and band: fills, profit, fill win rate and volume share.

    ``win_rate`` is the percent of the fills with a PnL record whose PnL is
    positive; ``volume_share`` is the instrument's share of the band's volume.
    Trades on days without an index row are left out.
    """
    from moodlens.operators.daily import exact_sum
    from moodlens.session import MAX_DAY_ROWS

    idx = bounded_broadcast(index.select("date", "classification"), MAX_DAY_ROWS)
    per = (
        trades.join(idx, "date")
        .where(F.col("coin").isNotNull() & F.col("classification").isNotNull())
        .groupBy("coin", "classification")
        .agg(
            F.count(F.lit(1)).alias("fills"),
            exact_sum("closed_pnl").alias("total_pnl"),
            F.avg("closed_pnl").alias("avg_pnl"),
            (F.avg((F.col("closed_pnl") > 0).cast("int")) * 100.0).alias("win_rate"),
            F.coalesce(F.sum("size_usd"), F.lit(0.0)).alias("total_volume"),
        )
    )
    band_volume = F.sum("total_volume").over(Window.partitionBy("classification"))
    return per.withColumn("volume_share", F.try_divide(F.col("total_volume"), band_volume))
