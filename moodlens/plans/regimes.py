"""Regime comparison jobs over the joined day table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlens.operators import regimes as ops
from moodlens.plans import inputs
from moodlens.plans.inputs import DAYS_SQL_PREFIX, INDEX_CTE_SQL, TRADES_CTE_SQL, with_ctes


def regime_pnl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band: mean, median, total and count of daily PnL, percent profitable days."""
    return ops.pnl_by_regime(inputs.days(spark, data_dir))


def win_rate_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band: joined days and the percent of them that were profitable."""
    return ops.win_rate_by_regime(inputs.days(spark, data_dir))


def activity_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band: mean daily trade count and mean daily volume."""
    return ops.activity_by_regime(inputs.days(spark, data_dir))


def buy_pressure_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band: unweighted mean daily buy percentage, highest first, with its rank."""
    return ops.buy_pressure(inputs.days(spark, data_dir))


def overall_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profitable days, all joined days and their percentage."""
    return ops.overall_win_rate(inputs.days(spark, data_dir))


def market_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean index score over the joined days and its analysis band."""
    return ops.market_mood(inputs.days(spark, data_dir))


def regime_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and worst band by mean daily PnL, and the band with the best win rate."""
    return ops.regime_extremes(inputs.days(spark, data_dir))


def recommended_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """The band with the highest mean daily PnL (ties to the first name)."""
    return ops.recommended_regime(inputs.days(spark, data_dir))


def report_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's six findings: extremes, win rates, mood and score-PnL correlation."""
    return ops.insights(inputs.days(spark, data_dir))


def regime_pnl_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band: box-plot statistics of daily total PnL."""
    return ops.box_stats(inputs.days(spark, data_dir), "classification", "total_pnl")


def regime_volume_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band: box-plot statistics of daily total volume."""
    return ops.box_stats(inputs.days(spark, data_dir), "classification", "total_volume")


def regime_volume_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band: Gaussian kernel density of daily volume on a 50-point grid."""
    return ops.density_by_group(inputs.days(spark, data_dir), "classification", "total_volume", 50)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of nine day measures."""
    return ops.correlation_matrix(inputs.days(spark, data_dir))


def sentiment_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the index score with daily PnL, trade count and volume."""
    return ops.sentiment_correlations(inputs.days(spark, data_dir))


def pnl_trend_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band: least-squares line of daily PnL on the index score."""
    return ops.trend_by_regime(inputs.days(spark, data_dir))


def fear_greed_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled two-sample t-test of daily PnL, Extreme Fear against Extreme Greed days."""
    return ops.regime_ttest(inputs.days(spark, data_dir))


def _days_sql(select: str) -> str:
    return with_ctes(*DAYS_SQL_PREFIX, select=select)


REGIME_PNL_SUMMARY_SQL = _days_sql("""
SELECT classification,
       round_even(avg(total_pnl) * 100, 0) / 100 AS mean_pnl,
       round_even(median(total_pnl) * 100, 0) / 100 AS median_pnl,
       round_even(sum(total_pnl) * 100, 0) / 100 AS total_pnl,
       CAST(count(*) AS BIGINT) AS days,
       round_even((round_even(avg(profitable_day) * 100, 0) / 100) * 100 * 10, 0) / 10 AS win_rate
FROM days GROUP BY classification""")

WIN_RATE_BY_REGIME_SQL = _days_sql("""
SELECT classification, CAST(count(*) AS BIGINT) AS days, avg(profitable_day) * 100 AS win_rate
FROM days GROUP BY classification""")

ACTIVITY_BY_REGIME_SQL = _days_sql("""
SELECT classification, avg(num_trades) AS avg_num_trades, avg(total_volume) AS avg_total_volume
FROM days GROUP BY classification""")

BUY_PRESSURE_BY_REGIME_SQL = _days_sql("""
SELECT classification, avg(buy_percentage) AS avg_buy_percentage,
       CAST(row_number() OVER (ORDER BY avg(buy_percentage) DESC, classification) AS INTEGER) AS rank
FROM days GROUP BY classification ORDER BY rank""")

OVERALL_WIN_RATE_SQL = _days_sql("""
SELECT CAST(sum(profitable_day) AS BIGINT) AS profitable_days, CAST(count(*) AS BIGINT) AS total_days,
       sum(profitable_day) * 100.0 / count(*) AS win_rate
FROM days""")

MARKET_MOOD_SQL = _days_sql("""
SELECT avg(value) AS avg_sentiment,
       CASE WHEN avg(value) < 25 THEN 'Extreme Fear' WHEN avg(value) < 45 THEN 'Fear'
            WHEN avg(value) < 55 THEN 'Neutral' WHEN avg(value) < 75 THEN 'Greed'
            ELSE 'Extreme Greed' END AS mood
FROM days""")

_REGIME_MEANS = """
means AS (
    SELECT classification, avg(total_pnl) AS mean_pnl, avg(profitable_day) * 100 AS win_rate,
           CAST(count(*) AS BIGINT) AS days
    FROM days GROUP BY classification
)"""

REGIME_EXTREMES_SQL = with_ctes(
    *DAYS_SQL_PREFIX,
    _REGIME_MEANS,
    select="""
SELECT * FROM (SELECT 'best_mean_pnl' AS finding, classification, mean_pnl AS metric FROM means
               ORDER BY mean_pnl DESC, classification LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'worst_mean_pnl', classification, mean_pnl FROM means
               ORDER BY mean_pnl ASC, classification LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'best_win_rate', classification, win_rate FROM means
               ORDER BY win_rate DESC, classification LIMIT 1)""",
)

RECOMMENDED_REGIME_SQL = with_ctes(
    *DAYS_SQL_PREFIX,
    _REGIME_MEANS,
    select="""
SELECT classification, mean_pnl, days FROM means ORDER BY mean_pnl DESC, classification LIMIT 1""",
)

REPORT_INSIGHTS_SQL = with_ctes(
    *DAYS_SQL_PREFIX,
    _REGIME_MEANS,
    select="""
SELECT * FROM (SELECT 'best_regime' AS finding, classification AS detail, mean_pnl AS metric
               FROM means ORDER BY mean_pnl DESC, classification LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'worst_regime', classification, mean_pnl FROM means
               ORDER BY mean_pnl ASC, classification LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'highest_win_rate', classification, win_rate FROM means
               ORDER BY win_rate DESC, classification LIMIT 1)
UNION ALL
SELECT 'overall_win_rate', CAST(sum(profitable_day) AS VARCHAR) || '/' || CAST(count(*) AS VARCHAR),
       sum(profitable_day) * 100.0 / count(*) FROM days
UNION ALL
SELECT 'market_mood',
       CASE WHEN avg(value) < 25 THEN 'Extreme Fear' WHEN avg(value) < 45 THEN 'Fear'
            WHEN avg(value) < 55 THEN 'Neutral' WHEN avg(value) < 75 THEN 'Greed'
            ELSE 'Extreme Greed' END, avg(value) FROM days
UNION ALL
SELECT 'sentiment_pnl_correlation', NULL, corr(value, total_pnl) FROM days""",
)


def _box_sql(col: str) -> str:
    return with_ctes(
        *DAYS_SQL_PREFIX,
        f"""
stats AS (
    SELECT classification, CAST(count({col}) AS BIGINT) AS n,
           quantile_cont({col}, 0.25) AS q1, quantile_cont({col}, 0.5) AS median,
           quantile_cont({col}, 0.75) AS q3
    FROM days WHERE {col} IS NOT NULL GROUP BY classification
)""",
        select=f"""
SELECT s.classification, s.n, s.q1, s.median, s.q3,
       min(d.{col}) FILTER (WHERE d.{col} >= s.q1 - 1.5 * (s.q3 - s.q1)) AS lower_whisker,
       max(d.{col}) FILTER (WHERE d.{col} <= s.q3 + 1.5 * (s.q3 - s.q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE d.{col} < s.q1 - 1.5 * (s.q3 - s.q1)
                              OR d.{col} > s.q3 + 1.5 * (s.q3 - s.q1)) AS BIGINT) AS outliers
FROM stats s JOIN days d ON d.classification = s.classification AND d.{col} IS NOT NULL
GROUP BY s.classification, s.n, s.q1, s.median, s.q3""",
    )


REGIME_PNL_BOX_STATS_SQL = _box_sql("total_pnl")
REGIME_VOLUME_BOX_STATS_SQL = _box_sql("total_volume")

REGIME_VOLUME_DENSITY_SQL = with_ctes(
    *DAYS_SQL_PREFIX,
    """
kde_stats AS (
    SELECT classification, count(*) AS n, stddev_samp(total_volume) AS sd,
           quantile_cont(total_volume, 0.75) - quantile_cont(total_volume, 0.25) AS iqr,
           min(total_volume) AS lo, max(total_volume) AS hi
    FROM days WHERE total_volume IS NOT NULL GROUP BY classification
),
bw AS (
    SELECT *, 1.059 * least(sd, iqr / 1.349) * pow(n, -0.2) AS h FROM kde_stats
),
grid AS (
    SELECT classification, h, CAST(p.point AS INTEGER) AS point,
           lo + (hi - lo) * p.point / 49.0 AS x
    FROM bw, (SELECT range AS point FROM range(50)) p
    WHERE h IS NOT NULL AND h > 0
)""",
    select="""
SELECT g.classification, g.point, g.x,
       avg(exp(-0.5 * pow((g.x - d.total_volume) / g.h, 2)) / (g.h * sqrt(2 * pi()))) AS density
FROM grid g JOIN days d ON d.classification = g.classification AND d.total_volume IS NOT NULL
GROUP BY g.classification, g.point, g.x""",
)

_CORR_MEASURES = [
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

FEATURE_CORRELATION_MATRIX_SQL = _days_sql(
    "\nUNION ALL\n".join(
        f"SELECT '{a}' AS x, '{b}' AS y, "
        f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
        f"THEN corr(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) END AS corr, "
        f"CAST(count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS BIGINT) AS n FROM days"
        for a in _CORR_MEASURES
        for b in _CORR_MEASURES
    )
)

SENTIMENT_CORRELATIONS_SQL = _days_sql("""
SELECT 'total_pnl' AS measure, corr(total_pnl, value) AS corr FROM days
UNION ALL SELECT 'num_trades', corr(CAST(num_trades AS DOUBLE), value) FROM days
UNION ALL SELECT 'total_volume', corr(total_volume, value) FROM days""")

PNL_TREND_BY_REGIME_SQL = _days_sql("""
SELECT classification,
       CASE WHEN regr_sxx(total_pnl, value) > 0 THEN regr_slope(total_pnl, value) END AS slope,
       CASE WHEN regr_sxx(total_pnl, value) > 0 THEN regr_intercept(total_pnl, value) END AS intercept,
       CASE WHEN regr_sxx(total_pnl, value) > 0 THEN pow(corr(total_pnl, value), 2) END AS r2,
       CAST(regr_count(total_pnl, value) AS BIGINT) AS n
FROM days GROUP BY classification""")

FEAR_GREED_TTEST_SQL = with_ctes(
    *DAYS_SQL_PREFIX,
    """
g AS (
    SELECT count(total_pnl) FILTER (WHERE classification = 'Extreme Fear') AS n_a,
           count(total_pnl) FILTER (WHERE classification = 'Extreme Greed') AS n_b,
           avg(total_pnl) FILTER (WHERE classification = 'Extreme Fear') AS m_a,
           avg(total_pnl) FILTER (WHERE classification = 'Extreme Greed') AS m_b,
           coalesce(var_samp(total_pnl) FILTER (WHERE classification = 'Extreme Fear'), 0) AS v_a,
           coalesce(var_samp(total_pnl) FILTER (WHERE classification = 'Extreme Greed'), 0) AS v_b
    FROM days
),
t AS (
    SELECT n_a, n_b, n_a + n_b - 2 AS df,
           CASE WHEN n_a + n_b - 2 > 0
                     AND ((n_a - 1) * v_a + (n_b - 1) * v_b) / (n_a + n_b - 2) > 0
                THEN (m_a - m_b) / (sqrt(((n_a - 1) * v_a + (n_b - 1) * v_b) / (n_a + n_b - 2))
                                    * sqrt(1.0 / n_a + 1.0 / n_b)) END AS t_stat
    FROM g WHERE n_a > 0 AND n_b > 0
)""",
    select="""
SELECT CAST(n_a AS BIGINT) AS n_a, CAST(n_b AS BIGINT) AS n_b, t_stat, CAST(df AS BIGINT) AS df
FROM t""",
)


def instrument_regime_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument and sentiment band: fills, profit, fill win rate, volume share."""
    return ops.instrument_regime_performance(inputs.trades(spark, data_dir), inputs.index(spark, data_dir))


INSTRUMENT_REGIME_PERFORMANCE_SQL = with_ctes(
    TRADES_CTE_SQL,
    INDEX_CTE_SQL,
    select="""
SELECT coin, classification, CAST(count(*) AS BIGINT) AS fills,
       coalesce(CAST(sum(CAST(closed_pnl AS DECIMAL(28,8))) AS DOUBLE), 0) AS total_pnl,
       avg(closed_pnl) AS avg_pnl,
       avg(CAST(closed_pnl > 0 AS INTEGER)) * 100 AS win_rate,
       coalesce(sum(size_usd), 0) AS total_volume,
       coalesce(sum(size_usd), 0) / sum(coalesce(sum(size_usd), 0)) OVER (PARTITION BY classification)
           AS volume_share
FROM trades JOIN idx USING (date)
WHERE coin IS NOT NULL AND classification IS NOT NULL
GROUP BY coin, classification""",
)
