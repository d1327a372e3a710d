"""Evaluation jobs over stand-in rule scores, splits and sequence samples.

The four rule scorers of :func:`moodlens.operators.evaluation.baseline_predictions`
give every evaluation operator a fixed, reproducible input, so confusion counts,
metrics and ROC results can be checked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.operators import evaluation as ev
from moodlens.operators.prepare import (
    chronological_split,
    class_balance,
    scenario_flags,
    sequences,
    stratified_split,
)
from moodlens.plans import inputs
from moodlens.plans.inputs import DAYS_SQL_PREFIX, with_ctes


def _baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.baseline_predictions(inputs.days(spark, data_dir))


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four fixed rule scores of each joined day, as stand-in model output."""
    return _baseline(spark, data_dir)


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stand-in model: true/false negatives and positives against the day labels."""
    return ev.confusion(_baseline(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stand-in model: accuracy and precision, recall and F1 of profitable days (0 when undefined)."""
    return ev.classification_metrics(_baseline(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stand-in model: exact ROC AUC, ties counting one half; null with one class."""
    return ev.roc_auc(_baseline(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stand-in model: one ROC point per distinct score, from (+Infinity, 0, 0)."""
    return ev.roc_curve(_baseline(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stand-in model: both classes, accuracy, macro and weighted averages."""
    return ev.classification_report(_baseline(spark, data_dir))


def baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five metrics per stand-in model, rounded half to even at four decimals."""
    return ev.leaderboard(_baseline(spark, data_dir))


def best_model_per_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each leaderboard metric, every model with its highest value."""
    return ev.best_per_metric(ev.leaderboard(_baseline(spark, data_dir)))


def stratified_day_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, class-stratified 80/20 split of the joined days."""
    split = stratified_split(inputs.days(spark, data_dir))
    return split.select("date", F.col("profitable_day").alias("label"), "split")


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and class shares in the train and test parts of the stratified split."""
    return class_balance(stratified_day_split(spark, data_dir))


def day_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's label with the six sequence features of the ten days before it."""
    return sequences(inputs.days(spark, data_dir)).select("date", "label", "features")


def sequence_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological train/validation/test assignment of the sequence samples."""
    return chronological_split(day_sequences(spark, data_dir)).select("date", "split")


def scenario_regime_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The band flags a what-if form derives from each scenario's score."""
    return scenario_flags(inputs.scenarios(spark, data_dir))


_PREDICTIONS = """
preds AS (
    SELECT model, date, label, CAST(probability > 0.5 AS INTEGER) AS prediction, probability
    FROM (
        SELECT 'fear_score' AS model, date, profitable_day AS label,
               (100.0 - value) / 100.0 AS probability FROM days
        UNION ALL SELECT 'greed_score', date, profitable_day, value / 100.0 FROM days
        UNION ALL SELECT 'momentum_score', date, profitable_day,
               CASE WHEN sentiment_change IS NULL THEN 0.5
                    ELSE least(greatest(0.5 + sentiment_change / 100.0, 0.0), 1.0) END FROM days
        UNION ALL SELECT 'trend_score', date, profitable_day, sentiment_ma_7 / 100.0 FROM days
    ) s
)"""

_CONFUSION = """
cm AS (
    SELECT model,
           CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn,
           CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
           CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn,
           CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp
    FROM preds GROUP BY model
)"""

_METRICS = """
metrics AS (
    SELECT model,
           CASE WHEN tn + fp + fn + tp = 0 THEN 0 ELSE (tp + tn) / (tn + fp + fn + tp) END AS accuracy,
           CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
           CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
           CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
    FROM cm
)"""

# Exact AUC as the share of (positive, negative) pairs ranked correctly, ties half.
_AUC = """
pairs AS (
    SELECT p.model,
           sum(CASE WHEN p.probability > n.probability THEN 1.0
                    WHEN p.probability = n.probability THEN 0.5 ELSE 0 END) AS wins,
           count(*) AS total
    FROM preds p JOIN preds n ON p.model = n.model AND p.label = 1 AND n.label = 0
    GROUP BY p.model
),
auc AS (
    SELECT m.model, pairs.wins / pairs.total AS roc_auc
    FROM (SELECT DISTINCT model FROM preds) m LEFT JOIN pairs USING (model)
)"""

_PREFIX = (*DAYS_SQL_PREFIX, _PREDICTIONS)

BASELINE_PREDICTIONS_SQL = with_ctes(*_PREFIX, select="SELECT * FROM preds")

CONFUSION_MATRICES_SQL = with_ctes(*_PREFIX, _CONFUSION, select="SELECT * FROM cm")

CLASSIFICATION_METRICS_SQL = with_ctes(*_PREFIX, _CONFUSION, _METRICS, select="SELECT * FROM metrics")

ROC_AUC_SQL = with_ctes(*_PREFIX, _AUC, select="SELECT model, roc_auc FROM auc")

ROC_CURVE_SQL = with_ctes(
    *_PREFIX,
    """
tot AS (
    SELECT model, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
    FROM preds GROUP BY model
),
thr AS (SELECT DISTINCT model, probability AS threshold FROM preds WHERE probability IS NOT NULL)""",
    select="""
SELECT model, CAST('Infinity' AS DOUBLE) AS threshold,
       CASE WHEN n > 0 THEN 0.0 END AS fpr, CASE WHEN p > 0 THEN 0.0 END AS tpr FROM tot
UNION ALL
SELECT t.model, t.threshold,
       CASE WHEN tot.n > 0 THEN (SELECT count(*) FROM preds q WHERE q.model = t.model AND q.label = 0
                                 AND q.probability >= t.threshold) / tot.n END,
       CASE WHEN tot.p > 0 THEN (SELECT count(*) FROM preds q WHERE q.model = t.model AND q.label = 1
                                 AND q.probability >= t.threshold) / tot.p END
FROM thr t JOIN tot USING (model)""",
)

CLASSIFICATION_REPORT_SQL = with_ctes(
    *_PREFIX,
    _CONFUSION,
    """
cls AS (
    SELECT model, tn, fp, fn, tp, tn + fp + fn + tp AS total,
           CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
           CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
           CASE WHEN 2 * tn + fn + fp = 0 THEN 0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f0,
           CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
           CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
           CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
           tn + fp AS s0, tp + fn AS s1
    FROM cm
)""",
    select="""
SELECT model, 'Unprofitable' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1,
       CAST(s0 AS BIGINT) AS support FROM cls
UNION ALL SELECT model, 'Profitable', p1, r1, f1, CAST(s1 AS BIGINT) FROM cls
UNION ALL SELECT model, 'accuracy', NULL, NULL,
       CASE WHEN total = 0 THEN 0 ELSE (tp + tn) / total END, CAST(total AS BIGINT) FROM cls
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2,
       CAST(total AS BIGINT) FROM cls
UNION ALL SELECT model, 'weighted avg',
       CASE WHEN total = 0 THEN 0 ELSE (p0 * s0 + p1 * s1) / total END,
       CASE WHEN total = 0 THEN 0 ELSE (r0 * s0 + r1 * s1) / total END,
       CASE WHEN total = 0 THEN 0 ELSE (f0 * s0 + f1 * s1) / total END,
       CAST(total AS BIGINT) FROM cls""",
)

_BOARD = """
board AS (
    SELECT m.model,
           round_even(accuracy * 10000, 0) / 10000 AS accuracy,
           round_even(precision * 10000, 0) / 10000 AS precision,
           round_even(recall * 10000, 0) / 10000 AS recall,
           round_even(f1 * 10000, 0) / 10000 AS f1,
           round_even(roc_auc * 10000, 0) / 10000 AS roc_auc
    FROM metrics m LEFT JOIN auc USING (model)
)"""

BASELINE_LEADERBOARD_SQL = with_ctes(
    *_PREFIX, _CONFUSION, _METRICS, _AUC, _BOARD, select="SELECT * FROM board"
)

BEST_MODEL_PER_METRIC_SQL = with_ctes(
    *_PREFIX,
    _CONFUSION,
    _METRICS,
    _AUC,
    _BOARD,
    """
long AS (
    SELECT model, 'accuracy' AS metric, accuracy AS value FROM board
    UNION ALL SELECT model, 'precision', precision FROM board
    UNION ALL SELECT model, 'recall', recall FROM board
    UNION ALL SELECT model, 'f1', f1 FROM board
    UNION ALL SELECT model, 'roc_auc', roc_auc FROM board
)""",
    select="""
SELECT metric, model, value FROM long
WHERE value IS NOT NULL AND value = (SELECT max(value) FROM long l2 WHERE l2.metric = long.metric)""",
)

DAY_SEQUENCES_SQL = with_ctes(
    *DAYS_SQL_PREFIX,
    """
numbered AS (
    SELECT date, profitable_day AS label, row_number() OVER (ORDER BY date) AS rn,
           [coalesce(CAST(sentiment_numeric AS DOUBLE), 0), coalesce(CAST(num_trades AS DOUBLE), 0),
            coalesce(total_volume, 0), coalesce(avg_trade_size, 0), coalesce(buy_percentage, 0),
            coalesce(sentiment_ma_7, 0)] AS f
    FROM days
)""",
    select="""
SELECT a.date, a.label, list(b.f ORDER BY b.rn) AS features
FROM numbered a JOIN numbered b ON b.rn BETWEEN a.rn - 10 AND a.rn - 1
WHERE a.rn > 10
GROUP BY a.date, a.label""",
)

SEQUENCE_SPLIT_SQL = with_ctes(
    *DAYS_SQL_PREFIX,
    """
samples AS (
    SELECT date, row_number() OVER (ORDER BY date) AS pos, count(*) OVER () AS s
    FROM (SELECT date, row_number() OVER (ORDER BY date) AS rn FROM days) d WHERE rn > 10
)""",
    select="""
SELECT date,
       CASE WHEN pos <= floor(0.8 * floor(0.8 * s)) THEN 'train'
            WHEN pos <= floor(0.8 * s) THEN 'validation' ELSE 'test' END AS split
FROM samples WHERE s >= 50""",
)

SCENARIO_REGIME_FLAGS_SQL = """
WITH s AS (
    SELECT scenario_id,
           CASE WHEN sentiment_value IS NULL OR isnan(sentiment_value) THEN 50.0
                ELSE sentiment_value END AS score
    FROM scenarios
)
SELECT scenario_id, score,
       CAST(score < 25 AS INTEGER) AS is_extreme_fear,
       CAST(score >= 25 AND score < 45 AS INTEGER) AS is_fear,
       CAST(score >= 55 AND score < 75 AS INTEGER) AS is_greed,
       CAST(score >= 75 AS INTEGER) AS is_extreme_greed
FROM s
"""

_SPLIT = """
counts AS (SELECT profitable_day AS label, count(*) AS nc FROM days GROUP BY 1),
quota_base AS (
    SELECT label, nc, sum(nc) OVER () AS n,
           CAST(ceil(0.2 * sum(nc) OVER ()) AS BIGINT) AS t
    FROM counts
),
quota_rem AS (
    SELECT label, (t * nc) // n AS base, (t * nc) % n AS rem, t FROM quota_base
),
quotas AS (
    SELECT label,
           base + CASE WHEN row_number() OVER (ORDER BY rem DESC, label)
                           <= t - sum(base) OVER () THEN 1 ELSE 0 END AS quota
    FROM quota_rem
),
ranked AS (
    SELECT d.date, d.profitable_day AS label,
           row_number() OVER (PARTITION BY d.profitable_day
                              ORDER BY md5('42:' || CAST(d.date AS VARCHAR)), d.date) AS pos
    FROM days d
),
split AS (
    SELECT r.date, r.label, CASE WHEN r.pos <= q.quota THEN 'test' ELSE 'train' END AS split
    FROM ranked r JOIN quotas q USING (label)
)"""

STRATIFIED_DAY_SPLIT_SQL = with_ctes(*DAYS_SQL_PREFIX, _SPLIT, select="SELECT * FROM split")

SPLIT_CLASS_BALANCE_SQL = with_ctes(
    *DAYS_SQL_PREFIX,
    _SPLIT,
    select="""
SELECT split, label, CASE WHEN label = 0 THEN 'Unprofitable' ELSE 'Profitable' END AS class_name,
       CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM split GROUP BY split, label""",
)
