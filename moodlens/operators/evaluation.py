"""Evaluation of binary classifiers from a long table of predictions.

Every operator takes ``predictions(model, label, prediction, probability)`` and
groups by ``model``, so one pass serves every model at once.

The ROC operators are exact: no binning of scores.  To keep the running sums
from collapsing a model into one task, scores are first reduced to one row per
distinct score, then cut into ranges; a small table of per-range totals gives
each range its offset, and the running sum inside a range is a window over that
range only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.functions.rounding import round_half_even
from moodlens.session import bounded_broadcast

METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc"]

# Scores are cut into this many ranges per unit for the exact running sums.
SCORE_RANGES = 4096
# Per-range totals are broadcast: at most models x ranges rows.
MAX_RANGE_ROWS = 2_000_000


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0 (the usual metric convention)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion(predictions: DataFrame) -> DataFrame:
    """Per model: tn, fp, fn, tp."""
    lab, pred = F.col("label"), F.col("prediction")
    return predictions.groupBy("model").agg(
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
    )


def metrics_from_confusion(cm: DataFrame) -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1; 0 for empty denominators."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return cm.select(
        "model",
        _ratio(tp + tn, tn + fp + fn + tp).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def classification_metrics(predictions: DataFrame) -> DataFrame:
    return metrics_from_confusion(confusion(predictions))


def _score_counts(predictions: DataFrame) -> DataFrame:
    """One row per model and distinct score, with positive and negative counts,
    and the counts of strictly lower scores (``pos_below``, ``neg_below``)."""
    per_score = (
        predictions.where(F.col("probability").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("model", "probability")
        .agg(
            F.count_if(F.col("label") == 1).alias("pos"),
            F.count_if(F.col("label") == 0).alias("neg"),
        )
        .withColumn("_range", F.floor(F.col("probability") * SCORE_RANGES))
    )
    ranges = per_score.groupBy("model", "_range").agg(
        F.sum("pos").alias("_rpos"), F.sum("neg").alias("_rneg")
    )
    before_range = Window.partitionBy("model").orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = ranges.select(
        "model",
        "_range",
        F.coalesce(F.sum("_rpos").over(before_range), F.lit(0)).alias("_pos_off"),
        F.coalesce(F.sum("_rneg").over(before_range), F.lit(0)).alias("_neg_off"),
    )
    inside = Window.partitionBy("model", "_range").orderBy("probability").rowsBetween(
        Window.unboundedPreceding, -1
    )
    joined = per_score.join(bounded_broadcast(offsets, MAX_RANGE_ROWS), ["model", "_range"])
    return joined.select(
        "model",
        "probability",
        "pos",
        "neg",
        (F.col("_pos_off") + F.coalesce(F.sum("pos").over(inside), F.lit(0))).alias("pos_below"),
        (F.col("_neg_off") + F.coalesce(F.sum("neg").over(inside), F.lit(0))).alias("neg_below"),
    )


def roc_auc(predictions: DataFrame) -> DataFrame:
    """Exact ROC AUC per model; tied scores count one half; null with one class."""
    sc = _score_counts(predictions)
    pairs = F.col("pos").cast("double") * (
        F.col("neg_below").cast("double") + F.col("neg").cast("double") / 2.0
    )
    agg = sc.groupBy("model").agg(
        F.sum(pairs).alias("_wins"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    return agg.select(
        "model",
        F.when(
            (F.col("_p") > 0) & (F.col("_n") > 0),
            F.col("_wins") / (F.col("_p").cast("double") * F.col("_n").cast("double")),
        ).alias("roc_auc"),
    )


def roc_curve(predictions: DataFrame) -> DataFrame:
    """ROC points per model: one per distinct score, plus (+Infinity, 0, 0).

    At threshold t, fpr = negatives scoring >= t over all negatives and tpr the
    same for positives; null when a class is absent.
    """
    sc = _score_counts(predictions)
    totals = sc.groupBy("model").agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    points = sc.join(totals, "model").select(
        "model",
        F.col("probability").cast("double").alias("threshold"),
        F.try_divide((F.col("_n") - F.col("neg_below")).cast("double"), F.col("_n").cast("double")).alias("fpr"),
        F.try_divide((F.col("_p") - F.col("pos_below")).cast("double"), F.col("_p").cast("double")).alias("tpr"),
    )
    origin = totals.select(
        "model",
        F.lit(float("inf")).alias("threshold"),
        F.when(F.col("_n") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("_p") > 0, F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(points)


def classification_report(predictions: DataFrame) -> DataFrame:
    """Per model: both classes, accuracy, macro and weighted average rows."""
    cm = confusion(predictions)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    p1, r1, f1_1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn), _ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0, f1_0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp), _ratio(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = _ratio(tp + tn, total)

    def weighted(a: Column, b: Column) -> Column:
        return _ratio(a * s0 + b * s1, total)

    def row(name: str, p: Column | None, r: Column | None, f: Column, s: Column) -> Column:
        return F.struct(
            F.lit(name).alias("row_name"),
            (p if p is not None else F.lit(None).cast("double")).alias("precision"),
            (r if r is not None else F.lit(None).cast("double")).alias("recall"),
            f.alias("f1"),
            s.cast("long").alias("support"),
        )

    rows = F.array(
        row("Unprofitable", p0, r0, f1_0, s0),
        row("Profitable", p1, r1, f1_1, s1),
        row("accuracy", None, None, acc, total),
        row("macro avg", (p0 + p1) / 2.0, (r0 + r1) / 2.0, (f1_0 + f1_1) / 2.0, total),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), total),
    )
    return cm.select("model", F.inline(rows))


def leaderboard(predictions: DataFrame, digits: int = 4) -> DataFrame:
    """Five metrics per model, rounded half to even at ``digits`` decimals."""
    m = classification_metrics(predictions).join(roc_auc(predictions), "model", "left")
    return m.select("model", *[round_half_even(c, digits).alias(c) for c in METRICS])


def best_per_metric(board: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """For each metric, every model whose value equals the metric's highest."""
    names = metrics or METRICS
    stack = ", ".join(f"'{m}', `{m}`" for m in names)
    long = board.selectExpr("model", f"stack({len(names)}, {stack}) as (metric, value)").where(
        F.col("value").isNotNull()
    )
    top = F.max("value").over(Window.partitionBy("metric"))
    return (
        long.withColumn("_top", top)
        .where(F.col("value") == F.col("_top"))
        .select("metric", "model", F.col("value").cast("double").alias("value"))
    )


def baseline_predictions(days: DataFrame) -> DataFrame:
    """Four fixed rule scores of each day's profitability, as stand-in models.

    ``fear_score`` = (100 - score) / 100, ``greed_score`` = score / 100,
    ``momentum_score`` = 0.5 + change / 100 clipped to [0, 1] (0.5 without a
    change) and ``trend_score`` = 7-row mean score / 100; class 1 above 0.5.
    """
    value = F.col("value").cast("double")
    momentum = F.when(F.col("sentiment_change").isNull(), F.lit(0.5)).otherwise(
        F.least(F.greatest(0.5 + F.col("sentiment_change") / 100.0, F.lit(0.0)), F.lit(1.0))
    )
    scores = F.array(
        F.struct(F.lit("fear_score").alias("model"), ((100.0 - value) / 100.0).alias("probability")),
        F.struct(F.lit("greed_score").alias("model"), (value / 100.0).alias("probability")),
        F.struct(F.lit("momentum_score").alias("model"), momentum.cast("double").alias("probability")),
        F.struct(
            F.lit("trend_score").alias("model"),
            (F.col("sentiment_ma_7") / 100.0).cast("double").alias("probability"),
        ),
    )
    long = days.select("date", F.col("profitable_day").alias("label"), F.inline(scores))
    return long.select(
        "model",
        "date",
        "label",
        (F.col("probability") > 0.5).cast("int").alias("prediction"),
        "probability",
    )
