"""Training-set preparation: feature matrices, splits, scaling and sequences.

The stratified split keeps the test size ceil(test x n) and shares it between
classes in proportion (largest remainders get the leftovers, ties to the lower
class).  Which rows of a class go to test is decided by an MD5 ordering of the
seed and the row key, so the split is repeatable, independent of partitioning,
and computed without collecting the rows anywhere.

Sequences pair each row's label with the feature rows before it, built with a
sliding window; within a series they never cross series keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.functions.bands import score_flags

# The thirteen day features of the profitable-day models, in order.
DAY_FEATURES = [
    "sentiment_numeric",
    "is_extreme_fear",
    "is_fear",
    "is_greed",
    "is_extreme_greed",
    "num_trades",
    "total_volume",
    "avg_trade_size",
    "buy_percentage",
    "sentiment_ma_7",
    "sentiment_ma_30",
    "sentiment_change",
    "pnl_volatility",
]

# The six per-day features of the sequence models, in order.
SEQUENCE_FEATURES = [
    "sentiment_numeric",
    "num_trades",
    "total_volume",
    "avg_trade_size",
    "buy_percentage",
    "sentiment_ma_7",
]

# The five per-day features of per-account sequences, in order.
ACCOUNT_SEQUENCE_FEATURES = [
    "value",
    "num_trades",
    "total_volume",
    "buy_percentage",
    "sentiment_ma_7",
]

# The six account features used for segmentation, in order.
ACCOUNT_FEATURES = [
    "total_pnl",
    "avg_pnl",
    "num_trades",
    "total_volume",
    "avg_trade_size",
    "buy_percentage",
]

MIN_SEQUENCE_SAMPLES = 50


def zero_filled(c: str) -> Column:
    """A feature as double with null (and NaN) as 0."""
    x = F.col(c).cast("double")
    return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)


def feature_matrix(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Selected features as doubles, missing as 0, beside the kept columns."""
    return df.select(*keep, *[zero_filled(c).alias(c) for c in cols])


def feature_array(cols: Sequence[str]) -> Column:
    """The features as one ``array<double>``, missing as 0."""
    return F.array(*[zero_filled(c) for c in cols])


def day_feature_matrix(days: DataFrame) -> DataFrame:
    """date, the thirteen day features as an array, and the label."""
    return days.select(
        "date",
        feature_array(DAY_FEATURES).alias("features"),
        F.col("profitable_day").cast("int").alias("label"),
    )


def stratified_split(
    df: DataFrame,
    label: str = "profitable_day",
    key: str = "date",
    test: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Adds ``split`` ('train' or 'test'): a seeded, class-stratified split.

    The test part holds ceil(test x n) rows; each class gets the floor of its
    proportional share, and leftover rows go to the classes with the largest
    remainders, ties to the lower class value first.
    """
    if not 0.0 < test < 1.0:
        raise ValueError("test must be a fraction between 0 and 1")
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    everyone = Window.partitionBy()
    n = F.sum("_nc").over(everyone)
    # ceil(test * n) in exact arithmetic on the decimal fraction.
    test_total = F.ceil(F.lit(test).cast("decimal(20,10)") * n).cast("long")
    quotas = counts.select(label, "_nc", n.alias("_n"), test_total.alias("_t"))
    quotas = quotas.select(
        label,
        "_nc",
        "_n",
        "_t",
        F.expr("(_t * _nc) div _n").cast("long").alias("_base"),
        ((F.col("_t") * F.col("_nc")) % F.col("_n")).alias("_rem"),
    )
    leftover = F.col("_t") - F.sum("_base").over(everyone)
    order = Window.orderBy(F.desc("_rem"), F.asc(label))
    quotas = quotas.select(
        label,
        (F.col("_base") + F.when(F.row_number().over(order) <= leftover, 1).otherwise(0)).alias(
            "_quota"
        ),
    )
    draw = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))
    within = Window.partitionBy(label).orderBy(draw, F.col(key))
    ranked = df.join(F.broadcast(quotas), label).withColumn("_pos", F.row_number().over(within))
    return ranked.withColumn(
        "split", F.when(F.col("_pos") <= F.col("_quota"), F.lit("test")).otherwise(F.lit("train"))
    ).drop("_pos", "_quota")


def class_balance(split: DataFrame, label: str = "label") -> DataFrame:
    """Rows and share of each class within each split part, classes named by value."""
    counts = split.groupBy("split", label).agg(F.count(F.lit(1)).alias("rows"))
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("split"))
    name = F.when(F.col(label) == 0, F.lit("Unprofitable")).when(F.col(label) == 1, F.lit("Profitable"))
    return counts.select(
        "split", F.col(label).cast("int").alias("label"), name.alias("class_name"), "rows", share.alias("share")
    )


class Scaler:
    """Centring and scaling fitted on one DataFrame and applied to others.

    Each column is centred on its mean and divided by its population standard
    deviation; a column with deviation 0 (or no values) is divided by 1.  The
    fitted statistics are two numbers per column, the only data that reaches
    the driver.
    """

    def __init__(self, cols: Sequence[str], means: dict[str, float], sds: dict[str, float]):
        self.cols = list(cols)
        self.means = means
        self.sds = sds

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]) -> "Scaler":
        aggs = []
        for i, c in enumerate(cols):
            aggs.append(F.avg(c).alias(f"m{i}"))
            aggs.append(F.stddev_pop(c).alias(f"s{i}"))
        row = df.agg(*aggs).first()
        means, sds = {}, {}
        for i, c in enumerate(cols):
            m, sd = row[f"m{i}"], row[f"s{i}"]
            means[c] = float(m) if m is not None else 0.0
            sds[c] = float(sd) if sd is not None and sd > 0 else 1.0
        return cls(cols, means, sds)

    def column(self, c: str, source: Column | None = None) -> Column:
        x = F.col(c) if source is None else source
        return (x.cast("double") - F.lit(self.means[c])) / F.lit(self.sds[c])

    def transform(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Replaces (or, with a prefix, adds) each column by its z-score."""
        return df.withColumns({f"{prefix}{c}": self.column(c) for c in self.cols})


def sequences(
    days: DataFrame,
    cols: Sequence[str] = SEQUENCE_FEATURES,
    target: str = "profitable_day",
    length: int = 10,
    by: Sequence[str] = (),
) -> DataFrame:
    """Each row's label with the features of the ``length`` rows before it.

    One row per series row that has at least ``length`` earlier rows;
    ``features`` holds those rows oldest first, missing as 0, unscaled.
    """
    if not 5 <= length <= 30:
        raise ValueError("sequence length must be between 5 and 30")
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy("date")
    frame = w.rowsBetween(-length, -1)
    seq = F.collect_list(feature_array(cols)).over(frame)
    out = days.select(
        *by,
        "date",
        F.col(target).cast("int").alias("label"),
        seq.alias("features"),
    )
    return out.where(F.size("features") == length)


def chronological_split(samples: DataFrame, train: float = 0.8, validation: float = 0.2) -> DataFrame:
    """Assigns 'train', 'validation' or 'test' to date-ordered samples.

    With s samples and t = floor(train x s): the first floor((1 - validation) x t)
    train, the rest of the first t validate, the remaining s - t test.  Fewer
    than 50 samples give no rows.
    """
    w = Window.partitionBy().orderBy("date")
    s = F.count(F.lit(1)).over(Window.partitionBy())
    t = F.floor(F.lit(train) * s)
    fit = F.floor(F.lit(1.0 - validation) * t)
    pos = F.row_number().over(w)
    split = (
        F.when(pos <= fit, F.lit("train")).when(pos <= t, F.lit("validation")).otherwise(F.lit("test"))
    )
    out = samples.select("*", s.alias("_s"), split.alias("split"))
    return out.where(F.col("_s") >= MIN_SEQUENCE_SAMPLES).drop("_s")


def scenario_flags(scenarios: DataFrame) -> DataFrame:
    """Score (default 50) and the four band flags a what-if form derives from it."""
    raw = F.col("sentiment_value").cast("double")
    score = F.when(raw.isNull() | F.isnan(raw), F.lit(50.0)).otherwise(raw)
    with_score = scenarios.select("scenario_id", score.alias("score"))
    flags = score_flags("score")
    return with_score.select("scenario_id", "score", *[e.alias(n) for n, e in flags.items()])
