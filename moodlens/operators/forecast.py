"""Forecasts of an account's next trading day from its ten days before.

One logistic regression serves all accounts.  It learns from earlier dates and is
judged on later ones, so nothing it is tested on was known when it was fitted.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.operators.classify import ProfitModels
from moodlens.operators.evaluation import leaderboard
from moodlens.operators.models import save_models
from moodlens.operators.prepare import Scaler
from moodlens.operators.traders import split_date

MODEL = "Account Forecast"


def forecast_profit(samples: DataFrame, folder: str) -> DataFrame:
    """Label, probability and prediction of every sample after the split date.

    ``samples`` has ``account``, ``date``, ``label`` and ``features``, equally
    long lists of numbers for each earlier day.  Inputs are centred and scaled by the
    training samples.  The model with its scaling is kept under ``folder/model``
    and its test metrics under ``folder/metrics``.  No rows if no sample is left to
    test or all training labels are alike.
    """
    spark = samples.sparkSession
    rows = samples.select("account", "date", "label", F.flatten("features").alias("inputs")).checkpoint()
    split = split_date(rows)
    train, test = (rows.where(F.col("date") <= F.lit(split)), rows.where(F.col("date") > F.lit(split)))
    labels = train.agg(F.count("*").alias("n"), F.count_distinct("label").alias("kinds"), F.max(F.size("inputs")).alias("width")).first()
    none = spark.createDataFrame([], "account string, date date, label int, probability double, prediction int")
    if labels["kinds"] < 2 or test.isEmpty():
        return none
    names = [f"x{i}" for i in range(labels["width"])]
    spread = lambda part: part.select("account", "date", "label", *(F.get("inputs", F.lit(i)).alias(name) for i, name in enumerate(names)))
    scaler = Scaler.fit(spread(train), names)
    vectors = VectorAssembler(inputCols=names, outputCol="features")
    ready = lambda part: vectors.transform(scaler.transform(spread(part))).select("account", "date", "label", "features")
    # This penalty is the squared norm over twice the number of samples.
    fitted = LogisticRegression(maxIter=1000, regParam=1.0 / labels["n"], standardization=False, tol=1e-9).fit(ready(train).checkpoint())
    probability = vector_to_array("probability")[1]
    scored = fitted.transform(ready(test)).select("account", "date", "label", probability.alias("probability"))
    scored = scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int")).checkpoint()
    save_models(spark, ProfitModels(None, {MODEL: fitted}, scaler), f"{folder}/model")
    leaderboard(scored.select(F.lit(MODEL).alias("model"), "date", "label", "prediction", "probability"), digits=12).write.parquet(f"{folder}/metrics")
    return scored
