"""A store for the fitted profitable-day models, so that later applications can score with them.

Each model has a folder in its own format.  The list of the models, with the
training statistics that scoring needs, is written last: a save that stopped
halfway leaves no list and cannot be loaded by mistake.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.ml.classification import LogisticRegressionModel, RandomForestClassificationModel
from pyspark.sql import SparkSession

from moodlens.operators.boosting import BoostedTrees, Tree
from moodlens.operators.classify import ProfitModels
from moodlens.operators.prepare import Scaler

READERS = {kind.__name__: kind for kind in (LogisticRegressionModel, RandomForestClassificationModel)}


def _trees_to_text(model: BoostedTrees) -> str:
    return json.dumps({"trees": [asdict(t) for t in model.trees], "features": model.feature_cols, "base": model.base_margin})


def _trees_from_text(text: str) -> BoostedTrees:
    saved = json.loads(text)
    model = BoostedTrees()
    model.feature_cols, model.base_margin = saved["features"], saved["base"]
    model.trees = [Tree(**columns) for columns in saved["trees"]]
    return model


def save_models(spark: SparkSession, pm: ProfitModels, folder: str) -> None:
    """Save every fitted model of ``pm`` and its training statistics under a new ``folder``."""
    listed = []
    for number, (name, model) in enumerate(pm.models.items()):
        kind, path = type(model).__name__, f"{folder}/{number}"
        if kind in READERS:
            model.write().save(path)
        else:
            spark.createDataFrame([(_trees_to_text(model),)], "value string").write.text(path)
        listed.append({"name": name, "kind": kind, "folder": str(number)})
    content = {"models": listed, "features": pm.scaler.cols, "means": pm.scaler.means, "deviations": pm.scaler.sds}
    spark.createDataFrame([(json.dumps(content),)], "value string").write.text(f"{folder}/list")


def load_models(spark: SparkSession, folder: str) -> ProfitModels:
    """The models saved under ``folder``, ready for scoring; reads nothing else and fits nothing."""
    content = json.loads(spark.read.text(f"{folder}/list").first()["value"])
    models = {}
    for entry in content["models"]:
        path = f"{folder}/{entry['folder']}"
        reader = READERS.get(entry["kind"])
        models[entry["name"]] = reader.load(path) if reader else _trees_from_text(spark.read.text(path).first()["value"])
    return ProfitModels(None, models, Scaler(content["features"], content["means"], content["deviations"]))
