"""Trained price models for a data folder, fitted once and kept in the shared work folder.

Layout of one training attempt: one saved ``PipelineModel`` per candidate (``<name>/``), then
``summary`` (JSON: features, test metrics, best candidate) written last as the commit marker. Cross-validation results are kept apart, since they need no full fit. An attempt without a summary is
ignored and a new one is trained.
"""

from __future__ import annotations

import datetime
import json
import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.models.features import feature_columns
from staylens.models.presets import CANDIDATES
from staylens.models.training import (
    choose_best, cross_validate, fit_candidates, predict, regression_metrics, with_side,
)
from staylens.plans.artifacts import (
    DEFAULT_AS_OF, artifact_dir, clean_table, committed_attempt, new_attempt, read_text, write_text,
)

SEED = 42
TEST_FRACTION = 0.2
# Changes whenever a preset changes, so stored models fitted with older settings are not reused.
PRESETS_VERSION = "presets-7"
SCORED_TEST = "scored_test"


@dataclass
class ModelStore:
    path: str
    features: list
    metrics: dict
    best: str

    def model(self, name: str | None = None) -> PipelineModel:
        return PipelineModel.load(os.path.join(self.path, name or self.best))


def split_clean(spark: SparkSession, folder: str, as_of: datetime.date = DEFAULT_AS_OF,
                seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    clean, _ = clean_table(spark, folder, as_of)
    return with_side(clean, seed, test_fraction)


def train_store(spark: SparkSession, clean: DataFrame, path: str, names: list | None = None,
                candidates: dict | None = None, seed: int = SEED,
                test_fraction: float = TEST_FRACTION) -> ModelStore:
    """Fit every candidate on the training side of ``clean``, score the test side, choose the
    best and save everything under ``path``."""
    names = list(candidates or CANDIDATES) if names is None else names
    data = with_side(clean, seed, test_fraction)
    features = feature_columns(clean)
    train = data.filter(F.col("side") == "train").cache()
    test = data.filter(F.col("side") == "test")
    found = {}

    def keep(name: str, model: PipelineModel) -> None:
        model.write().save(os.path.join(path, name))
        found[name] = regression_metrics(predict(model, test)).first().asDict()

    models = fit_candidates(train, features, names, factories=candidates or CANDIDATES, then=keep)
    metrics = {n: found[n] for n in names}
    train.unpersist()
    best = choose_best({n: m["r2"] for n, m in metrics.items()}, names)
    # what the model said before it was saved, beside the rows it saw
    (models[best].transform(test).withColumnRenamed("prediction", "prediction_fitted").drop("features")
     .write.parquet(os.path.join(path, SCORED_TEST)))
    summary = {"features": features, "metrics": metrics, "best": best, "order": names}
    write_text(spark, os.path.join(path, "summary"), json.dumps(summary))
    return ModelStore(path, features, metrics, best)


def load_store(spark: SparkSession, path: str) -> ModelStore | None:
    text = read_text(spark, os.path.join(path, "summary"))
    if text is None:
        return None
    s = json.loads(text)
    return ModelStore(path, s["features"], s["metrics"], s["best"])


def store_for(spark: SparkSession, folder: str, train_if_missing: bool = True) -> ModelStore | None:
    """The trained models of ``folder``; trains them first when none are stored."""
    key = artifact_dir(spark, folder, "models", DEFAULT_AS_OF, SEED, TEST_FRACTION, PRESETS_VERSION)
    attempt = committed_attempt(spark, key, "summary")
    if attempt is not None:
        return load_store(spark, attempt)
    if not train_if_missing:
        return None
    clean, _ = clean_table(spark, folder)
    return train_store(spark, clean, new_attempt(key))


def store_with(spark: SparkSession, folder: str, name: str) -> ModelStore:
    """Trained models of ``folder`` with the named candidate among them; fits only that one when none are stored."""
    store = store_for(spark, folder, train_if_missing=False)
    if store is not None:
        return store
    key = artifact_dir(spark, folder, "models", DEFAULT_AS_OF, SEED, TEST_FRACTION, PRESETS_VERSION, name)
    attempt = committed_attempt(spark, key, "summary")
    if attempt is not None:
        return load_store(spark, attempt)
    return train_store(spark, clean_table(spark, folder)[0], new_attempt(key), [name])


def cv_results(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Cross-validated R² of every candidate on the training side, computed once."""
    key = artifact_dir(spark, folder, "cv", DEFAULT_AS_OF, SEED, TEST_FRACTION, PRESETS_VERSION, folds)
    attempt = committed_attempt(spark, key, "rows")
    if attempt is None:
        data = split_clean(spark, folder)
        train = data.filter(F.col("side") == "train")
        features = feature_columns(clean_table(spark, folder)[0])
        rows = cross_validate(spark, train, features, folds=folds, seed=SEED).collect()
        attempt = new_attempt(key)
        write_text(spark, os.path.join(attempt, "rows"), json.dumps([r.asDict() for r in rows]))
    text = read_text(spark, os.path.join(attempt, "rows"))
    rows = json.loads(text)
    return spark.createDataFrame([(r["model"], r["fold"], r["r2"], r["r2_std"]) for r in rows],
                                 "model string, fold int, r2 double, r2_std double")
