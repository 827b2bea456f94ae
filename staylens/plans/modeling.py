"""Model queries: splits, fitted preprocessing, candidate fits, comparison, evaluation,
scoring and what-if predictions.

Queries read the clean table and the trained models of a data folder from the work folder
(``model_store``), building them on first use. The split is a hash of (seed, id), so every job
reproduces the same test side without storing it.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.models.features import LABEL, feature_columns
from staylens.models.presets import CANDIDATES
from staylens.models.training import (
    build_pipeline, model_features, predict, regression_metrics,
)
from staylens.operators.joins import per_slot
from staylens.operators.quantiles import refined_column_quantiles
from staylens.operators.sampling import fold_of
from staylens.plans.artifacts import clean_table, committed_attempt, new_attempt, read_text, write_text
from staylens.plans.listing_fields import ROOM_TYPES, canonical_room_type
from staylens.plans.model_store import SCORED_TEST, SEED, ModelStore, cv_results, split_clean, store_for, store_with
from staylens.sources.tables import price_scenarios

TREE_MODELS = ("random_forest", "boosted_depthwise", "boosted_leafwise")

# What-if inputs the dashboard holds fixed, and the defaults of its sliders.
WHAT_IF_FIXED = {"days_since_review": 100.0, "no_review_flag": 0.0, "review_scores_rating": 4.7,
                 "number_of_reviews": 10.0, "reviews_per_month": 1.0}
WHAT_IF_DEFAULTS = {"bedrooms": 1.0, "bathrooms": 1.0, "minimum_nights": 1.0, "availability_365": 180.0}


def train_test_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Side ('train' or 'test') of every listing id of the clean table."""
    return split_clean(spark, folder).select("id", "side").distinct()


def cv_fold_assignment(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Cross-validation fold of every training-side id."""
    train = split_clean(spark, folder).filter(F.col("side") == "train").select("id").distinct()
    return train.select("id", fold_of(SEED, folds).alias("fold"))


def standardise_features(spark: SparkSession, folder: str,
                         columns: tuple = ("accommodates", "bathrooms", "days_since_review")) -> DataFrame:
    """z-scores with mean and population deviation fitted on the training side only."""
    data = split_clean(spark, folder)
    stats = data.filter(F.col("side") == "train").agg(
        *[F.avg(c).alias(f"m_{c}") for c in columns],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    z = []
    for c in columns:
        mean = stats[f"m_{c}"]
        scale = stats[f"s_{c}"]
        scale = 1.0 if not scale else scale
        z.append(((F.col(c) - F.lit(mean)) / F.lit(scale)).alias(f"{c}_z"))
    return data.select("id", "side", *[F.col(c).cast("double").alias(c) for c in columns], *z)


def impute_training_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and null count of every model feature over the training side."""
    data = split_clean(spark, folder)
    store = store_for(spark, folder, train_if_missing=False)
    features = store.features if store else feature_columns(clean_table(spark, folder)[0])
    train = data.filter(F.col("side") == "train")
    medians = refined_column_quantiles(train, features, {"median": 0.5}).select("column_name", "median")
    nulls = train.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(features)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(features)]
    per = nulls.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return per.join(medians, "column_name", "left").select("column_name", "median", "nulls")


def mean_predictor_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of predicting every test listing at the training mean price."""
    data = split_clean(spark, folder)
    mean = data.filter(F.col("side") == "train").agg(F.avg(LABEL)).first()[0]
    test = data.filter(F.col("side") == "test").withColumn("prediction", F.lit(mean))
    m = regression_metrics(test)
    return m.select(F.col("rows").alias("test_rows"), F.lit(mean).cast("double").alias("train_mean"),
                    "mae", "rmse", "r2")


def fit_ols_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients and intercept of the least-squares candidate."""
    model = store_with(spark, folder, "linear_regression").model("linear_regression")
    lr = model.stages[-1]
    rows = [(name, float(c)) for name, c in zip(model_features(model), np.asarray(lr.coefficients))]
    rows.append(("(intercept)", float(lr.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def _test_predictions(spark: SparkSession, folder: str, name: str) -> DataFrame:
    store = store_with(spark, folder, name)
    test = split_clean(spark, folder).filter(F.col("side") == "test")
    return predict(store.model(name), test, keep=("id", LABEL))


def fit_random_forest_price(spark: SparkSession, folder: str) -> DataFrame:
    """Test-side predictions of the random-forest preset."""
    return _test_predictions(spark, folder, "random_forest")


def fit_boosted_price_depthwise(spark: SparkSession, folder: str) -> DataFrame:
    """Test-side predictions of the depth-limited boosting preset."""
    return _test_predictions(spark, folder, "boosted_depthwise")


def fit_boosted_price_leafwise(spark: SparkSession, folder: str) -> DataFrame:
    """Test-side predictions of the leaf-limited boosting preset."""
    return _test_predictions(spark, folder, "boosted_leafwise")


def metrics_table(spark: SparkSession, store: ModelStore, cv: DataFrame) -> DataFrame:
    rows = [(n, m["mae"], m["rmse"], m["r2"], n == store.best) for n, m in store.metrics.items()]
    test = spark.createDataFrame(rows, "model string, mae double, rmse double, r2 double, is_best boolean")
    summary = cv.filter(F.col("fold") == -1).select(
        "model", F.col("r2").alias("cv_r2_mean"), F.col("r2_std").alias("cv_r2_std"))
    return test.join(summary, "model", "left").select(
        "model", "mae", "rmse", "r2", "cv_r2_mean", "cv_r2_std", "is_best")


def train_price_models(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Test accuracy, cross-validated R² and the chosen best of the four candidates."""
    store = store_for(spark, folder)
    return metrics_table(spark, store, cv_results(spark, folder, folds))


def cross_validated_r2(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """R² per candidate and fold, plus the mean and population std (fold -1)."""
    return cv_results(spark, folder, folds)


def rank_by_cv(cv: DataFrame, order: list[str]) -> DataFrame:
    """Candidates ranked by mean cross-validated R², ties to the earlier candidate."""
    position = F.array_position(F.array(*[F.lit(n) for n in order]), F.col("model"))
    means = cv.filter(F.col("fold") == -1).select("model", F.col("r2").alias("cv_r2_mean"),
                                                 position.alias("__pos"))
    rank = F.row_number().over(Window.orderBy(F.desc("cv_r2_mean"), "__pos"))
    return means.select("model", "cv_r2_mean", rank.alias("rank")).select(
        "model", "cv_r2_mean", "rank", (F.col("rank") == 1).alias("chosen"))


def select_model_by_cv(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """The candidate with the best mean cross-validated R²; its name is recorded in the store."""
    store = store_for(spark, folder)
    ranked = rank_by_cv(cv_results(spark, folder, folds), list(CANDIDATES)).cache()
    chosen = ranked.filter("chosen").first()["model"]
    write_text(spark, os.path.join(new_attempt(os.path.join(store.path, "cv_choice")), "name"), chosen)
    return ranked


def evaluation_rows(model: PipelineModel, test: DataFrame) -> DataFrame:
    pred = predict(model, test, keep=("id", LABEL))
    return pred.select("id", LABEL, "prediction", (F.col(LABEL) - F.col("prediction")).alias("residual"))


def evaluate_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows of the saved best model with actual, predicted and residual price."""
    store = store_for(spark, folder)
    test = split_clean(spark, folder).filter(F.col("side") == "test")
    return evaluation_rows(store.model(), test)


def parity_range(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and common axis range of actual and predicted test prices."""
    ev = evaluate_saved_model(spark, folder)
    return ev.agg(F.count(F.lit(1)).alias("rows"),
                  F.least(F.min(LABEL), F.min("prediction")).alias("low"),
                  F.greatest(F.max(LABEL), F.max("prediction")).alias("high"))


def kde_curve(spark: SparkSession, df: DataFrame, value: str, points: int = 200,
              bw_adjust: float = 1.0, mode: str = "curve", bins: int = 60) -> DataFrame:
    """Gaussian kernel density of ``value`` on ``points`` evenly spaced points.

    Every partition adds up one array of ``points`` sums, and the number of partitions follows the task slots, so
    what is shuffled does not grow with the rows. Only n, min, max and the deviation reach the driver.
    """
    st = df.agg(F.count(value).alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi"),
                F.stddev_samp(value).alias("sd")).first()
    n = st["n"]
    if n is None or n < 2 or not st["sd"]:
        return spark.createDataFrame([], "point int, x double, density double")
    h = st["sd"] * n ** (-0.2) * bw_adjust
    if mode == "curve":
        start, stop, scale = st["lo"] - 3 * h, st["hi"] + 3 * h, 1.0
    else:
        start, stop, scale = st["lo"], st["hi"], n * (st["hi"] - st["lo"]) / bins
    step = (stop - start) / (points - 1)
    norm = scale / (n * h * math.sqrt(2 * math.pi))
    grid = start + np.arange(points) * step

    def partial_sums(batches):
        sums = np.zeros(points)
        for pdf in batches:
            values, times = np.unique(pdf["v"].to_numpy(float), return_counts=True)
            for at in range(0, len(values), 4096):
                z = (grid - values[at:at + 4096, None]) / h
                sums += times[at:at + 4096] @ np.exp(-0.5 * z * z)
        yield pd.DataFrame({"point": np.arange(1, points + 1, dtype="int32"), "k": sums})

    values = df.filter(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    return (per_slot(values).mapInPandas(partial_sums, "point int, k double").groupBy("point").agg((F.sum("k") * F.lit(norm)).alias("density"))
            .select("point", (F.lit(start) + (F.col("point") - 1) * F.lit(step)).alias("x"), "density"))


def residual_density(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of the saved model's test residuals on 200 points."""
    return kde_curve(spark, evaluate_saved_model(spark, folder), "residual")


def batch_score_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction of the saved best model for every clean row."""
    store = store_for(spark, folder)
    clean, _ = clean_table(spark, folder)
    return predict(store.model(), clean, keep=("id",))


def score_table(model_path: str, spark: SparkSession, clean: DataFrame) -> DataFrame:
    """Score a clean table with a saved model; a clear error when none is stored there."""
    model = load_saved_model(spark, model_path)
    if model is None:
        raise FileNotFoundError(f"no saved price model at {model_path}")
    return predict(model, clean, keep=("id",))


def model_save_reload_check(spark: SparkSession, folder: str) -> DataFrame:
    """Test predictions of the best model as recorded when it was fitted, and after loading it in a new session."""
    store = store_for(spark, folder)
    scored = spark.read.parquet(os.path.join(store.path, SCORED_TEST))
    return compare_with_saved(spark, scored, os.path.join(store.path, store.best))


def reload_predictions(spark: SparkSession, fitted: PipelineModel, path: str, rows: DataFrame) -> DataFrame:
    """Rows scored by ``fitted`` and by the model loaded from ``path``."""
    scored = fitted.transform(rows).withColumnRenamed("prediction", "prediction_fitted").drop("features")
    return compare_with_saved(spark, scored, path)


def compare_with_saved(spark: SparkSession, scored: DataFrame, path: str) -> DataFrame:
    """Rows that hold ``prediction_fitted``, scored again by the model loaded from ``path`` in a separate
    session; no rows (and a message) when nothing is stored at ``path``."""
    loaded = load_saved_model(spark.newSession(), path)
    if loaded is None:
        print(f"no saved model at {path}")
        return spark.createDataFrame([], "id bigint, prediction_fitted double, prediction_loaded double")
    both = loaded.transform(scored).withColumnRenamed("prediction", "prediction_loaded")
    return both.select("id", "prediction_fitted", "prediction_loaded")


def load_saved_model(spark: SparkSession, path: str) -> PipelineModel | None:
    """The pipeline saved at ``path``, or None when nothing is stored there. A damaged model is an error."""
    if read_text(spark, os.path.join(path, "metadata")) is None:
        return None
    return PipelineModel.read().session(spark).load(path)


def what_if_features(rows: DataFrame, features: list[str], room_levels: list[str]) -> DataFrame:
    """Align what-if rows to the model: supplied inputs, fixed values, room type dummies; any
    other feature is NULL so the pipeline's imputer gives it the training median."""
    cols = {}
    for f in features:
        if f in rows.columns and f != "room_type":
            cols[f] = F.col(f).cast("double")
        elif f in WHAT_IF_FIXED:
            cols[f] = F.lit(WHAT_IF_FIXED[f])
        elif f.startswith("room_type_"):
            level = f[len("room_type_"):]
            cols[f] = F.coalesce(F.col("room_type") == F.lit(level), F.lit(False)) \
                if level in room_levels else F.lit(None).cast("double")
        else:
            cols[f] = F.lit(None).cast("double")
    return rows.withColumns(cols)


def what_if_price_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted nightly price of every distinct what-if request."""
    store = store_for(spark, folder)
    _clean, state = clean_table(spark, folder)
    return score_requests(os.path.join(store.path, store.best), price_scenarios(spark, folder), state.levels.get("room_type", []))


def score_requests(model_path: str, requests: DataFrame, room_levels: list[str]) -> DataFrame:
    """Score what-if requests with a saved model; a clear error when none is stored there."""
    model = load_saved_model(requests.sparkSession, model_path)
    if model is None:
        raise FileNotFoundError(f"no saved price model at {model_path}")
    distinct = requests.dropDuplicates(["request_id"]).withColumn("room_type", canonical_room_type())
    rows = what_if_features(distinct, model_features(model), room_levels)
    return predict(model, rows, keep=("request_id",)).withColumnRenamed("prediction", "predicted_price")


def what_if_capacity_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted price for 1 to 16 guests in each room type, other inputs at defaults."""
    store = store_for(spark, folder)
    _clean, state = clean_table(spark, folder)
    grid = (spark.createDataFrame([(r,) for r in ROOM_TYPES], "room_type string")
            .withColumn("accommodates", F.explode(F.sequence(F.lit(1), F.lit(16))))
            .withColumns({k: F.lit(v) for k, v in WHAT_IF_DEFAULTS.items()}))
    rows = what_if_features(grid, store.features, state.levels.get("room_type", []))
    return predict(store.model(), rows, keep=("room_type", "accommodates")).select(
        "room_type", F.col("accommodates").cast("int"), F.col("prediction").alias("predicted_price"))


def price_in_currency(spark: SparkSession, folder: str) -> DataFrame:
    """The best candidate refitted on a standardised price, predictions mapped back to money.

    m and s are the training mean and population deviation of price (s = 1 when 0).
    """
    store = store_for(spark, folder)
    data = split_clean(spark, folder)
    st = data.filter(F.col("side") == "train").agg(F.avg(LABEL).alias("m"), F.stddev_pop(LABEL).alias("s")).first()
    m, s = st["m"], (st["s"] or 1.0)
    key = os.path.join(store.path, f"standardised-{store.best}")
    attempt = committed_attempt(spark, key, "done")
    if attempt is None:
        train = data.filter(F.col("side") == "train").withColumn("z", (F.col(LABEL) - m) / s)
        model = build_pipeline(store.features, CANDIDATES[store.best]("z")).fit(train)
        attempt = new_attempt(key)
        model.write().save(os.path.join(attempt, "model"))
        write_text(spark, os.path.join(attempt, "done"), store.best)
    model = PipelineModel.load(os.path.join(attempt, "model"))
    test = data.filter(F.col("side") == "test")
    pred = predict(model, test, keep=("id", LABEL)).withColumnRenamed("prediction", "prediction_z")
    money = F.col("prediction_z") * F.lit(s) + F.lit(m)
    return pred.select("id", LABEL, "prediction_z", money.alias("prediction"),
                       (F.col(LABEL) - money).alias("error"))
