"""Model machinery on the sf0.01 clean table, with fast stand-ins for the slow presets.

The registered queries use the full presets; here boosted and forest candidates run a few
rounds so the flow (split, imputation, fits, metrics, choice, persistence) is checked quickly.
"""

import os
import shutil

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from staylens.models.least_squares import LeastSquares
from staylens.models.presets import linear_regression
from staylens.models.training import (
    build_pipeline, choose_best, cross_validate, model_features, predict, regression_metrics, with_side,
)
from staylens.plans import model_store, modeling
from staylens.plans.artifacts import clean_table
from staylens.plans.model_store import SCORED_TEST, load_store, train_store
from staylens.sources.tables import price_scenarios

FAST = {
    "linear_regression": linear_regression,
    "random_forest": lambda label="price": RandomForestRegressor(
        labelCol=label, numTrees=10, minInstancesPerNode=2, maxDepth=6, seed=42),
    "boosted_depthwise": lambda label="price": GBTRegressor(
        labelCol=label, maxIter=5, stepSize=0.025, maxDepth=4, subsamplingRate=0.8,
        featureSubsetStrategy="0.8", seed=42),
    "boosted_leafwise": lambda label="price": GBTRegressor(
        labelCol=label, maxIter=5, stepSize=0.025, maxDepth=3, minInstancesPerNode=20, seed=42),
}


@pytest.fixture(scope="module")
def store(spark, sf001, tmp_path_factory):
    clean, _ = clean_table(spark, sf001)
    path = str(tmp_path_factory.mktemp("store"))
    return train_store(spark, clean, path, candidates=FAST)


def test_store_persists_and_reloads(spark, store):
    again = load_store(spark, store.path)
    assert again.best == store.best and again.features == store.features
    for name in FAST:
        assert 0 <= store.metrics[name]["mae"] <= store.metrics[name]["rmse"]
    assert store.metrics["linear_regression"]["r2"] > 0


def test_split_is_stable_and_by_id(spark, sf001):
    clean, _ = clean_table(spark, sf001)
    a = with_side(clean).select("id", "side").distinct()
    assert a.groupBy("id").count().filter("count > 1").count() == 0
    b = with_side(clean.repartition(5)).select("id", "side").distinct()
    assert a.exceptAll(b).count() == 0
    share = a.filter("side = 'test'").count() / a.count()
    assert 0.1 < share < 0.3


def test_ols_matches_numpy_lstsq(spark, sf001, store):
    clean, _ = clean_table(spark, sf001)
    data = with_side(clean)
    model = store.model("linear_regression")
    feats = model_features(model)
    train = model.stages[0].transform(data.filter("side = 'train'")).select(
        "price", *[f"f_{i}" for i in range(len(feats))]).toPandas()
    x = np.column_stack([np.ones(len(train)), train.drop(columns="price").to_numpy(dtype=float)])
    coef, *_ = np.linalg.lstsq(x, train["price"].to_numpy(), rcond=None)
    pred_np = x @ coef
    pred_spark = model.stages[-1].transform(model.stages[1].transform(model.stages[0].transform(
        data.filter("side = 'train'")))).select("prediction").toPandas()["prediction"].to_numpy()
    assert np.allclose(pred_np, pred_spark, rtol=1e-6, atol=1e-4)


def test_imputer_medians_use_training_rows_only(spark, sf001, store):
    clean, _ = clean_table(spark, sf001)
    data = with_side(clean)
    medians = dict(zip(store.model().stages[0].getInputCols(), store.model().stages[0].getMedians()))
    exp = data.filter("side = 'train'").agg(F.median(F.col("bathrooms"))).first()[0]
    assert medians["bathrooms"] == exp
    changed = data.withColumn("bathrooms", F.when(F.col("side") == "test", F.lit(99.0)).otherwise(F.col("bathrooms")))
    refit = build_pipeline(store.features, linear_regression()).fit(changed.filter("side = 'train'"))
    assert dict(zip(refit.stages[0].getInputCols(), refit.stages[0].getMedians()))["bathrooms"] == exp


def test_cross_validation_rows(spark, sf001, store):
    clean, _ = clean_table(spark, sf001)
    train = with_side(clean).filter("side = 'train'")
    cv = cross_validate(spark, train, store.features, names=["linear_regression"], folds=3, factories=FAST)
    rows = {r["fold"]: r for r in cv.collect()}
    assert set(rows) == {-1, 0, 1, 2}
    vals = [rows[k]["r2"] for k in range(3)]
    assert abs(rows[-1]["r2"] - sum(vals) / 3) < 1e-12
    assert rows[0]["r2_std"] is None and rows[-1]["r2_std"] >= 0
    again = cross_validate(spark, train, store.features, names=["linear_regression"], folds=3, factories=FAST)
    assert {r["fold"]: r["r2"] for r in again.collect()} == {k: r["r2"] for k, r in rows.items()}


def test_rank_by_cv_ties_go_to_earlier(spark):
    # made-up cross-validation summaries for the test
    cv = spark.createDataFrame([("random_forest", -1, 0.5, 0.1), ("linear_regression", -1, 0.5, 0.1),
                                ("boosted_leafwise", -1, 0.7, 0.0)], "model string, fold int, r2 double, r2_std double")
    ranked = {r["model"]: (r["rank"], r["chosen"]) for r in modeling.rank_by_cv(
        cv, ["linear_regression", "random_forest", "boosted_depthwise", "boosted_leafwise"]).collect()}
    assert ranked == {"boosted_leafwise": (1, True), "linear_regression": (2, False), "random_forest": (3, False)}
    assert choose_best({"a": 0.50001, "b": 0.50004}, ["a", "b"]) == "a"


def test_metrics_constant_label(spark):
    df = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "price double, prediction double")
    assert regression_metrics(df).first()["r2"] == 1.0
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 2.0)], "price double, prediction double")
    assert regression_metrics(df).first()["r2"] == 0.0


def test_predict_fills_missing_features_with_medians(spark, sf001, store):
    clean, _ = clean_table(spark, sf001)
    model = store.model()
    narrow = clean.select("id", "accommodates")
    full = clean.select("id", "accommodates", *[F.lit(m).alias(c) for c, m in zip(
        model.stages[0].getInputCols(), model.stages[0].getMedians()) if c != "accommodates"])
    a = predict(model, narrow, keep=("id",)).toPandas()["prediction"]
    b = predict(model, full, keep=("id",)).toPandas()["prediction"]
    assert np.allclose(a, b)


def test_kde_integrates_to_one(spark):
    from staylens.plans.modeling import kde_curve
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 2, 3, 7, 8, 8, 8, 10]], "v double")
    pts = kde_curve(spark, df, "v").orderBy("point").toPandas()
    assert len(pts) == 200
    area = np.trapezoid(pts["density"], pts["x"])
    assert abs(area - 1) < 0.01
    x = pts["x"].iloc[17]
    vals = np.array([1, 2, 2, 3, 7, 8, 8, 8, 10.0])
    h = vals.std(ddof=1) * len(vals) ** -0.2
    exp = np.exp(-0.5 * ((x - vals) / h) ** 2).sum() / (len(vals) * h * np.sqrt(2 * np.pi))
    assert abs(pts["density"].iloc[17] - exp) < 1e-12


def test_reload_predictions(spark, sf001, store, scratch):
    clean, _ = clean_table(spark, sf001)
    test = with_side(clean).filter("side = 'test'")
    fitted = store.model()
    path = os.path.join(scratch, "saved")
    fitted.write().save(path)
    both = modeling.reload_predictions(spark, fitted, path, test).toPandas()
    assert len(both) == test.count() and (both.prediction_fitted == both.prediction_loaded).all()
    assert modeling.reload_predictions(spark, fitted, os.path.join(scratch, "nothing"), test).count() == 0


def test_predictions_recorded_at_training_match_the_saved_model(spark, store):
    scored = spark.read.parquet(os.path.join(store.path, SCORED_TEST))
    both = modeling.compare_with_saved(spark, scored, os.path.join(store.path, store.best)).toPandas()
    assert len(both) and (both.prediction_fitted == both.prediction_loaded).all()


def test_scoring_without_a_saved_model_fails_clearly(spark, sf001, store, scratch):
    clean, _ = clean_table(spark, sf001)
    with pytest.raises(FileNotFoundError, match="no saved price model"):
        modeling.score_table(os.path.join(scratch, "nothing"), spark, clean)
    scored = modeling.score_table(os.path.join(store.path, store.best), spark, clean)
    assert scored.where("prediction is not null").count() == clean.count()


def test_least_squares_has_the_smallest_norm(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 2)) + 1000
    x = np.column_stack([x[:, 0], 10 * x[:, 0], x[:, 1], np.full(200, 7.0)])
    y = x[:, 0] * 3 + x[:, 2] + rng.normal(size=200)
    rows = spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x, y)], ["features", "price"])
    model = LeastSquares().fit(rows)
    want = np.linalg.pinv(x - x.mean(0), rcond=1e-10) @ (y - y.mean())
    assert np.allclose(model.coefficients, want, atol=1e-6)
    assert np.isclose(model.intercept, y.mean() - x.mean(0) @ want, atol=1e-2)


def test_split_statistics_match_pandas(spark, sf001):
    clean = with_side(clean_table(spark, sf001)[0]).select("id", "side", "price", "accommodates", "bathrooms", "days_since_review").toPandas()
    train, test = clean[clean.side == "train"], clean[clean.side == "test"]
    z = modeling.standardise_features(spark, sf001).toPandas()
    assert len(z) == len(clean)
    for c in ("accommodates", "bathrooms", "days_since_review"):
        want = (z[c] - train[c].mean()) / (train[c].std(ddof=0) or 1)
        assert np.allclose(z[f"{c}_z"], want, equal_nan=True) and sorted(z[c].dropna()) == sorted(clean[c].dropna())
    m = modeling.mean_predictor_metrics(spark, sf001).first()
    error = test.price - train.price.mean()
    want = (len(test), train.price.mean(), error.abs().mean(), (error ** 2).mean() ** 0.5, 1 - (error ** 2).mean() / test.price.var(ddof=0))
    assert np.allclose(list(m), want)
    folds = modeling.cv_fold_assignment(spark, sf001).toPandas()
    assert sorted(folds.id) == sorted(train.id.unique()) and set(folds.fold) == set(range(5))


def test_parity_range_and_currency_predictions(spark, sf001, store, monkeypatch):
    monkeypatch.setattr(modeling, "store_for", lambda *_: store)
    ev = modeling.evaluate_saved_model(spark, sf001).toPandas()
    low, high = (f(f(ev.price), f(ev.prediction)) for f in (min, max))
    assert np.allclose(list(modeling.parity_range(spark, sf001).first()), (len(ev), low, high))
    money = modeling.price_in_currency(spark, sf001).toPandas()
    train = with_side(clean_table(spark, sf001)[0]).filter("side = 'train'").select("price").toPandas().price
    assert np.allclose(money.prediction, money.prediction_z * train.std(ddof=0) + train.mean())
    assert np.allclose(money.error, money.price - money.prediction) and len(money) == len(ev)


def test_requests_are_scored_once_and_only_with_a_saved_model(spark, sf001, store, scratch):
    requests, levels = price_scenarios(spark, sf001), clean_table(spark, sf001)[1].levels["room_type"]
    with pytest.raises(FileNotFoundError, match="no saved price model"):
        modeling.score_requests(os.path.join(scratch, "nothing"), requests, levels)
    scored = modeling.score_requests(os.path.join(store.path, store.best), requests, levels).toPandas()
    assert scored.request_id.is_unique and len(scored) == requests.select("request_id").distinct().count()
    assert np.isfinite(scored.predicted_price).all()


def test_one_models_query_fits_only_that_model(spark, sf0001, scratch, monkeypatch):
    folder, asked, fit = os.path.join(scratch, "data"), [], model_store.fit_candidates
    shutil.copytree(sf0001, folder)
    monkeypatch.setattr(model_store, "fit_candidates", lambda train, features, names, **more: asked.append(names) or fit(train, features, names, **more))
    terms = {r.term for r in modeling.fit_ols_price_model(spark, folder).collect()}
    assert asked == [["linear_regression"]] and "(intercept)" in terms and "accommodates" in terms
    modeling.fit_ols_price_model(spark, folder)
    assert len(asked) == 1
