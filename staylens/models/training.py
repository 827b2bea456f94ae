"""Fitting, scoring and comparing price models.

Every candidate is a pipeline of exact median imputation fitted on training rows, a vector
assembler and a regressor. Imputation is fitted once per training side or fold, so test rows
never reach fitted state. Independent fits are submitted from a thread pool, so Spark runs their jobs
concurrently. Models keep their trees on the driver, so the number run at once follows the
driver heap: about one per 256 MB, at most four (four fitted in a 1 GB heap). Tree candidates, and
in cross-validation all their folds, share features that are cut into bins once.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.models.boosting import Binned, BoostedTrees, Fit, held_out_r2
from staylens.models.forest import BaggedTrees, held_out_sums
from staylens.models.imputer import ExactMedianImputer, ExactMedianImputerModel
from staylens.models.presets import CANDIDATES
from staylens.operators.sampling import fold_of, split_side

LABEL = "price"


def median_imputer(features: list[str]) -> ExactMedianImputer:
    return ExactMedianImputer(inputCols=features, outputCols=[f"f_{i}" for i in range(len(features))])


def build_pipeline(features: list[str], estimator, imputer: ExactMedianImputerModel | None = None) -> Pipeline:
    """Median imputation (fitted with the rest unless ``imputer`` is given), assembly and the regressor."""
    imputer = imputer or median_imputer(features)
    return Pipeline(stages=[imputer, VectorAssembler(inputCols=imputer.getOutputCols(), outputCol="features", handleInvalid="error"), estimator])


def model_features(model: PipelineModel) -> list[str]:
    """Feature names of a fitted pipeline, in vector order."""
    return list(model.stages[0].getInputCols())


def model_medians(model: PipelineModel) -> dict[str, float]:
    stage = model.stages[0]
    assert isinstance(stage, ExactMedianImputerModel)
    return dict(zip(stage.getInputCols(), stage.getMedians()))


def with_side(clean: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    return clean.withColumn("side", split_side(seed, test_fraction))


def with_fold(train: DataFrame, seed: int = 42, folds: int = 5) -> DataFrame:
    return train.withColumn("fold", fold_of(seed, folds))


def predict(model: PipelineModel, df: DataFrame, keep: tuple = ("id", LABEL)) -> DataFrame:
    """Predictions with the requested columns of ``df``; missing features are filled with the
    training medians by the pipeline's imputer."""
    feats = model_features(model)
    medians = model_medians(model)
    missing = {c: F.lit(medians[c]) for c in feats if c not in df.columns}
    scored = model.transform(df.withColumns(missing) if missing else df)
    return scored.select(*[c for c in keep if c in df.columns], "prediction")


def regression_metrics(pred: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """rows, MAE, RMSE and R² (1 - MSE / population variance of the label) in one aggregate.

    For a constant label R² is 1 when every error is 0 and 0 otherwise.
    """
    e = F.col(label) - F.col(prediction)
    m = pred.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(e)).alias("mae"),
                 F.avg(e * e).alias("mse"), F.var_pop(label).alias("var"))
    r2 = (F.when(F.col("var") > 0, 1 - F.col("mse") / F.col("var"))
          .when(F.col("mse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return m.select("rows", "mae", F.sqrt("mse").alias("rmse"), r2.alias("r2"))


def _memory_gb(text: str) -> float:
    units = {"k": 1 / 1024 ** 2, "m": 1 / 1024, "g": 1.0, "t": 1024.0}
    text = text.strip().lower().rstrip("b")
    return float(text[:-1]) * units[text[-1]] if text[-1] in units else float(text) / 1024 ** 3


def fit_parallelism(spark: SparkSession, most: int = 4, per_fit_gb: float = 0.25) -> int:
    """Concurrent fits the driver heap (``spark.driver.memory``, 1g by default) can hold."""
    heap = _memory_gb(spark.sparkContext.getConf().get("spark.driver.memory", "1g"))
    return max(1, min(most, int(heap // per_fit_gb)))


def run_parallel(jobs: dict, parallelism: int) -> dict:
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(jobs) or 1))) as pool:
        futures = {k: pool.submit(fn) for k, fn in jobs.items()}
        return {k: f.result() for k, f in futures.items()}


def fit_candidates(train: DataFrame, features: list[str], names: list[str] | None = None,
                   label: str = LABEL, parallelism: int | None = None, factories: dict | None = None,
                   then: Callable[[str, PipelineModel], object] | None = None) -> dict[str, PipelineModel]:
    """Fit each named candidate on ``train`` concurrently, after one imputation that all share.

    ``then`` is called with the name and model of each candidate as soon as it is fitted, while others still are.
    """
    parallelism = parallelism or fit_parallelism(train.sparkSession)
    factories = factories or CANDIDATES
    names = list(factories) if names is None else names
    imputer = median_imputer(features).fit(train)
    estimators = {n: factories[n](label) for n in names}
    trees = [n for n, e in estimators.items() if isinstance(e, (BoostedTrees, BaggedTrees))]
    binned = None
    if len(trees) > 1:
        filled = F.array(*[F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(m)) for c, m in zip(features, imputer.getMedians())])
        binned = Binned(train, filled, label)

    def fit(name: str) -> PipelineModel:
        estimator = estimators[name]
        if name not in trees or binned is None or (binned.block is None and isinstance(estimator, BaggedTrees)):
            return build_pipeline(features, estimator, imputer).fit(train)
        return PipelineModel([*build_pipeline(features, estimator, imputer).getStages()[:-1], estimator.fit_binned(binned)])

    # boosting is one long task per model, so it starts first
    order = sorted(names, key=lambda n: not isinstance(estimators[n], BoostedTrees))

    def finish(name: str) -> PipelineModel:
        model = fit(name)
        if then is not None:
            then(name, model)
        return model

    models = run_parallel({n: (lambda n=n: finish(n)) for n in order}, parallelism)
    return {n: models[n] for n in names}


def cross_validate(spark: SparkSession, train: DataFrame, features: list[str],
                   names: list[str] | None = None, folds: int = 5, seed: int = 42,
                   label: str = LABEL, parallelism: int | None = None, factories: dict | None = None) -> DataFrame:
    """k-fold R² per model and fold, plus a fold -1 row with the mean and population std.

    Folds come from a hash of (seed, id) that is independent of the train/test hash.
    """
    factories = factories or CANDIDATES
    names = list(factories) if names is None else names
    parallelism = parallelism or fit_parallelism(spark)
    data = with_fold(train, seed, folds).cache()
    candidates = {n: factories[n](label) for n in names}
    boosted = {n: c.getPreset() for n, c in candidates.items() if isinstance(c, BoostedTrees)}
    forests = {n: c.getPreset() for n, c in candidates.items() if isinstance(c, BaggedTrees)}
    imputers = run_parallel({k: (lambda k=k: median_imputer(features).fit(data.filter(F.col("fold") != k))) for k in range(folds)}, parallelism)

    def run(name: str, k: int) -> float:
        model = build_pipeline(features, candidates[name].copy(), imputers[k]).fit(data.filter(F.col("fold") != k))
        pred = predict(model, data.filter(F.col("fold") == k), keep=("id", label))
        return regression_metrics(pred, label).first()["r2"]

    def fits(presets: dict, binned: Binned) -> dict:
        return {(n, k): Fit(preset, k, binned.fill(imputers[k].getMedians())) for n, preset in presets.items() for k in range(folds)}

    jobs, binned = {}, None
    if boosted or forests:
        binned = Binned(data, F.array(*[F.col(f"`{c}`").cast("double") for c in features]), label, F.col("fold"))
        whole = binned.block is not None
        boosts, bagged = fits(boosted, binned), fits(forests, binned) if whole else {}
        if boosts:
            jobs["boosted"] = lambda: dict(zip(boosts, [sums for _, _, sums in binned.boost(list(boosts.values()))]))
        if bagged:
            jobs["bagged"] = lambda: dict(zip(bagged, held_out_sums(binned, list(bagged.values()))))
    settled = {*boosted, *(forests if binned is not None and binned.block is not None else {})}
    scores = run_parallel(jobs | {(n, k): (lambda n=n, k=k: run(n, k)) for n in names if n not in settled for k in range(folds)}, parallelism)
    for group in list(jobs):
        scores |= {key: held_out_r2(sums) for key, sums in scores.pop(group).items()}
    data.unpersist()
    rows = []
    for n in names:
        vals = [scores[(n, k)] for k in range(folds)]
        mean = sum(vals) / folds
        std = (sum((v - mean) ** 2 for v in vals) / folds) ** 0.5
        rows += [(n, k, float(v), None) for k, v in enumerate(vals)]
        rows.append((n, -1, float(mean), float(std)))
    return spark.createDataFrame(rows, "model string, fold int, r2 double, r2_std double")


def choose_best(test_r2: dict[str, float], order: list[str]) -> str:
    """Highest test R² rounded to 4 decimals; the earlier candidate wins ties."""
    best = None
    for n in order:
        if n in test_r2 and (best is None or round(test_r2[n], 4) > round(test_r2[best], 4)):
            best = n
    return best
