"""How the price model ages: trained on the past of each quarter and tested on its new listings."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.parsing import parse_iso_date
from staylens.models.features import feature_columns
from staylens.models.presets import boosted_leafwise
from staylens.models.training import LABEL, build_pipeline, fit_parallelism, predict, regression_metrics, run_parallel
from staylens.operators.cleaning import dedupe_records
from staylens.operators.features import apply_cleaning, fit_cleaning, kept_rows
from staylens.plans.artifacts import DEFAULT_AS_OF
from staylens.sources.tables import listings_raw

RESULT = "quarter date, train_rows bigint, test_rows bigint, baseline_mae double, mae double, rmse double, r2 double"


def backtest(raw: DataFrame, as_of: datetime.date = DEFAULT_AS_OF, estimator=boosted_leafwise) -> DataFrame:
    """One row per quarter with listings never seen before it.

    Everything that is fitted, from clip bounds to the model, comes from rows of earlier quarters, so later rows
    never change an earlier quarter's figures. Rows without a scrape date or a price are left out.
    """
    spark = raw.sparkSession
    dated = dedupe_records(raw).withColumn("quarter", F.trunc(parse_iso_date("last_scraped"), "quarter"))
    kept = kept_rows(dated.where("quarter is not null")).cache()
    quarters = [r.quarter for r in kept.select("quarter").distinct().orderBy("quarter").collect()]

    def tested(quarter: datetime.date) -> tuple | None:
        past = kept.where(F.col("quarter") < F.lit(quarter))
        new = kept.where(F.col("quarter") == F.lit(quarter)).join(past.select("id").distinct(), "id", "left_anti")
        if new.isEmpty():
            return None
        state = fit_cleaning(past, as_of)
        train, test = apply_cleaning(past, state).cache(), apply_cleaning(new, state)
        model = build_pipeline(feature_columns(train), estimator(LABEL)).fit(train)
        size = train.agg(F.count("*").alias("n"), F.avg(LABEL).alias("mean")).first()
        scored = predict(model, test).cache()
        m = regression_metrics(scored).first()
        spread = scored.agg(F.min(LABEL) < F.max(LABEL), F.avg(F.abs(F.col(LABEL) - F.lit(size["mean"])))).first()
        train.unpersist()
        scored.unpersist()
        return quarter, size["n"], m["rows"], spread[1], m["mae"], m["rmse"], m["r2"] if spread[0] else None

    rows = run_parallel({q: (lambda q=q: tested(q)) for q in quarters[1:]}, fit_parallelism(spark))
    kept.unpersist()
    return spark.createDataFrame([rows[q] for q in quarters[1:] if rows[q]], RESULT)


def price_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the leaf-limited boosting preset on each quarter's new listings."""
    return backtest(listings_raw(spark, folder))
