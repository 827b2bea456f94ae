"""Train and compare the price models: ``python -m staylens.jobs.train --clean C --out O``.

Writes every fitted candidate to ``O/models/<name>``, the best one's name to ``O/best`` and a
copy of it to ``O/best_model``, and the metrics of all candidates as JSON to ``O/metrics``.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.jobs.common import read_clean, session
from staylens.models.training import cross_validate, with_side
from staylens.plans.artifacts import write_text
from staylens.plans.model_store import train_store
from staylens.plans.modeling import metrics_table


def run(spark: SparkSession, clean_path: str, out: str, folds: int = 5,
        candidates: dict | None = None) -> DataFrame:
    clean = read_clean(spark, clean_path)
    store = train_store(spark, clean, os.path.join(out, "models"), candidates=candidates)
    train = with_side(clean).filter(F.col("side") == "train")
    cv = cross_validate(spark, train, store.features, names=list(store.metrics), folds=folds,
                        factories=candidates)
    metrics = metrics_table(spark, store, cv).cache()
    metrics.coalesce(1).write.mode("errorifexists").json(os.path.join(out, "metrics"))
    store.model().write().save(os.path.join(out, "best_model"))
    write_text(spark, os.path.join(out, "best"), store.best)
    return metrics


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("--clean", required=True, help="clean table folder from the preprocess job")
    ap.add_argument("--out", required=True, help="output folder")
    ap.add_argument("--folds", type=int, default=5, help="cross-validation folds")
    args = ap.parse_args(argv)
    spark = session("staylens-train")
    run(spark, args.clean, args.out, args.folds).orderBy("rmse").show(truncate=False)


if __name__ == "__main__":
    main()
