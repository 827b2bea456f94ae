"""Helpers shared by the command-line jobs."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from staylens.session import build_session
from staylens.sources.csv_io import import_csv
from staylens.sources.tables import LISTINGS_RAW_SCHEMA


def session(app: str) -> SparkSession:
    """The launcher's session (master and memory come from spark-submit or the environment)."""
    master = os.environ.get("STAYLENS_MASTER")
    return build_session(master, app_name=app)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """A raw scrape from Parquet, or from CSV (columns by header name) when the path ends in .csv."""
    if path.rstrip("/").lower().endswith(".csv"):
        return import_csv(spark, path, LISTINGS_RAW_SCHEMA)
    return spark.read.parquet(path)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """A clean table written by the preprocess job (its ``table`` folder or the folder itself)."""
    table = os.path.join(path, "table")
    try:
        return spark.read.parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.read.parquet(path)
