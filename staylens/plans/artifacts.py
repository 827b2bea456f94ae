"""Derived tables and models kept in the session's shared work folder.

Jobs downstream of the cleaning job (charts, training, scoring) read the clean table the way
the cleaning job writes it. When a query is run directly against a raw data folder, the clean
table (and, for model queries, the trained models) is built once, written under the work
folder keyed by a fingerprint of the input files, and read back by every later query, which
also cuts the lineage of the fitted statistics. Each build writes into its own new attempt
folder and finishes with a marker file; readers use a finished attempt, so an interrupted
build is ignored and nothing is ever overwritten.
"""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.features import CleaningState, clean_listings
from staylens.session import data_fingerprint, work_dir
from staylens.sources.tables import listings_raw, table_path

DEFAULT_AS_OF = datetime.date(2025, 1, 1)
# Part of every artifact key: bump it when the cleaning or training logic changes, so tables
# and models written by an older version are rebuilt rather than reused.
ARTIFACT_VERSION = "4"


def artifact_dir(spark: SparkSession, folder: str, kind: str, *params) -> str:
    key = data_fingerprint(spark, table_path(folder, "listings_raw"), ARTIFACT_VERSION, *[str(p) for p in params])
    return os.path.join(work_dir(spark), "staylens", kind, key)


def read_text(spark: SparkSession, path: str) -> str | None:
    try:
        return "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    except AnalysisException:
        return None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; an existing path is an error, never replaced."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(path)


def new_attempt(key_dir: str) -> str:
    """A fresh folder for one attempt at building an artifact; nothing existing is touched."""
    return os.path.join(key_dir, f"attempt-{uuid.uuid4().hex}")


# Committed attempts never change, so a found location is remembered per application.
_FOUND: dict[tuple, str] = {}


def committed_attempt(spark: SparkSession, key_dir: str, marker: str) -> str | None:
    """The attempt folder under ``key_dir`` holding ``marker`` (written last), if any."""
    memo = (spark.sparkContext.applicationId, key_dir, marker)
    if memo in _FOUND:
        return _FOUND[memo]
    try:
        files = spark.read.text(os.path.join(key_dir, "attempt-*", marker), wholetext=True) \
            .select(F.input_file_name().alias("f")).collect()
    except AnalysisException:
        return None
    if not files:
        return None
    first = sorted(r.f for r in files)[0]
    _FOUND[memo] = first.split(f"/{marker}/")[0]
    return _FOUND[memo]


def write_clean_table(spark: SparkSession, raw: DataFrame, out: str,
                      as_of: datetime.date = DEFAULT_AS_OF) -> CleaningState:
    """Clean ``raw`` and write the table (Parquet) and then its fitted state (JSON) under ``out``."""
    clean, state = clean_listings(raw, as_of)
    clean.write.mode("errorifexists").parquet(os.path.join(out, "table"))
    write_text(spark, os.path.join(out, "state"), state.to_json())
    return state


def read_clean_table(spark: SparkSession, path: str) -> tuple[DataFrame, CleaningState] | None:
    text = read_text(spark, os.path.join(path, "state"))
    if text is None:
        return None
    return spark.read.parquet(os.path.join(path, "table")), CleaningState.from_json(text)


def clean_table(spark: SparkSession, folder: str,
                as_of: datetime.date = DEFAULT_AS_OF) -> tuple[DataFrame, CleaningState]:
    """The clean table of ``folder`` and its fitted state, built once per input."""
    key = artifact_dir(spark, folder, "clean", as_of)
    attempt = committed_attempt(spark, key, "state")
    if attempt is None:
        attempt = new_attempt(key)
        write_clean_table(spark, listings_raw(spark, folder), attempt, as_of)
    return read_clean_table(spark, attempt)
