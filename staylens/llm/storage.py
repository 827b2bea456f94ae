"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.session import work_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the session's shared work folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the steps before them, and
    values that depend on how rows were dealt out stay fixed. The folder is new for every call.
    """
    spark = df.sparkSession
    path = os.path.join(work_dir(spark), "staylens", "llm", uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """``df``, stored, with a key ``_row`` of its own for every row, whatever ids are null or repeated.

    A column of that name is replaced; callers that return all columns pack them into a struct first.
    """
    return stored(df.withColumn("_row", F.monotonically_increasing_id()))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def text_bytes(df: DataFrame, column: str = "text") -> int:
    """Total UTF-8 bytes of a text column, by which operators size their buckets."""
    return df.agg(F.sum(F.octet_length(column))).first()[0] or 0
