"""History of listings as dated versions: runs of records with equal values.

What is kept is one record per listing and day. Merging takes the record of the latest batch for each day,
which does not depend on the order of batches, so late and repeated batches are merged like any other.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.parsing import parse_iso_date, parse_price

VALUES = ("price", "room_type", "accommodates")


def dated_records(raw: DataFrame) -> DataFrame:
    """One record per listing and day of scraping; records without a yyyy-MM-dd date are left out."""
    typed = raw.select("id", "scrape_id", parse_iso_date("last_scraped").alias("day"), parse_price("price").alias("price"), "room_type", "accommodates")
    return latest_of_day(typed.where("day is not null"))


def latest_of_day(records: DataFrame) -> DataFrame:
    latest = records.groupBy("id", "day").agg(F.max_by(F.struct("scrape_id", *VALUES), "scrape_id").alias("r"))
    return latest.select("id", "day", "r.*")


def versions(records: DataFrame) -> DataFrame:
    """Dated versions of every listing; ``valid_to`` is the day the next one begins, null for the last.

    A listing has at most one record a day, so its records always fit into one task.
    """
    by_day = Window.partitionBy("id").orderBy("day")
    same = [F.col(c).eqNullSafe(F.lag(c).over(by_day)) for c in VALUES]
    new = (F.row_number().over(by_day) == 1) | ~(same[0] & same[1] & same[2])
    numbered = records.withColumn("new", new.cast("int")).withColumn("version", F.sum("new").over(by_day).cast("int"))
    runs = numbered.groupBy("id", "version").agg(*[F.first(c).alias(c) for c in VALUES], F.min("day").alias("valid_from"), F.count("*").alias("records"))
    return runs.select("id", "version", *VALUES, "valid_from",
                       F.lead("valid_from").over(Window.partitionBy("id").orderBy("version")).alias("valid_to"), "records")


def merge_history(spark: SparkSession, batch: DataFrame, root: str) -> DataFrame:
    """Merge raw records into the history kept under ``root`` and return the new history.

    Each merge writes the records and their versions to a new folder and then adds it to the log. A merge that
    stops before has no effect, and readers keep the folder they began with.
    """
    log = os.path.join(root, "log")
    try:
        done = spark.read.parquet(log).orderBy(F.desc("number")).first()
    except AnalysisException:
        done = None
    records = dated_records(batch)
    if done:
        records = latest_of_day(spark.read.parquet(os.path.join(done.folder, "records")).unionByName(records))
    folder = os.path.join(root, uuid.uuid4().hex)
    records.write.parquet(os.path.join(folder, "records"))
    versions(spark.read.parquet(os.path.join(folder, "records"))).write.parquet(os.path.join(folder, "versions"))
    spark.createDataFrame([((done.number if done else 0) + 1, folder)], "number int, folder string").coalesce(1).write.mode("append").parquet(log)
    return spark.read.parquet(os.path.join(folder, "versions"))
