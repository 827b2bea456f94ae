"""Stored counts from which every dashboard selection is answered, so a click reads no listings.

The cube counts rows by the three facets and a value: the price (with the capacity, which the price panel
needs) or the days a listing can be booked. Its size follows the distinct values, not the listings. Medians,
means, histograms and boxes come from counts exactly, by the same code that works on single rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.histogram import equal_width_histogram
from staylens.plans.artifacts import artifact_dir, committed_attempt, new_attempt, write_text
from staylens.plans.dashboard import Selection, kpis, panel_rows, selection_panels
from staylens.plans.price_summaries import PRICE_VALUE_SQL

FACETS = ("neighbourhood_cleansed", "month", "room_type")


def count_cube(rows: DataFrame) -> DataFrame:
    """Rows of ``panel_rows`` counted by measure, facets, capacity and value; null is a value of its own."""
    def measure(name: str, accommodates: str | None, value: str):
        return F.struct(F.lit(name).alias("measure"), (F.col(accommodates) if accommodates else F.lit(None)).cast("bigint").alias("accommodates"),
                        F.col(value).cast("double").alias("value"))
    both = F.explode(F.array(measure("price", "accommodates", "price"), measure("availability", None, "availability_365")))
    return (rows.select(*FACETS, both.alias("m"))
            .groupBy("m.measure", *FACETS, "m.accommodates", "m.value").agg(F.count(F.lit(1)).alias("listings")))


def dashboard_count_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The stored counts of a scrape, made once per input and read back from then on."""
    key = artifact_dir(spark, folder, "cube")
    attempt = committed_attempt(spark, key, "done")
    if attempt is None:
        attempt = new_attempt(key)
        count_cube(panel_rows(spark, folder)).write.parquet(os.path.join(attempt, "counts"))
        write_text(spark, os.path.join(attempt, "done"), "counts")
    return spark.read.parquet(os.path.join(attempt, "counts"))


DASHBOARD_COUNT_CUBE_SQL = f"""
WITH r AS (SELECT neighbourhood_cleansed, room_type, accommodates, {PRICE_VALUE_SQL} AS price, availability_365,
                  monthname(CASE WHEN regexp_full_match(last_scraped, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                            THEN CAST(try_strptime(last_scraped, '%Y-%m-%d') AS DATE) END) AS month FROM listings_raw)
SELECT 'price' AS measure, neighbourhood_cleansed, month, room_type, CAST(accommodates AS BIGINT) AS accommodates,
       CAST(price AS DOUBLE) AS value, count(*) AS listings FROM r GROUP BY ALL
UNION ALL
SELECT 'availability', neighbourhood_cleansed, month, room_type, CAST(NULL AS BIGINT),
       CAST(availability_365 AS DOUBLE), count(*) FROM r GROUP BY ALL
"""


def cube_kpis(cube: DataFrame, selection: Selection = Selection()) -> DataFrame:
    """Headline figures of a selection, from the counts alone."""
    return kpis(cube.where("measure = 'price'").withColumnRenamed("value", "price"), selection, "listings")


def cube_price_histogram(cube: DataFrame, selection: Selection = Selection(), bins: int = 50) -> DataFrame:
    """Price histogram of a selection, from the counts alone."""
    prices = cube.where((F.col("measure") == "price") & F.col("value").isNotNull() & selection.predicate())
    return equal_width_histogram(cube.sparkSession, prices, "value", bins, "listings")


def cube_selection_panels(cube: DataFrame, selection: Selection = Selection()) -> DataFrame:
    """Price by room type, availability by month and capacity against price, from the counts alone."""
    value = lambda measure: F.when(F.col("measure") == measure, F.col("value"))
    rows = cube.where(selection.predicate()).withColumns({"price": value("price"), "availability_365": value("availability")})
    return selection_panels(rows, "listings")
