"""Demand read from how listings' open days fall between scrapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.parsing import parse_iso_date
from staylens.sources.tables import listings_raw


def district_occupancy_proxy(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated booked nights per district and month.

    A listing's consecutive scrapes form pairs. The fall of its open days in the next 30 counts as
    booked nights in the later scrape's district and month; a rise counts as none.
    """
    rows = listings_raw(spark, folder, ["id", "scrape_id", "last_scraped", "availability_30", "neighbourhood_cleansed"]).distinct()
    rows = rows.withColumn("day", parse_iso_date("last_scraped")).filter(F.col("day").isNotNull() & F.col("availability_30").between(0, 30))
    before = F.lag("availability_30").over(Window.partitionBy("id").orderBy("day", "scrape_id"))
    pairs = rows.withColumn("before", before).filter(F.col("before").isNotNull() & F.col("neighbourhood_cleansed").isNotNull())
    return (pairs.groupBy("neighbourhood_cleansed", F.trunc("day", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("pairs"), F.sum(F.greatest(F.col("before") - F.col("availability_30"), F.lit(0))).alias("booked_nights"))
            .withColumn("booked_share", F.col("booked_nights") / (30 * F.col("pairs"))))


DISTRICT_OCCUPANCY_PROXY_SQL = """
WITH d AS (SELECT DISTINCT id, scrape_id, last_scraped, availability_30 AS a, neighbourhood_cleansed FROM listings_raw),
r AS (SELECT *, CASE WHEN regexp_full_match(last_scraped, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(last_scraped, '%Y-%m-%d') AS DATE) END AS day FROM d),
p AS (SELECT *, lag(a) OVER (PARTITION BY id ORDER BY day, scrape_id) AS b FROM r WHERE day IS NOT NULL AND a BETWEEN 0 AND 30)
SELECT neighbourhood_cleansed, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS pairs,
       CAST(sum(greatest(b - a, 0)) AS BIGINT) AS booked_nights, sum(greatest(b - a, 0)) / (30 * count(*)) AS booked_share
FROM p WHERE b IS NOT NULL AND neighbourhood_cleansed IS NOT NULL GROUP BY ALL
"""
