"""Listings beside their surroundings and through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.geo import CITY_BOX, in_box
from staylens.functions.parsing import parse_price
from staylens.operators.history import dated_records, versions
from staylens.operators.nearest import nearest_neighbours
from staylens.operators.state import latest_rows
from staylens.sources.tables import listings_raw

CURRENT = ("id", "scrape_id", "last_scraped", "price", "room_type", "accommodates", "latitude", "longitude")


def comparable_prices(listings: DataFrame, box: tuple = CITY_BOX, k: int = 10) -> DataFrame:
    """Price of every listing beside the median of its ``k`` nearest with the same room type and capacity."""
    near = nearest_neighbours(listings, k, ["room_type", "accommodates"], "price", box)
    prices, n = F.array_sort(F.transform("near", lambda p: p["price"])), F.size("near")
    middle = (F.get(prices, F.floor((n - 1) / 2).cast("int")) + F.get(prices, F.floor(n / 2).cast("int"))) / 2
    return (near.withColumn("median_price", F.when(n > 0, middle))
            .select("id", "price", n.alias("comparables"), "median_price", (F.col("price") / F.col("median_price")).alias("price_ratio"),
                    F.when(n > 0, F.element_at("near", -1)["distance"]).alias("farthest_m")))


def comparable_listing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Current price of every listing in the city beside those of its ten nearest comparable ones."""
    current = latest_rows(listings_raw(spark, folder, list(CURRENT)), columns=CURRENT).withColumn("price", parse_price("price"))
    return comparable_prices(current.where((F.col("price") > 0) & in_box("longitude", "latitude")).drop("scrape_id", "last_scraped"))


def listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated versions of every listing's price, room type and capacity over all scrapes."""
    columns = ["id", "scrape_id", "last_scraped", "price", "room_type", "accommodates"]
    return versions(dated_records(listings_raw(spark, folder, columns)))


LISTING_HISTORY_SQL = """
WITH r AS (
  SELECT DISTINCT id, scrape_id, CAST(try_strptime(last_scraped, '%Y-%m-%d') AS DATE) AS day, room_type, accommodates,
    CASE WHEN regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
         THEN CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) END AS price
  FROM listings_raw WHERE regexp_full_match(last_scraped, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
d AS (SELECT * FROM r WHERE day IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY scrape_id DESC) = 1),
s AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w
                       OR room_type IS DISTINCT FROM lag(room_type) OVER w OR accommodates IS DISTINCT FROM lag(accommodates) OVER w
                     THEN 1 ELSE 0 END AS new FROM d WINDOW w AS (PARTITION BY id ORDER BY day)),
v AS (SELECT *, CAST(sum(new) OVER (PARTITION BY id ORDER BY day) AS INT) AS version FROM s),
g AS (SELECT id, version, any_value(price) AS price, any_value(room_type) AS room_type, any_value(accommodates) AS accommodates,
             min(day) AS valid_from, count(*) AS records FROM v GROUP BY id, version)
SELECT id, version, price, room_type, accommodates, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, records FROM g
"""
