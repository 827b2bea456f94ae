"""Readers for the listing tables stored as Parquet, one file or folder per table.

Readers select only the columns a job needs so the scan prunes the rest, and they never infer
a schema from text: Parquet carries its own, and CSV is read with the declared schemas below.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)


def _fields(spec: str) -> list[StructField]:
    types = {"bigint": LongType(), "string": StringType(), "double": DoubleType(),
             "boolean": BooleanType(), "timestamp_ntz": TimestampNTZType()}
    out = []
    for item in spec.split(","):
        name, typ = item.split()
        out.append(StructField(name, types[typ], True))
    return out


# Declared schema of one scrape delivery, in delivery column order.
LISTINGS_RAW_SCHEMA = StructType(_fields(
    "id bigint, listing_url string, scrape_id bigint, last_scraped string, source string,"
    "name string, description string, neighborhood_overview string, picture_url string,"
    "host_id bigint, host_url string, host_name string, host_since string,"
    "host_is_superhost string, host_listings_count double, host_thumbnail_url string,"
    "host_picture_url string, neighbourhood_cleansed string,"
    "neighbourhood_group_cleansed string, latitude double, longitude double,"
    "property_type string, room_type string, accommodates bigint, bathrooms double,"
    "bathrooms_text string, bedrooms double, beds double, amenities string, price string,"
    "weekly_price double, minimum_nights bigint, maximum_nights bigint,"
    "calendar_updated string, has_availability string, availability_30 bigint,"
    "availability_365 bigint, calendar_last_scraped string, number_of_reviews bigint,"
    "number_of_reviews_ltm bigint, first_review string, last_review string,"
    "review_scores_rating double, review_scores_accuracy double,"
    "review_scores_cleanliness double, review_scores_location double,"
    "review_scores_value double, license string, instant_bookable string,"
    "reviews_per_month double"))

DISTRICTS_SCHEMA = StructType(_fields(
    "district_name string, district_code string, centroid_lat double, centroid_lon double,"
    "inner_area boolean, area_km2 double, population bigint"))

PRICE_SCENARIOS_SCHEMA = StructType(_fields(
    "request_id bigint, requested_at timestamp_ntz, session_id string, client string,"
    "room_type string, accommodates bigint, bedrooms bigint, bathrooms double,"
    "minimum_nights bigint, availability_365 bigint, neighbourhood_cleansed string"))

LISTING_UPLOADS_SCHEMA = StructType(_fields(
    "upload_id bigint, uploaded_at timestamp_ntz, id bigint, neighbourhood_cleansed string,"
    "room_type string, accommodates bigint, price double, monthly_price double,"
    "availability_365 bigint, number_of_reviews bigint, review_scores_rating double,"
    "last_scraped string, latitude double, longitude double"))

SCHEMAS = {
    "listings_raw": LISTINGS_RAW_SCHEMA,
    "districts": DISTRICTS_SCHEMA,
    "price_scenarios": PRICE_SCENARIOS_SCHEMA,
    "listing_uploads": LISTING_UPLOADS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of a table inside a data folder: ``<folder>/<name>.parquet`` or ``<folder>/<name>``."""
    candidate = os.path.join(folder, f"{name}.parquet")
    if "://" in folder or os.path.exists(candidate):
        return candidate
    return os.path.join(folder, name)


def read_table(spark: SparkSession, folder: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet table, optionally keeping only ``columns`` (pruned at the scan)."""
    df = spark.read.parquet(table_path(folder, name))
    if columns is not None:
        df = df.select(*[f"`{c}`" for c in columns])
    return df


def listings_raw(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "listings_raw", columns)


def districts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "districts")


def price_scenarios(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "price_scenarios", columns)


def listing_uploads(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "listing_uploads", columns)
