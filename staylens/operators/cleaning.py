"""Cleaning operators: typed loading with quarantine, leak and text-column removal,
delivery de-duplication and data-quality rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.geo import CITY_BOX, in_box
from staylens.functions.parsing import (
    is_decimal_text, null_missing_tokens, parse_iso_date, parse_price, strip_price_text,
)

# Free-text and link columns the cleaning job drops when present (exact names).
TEXT_LINK_COLUMNS = (
    "name", "description", "neighborhood_overview", "picture_url",
    "host_url", "scrape_id", "thumbnail_url", "listing_url",
    "host_thumbnail_url", "host_picture_url", "source",
    "calendar_updated", "neighbourhood_group_cleansed", "license",
)


def drop_text_link_columns(df: DataFrame, columns: tuple = TEXT_LINK_COLUMNS) -> DataFrame:
    return df.drop(*[c for c in columns if c in df.columns])


def leak_columns(columns: list[str], target: str = "price") -> list[str]:
    """Columns whose lower-cased name contains the target's name, the target excepted."""
    return [c for c in columns if target in c.lower() and c != target]


def drop_leak_columns(df: DataFrame, target: str = "price") -> DataFrame:
    return df.drop(*leak_columns(df.columns, target))


def tf_boolean(c: Column | str) -> Column:
    """'t' as true, 'f' as false, anything else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == "t", F.lit(True)).when(c == "f", F.lit(False))


def typed_listings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Missing tokens to NULL, then typed price, dates and flags; plus the price quarantine.

    Returns ``(typed, quarantine)``. ``typed`` keeps every row with ``price`` as a double,
    ``last_scraped`` and ``last_review`` as dates and the two flags as booleans. ``quarantine``
    holds the rows whose price text is present but not a number, with that raw text.
    """
    clean = null_missing_tokens(raw)
    typed = clean.withColumn("price_text", F.col("price")).withColumns({
        "price": parse_price("price"),
        "last_scraped": parse_iso_date("last_scraped"),
        "last_review": parse_iso_date("last_review"),
        "host_is_superhost": tf_boolean("host_is_superhost"),
        "instant_bookable": tf_boolean("instant_bookable"),
    })
    quarantine = typed.filter(F.col("price_text").isNotNull() & F.col("price").isNull())
    return typed.drop("price_text"), quarantine


def delivery_copies(df: DataFrame, key: tuple = ("id", "scrape_id")) -> DataFrame:
    """One row per record key with the number of rows delivered for it."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_records(df: DataFrame, key: tuple = ("id", "scrape_id")) -> DataFrame:
    """One row per record key; rows sharing the key are identical copies."""
    return df.dropDuplicates(list(key))


def quality_rules(district_known: Column, box: tuple = CITY_BOX) -> dict[str, Column]:
    """Data-quality rules as boolean expressions over a raw listing row (true = broken).

    ``district_known`` is true when the row's district matched the district table.
    """
    price = F.col("price")
    stripped = strip_price_text(price)
    value = parse_price(price)
    review = F.col("last_review")
    rating = F.col("review_scores_rating")
    avail = F.col("availability_365")
    host = F.col("host_is_superhost")
    lat, lon = F.col("latitude"), F.col("longitude")
    return {
        "price_unparseable": price.isNotNull() & (price != "nan") & ~is_decimal_text(stripped),
        "price_missing": price.isNull() | (price == "nan") | F.coalesce(value <= 0, F.lit(False)),
        "coords_zero": F.coalesce((lat == 0) & (lon == 0), F.lit(False)),
        "coords_outside_box": ~in_box(lon, lat, box) & lon.isNotNull() & lat.isNotNull(),
        "last_review_unparseable": review.isNotNull() & parse_iso_date(review).isNull(),
        "rating_out_of_range": F.coalesce((rating < 0) | (rating > 5), F.lit(False)),
        "availability_out_of_range": F.coalesce((avail < 0) | (avail > 365), F.lit(False)),
        "accommodates_zero": F.coalesce(F.col("accommodates") == 0, F.lit(False)),
        "superhost_invalid": host.isNotNull() & ~host.isin("t", "f"),
        "district_unknown": ~district_known,
    }
