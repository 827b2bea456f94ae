"""Current state per listing: the latest scraped row wins, late rows never overwrite it.

The merge is an associative, idempotent "max" over a per-row ordering key, so applying
batches in any order, or one batch twice, gives the same state. It runs as one partially
aggregated ``max_by`` per id: a hot id is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.parsing import parse_iso_date

STATE_COLUMNS = ("id", "scrape_id", "last_scraped", "price", "availability_365", "room_type")


def recency_key(last_scraped: str = "last_scraped", scrape_id: str = "scrape_id") -> Column:
    """Ordering key: parsed scrape date (NULL or unparseable earliest), then scrape_id."""
    day = F.coalesce(F.unix_date(parse_iso_date(last_scraped)), F.lit(-(2 ** 31)))
    return F.struct(day.alias("day"), F.col(scrape_id).alias("scrape_id"))


def latest_rows(df: DataFrame, key: str = "id", columns: tuple = STATE_COLUMNS) -> DataFrame:
    """One row per ``key``: the row with the greatest recency key."""
    values = F.struct(*[F.col(c) for c in columns if c != key])
    merged = df.groupBy(key).agg(F.max_by(values, recency_key()).alias("v"))
    return merged.select(key, *[F.col(f"v.{c}").alias(c) for c in columns if c != key])
