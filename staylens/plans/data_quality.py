"""Schema reports, profiles, data-quality rule counts, delivery copies and frequency tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staylens.operators.cleaning import (
    dedupe_records, delivery_copies, drop_text_link_columns, quality_rules,
)
from staylens.operators.joins import maybe_broadcast
from staylens.plans.price_summaries import PRICE_VALUE_SQL
from staylens.sources.tables import districts, listings_raw


def _column_positions(spark: SparkSession, names: list[str]) -> DataFrame:
    rows = [(n, i + 1) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "column_name string, position int")


def remaining_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns left after the cleaning job drops its free-text and link columns, in order."""
    kept = drop_text_link_columns(listings_raw(spark, folder))
    return _column_positions(spark, kept.columns)


def match_columns_by_pattern(spark: SparkSession, folder: str,
                             pattern: str = "review_scores") -> DataFrame:
    """Columns whose name contains ``pattern`` (case-sensitive), with schema position."""
    cols = listings_raw(spark, folder).columns
    rows = [(c, i + 1) for i, c in enumerate(cols) if pattern in c]
    return spark.createDataFrame(rows, "column_name string, position int")


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: SQL type, rows, non-null values and total characters of text.

    All statistics come from a single aggregate over the table (one pass, partial aggregation
    per task; plain counts and sums keep the generated code small even for wide tables); the
    one-row result is then unpivoted into a row per column.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"nn{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.sum(F.char_length(c)).cast("bigint").alias(f"ch{i}"))
    one = df.agg(*aggs)
    entries = []
    for i, f in enumerate(df.schema.fields):
        if isinstance(f.dataType, StringType):
            chars = F.coalesce(F.col(f"ch{i}"), F.lit(0).cast("bigint"))
        else:
            chars = F.lit(None).cast("bigint")
        entries.append(F.struct(F.lit(f.name).alias("column_name"),
                                F.lit(f.dataType.simpleString()).alias("data_type"),
                                F.col("__rows").alias("rows"), F.col(f"nn{i}").alias("non_null"),
                                chars.alias("total_chars")))
    return one.select(F.explode(F.array(*entries)).alias("p")).select("p.*")


def profile_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Type, row count, non-null count and total text length of every raw column."""
    return profile_table(listings_raw(spark, folder))


def rule_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with one boolean column per data-quality rule (true = broken)."""
    raw = listings_raw(spark, folder)
    names = maybe_broadcast(districts(spark, folder).select(
        F.col("district_name").alias("__district"), F.lit(True).alias("__known")))
    joined = raw.join(names, raw["neighbourhood_cleansed"] == names["__district"], "left")
    rules = quality_rules(F.coalesce(F.col("__known"), F.lit(False)))
    return joined.select(*[F.col(f"`{c}`") for c in raw.columns],
                         *[expr.alias(name) for name, expr in rules.items()])


def validate_listing_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each of the ten data-quality rules, with the total row count."""
    flagged = rule_flags(spark, folder)
    rule_names = list(quality_rules(F.lit(True)).keys())
    one = flagged.agg(F.count(F.lit(1)).alias("total"),
                      *[F.count_if(F.col(n)).alias(n) for n in rule_names])
    entries = [F.struct(F.lit(n).alias("rule"), F.col(n).alias("failing_rows"),
                        F.col("total").alias("total_rows")) for n in rule_names]
    return one.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def failing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that break at least one rule, with the names of the rules they break."""
    flagged = rule_flags(spark, folder)
    rule_names = list(quality_rules(F.lit(True)).keys())
    broken = F.filter(F.array(*[F.when(F.col(n), F.lit(n)) for n in rule_names]),
                      lambda x: x.isNotNull())
    return flagged.withColumn("broken_rules", broken).drop(*rule_names) \
        .filter(F.size("broken_rules") > 0)


def write_failing_rows(spark: SparkSession, folder: str, out: str) -> None:
    failing_rows(spark, folder).write.mode("errorifexists").parquet(out)


VALIDATE_LISTING_FIELDS_SQL = f"""
WITH r AS (SELECT l.*, {PRICE_VALUE_SQL} AS v, d.district_name AS known
           FROM listings_raw l LEFT JOIN districts d ON l.neighbourhood_cleansed = d.district_name),
c AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE price IS NOT NULL AND price <> 'nan' AND v IS NULL) AS price_unparseable,
  count(*) FILTER (WHERE price IS NULL OR price = 'nan' OR coalesce(v <= 0, false)) AS price_missing,
  count(*) FILTER (WHERE latitude = 0 AND longitude = 0) AS coords_zero,
  count(*) FILTER (WHERE NOT (longitude BETWEEN -0.55 AND 0.3 AND latitude BETWEEN 51.25 AND 51.70)) AS coords_outside_box,
  count(*) FILTER (WHERE last_review IS NOT NULL AND NOT coalesce(regexp_full_match(last_review, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   AND try_strptime(last_review, '%Y-%m-%d') IS NOT NULL, false)) AS last_review_unparseable,
  count(*) FILTER (WHERE review_scores_rating < 0 OR review_scores_rating > 5) AS rating_out_of_range,
  count(*) FILTER (WHERE availability_365 < 0 OR availability_365 > 365) AS availability_out_of_range,
  count(*) FILTER (WHERE accommodates = 0) AS accommodates_zero,
  count(*) FILTER (WHERE host_is_superhost IS NOT NULL AND host_is_superhost NOT IN ('t', 'f')) AS superhost_invalid,
  count(*) FILTER (WHERE known IS NULL) AS district_unknown FROM r)
SELECT rule, failing_rows, total AS total_rows FROM c
UNPIVOT (failing_rows FOR rule IN (price_unparseable, price_missing, coords_zero, coords_outside_box,
  last_review_unparseable, rating_out_of_range, availability_out_of_range, accommodates_zero,
  superhost_invalid, district_unknown))
"""


def dedupe_listing_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """How many times each (id, scrape_id) record was delivered."""
    return delivery_copies(listings_raw(spark, folder, ["id", "scrape_id"]))


def write_deduplicated(spark: SparkSession, folder: str, out: str) -> None:
    """Write the scrape with exactly repeated deliveries collapsed, all columns kept."""
    dedupe_records(listings_raw(spark, folder)).write.mode("errorifexists").parquet(out)


DEDUPE_LISTING_DELIVERIES_SQL = """
SELECT id, scrape_id, count(*) AS copies FROM listings_raw GROUP BY id, scrape_id
"""


def ranked_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency table of each column's non-null values, ranked by count then value.

    The columns are unpivoted into (column_name, value) and counted in one aggregate; the rank
    window then runs per column over the already counted distinct values only.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("kv")).select("kv.*").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("listings"))
    order = Window.partitionBy("column_name").orderBy(F.desc("listings"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(order))


def category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency tables of room type, property type and district, most common first."""
    cols = ["room_type", "property_type", "neighbourhood_cleansed"]
    return ranked_frequencies(listings_raw(spark, folder, cols), cols)


CATEGORY_FREQUENCIES_SQL = """
WITH l AS (SELECT 'room_type' AS column_name, room_type AS value FROM listings_raw
           UNION ALL SELECT 'property_type', property_type FROM listings_raw
           UNION ALL SELECT 'neighbourhood_cleansed', neighbourhood_cleansed FROM listings_raw),
c AS (SELECT column_name, value, count(*) AS listings FROM l WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, listings,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY listings DESC, value) AS INTEGER) AS rank
FROM c
"""



def listing_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records breaking at least one data-quality rule, with the names of those rules."""
    return failing_rows(spark, folder).select("id", "scrape_id", "broken_rules")
