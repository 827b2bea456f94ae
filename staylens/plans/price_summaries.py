"""Price per district and room type, and the derived premium and index tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.parsing import parse_iso_date
from staylens.operators.pricing import price_summary, priced
from staylens.operators.quantiles import grouped_quantiles
from staylens.sources.tables import listings_raw

# Parsed price in DuckDB, matching staylens.functions.parsing.parse_price.
PRICE_VALUE_SQL = (
    "CASE WHEN regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[0-9]+(\\.[0-9]+)?') "
    "THEN CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) END")


def district_room_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly price per district and room type: listing count, exact median and mean.

    Every priced row counts (repeated deliveries included); district and room type are grouped
    exactly as stored. One scan of three columns, a partial aggregate per task, one shuffle.
    """
    raw = listings_raw(spark, folder, ["neighbourhood_cleansed", "room_type", "price"])
    return price_summary(priced(raw), ["neighbourhood_cleansed", "room_type"])


DISTRICT_ROOM_PRICE_SUMMARY_SQL = f"""
WITH p AS (SELECT neighbourhood_cleansed, room_type, {PRICE_VALUE_SQL} AS v FROM listings_raw)
SELECT neighbourhood_cleansed, room_type, count(*) AS listings,
       quantile_cont(v, 0.5) AS median_price, avg(v) AS mean_price
FROM p WHERE v > 0 AND neighbourhood_cleansed IS NOT NULL AND room_type IS NOT NULL
GROUP BY neighbourhood_cleansed, room_type
"""


def replicated_price_summary(spark: SparkSession, folder: str, copies: int = 4) -> DataFrame:
    """The district and room-type price aggregate over ``copies`` stacked copies of the scrape.

    The scaling exercise: copies are generated per row with ``explode`` (no join), so each
    task multiplies its own rows and the aggregate stays a single partial-then-final shuffle.
    """
    raw = listings_raw(spark, folder, ["neighbourhood_cleansed", "room_type", "price"])
    stacked = raw.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return price_summary(priced(stacked), ["neighbourhood_cleansed", "room_type"]).select(
        "neighbourhood_cleansed", "room_type", "listings", "mean_price", "median_price")


REPLICATED_GROUPBY_BENCHMARK_SQL = f"""
WITH c AS (SELECT * FROM listings_raw, range(4) AS r(copy)),
p AS (SELECT neighbourhood_cleansed, room_type, {PRICE_VALUE_SQL} AS v FROM c)
SELECT neighbourhood_cleansed, room_type, count(*) AS listings,
       avg(v) AS mean_price, quantile_cont(v, 0.5) AS median_price
FROM p WHERE v > 0 AND neighbourhood_cleansed IS NOT NULL AND room_type IS NOT NULL
GROUP BY neighbourhood_cleansed, room_type
"""


def district_price_premium(spark: SparkSession, folder: str,
                           baseline_room: str = "Entire home/apt") -> DataFrame:
    """Premium of each district's median price over the city median, and of each room type
    over the baseline room type's median (NULL when the baseline is absent).

    The per-district, per-room-type and city-wide medians come from price counts; the city
    and baseline medians are then attached to every level by a window over the small result.
    """
    raw = listings_raw(spark, folder, ["neighbourhood_cleansed", "room_type", "price"])
    rows = priced(raw).select(
        F.col("neighbourhood_cleansed").alias("district"), "room_type", "price_value")
    levels = price_summary(rows, ["district"]).select(
        F.lit("district").alias("dimension"), F.col("district").alias("level"), "listings",
        "median_price", "mean_price").unionByName(price_summary(rows, ["room_type"]).select(
            F.lit("room_type").alias("dimension"), F.col("room_type").alias("level"), "listings",
            "median_price", "mean_price"))
    city = grouped_quantiles(rows, [], "price_value", {"median_price": 0.5}).select(
        F.lit("city").alias("dimension"), F.lit(None).cast("string").alias("level"),
        F.col("n").alias("listings"), "median_price", F.lit(None).cast("double").alias("mean_price"))
    stats = levels.unionByName(city)
    # one row per level plus the city row: a window over all of it is bounded by the level count
    everything = Window.partitionBy()
    city_median = F.max(F.when(F.col("dimension") == "city", F.col("median_price"))).over(everything)
    room_median = F.max(F.when((F.col("dimension") == "room_type") & (F.col("level") == baseline_room),
                               F.col("median_price"))).over(everything)
    base = F.when(F.col("dimension") == "district", city_median).otherwise(room_median)
    return stats.select("dimension", "level", "listings", "median_price", "mean_price",
                        (F.col("median_price") / base - 1).alias("premium")).filter(
        F.col("dimension") != "city")


DISTRICT_PRICE_PREMIUM_SQL = f"""
WITH p AS (SELECT neighbourhood_cleansed AS district, room_type, {PRICE_VALUE_SQL} AS v FROM listings_raw),
q AS (SELECT * FROM p WHERE v > 0),
city AS (SELECT quantile_cont(v, 0.5) AS m FROM q),
rb AS (SELECT quantile_cont(v, 0.5) AS m FROM q WHERE room_type = 'Entire home/apt'),
d AS (SELECT 'district' AS dimension, district AS level, count(*) AS listings,
             quantile_cont(v, 0.5) AS median_price, avg(v) AS mean_price
      FROM q WHERE district IS NOT NULL GROUP BY district),
r AS (SELECT 'room_type' AS dimension, room_type AS level, count(*) AS listings,
             quantile_cont(v, 0.5) AS median_price, avg(v) AS mean_price
      FROM q WHERE room_type IS NOT NULL GROUP BY room_type)
SELECT d.*, d.median_price / (SELECT m FROM city) - 1 AS premium FROM d
UNION ALL
SELECT r.*, r.median_price / (SELECT m FROM rb) - 1 AS premium FROM r
"""


def monthly_district_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Median price per district and scrape month, indexed to the district's first month = 100.

    Records are first reduced to one per (id, scrape_id). The index needs the earliest month of
    each district: a window partitioned by district over the (district, month) aggregate, which
    holds at most one row per month and so stays small for a hot district.
    """
    raw = listings_raw(spark, folder, ["id", "scrape_id", "neighbourhood_cleansed",
                                       "last_scraped", "price"])
    records = raw.dropDuplicates(["id", "scrape_id"])
    rows = (priced(records)
            .withColumn("month", F.trunc(parse_iso_date("last_scraped"), "month"))
            .filter(F.col("month").isNotNull() & F.col("neighbourhood_cleansed").isNotNull()))
    monthly = price_summary(rows, ["neighbourhood_cleansed", "month"]).drop("mean_price")
    first = Window.partitionBy("neighbourhood_cleansed").orderBy("month")
    return monthly.select(
        "neighbourhood_cleansed", "month", "listings", "median_price",
        (F.col("median_price") / F.first("median_price").over(first) * 100).alias("index"))


MONTHLY_DISTRICT_PRICE_INDEX_SQL = f"""
WITH r AS (SELECT DISTINCT ON (id, scrape_id) * FROM listings_raw),
p AS (SELECT neighbourhood_cleansed,
             date_trunc('month', CASE WHEN regexp_full_match(last_scraped, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                 THEN try_strptime(last_scraped, '%Y-%m-%d') END)::DATE AS month,
             {PRICE_VALUE_SQL} AS v FROM r),
m AS (SELECT neighbourhood_cleansed, month, count(*) AS listings, quantile_cont(v, 0.5) AS median_price
      FROM p WHERE v > 0 AND month IS NOT NULL AND neighbourhood_cleansed IS NOT NULL
      GROUP BY neighbourhood_cleansed, month)
SELECT neighbourhood_cleansed, month, listings, median_price,
       median_price / first_value(median_price) OVER (PARTITION BY neighbourhood_cleansed ORDER BY month) * 100 AS index
FROM m
"""


def approx_district_price_quantiles(spark: SparkSession, folder: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Price quartiles and 90th percentile per district from a fixed-size quantile sketch.

    ``percentile_approx`` returns an observed value whose rank error is at most 1/accuracy of
    the group's rows; its memory per group does not grow with the group, so a district holding
    a third of a very large scrape costs no more than a small one. ``listings`` is exact.
    """
    raw = listings_raw(spark, folder, ["neighbourhood_cleansed", "price"])
    qs = F.percentile_approx("price_value", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = (priced(raw).filter(F.col("neighbourhood_cleansed").isNotNull())
           .groupBy("neighbourhood_cleansed")
           .agg(F.count(F.lit(1)).alias("listings"), qs.alias("q")))
    return out.select("neighbourhood_cleansed", "listings",
                      *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def approx_distinct_hosts(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Rows (exact) and HyperLogLog++ estimates of distinct hosts and listings per district.

    With ``rsd`` 0.01 the sketch's standard error is 1%, well inside a 5% bound, and each
    group's sketch has a fixed size however many rows it holds.
    """
    raw = listings_raw(spark, folder, ["neighbourhood_cleansed", "host_id", "id"])
    return (raw.filter(F.col("neighbourhood_cleansed").isNotNull())
            .groupBy("neighbourhood_cleansed")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("host_id", rsd).alias("hosts"),
                 F.approx_count_distinct("id", rsd).alias("listings")))


def host_portfolio_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Median price of listings run by multi-listing hosts against single-listing hosts, per
    district: the pricing footprint of professional operators.

    Records are one per (id, scrape_id) with a price above zero. A host's portfolio is its
    number of distinct listing ids in the scrape (not the platform-wide count the source
    reports). Portfolio sizes are joined back by host_id; adaptive execution splits the few
    very large hosts if that join is skewed. Medians come from price counts per group.
    """
    raw = listings_raw(spark, folder, ["id", "scrape_id", "host_id", "neighbourhood_cleansed", "price"])
    records = priced(raw.dropDuplicates(["id", "scrape_id"])).filter(
        F.col("host_id").isNotNull() & F.col("neighbourhood_cleansed").isNotNull())
    sizes = records.groupBy("host_id").agg(F.count_distinct("id").alias("portfolio"))
    segment = F.when(F.col("portfolio") >= 2, F.lit("multi")).otherwise(F.lit("single"))
    rows = records.join(sizes, "host_id").withColumn("segment", segment)
    per = price_summary(rows, ["neighbourhood_cleansed", "segment"])
    out = per.groupBy("neighbourhood_cleansed").agg(
        F.max(F.when(F.col("segment") == "multi", F.col("listings"))).alias("multi_listings"),
        F.max(F.when(F.col("segment") == "multi", F.col("median_price"))).alias("multi_median_price"),
        F.max(F.when(F.col("segment") == "single", F.col("listings"))).alias("single_listings"),
        F.max(F.when(F.col("segment") == "single", F.col("median_price"))).alias("single_median_price"))
    return out.select(
        "neighbourhood_cleansed", F.coalesce("multi_listings", F.lit(0)).cast("bigint").alias("multi_listings"),
        "multi_median_price", F.coalesce("single_listings", F.lit(0)).cast("bigint").alias("single_listings"),
        "single_median_price", (F.col("multi_median_price") / F.col("single_median_price") - 1).alias("gap"))


HOST_PORTFOLIO_PRICE_GAP_SQL = f"""
WITH r AS (SELECT DISTINCT ON (id, scrape_id) id, scrape_id, host_id, neighbourhood_cleansed, {PRICE_VALUE_SQL} AS v
           FROM listings_raw),
p AS (SELECT * FROM r WHERE v > 0 AND host_id IS NOT NULL AND neighbourhood_cleansed IS NOT NULL),
h AS (SELECT host_id, count(DISTINCT id) AS portfolio FROM p GROUP BY host_id),
s AS (SELECT p.neighbourhood_cleansed, CASE WHEN h.portfolio >= 2 THEN 'multi' ELSE 'single' END AS segment,
             count(*) AS n, quantile_cont(v, 0.5) AS med FROM p JOIN h USING (host_id) GROUP BY 1, 2)
SELECT neighbourhood_cleansed,
       coalesce(max(n) FILTER (WHERE segment = 'multi'), 0) AS multi_listings,
       max(med) FILTER (WHERE segment = 'multi') AS multi_median_price,
       coalesce(max(n) FILTER (WHERE segment = 'single'), 0) AS single_listings,
       max(med) FILTER (WHERE segment = 'single') AS single_median_price,
       max(med) FILTER (WHERE segment = 'multi') / max(med) FILTER (WHERE segment = 'single') - 1 AS gap
FROM s GROUP BY neighbourhood_cleansed
"""


def district_month_supply_change(spark: SparkSession, folder: str) -> DataFrame:
    """Listings present, entering and leaving per district and scrape month.

    A listing is present in a month when it has a record whose last_scraped falls in that month
    (district as stored on that record). It enters in month m when it was not present in the
    calendar month before, and leaves in month m when it was present in the month before but
    not in m (counted in its district of the month before). Entering and leaving are NULL for
    the first month of the scrape, which has no month before it. Presence is reduced to one
    row per (listing, month) first, so the per-listing window sees at most one row per month.
    """
    raw = listings_raw(spark, folder, ["id", "neighbourhood_cleansed", "last_scraped", "scrape_id"])
    month = F.trunc(parse_iso_date("last_scraped"), "month")
    present = (raw.select("id", "neighbourhood_cleansed", month.alias("month"), "scrape_id")
               .filter(F.col("month").isNotNull() & F.col("neighbourhood_cleansed").isNotNull())
               .groupBy("id", "month").agg(F.max_by("neighbourhood_cleansed", "scrape_id").alias("district")))
    first_month = present.agg(F.min("month")).first()[0]
    last_month = present.agg(F.max("month")).first()[0]
    per_id = Window.partitionBy("id").orderBy("month")
    marked = present.select(
        "id", "district", "month",
        F.lag("month").over(per_id).alias("prev"), F.lead("month").over(per_id).alias("next"))
    entering = F.coalesce(F.col("prev") != F.add_months("month", -1), F.lit(True))
    # a listing absent in the month after one of its months leaves then, if that month exists
    leaves_next = F.coalesce(F.col("next") != F.add_months("month", 1), F.lit(True)) & \
        (F.col("month") < F.lit(last_month))
    here = marked.groupBy(F.col("district").alias("neighbourhood_cleansed"), "month").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(entering).alias("entering"))
    gone = marked.filter(leaves_next).groupBy(
        F.col("district").alias("neighbourhood_cleansed"),
        F.add_months("month", 1).alias("month")).agg(F.count(F.lit(1)).alias("leaving"))
    out = here.join(gone, ["neighbourhood_cleansed", "month"], "full")
    is_first = F.col("month") == F.lit(first_month)
    return out.select(
        "neighbourhood_cleansed", "month", F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
        F.when(is_first, F.lit(None)).otherwise(F.coalesce("entering", F.lit(0))).cast("bigint").alias("entering"),
        F.when(is_first, F.lit(None)).otherwise(F.coalesce("leaving", F.lit(0))).cast("bigint").alias("leaving"))
