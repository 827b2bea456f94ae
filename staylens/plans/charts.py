"""The tables behind the listing report's ten descriptive charts, over the clean table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.parsing import month_name, parse_iso_date
from staylens.operators.categorical import bucket_rare
from staylens.operators.histogram import equal_width_histogram, histogram_sql
from staylens.operators.quantiles import grouped_quantiles, quantiles_from_counts, value_counts
from staylens.operators.text import word_counts
from staylens.plans.artifacts import clean_table
from staylens.plans.clean_table import CLEAN_ROWS_SQL, PREPROCESS_LISTINGS_SQL, with_room_type
from staylens.plans import spatial
from staylens.plans.modeling import kde_curve
from staylens.session import work_dir

CORRELATION_COLUMNS = ("price", "accommodates", "bathrooms", "review_scores_rating",
                       "availability_365", "number_of_reviews")


def price_histogram(spark: SparkSession, folder: str, bins: int = 60) -> DataFrame:
    """Equal-width histogram of clean (clipped) nightly prices."""
    clean, _ = clean_table(spark, folder)
    return equal_width_histogram(spark, clean.select("price"), "price", bins)


PRICE_HISTOGRAM_SQL = histogram_sql(f"SELECT price AS v FROM ({PREPROCESS_LISTINGS_SQL})", 60)


def price_kde_curve(spark: SparkSession, folder: str, mode: str = "curve", bins: int = 60,
                    bw_adjust: float = 1.0) -> DataFrame:
    """Gaussian kernel density of clean prices on 200 points ('curve' or histogram 'overlay')."""
    clean, _ = clean_table(spark, folder)
    return kde_curve(spark, clean.select("price"), "price", bw_adjust=bw_adjust, mode=mode, bins=bins)


PRICE_KDE_CURVE_SQL = f"""
WITH v AS (SELECT price AS v FROM ({PREPROCESS_LISTINGS_SQL}) WHERE price IS NOT NULL),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT CAST(i + 1 AS INTEGER) AS point, (lo - 3 * h) + i * ((hi + 3 * h) - (lo - 3 * h)) / 199 AS x
      FROM s, range(200) t(i) WHERE n >= 2 AND h > 0)
SELECT point, x, sum(exp(-0.5 * pow((x - v) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM g, v, s GROUP BY point, x, n, h
"""


def box_statistics(df: DataFrame, group: str, value: str, weight: str | None = None) -> DataFrame:
    """Quartiles, whiskers (most extreme values within 1.5 IQR, never inside the box) and
    count per group, positioned by count descending then group name.

    Everything is read off the per-(group, value) counts: the quartiles directly, the whiskers
    by joining each group's distinct values to its own quartiles (one row per group).
    """
    counts = value_counts(df, [group], value, weight)
    q = quantiles_from_counts(counts, [group], value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    v = F.col(value)
    w = counts.join(q.select(group, "q1", "q3"), group).groupBy(group).agg(
        F.min(F.when(v >= F.col("q1") - 1.5 * iqr, v)).alias("wl"),
        F.max(F.when(v <= F.col("q3") + 1.5 * iqr, v)).alias("wh"))
    pos = F.row_number().over(Window.orderBy(F.desc("listings"), F.asc(group)))
    return q.withColumnRenamed("n", "listings").join(w, group).select(
        group, pos.alias("position"), "listings", "q1", "median", "q3",
        F.least(F.col("wl"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("wh"), F.col("q3")).alias("whisker_high"))


def price_box_by_room_type(spark: SparkSession, folder: str, min_rows: int = 50) -> DataFrame:
    """Box statistics of clean price per room type (rare types as 'Other')."""
    clean, state = clean_table(spark, folder)
    rows = bucket_rare(with_room_type(clean, state).select("room_type", "price")
                       .filter(F.col("price").isNotNull()), "room_type", min_rows)
    return box_statistics(rows, "room_type", "price")


def availability_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Median availability_365 per scrape month, all twelve months in calendar order."""
    clean, _ = clean_table(spark, folder)
    d = parse_iso_date("last_scraped")
    rows = clean.select(F.month(d).alias("month_number"), F.col("availability_365").cast("double"))
    per = grouped_quantiles(rows.filter(F.col("month_number").isNotNull()), ["month_number"],
                            "availability_365", {"median_availability": 0.5}).withColumnRenamed("n", "listings")
    spine = spark.range(1, 13).select(F.col("id").cast("int").alias("month_number"))
    return spine.join(per, "month_number", "left").select(
        "month_number", month_name(F.make_date(F.lit(2000), F.col("month_number"), F.lit(1))).alias("month"),
        F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"), "median_availability")


AVAILABILITY_BY_MONTH_SQL = f"""
WITH m AS (SELECT month(CASE WHEN regexp_full_match(last_scraped, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN CAST(try_strptime(last_scraped, '%Y-%m-%d') AS DATE) END) AS mn, availability_365 AS a
      FROM listings_raw WHERE regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[0-9]+(\\.[0-9]+)?')
        AND CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) > 0),
p AS (SELECT mn, count(*) AS listings, quantile_cont(a, 0.5) AS med FROM m WHERE mn IS NOT NULL GROUP BY mn)
SELECT CAST(s.range AS INTEGER) AS month_number, monthname(make_date(2000, CAST(s.range AS INTEGER), 1)) AS month,
       coalesce(p.listings, 0) AS listings, p.med AS median_availability
FROM range(1, 13) s LEFT JOIN p ON p.mn = s.range
"""


def pearson_pairs(df: DataFrame, columns: tuple) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are non-null.

    Each row is unpivoted into one (a, b, x, y) row per unordered pair and a single small
    aggregate per pair computes the count and the sample covariance and deviations of the
    pair-complete values (partial aggregation leaves one row per pair and task). NULL when
    fewer than 2 rows or a zero deviation; both orders come from the same value, so the
    table is exactly symmetric and the diagonal is exactly 1.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for a, b in pairs])).alias("p")).select("p.*")
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("y"))
    per = long.groupBy("a", "b").agg(F.count_if(both).alias("n"), F.covar_samp(x, y).alias("c"),
                                     F.stddev_samp(x).alias("sx"), F.stddev_samp(y).alias("sy"))
    ok = (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    r = F.when(ok, F.when(F.col("a") == F.col("b"), F.lit(1.0))
               .otherwise(F.col("c") / (F.col("sx") * F.col("sy"))))
    r = F.when(r > 1, F.lit(1.0)).when(r < -1, F.lit(-1.0)).otherwise(r)
    orders = F.array_distinct(F.array(F.struct(F.col("a").alias("column_a"), F.col("b").alias("column_b")),
                                      F.struct(F.col("b").alias("column_a"), F.col("a").alias("column_b"))))
    return per.select(F.explode(orders).alias("o"), F.col("n").alias("pairs"), r.alias("correlation")) \
        .select("o.column_a", "o.column_b", "pairs", "correlation")


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations among price, capacity, bathrooms, rating, availability and reviews."""
    clean, _ = clean_table(spark, folder)
    return pearson_pairs(clean.select(*CORRELATION_COLUMNS), CORRELATION_COLUMNS)


def host_concentration(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """Top hosts by listing rows with their cumulative share of all rows that have a host.

    Counting is one partial aggregate; the top-k keeps ``top`` rows per task; the running
    share is a window over those ``top`` rows only.
    """
    clean, _ = clean_table(spark, folder)
    hosts = clean.filter(F.col("host_id").isNotNull()).groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"))
    total = clean.filter(F.col("host_id").isNotNull()).count()
    best = hosts.orderBy(F.desc("listings"), F.asc("host_id")).limit(top)
    order = Window.orderBy(F.desc("listings"), F.asc("host_id"))
    running = F.sum("listings").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return best.select(F.row_number().over(order).alias("rank"), "host_id",
                       F.concat(F.lit("H"), F.col("host_id").cast("string")).alias("label"),
                       "listings", (running / F.lit(max(total, 1)) * 100).alias("cumulative_pct"))


WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def review_month_weekday_counts(spark: SparkSession, folder: str, min_dates: int = 100) -> DataFrame:
    """Last-review counts on a full 12 x 7 month-by-weekday grid (none under ``min_dates``)."""
    clean, _ = clean_table(spark, folder)
    dates = clean.select(F.col("last_review").alias("d")).filter(F.col("d").isNotNull())
    counts = dates.groupBy(F.month("d").alias("month_number"), F.weekday("d").alias("weekday")).agg(
        F.count(F.lit(1)).alias("reviews"))
    spine = (spark.range(1, 13).select(F.col("id").cast("int").alias("month_number"))
             .withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6)))))
    grid = spine.join(counts, ["month_number", "weekday"], "left").select(
        "month_number", month_name(F.make_date(F.lit(2000), F.col("month_number"), F.lit(1))).alias("month"),
        "weekday", F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.col("weekday") + 1).alias("weekday_name"),
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"))
    enough = dates.limit(min_dates).count() >= min_dates
    return grid if enough else grid.limit(0)


def capacity_price_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Points per (capacity, price, room type) of the clean table, the scatter plot's data."""
    clean, state = clean_table(spark, folder)
    rows = with_room_type(clean, state).filter(F.col("accommodates").isNotNull() & F.col("price").isNotNull())
    return rows.groupBy("accommodates", "price", "room_type").agg(F.count(F.lit(1)).alias("points"))


def amenity_term_counts(spark: SparkSession, folder: str, stop_words: frozenset = frozenset(),
                        top: int = 200) -> DataFrame:
    """The 200 most frequent amenity words of the clean table with relative weights."""
    clean, _ = clean_table(spark, folder)
    return word_counts(clean.select("amenities"), "amenities", stop_words, top)


def listing_chart_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the data of all ten report charts in one run; one summary row per chart table.

    Tables go under ``out`` (default: a new folder in the session's work folder) as Parquet;
    an existing table there is an error, never replaced.
    """
    out = out or os.path.join(work_dir(spark), f"charts-{uuid.uuid4().hex}")
    tables = {
        "price_distribution": price_histogram(spark, folder),
        "price_density_overlay": price_kde_curve(spark, folder, mode="overlay"),
        "price_by_room_type": price_box_by_room_type(spark, folder),
        "availability_by_month": availability_by_month(spark, folder),
        "hexbin_price_map": spatial.hexbin_mean_price(spark, folder),
        "spatial_density": spatial.spatial_density_grid(spark, folder),
        "capacity_vs_price": capacity_price_counts(spark, folder),
        "host_pareto": host_concentration(spark, folder),
        "correlation_matrix": correlation_matrix(spark, folder),
        "review_heatmap": review_month_weekday_counts(spark, folder),
        "amenity_words": amenity_term_counts(spark, folder),
    }
    rows = []
    for name, df in tables.items():
        path = os.path.join(out, name)
        df.write.mode("errorifexists").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "chart string, rows bigint, path string")


HOST_CONCENTRATION_SQL = f"""
WITH c AS (SELECT host_id, count(*) AS listings FROM ({CLEAN_ROWS_SQL}) WHERE host_id IS NOT NULL GROUP BY host_id),
t AS (SELECT * FROM c ORDER BY listings DESC, host_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY listings DESC, host_id) AS INTEGER) AS rank, host_id,
       'H' || CAST(host_id AS VARCHAR) AS label, listings,
       sum(listings) OVER (ORDER BY listings DESC, host_id ROWS UNBOUNDED PRECEDING)
         / (SELECT sum(listings) FROM c) * 100 AS cumulative_pct
FROM t
"""

REVIEW_MONTH_WEEKDAY_COUNTS_SQL = f"""
WITH d AS (SELECT last_review_date AS d FROM ({CLEAN_ROWS_SQL}) WHERE last_review_date IS NOT NULL),
c AS (SELECT month(d) AS m, isodow(d) - 1 AS w, count(*) AS n FROM d GROUP BY 1, 2),
g AS (SELECT CAST(m.range AS INTEGER) AS month_number, CAST(w.range AS INTEGER) AS weekday
      FROM range(1, 13) m, range(0, 7) w)
SELECT g.month_number, monthname(make_date(2000, g.month_number, 1)) AS month, g.weekday,
       dayname(DATE '2024-01-01' + g.weekday) AS weekday_name, coalesce(c.n, 0) AS reviews
FROM g LEFT JOIN c ON c.m = g.month_number AND c.w = g.weekday
WHERE (SELECT count(*) FROM d) >= 100
"""

CAPACITY_PRICE_COUNTS_SQL = f"""
SELECT accommodates, price, room_type, count(*) AS points FROM ({CLEAN_ROWS_SQL})
WHERE accommodates IS NOT NULL AND price IS NOT NULL GROUP BY accommodates, price, room_type
"""


def _pair_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    x, y = f"CASE WHEN {both} THEN CAST({a} AS DOUBLE) END", f"CASE WHEN {both} THEN CAST({b} AS DOUBLE) END"
    r = "1.0" if a == b else f"covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y}))"
    return (f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) FILTER (WHERE {both}) AS pairs, "
            f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 "
            f"THEN greatest(-1.0, least(1.0, {r})) END AS correlation FROM c")


CORRELATION_MATRIX_SQL = (f"WITH c AS ({CLEAN_ROWS_SQL})\n"
                          + "\nUNION ALL\n".join(_pair_sql(a, b) for a in CORRELATION_COLUMNS
                                                   for b in CORRELATION_COLUMNS))

PRICE_BOX_BY_ROOM_TYPE_SQL = f"""
WITH r AS (SELECT room_type, price FROM ({CLEAN_ROWS_SQL}) WHERE price IS NOT NULL),
n AS (SELECT room_type, count(*) AS c FROM r GROUP BY 1),
b AS (SELECT CASE WHEN n.c >= 50 THEN r.room_type ELSE 'Other' END AS room_type, price FROM r JOIN n USING (room_type)),
q AS (SELECT room_type, count(*) AS listings, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
             quantile_cont(price, 0.75) AS q3 FROM b GROUP BY 1),
w AS (SELECT b.room_type, min(price) FILTER (WHERE price >= q1 - 1.5 * (q3 - q1)) AS wl,
             max(price) FILTER (WHERE price <= q3 + 1.5 * (q3 - q1)) AS wh FROM b JOIN q USING (room_type) GROUP BY 1)
SELECT room_type, CAST(row_number() OVER (ORDER BY listings DESC, room_type) AS INTEGER) AS position, listings,
       q1, median, q3, least(wl, q1) AS whisker_low, greatest(wh, q3) AS whisker_high
FROM q JOIN w USING (room_type)
"""
