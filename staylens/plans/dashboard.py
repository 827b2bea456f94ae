"""The dashboard's data: facet values, headline figures and the price histogram of a selection.

A selection is three lists (districts, month names, room types). Within a list values are
alternatives; across lists they must all hold; an empty list selects everything. The filter is
a plain predicate, so on Parquet input it is pushed into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.parsing import month_name, parse_iso_date, parse_price
from staylens.operators.histogram import equal_width_histogram, histogram_sql
from staylens.operators.quantiles import grouped_quantiles, row_count
from staylens.plans.charts import box_statistics
from staylens.plans.price_summaries import PRICE_VALUE_SQL
from staylens.sources.tables import listings_raw


@dataclass(frozen=True)
class Selection:
    districts: tuple = field(default_factory=tuple)
    months: tuple = field(default_factory=tuple)
    room_types: tuple = field(default_factory=tuple)

    def predicate(self) -> Column:
        cond = F.lit(True)
        for col, values in (("neighbourhood_cleansed", self.districts), ("month", self.months),
                            ("room_type", self.room_types)):
            if values:
                cond = cond & F.coalesce(F.col(col).isin(list(values)), F.lit(False))
        return cond


def dashboard_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows as the dashboard sees them: lenient price and the scrape month name."""
    raw = listings_raw(spark, folder, ["neighbourhood_cleansed", "room_type", "price", "last_scraped"])
    return raw.select("neighbourhood_cleansed", "room_type",
                      parse_price("price").alias("price"),
                      month_name(parse_iso_date("last_scraped")).alias("month"))


def facet_values(rows: DataFrame) -> DataFrame:
    """Distinct non-null values of each facet, numbered in code-point order."""
    long = rows.select(F.explode(F.array(
        F.struct(F.lit("district").alias("facet"), F.col("neighbourhood_cleansed").alias("value")),
        F.struct(F.lit("month").alias("facet"), F.col("month").alias("value")),
        F.struct(F.lit("room_type").alias("facet"), F.col("room_type").alias("value")),
    )).alias("f")).select("f.*").filter(F.col("value").isNotNull()).distinct()
    return long.withColumn("position", F.row_number().over(
        Window.partitionBy("facet").orderBy("value")))


def dashboard_facet_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values a dashboard user can pick for district, scrape month and room type."""
    return facet_values(dashboard_rows(spark, folder))


DASHBOARD_FACET_VALUES_SQL = """
WITH r AS (SELECT neighbourhood_cleansed AS d, room_type AS rt,
                  monthname(CASE WHEN regexp_full_match(last_scraped, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                            THEN CAST(try_strptime(last_scraped, '%Y-%m-%d') AS DATE) END) AS m FROM listings_raw),
l AS (SELECT DISTINCT 'district' AS facet, d AS value FROM r WHERE d IS NOT NULL
      UNION SELECT DISTINCT 'month', m FROM r WHERE m IS NOT NULL
      UNION SELECT DISTINCT 'room_type', rt FROM r WHERE rt IS NOT NULL)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS position FROM l
"""


def kpis(rows: DataFrame, selection: Selection, weight: str | None = None) -> DataFrame:
    """Headline figures of a selection: price median and mean from price counts of the
    selected rows, row and district counts from one aggregate over all rows. The two
    one-row results are stacked and collapsed, so no join is needed."""
    sel = selection.predicate()
    prices = grouped_quantiles(rows.filter(sel), [], "price", {"median_price": 0.5}, weight).select(
        "median_price", (F.col("total") / F.col("n")).alias("mean_price"),
        *[F.lit(None).cast("bigint").alias(c) for c in ("rows_selected", "rows_total", "districts")])
    selected = F.count_if(sel) if weight is None else F.coalesce(F.sum(F.when(sel, F.col(weight))), F.lit(0))
    counts = rows.agg(
        selected.alias("rows_selected"), row_count(weight).alias("rows_total"),
        F.count_distinct(F.when(sel, F.col("neighbourhood_cleansed"))).alias("districts"))
    counts = counts.select(F.lit(None).cast("double").alias("median_price"),
                           F.lit(None).cast("double").alias("mean_price"), "*")
    both = prices.unionByName(counts)
    return both.agg(*[F.max(c).alias(c) for c in
                      ("median_price", "mean_price", "rows_selected", "rows_total", "districts")])


def dashboard_kpis(spark: SparkSession, folder: str, selection: Selection = Selection()) -> DataFrame:
    """Median and mean price, selected and total rows and districts of a facet selection."""
    return kpis(dashboard_rows(spark, folder), selection)


DASHBOARD_KPIS_SQL = f"""
SELECT quantile_cont(v, 0.5) AS median_price, avg(v) AS mean_price, count(*) AS rows_selected,
       (SELECT count(*) FROM listings_raw) AS rows_total,
       count(DISTINCT neighbourhood_cleansed) AS districts
FROM (SELECT neighbourhood_cleansed, {PRICE_VALUE_SQL} AS v FROM listings_raw)
"""


def dashboard_price_histogram(spark: SparkSession, folder: str,
                              selection: Selection = Selection(), bins: int = 50) -> DataFrame:
    """50-bin price histogram of the selected rows with a price (zero kept)."""
    rows = dashboard_rows(spark, folder).filter(selection.predicate() & F.col("price").isNotNull())
    return equal_width_histogram(spark, rows, "price", bins)


DASHBOARD_PRICE_HISTOGRAM_SQL = histogram_sql(f"SELECT {PRICE_VALUE_SQL} AS v FROM listings_raw", 50)


def selection_panels(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """The remaining panels of already selected rows: ``panel``, group columns, ``measure``, ``value``.

    ``rows`` needs room_type, price, month, accommodates and availability_365.
    """
    groups = {"room_type": "string", "month": "string", "accommodates": "bigint", "price": "double"}

    def panel(name: str, df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
        values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
        return df.select(F.lit(name).alias("panel"), *[(F.col(g) if g in keys else F.lit(None)).cast(t).alias(g) for g, t in groups.items()],
                         values.alias("m")).select("panel", *groups, "m.measure", "m.value")

    priced = rows.filter(F.col("price").isNotNull())
    boxes = box_statistics(priced, "room_type", "price", weight)
    months = rows.sparkSession.range(1, 13).select(month_name(F.make_date(F.lit(2000), F.col("id").cast("int"), F.lit(1))).alias("month"))
    open_days = grouped_quantiles(rows.withColumn("availability_365", F.col("availability_365").cast("double")),
                                  ["month"], "availability_365", {"median": 0.5}, weight)
    capacity = priced.groupBy("room_type", "accommodates", "price").agg(row_count(weight).alias("listings"))
    return (panel("room_type_price", boxes, ["room_type"], ["listings", "q1", "median", "q3", "whisker_low", "whisker_high"])
            .unionByName(panel("availability", months.join(open_days, "month", "left"), ["month"], ["median"]))
            .unionByName(panel("capacity_price", capacity, ["room_type", "accommodates", "price"], ["listings"])))


def panel_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with all that the dashboard shows: facets, price, capacity and availability."""
    raw = listings_raw(spark, folder, ["neighbourhood_cleansed", "room_type", "price", "last_scraped", "accommodates", "availability_365"])
    return raw.withColumns({"price": parse_price("price"), "month": month_name(parse_iso_date("last_scraped"))})


def dashboard_selection_panels(spark: SparkSession, folder: str,
                               selection: Selection = Selection(months=("June", "July", "August"))) -> DataFrame:
    """Price by room type, availability by month and capacity against price for a facet selection."""
    return selection_panels(panel_rows(spark, folder).filter(selection.predicate()))
