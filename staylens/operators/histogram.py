"""Equal-width histograms with every bin present."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.quantiles import row_count


def value_range(df: DataFrame, value: str) -> tuple[int, float | None, float | None]:
    """(n, min, max) of the non-null values, from one aggregate."""
    row = df.agg(F.count(value).alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    return row["n"], row["lo"], row["hi"]


def bin_edges(lo: float, hi: float, bins: int) -> tuple[float, float]:
    """(min, width), widening a constant range by 0.5 on each side."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, (hi - lo) / bins


def equal_width_histogram(spark: SparkSession, df: DataFrame, value: str, bins: int,
                          weight: str | None = None) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins from its minimum to maximum.

    A value goes to bin floor((v - min) / width) + 1 and the maximum to the last bin. Only the
    three range statistics reach the driver; the counting is one partial aggregate, and the
    bin spine is a generated ``range`` joined to at most ``bins`` counted rows.
    """
    n, lo, hi = value_range(df, value)
    if n == 0:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    start, width = bin_edges(lo, hi, bins)
    v = F.col(value)
    b = F.least(F.floor((v - F.lit(start)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = df.filter(v.isNotNull()).groupBy(b.alias("bin")).agg(row_count(weight).alias("count"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return spine.join(counts, "bin", "left").select(
        "bin",
        (F.lit(start) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(start) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def histogram_sql(values_sql: str, bins: int) -> str:
    """DuckDB statement of the same histogram over a query producing column ``v``."""
    return f"""
WITH v AS ({values_sql}),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v WHERE v IS NOT NULL),
w AS (SELECT lo, (hi - lo) / {bins} AS width FROM r),
c AS (SELECT least(CAST(floor((v - lo) / width) AS INTEGER) + 1, {bins}) AS bin, count(*) AS n
      FROM v, w WHERE v IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, {bins} + 1))
SELECT s.bin, lo + (s.bin - 1) * width AS lower, lo + s.bin * width AS upper, coalesce(c.n, 0) AS count
FROM s CROSS JOIN w LEFT JOIN c ON c.bin = s.bin
WHERE (SELECT count(*) FROM v WHERE v IS NOT NULL) > 0
"""
