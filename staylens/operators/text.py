"""Amenity text: lists of names, word frequencies and per-amenity price comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A Unicode word character followed by word characters or apostrophes.
WORD_PATTERN = r"(?U)\w[\w']*"


def amenity_words(text: str = "amenities"):
    """Tokens of an amenity text: lower-cased, '{', '}' and '"' removed, commas as spaces."""
    cleaned = F.regexp_replace(F.regexp_replace(F.lower(F.col(text)), r'[{}"]', ""), ",", " ")
    return F.regexp_extract_all(cleaned, F.lit(WORD_PATTERN), 0)


def word_counts(df: DataFrame, text: str = "amenities", stop_words: frozenset = frozenset(),
                top: int = 200) -> DataFrame:
    """Most frequent words with weight = count / highest count.

    A trailing "'s" is removed, all-digit tokens and stop words are dropped, and a word ending
    in 's' (not 'ss') is merged into its singular when that also occurs. Counting is a partial
    aggregate over exploded tokens; the plural merge joins the vocabulary with itself, which is
    bounded by the number of distinct words, not rows.
    """
    tokens = df.filter(F.col(text).isNotNull()).select(F.explode(amenity_words(text)).alias("w"))
    tokens = tokens.select(F.regexp_replace("w", r"'s$", "").alias("w"))
    tokens = tokens.filter(~F.col("w").rlike(r"^[0-9]+$") & (F.length("w") > 0))
    if stop_words:
        tokens = tokens.filter(~F.col("w").isin(sorted(stop_words)))
    counts = tokens.groupBy("w").agg(F.count(F.lit(1)).alias("n"))
    singular = F.when(F.col("w").endswith("s") & ~F.col("w").endswith("ss"),
                      F.expr("substring(w, 1, length(w) - 1)"))
    cand = counts.withColumn("base", singular)
    present = counts.select(F.col("w").alias("base"), F.lit(True).alias("has_base"))
    merged = cand.join(present, "base", "left").select(
        F.when(F.col("has_base"), F.col("base")).otherwise(F.col("w")).alias("word"), "n")
    totals = merged.groupBy("word").agg(F.sum("n").cast("bigint").alias("count"))
    best = totals.orderBy(F.desc("count"), F.asc("word")).limit(top)
    # ``best`` holds at most ``top`` rows, so a window over all of it is bounded.
    return best.withColumn("weight", F.col("count") / F.max("count").over(Window.partitionBy()))


# Slices of the overall ranking by which ranks find their price.
RANK_SLICES = 1000


def amenity_price_lift(rows: DataFrame, items: str = "items", price: str = "price_value",
                       min_rows: int = 100) -> DataFrame:
    """Median price of rows with and without each amenity present in at least ``min_rows`` rows.

    Rows are never paired with amenities they lack. The k-th price without an amenity is the
    overall price at rank k plus the amenity's own rows up to there, and that number changes only
    at the amenity's own prices. So the work follows the distinct (amenity, price) pairs that
    occur. The one window over everything runs over distinct prices.
    """
    valid = rows.filter(F.col(items).isNotNull()).select(F.array_distinct(items).alias("items"), F.col(price).alias("p"))
    upto = Window.orderBy("p").rowsBetween(Window.unboundedPreceding, 0)
    prices = valid.groupBy("p").agg(F.count(F.lit(1)).alias("n_all")).select(
        "p", F.sum("n_all").over(upto).alias("end"), F.sum("n_all").over(Window.partitionBy()).alias("total"),
        (F.sum("n_all").over(upto) - F.col("n_all")).alias("start"))

    with_counts = valid.select(F.explode("items").alias("item"), "p").groupBy("item", "p").agg(F.count(F.lit(1)).alias("n_with"))
    own = Window.partitionBy("item")
    steps = (with_counts.withColumn("with_rows", F.sum("n_with").over(own)).filter(F.col("with_rows") >= min_rows)
             .withColumn("own_end", F.sum("n_with").over(own.orderBy("p").rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("own_start", F.col("own_end") - F.col("n_with")).join(prices, "p"))
    middle = (F.col("total") - F.col("with_rows") - 1) / 2

    def rank(k):
        """Overall rank of the k-th price (from 0) among the rows without the amenity."""
        shift = F.when(k < F.col("end") - F.col("own_end"), F.col("own_start")).otherwise(F.col("own_end"))
        return F.first(k) + F.coalesce(F.max(F.when(F.col("start") - F.col("own_start") <= k, shift)), F.lit(0))

    ranks = steps.groupBy("item", "with_rows", "total").agg(
        F.percentile("p", F.lit(0.5), F.col("n_with")).alias("median_with"),
        F.array(rank(F.floor(middle)), rank(F.ceil(middle))).alias("ranks"))
    wanted = ranks.filter("with_rows < total").select("item", F.explode("ranks").alias("rank"), "total")
    slice_of = lambda r: F.floor(r * RANK_SLICES / F.col("total"))
    held = prices.select("p", "start", "end", F.explode(F.sequence(slice_of(F.col("start")), slice_of(F.col("end") - 1))).alias("slice"))
    without = (wanted.withColumn("slice", slice_of(F.col("rank"))).drop("total").join(held, "slice")
               .filter((F.col("start") <= F.col("rank")) & (F.col("rank") < F.col("end")))
               .groupBy("item").agg(F.avg("p").alias("median_without")))
    return ranks.join(without, "item", "left").select(
        "item", "with_rows", "median_with", "median_without",
        (F.col("median_with") / F.col("median_without") - 1).alias("lift"))
