"""Exact quantiles (linear interpolation) that scale with hot groups and many tasks.

``percentile`` keeps one value -> count buffer per task and group and merges all buffers of a
group in a single reducer; with hundreds of thousands of map tasks, a group holding a third of
the rows (or a global quantile, which is one group) turns into one huge merge. Here the values
are first counted per (keys, value) — a partially aggregated shuffle spread over all reducers by
value — and each group's quantiles are read off its distinct values with a running count. Work
per group is bounded by its number of distinct values (small for prices, capacities, scores).

Interpolation matches Spark's ``percentile`` and DuckDB's ``quantile_cont``: position
p·(n-1) over the sorted values, linear between the two neighbours.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_count(weight: str | None = None) -> Column:
    """Number of rows in an aggregate; ``weight`` names a column that says for how many rows each stands."""
    return F.count(F.lit(1)) if weight is None else F.coalesce(F.sum(weight), F.lit(0))


def value_counts(df: DataFrame, keys: list[str], value: str, weight: str | None = None) -> DataFrame:
    """(keys..., value, c): rows per distinct non-null value of each group."""
    return df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(row_count(weight).alias("c"))


def quantiles_from_counts(counts: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                          count: str = "c") -> DataFrame:
    """Per group: ``n`` (rows), ``total`` (sum of values) and one column per named probability."""
    group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    c, v = F.col(count), F.col(value)
    ranked = counts.select(*keys, value, count, F.sum(c).over(running).alias("__cum"),
                           F.sum(c).over(group).alias("__n"))
    cum, n = F.col("__cum"), F.col("__n")
    aggs = [F.first("__n").alias("n"), F.sum(v * c).alias("total")]
    for name, q in probs.items():
        pos = (n - 1) * F.lit(float(q))
        for side, r in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            holds = (cum - c <= r) & (r < cum)
            aggs.append(F.max(F.when(holds, v)).alias(f"__{side}_{name}"))
    out = ranked.groupBy(*keys).agg(*aggs)
    cols = [*[F.col(k) for k in keys], F.col("n"), F.col("total")]
    for name, q in probs.items():
        pos = (F.col("n") - 1) * F.lit(float(q))
        lo, hi = F.floor(pos), F.ceil(pos)
        vlo, vhi = F.col(f"__lo_{name}"), F.col(f"__hi_{name}")
        cols.append(F.when(lo == hi, vlo).otherwise((hi - pos) * vlo + (pos - lo) * vhi).alias(name))
    return out.select(*cols)


def grouped_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                      weight: str | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys`` (NULL values skipped)."""
    return quantiles_from_counts(value_counts(df, keys, value, weight), keys, value, probs)


def column_quantiles(df: DataFrame, columns: list[str], probs: dict[str, float]) -> DataFrame:
    """Exact quantiles of several columns in one pass: (column_name, n, total, probs...)."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("v"))
        for c in columns])).alias("kv")).select("kv.*")
    return grouped_quantiles(long, ["column_name"], "v", probs)


@dataclass
class Sketch:
    """Distinct values of a column in order, and how many rows stand at or before each.

    Ranks are off by ``error`` rows at most; 0 means that all values are there.
    """

    values: np.ndarray
    ranks: np.ndarray
    error: int

    @property
    def n(self) -> int:
        return int(self.ranks[-1]) if len(self.ranks) else 0

    def at(self, rank: int) -> float:
        """Value of the row with this rank, counted from 0."""
        return float(self.values[min(np.searchsorted(self.ranks, rank, side="right"), len(self.values) - 1)])


def column_sketches(df: DataFrame, values: Column, columns: int, most: int = 1024, rows: int = 1 << 15) -> list[Sketch]:
    """A ``Sketch`` of every place in ``values``, an array column of ``columns`` doubles; nulls are left out.

    Tasks count the distinct values of ``rows`` rows at a time. Where there are more than ``most``, that many evenly
    ranked ones stand for all, so ranks are off by one part in ``most``.
    """
    def summaries(batches):
        held, n = [], 0
        for batch in batches:
            held.append(batch.column(0))
            n += len(batch)
            if n >= rows:
                yield summary(held)
                held, n = [], 0
        if n:
            yield summary(held)

    def summary(held):
        flat = pa.chunked_array(held).combine_chunks().flatten()
        known = flat.is_valid().to_numpy(zero_copy_only=False).reshape(-1, columns)
        table, out = flat.fill_null(0.0).to_numpy(zero_copy_only=False).reshape(-1, columns), []
        for i in range(columns):
            found, counts = np.unique(table[known[:, i], i], return_counts=True)
            error = 0
            if len(found) > most:
                ends = np.cumsum(counts)
                wanted = np.unique(np.searchsorted(ends, np.arange(1, most + 1) * ends[-1] // most))
                found, counts = found[wanted], np.diff(np.r_[0, ends[wanted]])
                error = int(ends[-1] // most + 1)
            out.append((i, found.tobytes(), counts.astype(np.int64).tobytes(), error))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.binary(), pa.binary(), pa.int64()))],
                                          ["i", "found", "counts", "error"])

    parts = [([], [], []) for _ in range(columns)]
    for r in df.select(values.alias("v")).mapInArrow(summaries, "i int, found binary, counts binary, error long").collect():
        for part, x in zip(parts[r.i], (np.frombuffer(r.found), np.frombuffer(r.counts, np.int64), r.error)):
            part.append(x)
    out = []
    for found, counts, errors in parts:
        distinct, place = np.unique(np.concatenate([np.zeros(0), *found]), return_inverse=True)
        total = np.bincount(place, np.concatenate([np.zeros(0), *counts]), len(distinct))
        out.append(Sketch(distinct, np.cumsum(total).astype(np.int64), sum(errors)))
    return out


def refined_column_quantiles(df: DataFrame, columns: list[str], probs: dict[str, float],
                             accuracy: int = 1024) -> DataFrame:
    """Exact quantiles of many columns without sorting whole columns.

    Pass 1 sketches all columns (``column_sketches``). Columns of few distinct values are known from it; for the others
    it gives, per probability, a value bracket around the target. Pass 2:
    one scan counts the values below each bracket and the distinct values inside it; the exact
    neighbours of position p·(n-1) are read off the bracket with the count below as offset.
    Only bracketed values (about 4n/accuracy per target) are shuffled and ranked. A target
    that falls outside its bracket (never expected) falls back to the full count-based path.
    Output: (column_name, n, probs...).
    """
    spark = df.sparkSession
    names = list(probs)
    schema = "column_name string, n bigint, " + ", ".join(f"{nm} double" for nm in names)
    sketches = dict(zip(columns, column_sketches(df, F.array(*[F.col(f"`{c}`").cast("double") for c in columns]), len(columns), accuracy)))
    sketches = {c: s for c, s in sketches.items() if s.n}
    bounds, result = [], []
    for c, s in sketches.items():
        vals = []
        for name, q in probs.items():
            pos = (s.n - 1) * float(q)
            lo, hi = math.floor(pos), math.ceil(pos)
            if s.error:
                low, high = lo - 2 * s.error, hi + 2 * s.error
                bounds.append((c, name, float(q), s.n, s.at(low) if low >= 0 else -math.inf, s.at(high) if high < s.n else math.inf))
            else:
                vals.append(s.at(lo) if lo == hi else (hi - pos) * s.at(lo) + (pos - lo) * s.at(hi))
        if not s.error:
            result.append((c, s.n, *vals))
    if not bounds:
        return spark.createDataFrame(result, schema)
    wide = [c for c, s in sketches.items() if s.error]
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("v"))
        for c in wide])).alias("kv")).select("kv.*").filter(F.col("v").isNotNull())
    brackets = spark.createDataFrame(
        bounds, "column_name string, name string, q double, n bigint, lo double, hi double")
    # the bracket table has one row per column and probability: broadcast, fixed size
    joined = long.join(F.broadcast(brackets), "column_name")
    below = joined.groupBy("column_name", "name").agg(F.count_if(F.col("v") < F.col("lo")).alias("below"))
    inside = (joined.filter((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
              .groupBy("column_name", "name", "v").agg(F.count(F.lit(1)).alias("c")))
    group = Window.partitionBy("column_name", "name")
    running = group.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.join(below, ["column_name", "name"]).join(F.broadcast(brackets.select(
        "column_name", "name", "q", "n")), ["column_name", "name"])
    ranked = ranked.withColumn("cum", F.col("below") + F.sum("c").over(running))
    pos = (F.col("n") - 1) * F.col("q")
    out = ranked.groupBy("column_name", "name", "q", "n").agg(
        F.max(F.when((F.col("cum") - F.col("c") <= F.floor(pos)) & (F.floor(pos) < F.col("cum")),
                     F.col("v"))).alias("vlo"),
        F.max(F.when((F.col("cum") - F.col("c") <= F.ceil(pos)) & (F.ceil(pos) < F.col("cum")),
                     F.col("v"))).alias("vhi"))
    lo, hi = F.floor(pos), F.ceil(pos)
    value = F.when(lo == hi, F.col("vlo")).otherwise((hi - pos) * F.col("vlo") + (pos - lo) * F.col("vhi"))
    rows = {(r["column_name"], r["name"]): r for r in out.select(
        "column_name", "name", "n", value.alias("x"), "vlo", "vhi").collect()}
    missing = []
    for c in wide:
        vals = []
        for name in names:
            got = rows.get((c, name))
            if got is None or got["vlo"] is None or got["vhi"] is None:
                missing.append(c)
                break
            vals.append(got["x"])
        else:
            result.append((c, sketches[c].n, *vals))
    if missing:
        exact = column_quantiles(df, sorted(set(missing)), probs).collect()
        result += [(e["column_name"], int(e["n"]), *[e[nm] for nm in names]) for e in exact]
    return spark.createDataFrame(result, schema)
