import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens.operators.joins import per_slot
from staylens.operators.quantiles import column_quantiles, grouped_quantiles


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(0, 5, 400), rng.integers(0, 30, 400))]
    rows += [(9, 7.0), (8, None), (8, 2.0), (8, 2.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = {"p01": 0.01, "q1": 0.25, "med": 0.5, "p99": 0.99}
    got = {r["g"]: r for r in grouped_quantiles(df, ["g"], "v", probs).collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["n"] == len(vals)
        for name, q in probs.items():
            assert abs(got[g][name] - np.quantile(vals, q)) < 1e-9


def test_median_of_one_two_four_ten(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "v double")
    assert column_quantiles(df, ["v"], {"m": 0.5}).first()["m"] == 3.0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=40), st.floats(0, 1))
def test_quantile_property(spark, values, q):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = grouped_quantiles(df, [], "v", {"x": q}).first()["x"]
    assert abs(got - np.quantile(np.array(values, dtype=float), q)) < 1e-9


def test_refined_quantiles_are_exact(spark):
    from staylens.operators.quantiles import refined_column_quantiles
    rng = np.random.default_rng(11)
    a = rng.normal(size=3000)
    b = rng.integers(0, 4, 3000).astype(float)
    rows = [(float(x), float(y)) for x, y in zip(a, b)] + [(None, None)]
    df = spark.createDataFrame(rows, "a double, b double").withColumn("c", F.col("b") > 1)
    got = {r["column_name"]: r for r in refined_column_quantiles(
        df, ["a", "b", "c"], {"m": 0.5, "p1": 0.01, "p99": 0.99}, accuracy=200).collect()}
    for name, vals in (("a", a), ("b", b), ("c", (b > 1).astype(float))):
        for key, q in (("m", 0.5), ("p1", 0.01), ("p99", 0.99)):
            assert abs(got[name][key] - np.quantile(vals, q)) < 1e-12, (name, key)
        assert got[name]["n"] == 3000


def test_strict_and_lenient_parsing(spark):
    from pyspark.errors import PySparkException
    from staylens.functions.parsing import parse_iso_date, parse_price
    # made-up price and date texts for the test
    df = spark.createDataFrame([("$1,200.00", "2025-01-03"), ("nan", None), (None, "2025-02-30")], "p string, d string")
    assert [r[0] for r in df.select(parse_price("p")).collect()] == [1200.0, None, None]
    assert [r[0] for r in df.select(parse_price("p", strict=True)).collect()] == [1200.0, None, None]
    bad = spark.createDataFrame([("£85",)], "p string")
    assert bad.select(parse_price("p")).first()[0] is None
    with pytest.raises(PySparkException):
        bad.select(parse_price("p", strict=True)).collect()
    assert df.select(parse_iso_date("d")).collect()[2][0] is None
    with pytest.raises(PySparkException):
        df.select(parse_iso_date("d", strict=True)).collect()


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=60), st.integers(1, 12))
def test_histogram_property(spark, values, bins):
    from staylens.operators.histogram import equal_width_histogram
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = equal_width_histogram(spark, df, "v", bins).orderBy("bin").collect()
    assert [r["bin"] for r in rows] == list(range(1, bins + 1))
    assert sum(r["count"] for r in rows) == len(values)
    lo, hi = min(values), max(values)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    expect = [0] * bins
    for v in values:
        expect[min(int(np.floor((v - lo) / width)) + 1, bins) - 1] += 1
    assert [r["count"] for r in rows] == expect


def test_partial_sums_stay_bounded(spark):
    slots = spark.sparkContext.defaultParallelism
    assert per_slot(spark.range(0, 5000, 1, 500)).rdd.getNumPartitions() == 4 * slots
    assert per_slot(spark.range(0, 50, 1, 1)).rdd.getNumPartitions() == slots
