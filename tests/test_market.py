"""Comparable listings against all pairs, histories merged in any order, and the backtest's view of time."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from staylens.functions.geo import CITY_BOX
from staylens.functions.parsing import parse_price
from staylens.models.boosting import BoostedTrees, Preset
from staylens.operators.history import dated_records, merge_history, versions
from staylens.plans.backtest import backtest
from staylens.plans.market import (
    CURRENT, LISTING_HISTORY_SQL, comparable_listing_prices, comparable_prices, listing_history,
)
from staylens.operators.state import latest_rows
from staylens.sources.tables import listings_raw
from tests.oracle import assert_matches_sql


def metres(a, b) -> int:
    lat1, lon1, lat2, lon2 = map(math.radians, (a.latitude, a.longitude, b.latitude, b.longitude))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(min(1, math.sqrt(h))) + 0.5)


def expected(rows) -> dict:
    out = {}
    for a in rows:
        near = sorted((metres(a, b), b.id, b.price) for b in rows
                      if b.id != a.id and (b.room_type, b.accommodates) == (a.room_type, a.accommodates))[:10]
        prices = sorted(p for *_, p in near)
        n = len(prices)
        median = (prices[(n - 1) // 2] + prices[n // 2]) / 2 if n else None
        out[a.id] = (a.price, n, median, near[-1][0] if n else None)
    return out


def result(df) -> dict:
    return {r.id: (r.price, r.comparables, r.median_price, r.farthest_m) for r in df.collect()}


def test_comparables_match_all_pairs(spark, sf001, odd):
    lon0, lon1, lat0, lat1 = CITY_BOX
    for folder in (sf001, odd):
        rows = latest_rows(listings_raw(spark, folder, list(CURRENT)), columns=CURRENT).withColumn("price", parse_price("price"))
        rows = [r for r in rows.collect() if r.price and r.price > 0 and lon0 <= r.longitude <= lon1 and lat0 <= r.latitude <= lat1]
        assert len(rows) > 100 and result(comparable_listing_prices(spark, folder)) == expected(rows)


def test_comparables_in_crowds_and_far_away(spark):
    rng = random.Random(2)
    # made-up listings: forty at one spot, a dense street, remote ones in the corners, and a type of its own
    spots = [(51.5, -0.1)] * 40 + [(51.5 + rng.random() / 2000, -0.1 + rng.random() / 2000) for _ in range(150)]
    spots += [(51.25, -0.55), (51.70, 0.3), (51.6999, -0.5499)] + [(51.25 + 0.45 * rng.random(), -0.55 + 0.85 * rng.random()) for _ in range(60)]
    rows = [(i * 7 % 1009, float(rng.randrange(20, 400)), "Private room", 2, lat, lon) for i, (lat, lon) in enumerate(spots)]
    rows += [(5000, 50.0, "Shared room", 1, 51.5, 0.0), (5001, 60.0, "Hotel room", 1, 51.5, 0.0), (5002, 70.0, "Hotel room", 1, 51.3, 0.2)]
    frame = spark.createDataFrame(rows, "id long, price double, room_type string, accommodates long, latitude double, longitude double")
    assert result(comparable_prices(frame)) == expected(frame.collect())
    assert comparable_prices(frame.where("id < 0")).count() == 0


def test_history_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches_sql(listing_history(spark, folder), LISTING_HISTORY_SQL, folder)


def test_batches_merge_in_any_order(spark, sf0001, scratch):
    raw = listings_raw(spark, sf0001)
    batches = [r[0] for r in raw.select("scrape_id").distinct().orderBy("scrape_id").limit(4).collect()]
    want = sorted(versions(dated_records(raw.where(F.col("scrape_id").isin(batches)))).collect(), key=str)
    for name, order in (("late", [2, 0, 3, 1]), ("again", [0, 1, 1, 2, 0, 3])):
        for i in order:
            history = merge_history(spark, raw.where(F.col("scrape_id") == batches[i]), os.path.join(scratch, name))
        assert sorted(history.collect(), key=str) == want and len(want) > 10


def test_later_rows_do_not_change_earlier_quarters(spark, sf001):
    raw = listings_raw(spark, sf001)
    small = lambda label: BoostedTrees(labelCol=label, preset=Preset(rounds=5, leaves=8, least_rows=20))
    every = backtest(raw, estimator=small).collect()
    assert [str(r.quarter) for r in every] == ["2024-04-01", "2024-07-01", "2024-10-01"][:len(every)] and len(every) > 1
    assert all(0 <= r.mae <= r.rmse and r.test_rows > 0 for r in every)
    assert [a.train_rows < b.train_rows for a, b in zip(every, every[1:])] == [True] * (len(every) - 1)
    assert backtest(raw.where("last_scraped < '2024-07-01'"), estimator=small).collect() == every[:1]
