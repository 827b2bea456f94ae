from pyspark.sql import functions as F

from staylens.plans import price_summaries as ps
from tests.oracle import assert_matches_sql


def test_district_room_price_summary_matches_sql(spark, sf001):
    assert_matches_sql(ps.district_room_price_summary(spark, sf001),
                       ps.DISTRICT_ROOM_PRICE_SUMMARY_SQL, sf001)


def test_district_room_price_summary_on_odd_rows(spark, odd):
    assert_matches_sql(ps.district_room_price_summary(spark, odd),
                       ps.DISTRICT_ROOM_PRICE_SUMMARY_SQL, odd)


def test_replicated_summary_is_four_copies(spark, sf001):
    one = ps.district_room_price_summary(spark, sf001)
    four = ps.replicated_price_summary(spark, sf001)
    joined = four.alias("f").join(one.alias("o"), ["neighbourhood_cleansed", "room_type"])
    assert joined.count() == one.count() == four.count()
    assert joined.filter(F.col("f.listings") != 4 * F.col("o.listings")).count() == 0
    assert joined.filter(F.abs(F.col("f.median_price") - F.col("o.median_price")) > 1e-9).count() == 0
    assert_matches_sql(four, ps.REPLICATED_GROUPBY_BENCHMARK_SQL, sf001)


def test_district_price_premium_matches_sql(spark, sf001):
    assert_matches_sql(ps.district_price_premium(spark, sf001), ps.DISTRICT_PRICE_PREMIUM_SQL, sf001)


def test_monthly_index_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches_sql(ps.monthly_district_price_index(spark, folder),
                           ps.MONTHLY_DISTRICT_PRICE_INDEX_SQL, folder)


def test_approx_quantiles_within_rank_error(spark, sf001):
    import pandas as pd
    from tests.oracle import duckdb_result
    approx = ps.approx_district_price_quantiles(spark, sf001).toPandas().set_index("neighbourhood_cleansed")
    exact = duckdb_result(f"""SELECT neighbourhood_cleansed AS d, list(v ORDER BY v) AS vs
        FROM (SELECT neighbourhood_cleansed, {ps.PRICE_VALUE_SQL} AS v FROM listings_raw)
        WHERE v > 0 AND neighbourhood_cleansed IS NOT NULL GROUP BY 1""", sf001)
    for d, vs in zip(exact["d"], exact["vs"]):
        vs = list(vs)
        n = len(vs)
        assert approx.loc[d, "listings"] == n
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = approx.loc[d, col]
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, (d, col, v)
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1), (d, col)
    assert not pd.isna(approx["p50"]).any()


def test_approx_distinct_hosts(spark, sf001):
    from tests.oracle import duckdb_result
    approx = ps.approx_distinct_hosts(spark, sf001).toPandas().set_index("neighbourhood_cleansed")
    exact = duckdb_result("""SELECT neighbourhood_cleansed AS d, count(*) AS r, count(DISTINCT host_id) AS h,
        count(DISTINCT id) AS l FROM listings_raw WHERE neighbourhood_cleansed IS NOT NULL GROUP BY 1""", sf001)
    assert len(exact) == len(approx)
    for d, r, h, l in exact.itertuples(index=False):
        assert approx.loc[d, "rows"] == r
        assert abs(approx.loc[d, "hosts"] - h) <= max(0.05 * h, 2)
        assert abs(approx.loc[d, "listings"] - l) <= max(0.05 * l, 2)


def test_host_portfolio_gap_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches_sql(ps.host_portfolio_price_gap(spark, folder), ps.HOST_PORTFOLIO_PRICE_GAP_SQL, folder)


def test_rule_violations_agree_with_counts(spark, odd):
    from staylens.plans import data_quality as dq
    counts = {r["rule"]: r["failing_rows"] for r in dq.validate_listing_fields(spark, odd).collect()}
    viol = dq.listing_rule_violations(spark, odd).select(F.explode("broken_rules").alias("rule"))
    got = {r["rule"]: r["count"] for r in viol.groupBy("rule").count().collect()}
    assert got == {k: v for k, v in counts.items() if v > 0}


def test_supply_change_against_pandas(spark, odd):
    import pandas as pd
    got = ps.district_month_supply_change(spark, odd).toPandas()
    raw = spark.read.parquet(f"{odd}/listings_raw.parquet").select(
        "id", "neighbourhood_cleansed", "last_scraped", "scrape_id").toPandas()
    raw["month"] = pd.to_datetime(raw.last_scraped, format="%Y-%m-%d", errors="coerce").dt.to_period("M")
    raw = raw.dropna(subset=["month", "neighbourhood_cleansed"])
    raw = raw.sort_values("scrape_id").groupby(["id", "month"]).tail(1)
    pres = {(r.id, r.month): r.neighbourhood_cleansed for r in raw.itertuples()}
    months = sorted(raw.month.unique())
    exp = {}
    for (i, m), d in pres.items():
        e = exp.setdefault((d, m), [0, 0, 0])
        e[0] += 1
        if (i, m - 1) not in pres:
            e[1] += 1
    for (i, m), d in pres.items():
        if m != months[-1] and (i, m + 1) not in pres:
            exp.setdefault((d, m + 1), [0, 0, 0])[2] += 1
    def plain(v):
        return None if pd.isna(v) else int(v)
    rows = {(r.neighbourhood_cleansed, pd.Period(r.month, "M")): (plain(r.listings), plain(r.entering), plain(r.leaving))
            for r in got.itertuples()}
    assert set(rows) == set(exp)
    for k, (n, ent, lv) in exp.items():
        first = k[1] == months[0]
        assert rows[k] == (n, None if first else ent, None if first else lv), k
