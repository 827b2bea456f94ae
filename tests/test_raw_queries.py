import pytest
import pandas as pd
from pyspark.sql import functions as F

from staylens.plans import dashboard, data_quality, demand
from tests.oracle import assert_matches_sql, duckdb_result

SQL_CASES = [
    (data_quality.validate_listing_fields, data_quality.VALIDATE_LISTING_FIELDS_SQL),
    (data_quality.dedupe_listing_deliveries, data_quality.DEDUPE_LISTING_DELIVERIES_SQL),
    (data_quality.category_frequencies, data_quality.CATEGORY_FREQUENCIES_SQL),
    (dashboard.dashboard_facet_values, dashboard.DASHBOARD_FACET_VALUES_SQL),
    (dashboard.dashboard_kpis, dashboard.DASHBOARD_KPIS_SQL),
    (dashboard.dashboard_price_histogram, dashboard.DASHBOARD_PRICE_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_query_matches_sql(spark, sf001, odd, query, sql):
    for folder in (sf001, odd):
        assert_matches_sql(query(spark, folder), sql, folder)


def test_profile_counts(spark, odd):
    prof = data_quality.profile_listings(spark, odd).toPandas().set_index("column_name")
    exp = duckdb_result("SELECT count(*) AS n, count(price) AS p, sum(length(price)) AS c, "
                        "count(bathrooms) AS b FROM listings_raw", odd).iloc[0]
    assert (prof["rows"] == exp["n"]).all()
    assert prof.loc["price", "non_null"] == exp["p"]
    assert prof.loc["price", "total_chars"] == exp["c"]
    assert prof.loc["price", "data_type"] == "string"
    assert prof.loc["id", "data_type"] == "bigint"
    assert prof.loc["bathrooms", "non_null"] == exp["b"]
    assert prof["total_chars"].isna().sum() == (prof["data_type"] != "string").sum()


def test_schema_reports(spark, sf001):
    kept = data_quality.remaining_columns(spark, sf001).toPandas()
    assert "name" not in set(kept["column_name"]) and "scrape_id" not in set(kept["column_name"])
    assert list(kept["position"]) == list(range(1, len(kept) + 1))
    assert kept["column_name"].iloc[0] == "id"
    m = data_quality.match_columns_by_pattern(spark, sf001).toPandas()
    assert set(m["column_name"]) == {"review_scores_rating", "review_scores_accuracy",
                                     "review_scores_cleanliness", "review_scores_location",
                                     "review_scores_value"}
    assert data_quality.match_columns_by_pattern(spark, sf001, "no_such").count() == 0


def test_dedupe_copies_sum(spark, odd):
    copies = data_quality.dedupe_listing_deliveries(spark, odd)
    total = spark.read.parquet(f"{odd}/listings_raw.parquet").count()
    assert copies.agg(F.sum("copies")).first()[0] == total


def test_kpis_selection_laws(spark, sf001):
    rows = dashboard.dashboard_rows(spark, sf001)
    all_rows = dashboard.kpis(rows, dashboard.Selection()).first()
    assert all_rows["rows_selected"] == all_rows["rows_total"]
    one = dashboard.kpis(rows, dashboard.Selection(room_types=("Private room",))).first()
    two = dashboard.kpis(rows, dashboard.Selection(room_types=("Private room", "Shared room"))).first()
    assert one["rows_selected"] <= two["rows_selected"] <= all_rows["rows_total"]
    exp = duckdb_result("SELECT count(*) FROM listings_raw WHERE room_type = 'Private room'", sf001).iloc[0, 0]
    assert one["rows_selected"] == exp


def test_histogram_constant_and_two_bins(spark):
    from staylens.operators.histogram import equal_width_histogram
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    assert [r["count"] for r in equal_width_histogram(spark, df, "v", 2).orderBy("bin").collect()] == [2, 3]
    same = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = equal_width_histogram(spark, same, "v", 2).orderBy("bin").collect()
    assert [(r["lower"], r["upper"], r["count"]) for r in rows] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_profile_of_empty_table(spark):
    df = spark.createDataFrame([], "a string, b bigint")
    rows = {r["column_name"]: r for r in data_quality.profile_table(df).collect()}
    assert rows["a"]["rows"] == 0 and rows["a"]["total_chars"] == 0 and rows["b"]["total_chars"] is None


def test_write_deduplicated_and_failing_rows(spark, odd, scratch):
    import os
    raw = spark.read.parquet(f"{odd}/listings_raw.parquet")
    data_quality.write_deduplicated(spark, odd, os.path.join(scratch, "dedup"))
    dedup = spark.read.parquet(os.path.join(scratch, "dedup"))
    assert dedup.columns == raw.columns
    assert dedup.count() == raw.select("id", "scrape_id").distinct().count()
    data_quality.write_failing_rows(spark, odd, os.path.join(scratch, "failing"))
    failing = spark.read.parquet(os.path.join(scratch, "failing"))
    assert "broken_rules" in failing.columns and failing.filter(F.size("broken_rules") == 0).count() == 0


def test_occupancy_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches_sql(demand.district_occupancy_proxy(spark, folder), demand.DISTRICT_OCCUPANCY_PROXY_SQL, folder)


def test_selection_panels_follow_the_selection(spark, odd):
    chosen = dashboard.Selection(months=("June",), room_types=("Private room",))
    got = dashboard.dashboard_selection_panels(spark, odd, chosen).toPandas()
    rows = spark.read.parquet(f"{odd}/listings_raw.parquet").filter("room_type = 'Private room' AND last_scraped LIKE '2024-06-__'").toPandas()
    price = pd.to_numeric(rows.price.str.replace("[$,]", "", regex=True), errors="coerce")
    value = lambda panel, measure: got[(got.panel == panel) & (got.measure == measure)].value
    assert value("room_type_price", "median").tolist() == [price.median()]
    assert value("room_type_price", "listings").sum() == value("capacity_price", "listings").sum() == price.count()
    assert len(value("availability", "median")) == 12 and value("availability", "median").dropna().tolist() == [rows.availability_365.median()]
