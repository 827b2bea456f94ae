import datetime

from pyspark.sql import functions as F

from staylens.operators.features import fit_cleaning, kept_rows


def test_edge_cases_of_fit(spark):
    # made-up listing rows for the test: a zero capacity, a 'nan' price, an 'N/A' flag
    rows = [(1, "$80.00", 0, None, "1.5 baths", "t", "A"), (2, "$100.00", 2, 4.0, "Half-bath", "N/A", "A"),
            (3, "nan", 2, 5.0, None, "f", "B"), (4, "$1,200.00", 4, None, "0 shared baths", None, None)]
    raw = spark.createDataFrame(rows, "id bigint, price string, accommodates bigint, review_scores_rating double,"
                                      " bathrooms_text string, host_is_superhost string, room_type string")
    raw = raw.withColumns({"last_review": F.lit(None).cast("string"), "property_type": F.lit("x"),
                           "neighbourhood_cleansed": F.lit("d")})
    kept = kept_rows(raw)
    assert kept.count() == 3
    state = fit_cleaning(kept, datetime.date(2025, 1, 1))
    assert state.review_medians["review_scores_rating"] == 4.0
    assert state.levels["host_is_superhost"] == ["t"]
    assert state.levels["room_type"] == ["A"]
    got = {r["id"]: r["bathrooms"] for r in kept.collect()}
    assert got == {1: 1.5, 2: None, 4: 0.0}
