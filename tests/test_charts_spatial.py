import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from staylens.plans import charts, spatial
from staylens.plans.artifacts import clean_table
from tests.oracle import assert_matches_sql


def test_chart_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches_sql(charts.price_histogram(spark, folder), charts.PRICE_HISTOGRAM_SQL, folder)
        assert_matches_sql(charts.availability_by_month(spark, folder), charts.AVAILABILITY_BY_MONTH_SQL, folder)
        assert_matches_sql(charts.price_kde_curve(spark, folder), charts.PRICE_KDE_CURVE_SQL, folder, rel=1e-7)


def test_correlation_matrix(spark, sf001):
    got = charts.correlation_matrix(spark, sf001).toPandas()
    assert len(got) == 36
    clean, _ = clean_table(spark, sf001)
    pdf = clean.select(*charts.CORRELATION_COLUMNS).toPandas().astype(float)
    exp = pdf.corr(method="pearson", min_periods=2)
    for r in got.itertuples():
        e = exp.loc[r.column_a, r.column_b]
        assert (pd.isna(e) and pd.isna(r.correlation)) or abs(e - r.correlation) < 1e-9
    diag = got[got.column_a == got.column_b]
    assert (diag.correlation.dropna() == 1.0).all()


def test_pearson_edge_cases(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 2.0, 5.0), (3.0, 3.5, 5.0), (None, 9.0, 5.0)],
                               "a double, b double, c double")
    got = {(r.column_a, r.column_b): r for r in charts.pearson_pairs(df, ("a", "b", "c")).collect()}
    assert abs(got[("a", "b")].correlation - 0.993399) < 1e-6 and got[("a", "b")].pairs == 3
    assert got[("a", "c")].correlation is None and got[("c", "c")].correlation is None


def test_host_concentration(spark, sf001):
    got = charts.host_concentration(spark, sf001).toPandas()
    clean, _ = clean_table(spark, sf001)
    pdf = clean.select("host_id").toPandas().dropna()
    vc = pdf.host_id.value_counts().reset_index()
    vc.columns = ["host_id", "n"]
    vc = vc.sort_values(["n", "host_id"], ascending=[False, True]).head(20)
    assert list(got.host_id) == list(vc.host_id) and list(got["rank"]) == list(range(1, 21))
    assert np.allclose(got.cumulative_pct, vc.n.cumsum() / len(pdf) * 100)
    assert (got.label == "H" + got.host_id.astype(str)).all()


def test_review_heatmap_and_capacity(spark, sf001):
    grid = charts.review_month_weekday_counts(spark, sf001).toPandas()
    assert len(grid) == 84
    clean, _ = clean_table(spark, sf001)
    assert grid.reviews.sum() == clean.filter(F.col("last_review").isNotNull()).count()
    cap = charts.capacity_price_counts(spark, sf001)
    kept = clean.filter(F.col("accommodates").isNotNull() & F.col("price").isNotNull()).count()
    assert cap.agg(F.sum("points")).first()[0] == kept


def test_word_counts_rules(spark):
    # made-up amenity lists for the test
    rows = [('["Wifi", "Dishes and silverware", "2 Beds", "Bed linens"]',),
            ('["Wifi", "Host\'s grill", "Glass", "Wine glass"]',), ('["Glasses"]',), (None,)]
    df = spark.createDataFrame(rows, "amenities string")
    from staylens.operators.text import word_counts
    got = {r.word: r["count"] for r in word_counts(df, stop_words=frozenset({"and"})).collect()}
    assert got["wifi"] == 2 and got["bed"] == 2 and "beds" not in got
    assert got["host"] == 1 and "2" not in got and "and" not in got
    assert got["glass"] == 2 and got["glasses"] == 1


def test_hexbin_matches_brute_force(spark, sf001):
    got = spatial.hexbin_mean_price(spark, sf001).toPandas()
    clean, _ = clean_table(spark, sf001)
    pdf = clean.select("longitude", "latitude", "price").toPandas().dropna()
    x = 6378137.0 * np.radians(pdf.longitude.to_numpy())
    y = 6378137.0 * np.log(np.tan(np.pi / 4 + np.radians(pdf.latitude.to_numpy()) / 2))
    pad = 1e-9 * (x.max() - x.min())
    x0, x1 = x.min() - pad, x.max() + pad
    sx, sy = (x1 - x0) / 80, (y.max() - y.min()) / 46
    u, v = (x - x0) / sx, (y - y.min()) / sy
    centres = [(("A", float(i), float(j))) for i in range(82) for j in range(48)] + \
              [(("B", i + 0.5, j + 0.5)) for i in range(81) for j in range(47)]
    cu = np.array([c[1] for c in centres]); cv = np.array([c[2] for c in centres])
    d = (u[:, None] - cu[None, :]) ** 2 + 3 * (v[:, None] - cv[None, :]) ** 2
    pick = d.argmin(axis=1)
    pdf["cell"] = [centres[k] for k in pick]
    exp = pdf.groupby("cell").price.agg(["count", "mean"])
    exp = exp[exp["count"] >= 4]
    got_d = {(r.lattice, r.cell_u, r.cell_v): (r.points, r.mean_price) for r in got.itertuples()}
    assert len(got_d) == len(exp)
    for cell, row in exp.iterrows():
        assert got_d[cell][0] == row["count"] and abs(got_d[cell][1] - row["mean"]) < 1e-9


def test_density_grid_exact_and_binned(spark, sf001):
    pts = spatial.box_points(spark, sf001)
    exact = spatial.density_grid(spark, pts).orderBy("ix", "iy").toPandas()
    assert len(exact) == 40000
    p = pts.toPandas()
    n = len(p)
    cov = np.cov(np.vstack([p.x, p.y])) * (0.4 * n ** (-1 / 6)) ** 2
    inv = np.linalg.inv(cov)
    for k in (0, 12345, 20100, 39999):
        gx, gy = exact.longitude[k], exact.latitude[k]
        d = np.vstack([gx - p.x, gy - p.y])
        q = np.einsum("ij,ik,kj->j", d, inv, d)
        dens = np.exp(-0.5 * q).sum() / (n * 2 * np.pi * np.sqrt(np.linalg.det(cov)))
        assert abs(exact.density[k] - dens) <= 1e-9 * max(dens, 1e-300) + 1e-12
    dx = exact.longitude.unique(); dy = exact.latitude.unique()
    integral = exact.density.sum() * (dx[1] - dx[0]) * (dy[1] - dy[0])
    assert abs(integral - 1) < 0.02
    binned = spatial.binned_density_grid(spark, pts).orderBy("ix", "iy").toPandas()
    assert (binned[["ix", "iy"]].to_numpy() == exact[["ix", "iy"]].to_numpy()).all()
    assert np.abs(binned.density - exact.density).max() <= 0.01 * exact.density.max()
    levels = spatial.contour_levels(spark.createDataFrame(exact)).orderBy("level_index").toPandas()
    assert list(levels.level_index) == list(range(1, 61))
    assert (np.diff(levels.level) >= 0).all() and levels.level.iloc[-1] == exact.density.max()
    srt = np.sort(exact.density.to_numpy())[::-1]
    c = np.cumsum(srt) / srt.sum()
    for i, pv in enumerate(np.linspace(0.05, 1, 60)):
        assert levels.level.iloc[i] == srt[np.argmax(c >= 1 - pv)]


def test_more_chart_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches_sql(charts.host_concentration(spark, folder), charts.HOST_CONCENTRATION_SQL, folder)
        assert_matches_sql(charts.review_month_weekday_counts(spark, folder),
                           charts.REVIEW_MONTH_WEEKDAY_COUNTS_SQL, folder)
        assert_matches_sql(charts.capacity_price_counts(spark, folder), charts.CAPACITY_PRICE_COUNTS_SQL, folder)
        assert_matches_sql(charts.correlation_matrix(spark, folder), charts.CORRELATION_MATRIX_SQL, folder)
        assert_matches_sql(charts.price_box_by_room_type(spark, folder), charts.PRICE_BOX_BY_ROOM_TYPE_SQL, folder)


def test_hexbin_single_row_of_points(spark):
    # made-up listing points on one latitude for the test
    df = spark.createDataFrame([(0.01 * i, 51.5, 100.0 + i) for i in range(12)],
                               "longitude double, latitude double, price double")
    cells = spatial.hexbin_cells(df, "longitude", "latitude", "price", min_points=1)
    assert cells.agg(F.sum("points")).first()[0] == 12


def test_density_grid_matches_sql(spark, sf0001, sf001):
    for folder in (sf0001, sf001):
        assert_matches_sql(spatial.spatial_density_grid(spark, folder), spatial.SPATIAL_DENSITY_GRID_SQL, folder, rel=1e-8)
