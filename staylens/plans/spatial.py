"""Spatial tables: hexagonal price map, kernel density of locations and its contour levels.

Only range statistics (min, max, means, covariance) reach the driver. The exact density sums
per-partition partial grids computed with numpy inside ``mapInPandas`` and adds them with one
aggregate; the binned variant groups points into small cells first, so its cost stops growing
with the row count.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.geo import CITY_BOX, in_box, mercator_x, mercator_y
from staylens.operators.joins import per_slot
from staylens.plans.artifacts import clean_table
from staylens.plans.clean_table import CLEAN_ROWS_SQL

GRID = 200
LEVELS = 60
MASS_FLOOR = 0.05


def hexbin_cells(df: DataFrame, lon: str, lat: str, value: str, nx: int = 80,
                 reduce=F.avg, min_points: int = 4) -> DataFrame:
    """Hexagonal cells over Web Mercator coordinates, ``nx`` across, reduced per cell.

    Two offset lattices: A centres at integer (u, v), B at half-integers; a point joins A when
    its distance du² + 3dv² to A is strictly below that to B. ``reduce`` is any aggregate of
    the value column (mean by default). Cells with fewer than ``min_points`` are dropped.
    """
    pts = df.filter(F.col(lon).isNotNull() & F.col(lat).isNotNull() & F.col(value).isNotNull()) \
        .select(mercator_x(lon).alias("x"), mercator_y(lat).alias("y"), F.col(value).alias("v"))
    ext = pts.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"),
                  F.max("y").alias("y1")).first()
    if ext["x0"] is None:
        return df.sparkSession.createDataFrame(
            [], "lattice string, cell_u double, cell_v double, points bigint, mean_price double")
    ny = int(nx / math.sqrt(3))
    pad = 1e-9 * (ext["x1"] - ext["x0"])
    x0, x1 = ext["x0"] - pad, ext["x1"] + pad
    sx, sy = (x1 - x0) / nx, (ext["y1"] - ext["y0"]) / ny
    # a single longitude or latitude has no span to divide; any positive cell size puts every
    # point on the same row or column
    sx, sy = sx or 1.0, sy or 1.0
    u = (F.col("x") - F.lit(x0)) / F.lit(sx)
    v = (F.col("y") - F.lit(ext["y0"])) / F.lit(sy)
    cells = pts.select(u.alias("u"), v.alias("v_"), "v")
    au, av = F.bround("u", 0), F.bround("v_", 0)
    bu, bv = F.floor("u") + 0.5, F.floor("v_") + 0.5
    da = F.pow(F.col("u") - au, 2) + 3.0 * F.pow(F.col("v_") - av, 2)
    db = F.pow(F.col("u") - bu, 2) + 3.0 * F.pow(F.col("v_") - bv, 2)
    in_a = da < db
    keyed = cells.select(F.when(in_a, F.lit("A")).otherwise(F.lit("B")).alias("lattice"),
                         F.when(in_a, au).otherwise(bu).cast("double").alias("cell_u"),
                         F.when(in_a, av).otherwise(bv).cast("double").alias("cell_v"), "v")
    out = keyed.groupBy("lattice", "cell_u", "cell_v").agg(
        F.count(F.lit(1)).alias("points"), reduce("v").alias("mean_price"))
    return out.filter(F.col("points") >= min_points)


def hexbin_mean_price(spark: SparkSession, folder: str) -> DataFrame:
    """Mean clean price per hexagon, 80 across, cells with at least four listings."""
    clean, _ = clean_table(spark, folder)
    return hexbin_cells(clean, "longitude", "latitude", "price")


def _kernel_setup(pts: DataFrame, bw_adjust: float):
    st = pts.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("x0"), F.max("x").alias("x1"),
                 F.min("y").alias("y0"), F.max("y").alias("y1"), F.var_samp("x").alias("vx"),
                 F.var_samp("y").alias("vy"), F.covar_samp("x", "y").alias("cxy")).first()
    n = st["n"]
    if n is None or n < 3:
        return None
    factor = (bw_adjust * n ** (-1.0 / 6.0)) ** 2
    k = np.array([[st["vx"], st["cxy"]], [st["cxy"], st["vy"]]]) * factor
    if np.linalg.det(k) <= 0:
        return None
    gx = np.linspace(st["x0"] - 3 * math.sqrt(k[0, 0]), st["x1"] + 3 * math.sqrt(k[0, 0]), GRID)
    gy = np.linspace(st["y0"] - 3 * math.sqrt(k[1, 1]), st["y1"] + 3 * math.sqrt(k[1, 1]), GRID)
    return n, k, gx, gy


def _grid_frame(spark: SparkSession, gx, gy) -> DataFrame:
    """The 200 x 200 grid: indices from ``range`` and coordinates looked up in the axes."""
    xs = F.array(*[F.lit(float(v)) for v in gx])
    ys = F.array(*[F.lit(float(v)) for v in gy])
    idx = spark.range(GRID * GRID).select((F.col("id") / GRID).cast("int").alias("i"),
                                          (F.col("id") % GRID).cast("int").alias("j"))
    return idx.select((F.col("i") + 1).alias("ix"), (F.col("j") + 1).alias("iy"),
                      F.element_at(xs, F.col("i") + 1).alias("longitude"),
                      F.element_at(ys, F.col("j") + 1).alias("latitude"))


def _partial_grids(k: np.ndarray, gx: np.ndarray, gy: np.ndarray, chunk: int = 64):
    """mapInPandas function: sum of weighted kernels of each batch's points on the grid."""
    inv = np.linalg.inv(k)
    a, b, c = inv[0, 0], inv[0, 1], inv[1, 1]

    def run(batches):
        acc = np.zeros((GRID, GRID))
        for pdf in batches:
            xs, ys = pdf["x"].to_numpy(float), pdf["y"].to_numpy(float)
            ws = pdf["w"].to_numpy(float) if "w" in pdf else np.ones(len(xs))
            for s in range(0, len(xs), chunk):
                dx = gx[None, :] - xs[s:s + chunk, None]
                dy = gy[None, :] - ys[s:s + chunk, None]
                q = (a * dx * dx)[:, :, None] + (2 * b * dx)[:, :, None] * dy[:, None, :] \
                    + (c * dy * dy)[:, None, :]
                acc += np.einsum("p,pij->ij", ws[s:s + chunk], np.exp(-0.5 * q))
        ix, iy = np.meshgrid(np.arange(1, GRID + 1), np.arange(1, GRID + 1), indexing="ij")
        yield pd.DataFrame({"ix": ix.ravel().astype("int32"), "iy": iy.ravel().astype("int32"),
                            "s": acc.ravel()})
    return run


def density_grid(spark: SparkSession, pts: DataFrame, bw_adjust: float = 0.4) -> DataFrame:
    """Exact bivariate Gaussian KDE of points (x, y) on the 200 x 200 grid."""
    setup = _kernel_setup(pts, bw_adjust)
    if setup is None:
        return spark.createDataFrame([], "ix int, iy int, longitude double, latitude double, density double")
    n, k, gx, gy = setup
    norm = 1.0 / (n * 2 * math.pi * math.sqrt(np.linalg.det(k)))
    parts = per_slot(pts).mapInPandas(_partial_grids(k, gx, gy), "ix int, iy int, s double")
    sums = parts.groupBy("ix", "iy").agg((F.sum("s") * F.lit(norm)).alias("density"))
    return _grid_frame(spark, gx, gy).join(sums, ["ix", "iy"], "left").select(
        "ix", "iy", "longitude", "latitude", F.coalesce("density", F.lit(0.0)).alias("density"))


def box_points(spark: SparkSession, folder: str, box: tuple = CITY_BOX) -> DataFrame:
    clean, _ = clean_table(spark, folder)
    return clean.filter(in_box("longitude", "latitude", box)).select(
        F.col("longitude").alias("x"), F.col("latitude").alias("y"))


def spatial_density_grid(spark: SparkSession, folder: str, bw_adjust: float = 0.4) -> DataFrame:
    """Kernel density of listing locations inside the city box on a 200 x 200 grid."""
    return density_grid(spark, box_points(spark, folder), bw_adjust)


def binned_density_grid(spark: SparkSession, pts: DataFrame, bw_adjust: float = 0.4,
                        cells_per_sigma: int = 5, reach: float = 6.0) -> DataFrame:
    """The same grid from binned points, for very large row counts.

    Points are grouped into cells of a fifth of the kernel's deviation per axis and each cell
    is replaced by its centroid and count (first moments kept, so binning error is second
    order). Each centroid then adds its kernel to the grid points within ``reach`` deviations
    per axis, generated as rows and summed per grid point; beyond that box the kernel is below
    exp(-reach²/2) of its peak. Work is cells x window, independent of the number of points.
    """
    setup = _kernel_setup(pts, bw_adjust)
    if setup is None:
        return spark.createDataFrame([], "ix int, iy int, longitude double, latitude double, density double")
    n, k, gx, gy = setup
    inv = np.linalg.inv(k)
    a, b, c = inv[0, 0], inv[0, 1], inv[1, 1]
    norm = 1.0 / (n * 2 * math.pi * math.sqrt(np.linalg.det(k)))
    sdx, sdy = math.sqrt(k[0, 0]), math.sqrt(k[1, 1])
    cx, cy = sdx / cells_per_sigma, sdy / cells_per_sigma
    stepx, stepy = gx[1] - gx[0], gy[1] - gy[0]
    cells = pts.groupBy(F.floor(F.col("x") / cx).alias("bx"), F.floor(F.col("y") / cy).alias("by")).agg(
        F.count(F.lit(1)).alias("w"), F.avg("x").alias("x"), F.avg("y").alias("y"))
    lo_x = F.greatest(F.ceil((F.col("x") - reach * sdx - gx[0]) / stepx), F.lit(0))
    hi_x = F.least(F.floor((F.col("x") + reach * sdx - gx[0]) / stepx), F.lit(GRID - 1))
    lo_y = F.greatest(F.ceil((F.col("y") - reach * sdy - gy[0]) / stepy), F.lit(0))
    hi_y = F.least(F.floor((F.col("y") + reach * sdy - gy[0]) / stepy), F.lit(GRID - 1))
    spread = (cells.withColumn("i", F.explode(F.sequence(lo_x.cast("int"), hi_x.cast("int"))))
              .withColumn("j", F.explode(F.sequence(lo_y.cast("int"), hi_y.cast("int")))))
    dx = F.lit(float(gx[0])) + F.col("i") * F.lit(float(stepx)) - F.col("x")
    dy = F.lit(float(gy[0])) + F.col("j") * F.lit(float(stepy)) - F.col("y")
    q = F.lit(a) * dx * dx + F.lit(2 * b) * dx * dy + F.lit(c) * dy * dy
    sums = spread.groupBy((F.col("i") + 1).alias("ix"), (F.col("j") + 1).alias("iy")).agg(
        (F.sum(F.col("w") * F.exp(-0.5 * q)) * F.lit(norm)).alias("density"))
    return _grid_frame(spark, gx, gy).join(sums, ["ix", "iy"], "left").select(
        "ix", "iy", "longitude", "latitude", F.coalesce("density", F.lit(0.0)).alias("density"))


def binned_spatial_density(spark: SparkSession, folder: str, bw_adjust: float = 0.4) -> DataFrame:
    """The spatial density grid approximated by pre-binning points (error under 1% of the max)."""
    return binned_density_grid(spark, box_points(spark, folder), bw_adjust)


def contour_levels(grid: DataFrame, levels: int = LEVELS, floor: float = MASS_FLOOR) -> DataFrame:
    """Iso-proportion levels: for p in linspace(floor, 1, levels), the density of the first
    cell (densest first) at which cumulative mass reaches 1 - p.

    The running sum is a window over the fixed-size grid. Each cell finds the thresholds it is
    first to cross from its own cumulative interval, so no join with the level list is needed.
    """
    ps = [float(p) for p in np.linspace(floor, 1.0, levels)]
    order = Window.orderBy(F.desc("density"), "ix", "iy")
    total = F.sum("density").over(Window.partitionBy())
    cum = grid.select("ix", "iy", "density",
                      (F.sum("density").over(order.rowsBetween(Window.unboundedPreceding, 0)) / total).alias("c"))
    cum = cum.withColumn("prev", F.coalesce(F.lag("c").over(order), F.lit(-1.0)))
    p_arr = F.array(*[F.lit(p) for p in ps])
    # thresholds t_j = 1 - p_j decrease with j; candidate j from the inverse of the spacing
    step = (1.0 - floor) / (levels - 1)
    j_lo = F.greatest(F.floor((1.0 - floor - F.col("c")) / step), F.lit(0)).cast("int")
    j_hi = F.least(F.ceil((1.0 - floor - F.col("prev")) / step) + 1, F.lit(levels - 1)).cast("int")
    cand = cum.filter(j_lo <= j_hi).withColumn("j", F.explode(F.sequence(j_lo, j_hi)))
    t = 1.0 - F.element_at(p_arr, F.col("j") + 1)
    hit = cand.filter((F.col("c") >= t) & (F.col("prev") < t))
    return hit.select((F.col("j") + 1).cast("int").alias("level_index"),
                      F.element_at(p_arr, F.col("j") + 1).alias("p"), F.col("density").alias("level"))


def density_contour_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Sixty iso-proportion levels of the spatial density grid, lowest 5% of mass masked."""
    return contour_levels(spatial_density_grid(spark, folder))


SPATIAL_DENSITY_GRID_SQL = f"""
WITH p AS (SELECT longitude AS x, latitude AS y FROM ({CLEAN_ROWS_SQL})
           WHERE longitude BETWEEN -0.55 AND 0.3 AND latitude BETWEEN 51.25 AND 51.70),
s AS (SELECT count(*) AS n, min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1,
             var_samp(x) * pow(0.4 * pow(count(*), -1.0 / 6), 2) AS kxx,
             var_samp(y) * pow(0.4 * pow(count(*), -1.0 / 6), 2) AS kyy,
             covar_samp(x, y) * pow(0.4 * pow(count(*), -1.0 / 6), 2) AS kxy FROM p),
k AS (SELECT *, kxx * kyy - kxy * kxy AS det, x0 - 3 * sqrt(kxx) AS gx0, x1 + 3 * sqrt(kxx) AS gx1,
             y0 - 3 * sqrt(kyy) AS gy0, y1 + 3 * sqrt(kyy) AS gy1 FROM s),
gx AS (SELECT CAST(i + 1 AS INTEGER) AS ix,
              CASE WHEN i = {GRID - 1} THEN gx1 ELSE gx0 + i * ((gx1 - gx0) / {GRID - 1}) END AS gx
       FROM k, range({GRID}) t(i)),
gy AS (SELECT CAST(j + 1 AS INTEGER) AS iy,
              CASE WHEN j = {GRID - 1} THEN gy1 ELSE gy0 + j * ((gy1 - gy0) / {GRID - 1}) END AS gy
       FROM k, range({GRID}) t(j))
SELECT ix, iy, gx AS longitude, gy AS latitude,
       sum(exp(-0.5 * ((kyy * (gx - x) * (gx - x) - 2 * kxy * (gx - x) * (gy - y) + kxx * (gy - y) * (gy - y)) / det)))
         / (n * 2 * pi() * sqrt(det)) AS density
FROM gx, gy, p, k GROUP BY ix, iy, gx, gy, n, det
"""
