"""Boosted trees: one block against many, the saved model against the trees, and the law of each preset."""

import os

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from staylens.models.boosting import MISSING, Binned, Block, BoostedTrees, Fit, Preset, Tree, _listed, held_out_r2
from staylens.models.training import fit_candidates

DEEP = Preset(rounds=20, depth=4, row_share=0.8, feature_share=0.8, shrinkage=1.0)
LEAVES = Preset(rounds=12, leaves=9, least_rows=20)


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.normal(size=900), rng.integers(0, 3, 900), rng.random(900)])
    y = 3 * x[:, 0] + (x[:, 1] == 2) * 5 + rng.normal(size=900) / 10
    return spark.createDataFrame([([float(v) for v in a], float(b), i % 3, i) for i, (a, b) in enumerate(zip(x, y))],
                                 "x array<double>, price double, fold int, i int")


def shapes(fits):
    return [[(t.feature, t.cut, t.left, np.round(t.value, 6).tolist()) for t in trees] for _, trees, _ in fits]


def test_many_blocks_give_the_trees_of_one(table):
    fits = [Fit(DEEP), Fit(DEEP, 1, np.array([3, 0, 5], np.uint8)), Fit(LEAVES, 2, np.array([3, 0, 5], np.uint8))]
    gaps = table.withColumn("x", F.when(F.col("i") % 9 == 0, F.array(F.lit(None).cast("double"), F.col("x")[1], F.lit(float("nan")))).otherwise(F.col("x")))
    one, many = (Binned(gaps, F.col("x"), "price", F.col("fold"), rows).boost(fits) for rows in (1 << 16, 300))
    assert shapes(one) == shapes(many) and [len(trees) for _, trees, _ in one] == [20, 20, 12]
    assert np.allclose([s for *_, s in one], [s for *_, s in many]) and all(held_out_r2(s) > 0.3 for _, _, s in one[1:])


def test_presets_keep_their_limits(table):
    (_, deep, _), (_, leaves, _) = Binned(table, F.col("x"), "price").boost([Fit(DEEP), Fit(LEAVES)])
    assert max(max(t.depth) for t in deep) == 4
    for t in leaves:
        ends = [n for n, child in zip(t.rows, t.left) if child < 0]
        assert len(ends) <= 9 and min(ends) >= 20 and sum(ends) == 900
    assert len({round(t.rows[0]) for t in deep}) > 5 and all(600 < t.rows[0] < 800 for t in deep)
    assert all(len({f for f in t.feature if f >= 0}) <= 2 for t in deep)


def test_model_scores_as_the_trees_do(spark, table):
    rows = table.withColumn("features", array_to_vector("x"))
    model = BoostedTrees(labelCol="price", preset=DEEP).fit(rows)
    data = Binned(table, F.col("x"), "price")
    mean, trees, _ = data.boost([Fit(DEEP)])[0]
    block = data.block
    want = mean + sum(0.05 * np.array(t.value)[t.node_of(block.bins)] for t in trees)
    got = dict(model.transform(rows).select("price", "prediction").collect())
    assert np.allclose([got[y] for y in block.label], want)
    assert [r.prediction for r in BoostedTrees(labelCol="price", preset=DEEP).fit(rows.repartition(7)).transform(rows).collect()] == \
        [r.prediction for r in model.transform(rows).collect()]


def test_rows_list_only_unusual_bins_and_still_count_all():
    rng, widths = np.random.default_rng(3), np.array([5, *[2] * 40, 3])
    bins = np.zeros((500, 42), np.uint8)
    bins[:, 0], bins[:, 41] = rng.integers(0, 5, 500), np.where(rng.random(500) < 0.7, MISSING, 2)
    bins[np.arange(500), rng.integers(1, 41, 500)] = 1
    label, fit = rng.random(500), Fit(Preset(), -1, np.array([0] * 41 + [1], np.uint8))
    block = Block(bins, label, np.full(500, -2), np.arange(500, dtype=np.uint64), *_listed(bins, widths)).started(np.zeros(1))
    assert block.cells.shape == (500, 3)
    tree = Tree()
    left, right = tree.split(0, 0, 2, 1.0)
    found = block.histograms([fit], [(0, 0, tree, [right, left])], widths).reshape(2, 2, -1)
    full = np.where(bins == MISSING, fit.fill, bins)
    for k, rows in enumerate((full[:, 0] > 2, full[:, 0] <= 2)):
        for weights, got in ((None, found[0, k]), (label[rows], found[1, k])):
            assert np.allclose(got, np.concatenate([np.bincount(c[rows], weights, w) for c, w in zip(full.T, widths)]))


def test_rows_go_on_from_the_node_they_reached():
    rng, widths = np.random.default_rng(5), np.array([6, 4])
    bins = np.column_stack([rng.integers(0, 6, 400), rng.integers(0, 4, 400)]).astype(np.uint8)
    bins[::7, 1] = MISSING
    fit = Fit(Preset(), 1, np.array([0, 2], np.uint8))
    block = Block(bins, rng.random(400), np.arange(400) % 3, np.arange(400, dtype=np.uint64), *_listed(bins, widths)).started(np.zeros(1))
    tree = Tree()
    for node, feature, cut in ((0, 1, 1), (1, 0, 2), (2, 1, 2)):
        tree.split(node, feature, cut, 1.0)
        at = block.grown(0, fit, tree)
        assert at is block.grown(0, fit, tree) and (at.use == (block.fold != 1)).all()
        found = np.full(400, -1)
        for leaf, rows in at.leaves.items():
            found[rows] = leaf
        assert (found == tree.node_of(bins, fit.fill)).all()


def test_models_are_handed_on_as_soon_as_they_are_fitted(table):
    rows, seen = table.select("price", *[F.col("x")[i].alias(f"x{i}") for i in range(3)]), {}
    makers = {n: lambda label, p=p: BoostedTrees(labelCol=label, preset=p) for n, p in (("deep", DEEP), ("leaves", LEAVES))}
    models = fit_candidates(rows, ["x0", "x1", "x2"], factories=makers, then=lambda name, model: seen.update({name: model}))
    assert seen == models and list(models) == ["deep", "leaves"]
