"""Random forests: the saved model against the trees, their limits, held-out sums, and many trees without MLlib's growth."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F

from staylens.models import forest, presets
from staylens.models.boosting import Binned, Block, Fit, Preset, _listed, grow, held_out_r2
from staylens.models.forest import BaggedTrees, bagged_trees, held_out_sums

SMALL = Preset(rounds=30, depth=5, least_rows=2, seed=3)


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.normal(size=700), rng.integers(0, 3, 700), rng.random(700)])
    y = 100 + 3 * x[:, 0] + (x[:, 1] == 2) * 5 + rng.normal(size=700) / 10
    rows = [([float(v) for v in a], float(b), i % 3) for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "x array<double>, price double, fold int").withColumn("features", array_to_vector("x"))


def test_model_scores_as_its_trees_do(table):
    model = BaggedTrees(labelCol="price", preset=SMALL).fit(table)
    assert isinstance(model, RandomForestRegressionModel) and model.getNumTrees == 30
    data = Binned(table, F.col("x"), "price")
    trees = list(bagged_trees(data.block, Fit(SMALL), data.widths, range(30)))
    want = sum(mean + np.array(t.value)[t.node_of(data.block.bins)] for mean, t in trees) / 30
    got = dict(model.transform(table.repartition(5)).select("price", "prediction").collect())
    assert np.allclose([got[y] for y in data.block.label], want)
    assert np.mean((data.block.label - want) ** 2) < 0.1 * data.block.label.var()
    assert len({t.rows[0] for _, t in trees}) == 1 and max(max(t.depth) for _, t in trees) == 5
    assert min(n for _, t in trees for n, child in zip(t.rows, t.left) if child < 0) >= 2
    assert len({tuple(t.cut) for _, t in trees}) > 20


def test_held_out_fold_does_not_reach_the_forest(table):
    spoiled = table.withColumn("price", F.when(F.col("fold") == 1, 0.0).otherwise(F.col("price")))
    fit = Fit(SMALL, 1)
    good, bad = (Binned(t, F.col("x"), "price", F.col("fold")) for t in (table, spoiled))
    assert held_out_r2(held_out_sums(good, [fit])[0]) > 0.9
    n, errors = held_out_sums(bad, [fit])[0][[2, 5]]
    assert errors / n > 90 ** 2


def test_larger_tables_go_to_all_tasks(table, monkeypatch):
    monkeypatch.setattr(forest, "FOREST_ROWS", 100)
    model = BaggedTrees(labelCol="price", preset=SMALL).fit(table)
    errors = model.transform(table).select(F.avg(F.pow(F.col("prediction") - F.col("price"), 2)), F.var_pop("price")).first()
    assert model.getNumTrees == 30 and errors[0] < 0.1 * errors[1]


def test_preset():
    preset = presets.random_forest().getPreset()
    assert (preset.rounds, preset.depth, preset.least_rows, preset.seed, preset.feature_share) == (300, 10, 2, 42, 1.0)


def test_rows_drawn_several_times_count_as_their_copies():
    rng, widths = np.random.default_rng(2), np.array([8, 3])
    bins = np.column_stack([rng.integers(0, 8, 300), rng.integers(0, 3, 300)]).astype(np.uint8)
    block = Block(bins, rng.random(300), np.arange(300) % 2, np.arange(300, dtype=np.uint64), *_listed(bins, widths))
    fit = Fit(Preset(depth=4, least_rows=2, seed=9), 1)
    (mean, tree), = bagged_trees(block, fit, widths, range(1))
    rows = np.flatnonzero(block.fold != 1)
    drawn = np.random.default_rng([9, 0]).choice(rows, len(rows))
    copies = replace(block, **{c: getattr(block, c)[drawn] for c in ("bins", "label", "fold", "key", "cells")}).started(np.array([mean]))
    assert tree == grow([fit], widths, 0, lambda asked: copies.histograms([fit], asked, widths))[0]
    # every row is there once, however often it was drawn
    weighted = replace(block, times=np.bincount(drawn, minlength=300).astype(float)).started(np.array([mean]))
    assert sum(map(len, weighted.grown(0, fit, tree).leaves.values())) == len(set(drawn))
