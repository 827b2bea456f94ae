"""Random forests on binned features: every tree is grown in one task, from a bootstrap sample of its own.

Trees do not depend on each other, so they need no shuffle as long as every task can hold the rows: a row takes a
byte per feature. Tables of more than ``FOREST_ROWS`` rows are fitted by MLlib's forest, level by level over all
tasks. Either way the result is an MLlib ``RandomForestRegressionModel``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
from pyspark import cloudpickle, keyword_only
from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame

from staylens.models.boosting import NODES, Binned, Block, Fit, Preset, Tree, grow, load_ensemble, tree_nodes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOREST_ROWS = 1 << 20
#: tasks of a fit; fixed, so that sums over trees do not depend on the cluster
TASKS = 24


def bagged_trees(block: Block, fit: Fit, widths: np.ndarray, turns: range) -> Iterator[tuple[float, Tree]]:
    """Trees with these numbers, each with the mean label that its values are relative to."""
    rows = np.flatnonzero(block.fold != fit.fold)
    mean = float(block.label[rows].mean()) if len(rows) else 0.0
    for turn in turns:
        drawn = np.random.default_rng([fit.preset.seed, turn]).choice(rows, len(rows)) if len(rows) else rows
        # rows that are drawn several times are counted so, not copied
        sample = replace(block, times=np.bincount(drawn, minlength=len(block.label)).astype(float)).started(np.array([mean]))
        yield mean, grow([fit], widths, turn, lambda asked: sample.histograms([fit], asked, widths))[0]


def _turns(preset: Preset) -> list[range]:
    return [range(i, preset.rounds, TASKS) for i in range(min(TASKS, preset.rounds))]


def held_out_sums(data: Binned, fits: list[Fit]) -> list[np.ndarray]:
    """What ``held_out_r2`` takes, for a forest per fit; only for tables of one block."""
    shared, widths = data.shared(), data.widths

    def predicted(job: tuple[int, range]) -> tuple[int, np.ndarray]:
        i, turns = job
        block, fit = cloudpickle.loads(shared.value), fits[i]
        bins = block.bins[block.fold == fit.fold]
        return i, sum(mean + np.array(tree.value)[tree.node_of(bins, 0 if fit.fill is None else fit.fill)]
                      for mean, tree in bagged_trees(block, fit, widths, turns))

    jobs = [(i, turns) for i, fit in enumerate(fits) for turns in _turns(fit.preset)]
    totals, out = [0.0] * len(fits), []
    for i, part in data.spark.sparkContext.parallelize(jobs, len(jobs)).map(predicted).collect():
        totals[i] = totals[i] + part
    for fit, total in zip(fits, totals):
        y = data.block.label[data.block.fold == fit.fold]
        out.append(np.array([0, 0, len(y), y.sum(), (y ** 2).sum(), ((y - total / fit.preset.rounds) ** 2).sum()]))
    return out


class BaggedTrees(Estimator, HasFeaturesCol, HasLabelCol):
    """A forest of ``preset.rounds`` trees on a vector column; see the module's description."""

    preset = Param(Params._dummy(), "preset", "how trees are grown", typeConverter=TypeConverters.identity)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", preset=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def getPreset(self) -> Preset:
        return self.getOrDefault(self.preset)

    def _fit(self, dataset: DataFrame) -> RandomForestRegressionModel:
        if dataset.count() <= FOREST_ROWS:
            return self.fit_binned(Binned(dataset, vector_to_array(self.getFeaturesCol()), self.getLabelCol(), block_rows=FOREST_ROWS))
        preset = self.getPreset()
        return RandomForestRegressor(labelCol=self.getLabelCol(), featuresCol=self.getFeaturesCol(), numTrees=preset.rounds,
                                     minInstancesPerNode=preset.least_rows, featureSubsetStrategy="all", bootstrap=True,
                                     maxDepth=preset.depth, seed=preset.seed).fit(dataset)

    def fit_binned(self, data: Binned) -> RandomForestRegressionModel:
        """Fit on a table that is in bins already and makes up one block."""
        shared, widths, edges, fit = data.shared(), data.widths, data.edges, Fit(self.getPreset())
        turns = _turns(fit.preset)

        def grown(batches):
            for batch in batches:
                for i in batch.column(0).to_pylist():
                    block = cloudpickle.loads(shared.value)
                    for turn, (mean, tree) in zip(turns[i], bagged_trees(block, fit, widths, turns[i])):
                        yield tree_nodes(turn, tree, edges, mean)

        nodes = data.spark.range(0, len(turns), 1, len(turns)).mapInArrow(grown, NODES)
        return load_ensemble(nodes, RandomForestRegressionModel, [1.0] * fit.preset.rounds, data.features, self.getLabelCol(), self.getFeaturesCol(),
                             numTrees=fit.preset.rounds)
