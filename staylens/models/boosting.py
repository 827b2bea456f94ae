"""Gradient-boosted trees for several fits at once: candidates, and the folds of each.

Features are cut into bins once. Each level of a tree needs one aggregate over the data, a histogram of
residuals per open node, feature and bin, and the same pass serves all fits. Only the smaller child of a split
is counted; the larger is what its parent has left. Rows list only bins other than the most frequent of their
feature, so one-hot columns cost little. Data that fits into one block
needs no aggregate: then every fit runs in a task of its own on that block, by the same code and with the same
result. Each round takes its own share of rows and features, drawn by hash and seed, and adds ``rate`` times
its tree to the mean price. The result is an MLlib ``GBTRegressionModel``, so it scores inside the JVM.
"""

from __future__ import annotations

import json
import os
import sys
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle, keyword_only
from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasSeed
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.quantiles import column_sketches
from staylens.session import work_dir

# Python workers need not have this package installed to fit trees
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 64
MISSING = 255
BLOCK_ROWS = 1 << 18
SLICE_ROWS = 1 << 12
ROUNDS_PER_SAVE = 16
DIRECT_PARTS = 32
#: how MLlib stores the nodes of its trees
NODES = ("treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, rawCount long, gain double, "
         "leftChild int, rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>")


@dataclass(frozen=True)
class Preset:
    """How trees are grown: depth or leaf limit, least rows per leaf, shares of rows and features per round."""

    rounds: int = 400
    rate: float = 0.05
    depth: int = 30
    leaves: int = 1 << 30
    least_rows: int = 1
    shrinkage: float = 0.0
    row_share: float = 1.0
    feature_share: float = 1.0
    seed: int = 42


@dataclass
class Fit:
    """One model to fit: its preset, the fold it leaves out (-1: none) and the bins that replace missing values (default: the lowest)."""

    preset: Preset
    fold: int = -1
    fill: np.ndarray | None = None


@dataclass
class Tree:
    """Nodes of a tree; ``cut`` is the last bin that goes left, and leaves have no children (-1)."""

    feature: list = field(default_factory=lambda: [-1])
    cut: list = field(default_factory=lambda: [-1])
    left: list = field(default_factory=lambda: [-1])
    right: list = field(default_factory=lambda: [-1])
    value: list = field(default_factory=lambda: [0.0])
    rows: list = field(default_factory=lambda: [0.0])
    total: list = field(default_factory=lambda: [0.0])
    gain: list = field(default_factory=lambda: [0.0])
    depth: list = field(default_factory=lambda: [0])

    def split(self, node: int, feature: int, cut: int, gain: float) -> tuple[int, int]:
        self.feature[node], self.cut[node], self.gain[node] = feature, cut, gain
        self.left[node], self.right[node] = len(self.left), len(self.left) + 1
        for _ in range(2):
            for column, empty in ((self.feature, -1), (self.cut, -1), (self.left, -1), (self.right, -1), (self.value, 0.0),
                                  (self.rows, 0.0), (self.total, 0.0), (self.gain, 0.0), (self.depth, self.depth[node] + 1)):
                column.append(empty)
        return self.left[node], self.right[node]

    def node_of(self, bins: np.ndarray, fill: np.ndarray | int = 0) -> np.ndarray:
        """The leaf in which each row ends."""
        feature, cut, left, right = (np.array(c) for c in (self.feature, self.cut, self.left, self.right))
        node = np.zeros(len(bins), np.int64)
        fill, rows = np.broadcast_to(fill, bins.shape[1:]), np.flatnonzero(left[node] >= 0)
        while len(rows):
            at = node[rows]
            found = bins[rows, feature[at]]
            found = np.where(found == MISSING, fill[feature[at]], found)
            node[rows] = at = np.where(found <= cut[at], left[at], right[at])
            rows = rows[left[at] >= 0]
        return node


def _draw(keys: np.ndarray, *salt: int) -> np.ndarray:
    """Evenly spread numbers from 0 to 1 that depend on nothing but the keys and the salt."""
    x = keys ^ np.uint64(hash(salt) & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x ^ (x >> np.uint64(31))) / 2.0 ** 64


@dataclass
class Growth:
    """Rows in each leaf of a growing tree, which of them it learns from (none: all), and their residuals."""

    tree: Tree
    leaves: dict[int, np.ndarray]
    use: np.ndarray | None
    residual: np.ndarray

    def descend(self, bins: np.ndarray, fill: np.ndarray | None) -> None:
        """Move rows on from nodes that have been split since."""
        tree, split = self.tree, [n for n in self.leaves if self.tree.left[n] >= 0]
        while split:
            node = split.pop()
            rows, feature, cut = self.leaves.pop(node), tree.feature[node], tree.cut[node]
            found = bins[:, feature][rows]
            right = found > cut
            if fill is None or fill[feature] <= cut:
                right &= found != MISSING
            for child, part in ((tree.left[node], rows[~right]), (tree.right[node], rows[right])):
                self.leaves[child] = part
                if tree.left[child] >= 0:
                    split.append(child)


@dataclass
class Block:
    """Some rows: bins, label, fold, sampling key, and what each fit predicts so far.

    ``cells`` lists each row's bins that are not the most frequent of their feature; ``usual`` are the cells of those.
    Residuals are rounded to ``unit``, a power of two that keeps their sums exact in any order, so equal splits tie.
    ``times`` says how often each row counts when trees are grown (default: once).
    """

    bins: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    key: np.ndarray
    cells: np.ndarray
    usual: np.ndarray
    unit: float = 2.0 ** -20
    times: np.ndarray | None = None
    scores: np.ndarray | None = None
    reached: dict = field(default_factory=dict)

    def with_scores(self, scores: np.ndarray) -> Block:
        return replace(self, scores=scores, reached={})

    def started(self, means: np.ndarray) -> Block:
        return self.with_scores(np.repeat(means[:, None], len(self.label), axis=1))

    def grown(self, i: int, fit: Fit, tree: Tree, turn: int = 0) -> Growth:
        """Where the rows are in a tree of fit ``i``; while the tree grows, they go on from where they were."""
        at = self.reached.get(i)
        if at is None or at.tree is not tree:
            use = self.fold != fit.fold
            if fit.preset.row_share < 1:
                use &= _draw(self.key, fit.preset.seed, turn) < fit.preset.row_share
            residual = np.rint((self.label - self.scores[i]) / self.unit) * self.unit
            rows = np.arange(len(self.label)) if self.times is None else np.flatnonzero(self.times)
            at = self.reached[i] = Growth(tree, {0: rows}, None if use.all() else use, residual)
        at.descend(self.bins, fit.fill)
        return at

    def advanced(self, fits: list[Fit], trees: list[Tree | None]) -> Block:
        """The block after a round with one tree per fit."""
        scores = self.scores.copy()
        for i, (fit, tree) in enumerate(zip(fits, trees)):
            if tree is not None:
                for leaf, rows in self.grown(i, fit, tree).leaves.items():
                    scores[i, rows] += fit.preset.rate * tree.value[leaf]
        return self.with_scores(scores)

    def histograms(self, fits: list[Fit], open_nodes: list[tuple[int, int, Tree, list[int]]], widths: np.ndarray) -> np.ndarray:
        """Rows and residuals per open node and bin, where each feature has as many bins as ``widths`` says."""
        cells, starts, out = widths.sum(), np.cumsum(widths) - widths, []
        wide = cells + len(widths) + 1
        for i, turn, tree, nodes in open_nodes:
            fit, found = fits[i], np.zeros((2, len(nodes) * wide))
            at = self.grown(i, fit, tree, turn)
            rows = [at.leaves[n] if at.use is None else at.leaves[n][at.use[at.leaves[n]]] for n in nodes]
            node, rows = np.repeat(np.arange(len(nodes)), [len(r) for r in rows]), np.concatenate(rows)
            residual, times = at.residual[rows], None if self.times is None else self.times[rows]
            if times is not None:
                residual = residual * times
            for start in range(0, len(rows), SLICE_ROWS):
                part = slice(start, start + SLICE_ROWS)
                # rows stand by node, so a slice only meets the nodes from its first to its last row
                first, last = node[part][[0, -1]]
                cell = self.cells.take(rows[part], axis=0).astype(np.int64)
                if last > first:
                    cell += ((node[part] - first) * wide)[:, None]
                cell = cell.ravel()
                met, size = slice(first * wide, (last + 1) * wide), (last + 1 - first) * wide
                found[0, met] += np.bincount(cell, None if times is None else np.repeat(times[part], self.cells.shape[1]), minlength=size)
                found[1, met] += np.bincount(cell, np.repeat(residual[part], self.cells.shape[1]), minlength=size)
            found = found.reshape(2, len(nodes), wide)
            total = np.array([np.bincount(node, times, minlength=len(nodes)), np.bincount(node, residual, minlength=len(nodes))])
            # rows that a feature does not list are in its most frequent bin
            listed = np.add.reduceat(found[:, :, :cells], starts, axis=2) + found[:, :, cells:-1]
            found[:, :, self.usual] = total[:, :, None] - listed
            found[:, :, starts + (0 if fit.fill is None else fit.fill)] += found[:, :, cells:-1]
            out.append(found[:, :, :cells].reshape(2, -1))
        return np.concatenate(out, axis=1)

    def sums(self, fits: list[Fit]) -> np.ndarray:
        """Per fit: rows and labels outside its fold; rows, labels, squared labels and squared errors in it."""
        out = np.zeros((len(fits), 6))
        for i, fit in enumerate(fits):
            train, y = self.fold != fit.fold, self.label
            error = (y - self.scores[i])[~train] if self.scores is not None else y[:0]
            out[i] = train.sum(), y[train].sum(), (~train).sum(), y[~train].sum(), (y[~train] ** 2).sum(), (error ** 2).sum()
        return out


def _listed(bins: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``Block.cells`` and ``Block.usual``. Missing values have a cell of their own after all bins; the last one fills up short rows."""
    features, cells = len(widths), widths.sum()
    starts = np.cumsum(widths) - widths
    usual = np.array([np.bincount(column).argmax() for column in bins.T], np.int64)
    row, feature = np.nonzero(bins != usual)
    count, found = np.bincount(row, minlength=len(bins)), bins[row, feature]
    listed = np.full((len(bins), max(1, count.max())), cells + features, np.min_scalar_type(cells + features))
    listed[row, np.arange(len(row)) - (np.cumsum(count) - count)[row]] = np.where(found == MISSING, cells + feature, starts[feature] + found)
    return listed, np.where(usual == MISSING, cells + np.arange(features), starts + usual)


def _exact_unit(rows: int, most: float) -> float:
    """The smallest power of two whose multiples up to four times ``most`` add up exactly over all rows."""
    return 2.0 ** (np.ceil(np.log2(4 * rows * most)) - 53)


def _best_splits(found: np.ndarray, widths: np.ndarray, preset: Preset, allowed: np.ndarray):
    """Totals of each node, and its best feature, last bin on the left, gain, and whether the left side is the smaller."""
    count, total = found
    starts, feature = np.cumsum(widths) - widths, np.repeat(np.arange(len(widths)), widths)
    n, s = count[:, :widths[0]].sum(axis=1, keepdims=True), total[:, :widths[0]].sum(axis=1, keepdims=True)

    def up_to(values: np.ndarray) -> np.ndarray:
        """Sums from the first bin of a feature to each of its bins."""
        sums = np.cumsum(values, axis=1)
        return sums - np.repeat(sums[:, starts] - values[:, starts], widths, axis=1)

    left_n, left_s = up_to(count), up_to(total)
    right_n, right_s = n - left_n, s - left_s
    least, extra = max(1, preset.least_rows), preset.shrinkage
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left_s ** 2 / (left_n + extra) + right_s ** 2 / (right_n + extra) - s ** 2 / (n + extra)
    gain[(left_n < least) | (right_n < least) | ~allowed[feature]] = 0
    best = gain.argmax(axis=1)
    every = np.arange(len(n))
    return n[:, 0], s[:, 0], feature[best], best - starts[feature[best]], gain[every, best], left_n[every, best] <= right_n[every, best]


def grow(fits: list[Fit], widths: np.ndarray, turn: int, histograms: Callable[[list], np.ndarray]) -> list[Tree | None]:
    """One tree for every fit that has rounds left. ``histograms`` answers for all of them in one pass."""
    trees, features = [Tree() if turn < fit.preset.rounds else None for fit in fits], len(widths)
    allowed = [np.isin(np.arange(features), np.random.default_rng([fit.preset.seed, turn]).permutation(features)[
        :max(1, round(fit.preset.feature_share * features))]) for fit in fits]
    # nodes to count, each with its sibling and the histogram of their parent
    fresh = {i: [(0, None, None)] for i, tree in enumerate(trees) if tree is not None}
    waiting = {i: [] for i in fresh}
    while fresh:
        asked = [(i, turn, trees[i], [node for node, _, _ in pairs]) for i, pairs in fresh.items()]
        found, at, pairs_of, fresh = histograms(asked), 0, fresh, {}
        for i, _, tree, nodes in asked:
            part = found[:, at:at + len(nodes) * widths.sum()].reshape(2, len(nodes), -1)
            at += part[0].size
            preset, siblings = fits[i].preset, [sibling for _, sibling, _ in pairs_of[i] if sibling is not None]
            if siblings:
                parents = np.stack([parent for _, _, parent in pairs_of[i]], axis=1)
                part, nodes = np.concatenate([part, parents - part], axis=1), nodes + siblings
            for k, (node, n, s, feature, cut, gain, left) in enumerate(zip(nodes, *_best_splits(part, widths, preset, allowed[i]))):
                tree.rows[node], tree.total[node] = float(n), float(s)
                tree.value[node] = float(s / (n + preset.shrinkage)) if n else 0.0
                if gain > 1e-9 and tree.depth[node] < preset.depth:
                    waiting[i].append((-float(gain), node, int(feature), int(cut), left, part[:, k]))
            # the best leaves are split first; the rest wait for the next pass
            waiting[i].sort(key=lambda w: w[:2])
            room = preset.leaves - sum(child < 0 for child in tree.left)
            now, waiting[i] = waiting[i][:room], waiting[i][room:]
            pairs = []
            for gain, node, feature, cut, left, counted in now:
                children = tree.split(node, feature, cut, -gain)
                pairs.append((*(children if left else children[::-1]), counted))
            if pairs:
                fresh[i] = pairs
    return trees


def _boost_block(block: Block, fits: list[Fit], widths: np.ndarray) -> tuple[list[list[Tree]], np.ndarray, np.ndarray]:
    means = _means(block.sums(fits))
    block, rounds = block.started(means), []
    for turn in range(max(fit.preset.rounds for fit in fits)):
        rounds.append(grow(fits, widths, turn, lambda asked: block.histograms(fits, asked, widths)))
        block = block.advanced(fits, rounds[-1])
    return rounds, means, block.sums(fits)


def _means(sums: np.ndarray) -> np.ndarray:
    return sums[:, 1] / np.maximum(sums[:, 0], 1)


def _boost_blocks(spark: SparkSession, blocks, fits: list[Fit], widths: np.ndarray):
    """Boost over many blocks: one aggregate per tree level. Scores stay with the blocks and are saved every few rounds."""
    work_dir(spark)  # names the checkpoint folder
    depth = 1 if blocks.getNumPartitions() <= DIRECT_PARTS else 2

    def total(rdd, f):
        return rdd.map(f).treeReduce(np.add, depth)

    means = _means(total(blocks, lambda b: b.sums(fits)))
    state, before, rounds = blocks.map(lambda b: b.started(means)).persist(StorageLevel.MEMORY_AND_DISK), None, []
    for turn in range(max(fit.preset.rounds for fit in fits)):
        rounds.append(grow(fits, widths, turn, lambda asked: total(state, lambda b: b.histograms(fits, asked, widths))))
        if before is not None:
            before.unpersist()
        # the next round's first pass brings the scores up to date
        before, state = state, state.map(lambda b, trees=rounds[-1]: b.advanced(fits, trees)).persist(StorageLevel.MEMORY_AND_DISK)
        if len(rounds) % ROUNDS_PER_SAVE == 0:
            state.checkpoint()
    sums = total(state, lambda b: b.sums(fits))
    before.unpersist()
    state.unpersist()
    return rounds, means, sums


class Binned:
    """A training table in bins, ready for any number of fits.

    ``values`` is an array column of doubles, null or NaN where missing. Bins end at up to ``BINS`` - 1 quantiles.
    """

    def __init__(self, data: DataFrame, values: Column, label: str, fold: Column | None = None, block_rows: int = BLOCK_ROWS):
        self.spark = data.sparkSession
        rows = data.select(values.alias("values"), F.col(label).cast("double").alias("label"),
                           (F.lit(-2) if fold is None else fold).cast("int").alias("fold"))
        rows = rows.withColumn("key", F.xxhash64("values", "label")).persist(StorageLevel.MEMORY_AND_DISK)
        size = rows.agg(F.count("*").alias("n"), F.max(F.size("values")).alias("features"), F.max(F.abs("label")).alias("most")).first()
        self.rows, self.features = size["n"], size["features"] or 0
        if not self.rows:
            raise ValueError("no rows to fit trees on")
        numbers = F.transform("values", lambda v: F.when(~F.isnan(v), v))
        sketches = column_sketches(rows, numbers, self.features)
        self.edges = [np.unique([s.at(-(-i * s.n // BINS) - 1) for i in range(1, BINS)]) if s.n else np.zeros(0) for s in sketches]
        self.widths = np.array([len(e) + 1 for e in self.edges])
        edges, widths, unit = self.edges, self.widths, _exact_unit(self.rows, size["most"] or 1.0)
        parts = 1 if self.rows <= block_rows else max(-(-self.rows // block_rows), self.spark.sparkContext.defaultParallelism)

        def to_block(batches):
            table = pa.Table.from_batches(batches)
            if len(table):
                flat = table.column("values").combine_chunks().flatten()
                x = flat.fill_null(float("nan")).to_numpy(zero_copy_only=False).reshape(len(table), -1)
                bins = _to_bins(x, edges)
                yield Block(bins, *[table.column(c).to_numpy() for c in ("label", "fold")],
                            table.column("key").to_numpy().astype(np.int64).view(np.uint64), *_listed(bins, widths), unit)

        def packed(batches):
            for block in to_block(batches):
                yield pa.RecordBatch.from_arrays([pa.array([cloudpickle.dumps(block)], pa.binary())], ["block"])

        # rows are dealt and ordered by content, so reruns form the same blocks
        dealt = rows.repartition(parts, "key").sortWithinPartitions("key", "fold")
        blocks = dealt.mapInArrow(packed, "block binary").rdd.map(lambda r: cloudpickle.loads(bytes(r.block)))
        self.block = blocks.collect()[0] if parts == 1 else None
        self.blocks = None if parts == 1 else blocks.persist(StorageLevel.MEMORY_AND_DISK)
        if parts == 1:
            rows.unpersist()
        self._shared = None

    def shared(self):
        """All rows as a broadcast block; only for tables of one block."""
        if self._shared is None:
            self._shared = self.spark.sparkContext.broadcast(cloudpickle.dumps(self.block))
        return self._shared

    def fill(self, medians: list[float]) -> np.ndarray:
        return _to_bins(np.array([medians], float), self.edges)[0]

    def boost(self, fits: list[Fit]) -> list[tuple[float, list[Tree], np.ndarray]]:
        """Mean, trees and sums (see ``Block.sums``) of every fit."""
        if self.block is not None:
            shared, widths = self.shared(), self.widths
            done = (self.spark.sparkContext.parallelize(fits, len(fits))
                    .map(lambda fit: _boost_block(cloudpickle.loads(shared.value), [fit], widths)).collect())
            return [(float(means[0]), [r[0] for r in rounds], sums[0]) for rounds, means, sums in done]
        rounds, means, sums = _boost_blocks(self.spark, self.blocks, fits, self.widths)
        return [(float(means[i]), [r[i] for r in rounds if r[i] is not None], sums[i]) for i in range(len(fits))]


def _to_bins(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    bins = np.empty(x.shape, np.uint8, order="F")  # trees read it by feature
    for i, cuts in enumerate(edges):
        bins[:, i] = np.where(np.isnan(x[:, i]), MISSING, np.searchsorted(cuts, x[:, i]))
    return bins


def held_out_r2(sums: np.ndarray) -> float:
    """1 - mean squared error / population variance of the labels in the fold that was left out."""
    _, _, n, total, squares, errors = sums
    variance = squares / n - (total / n) ** 2 if n else 0.0
    return 1 - errors / n / variance if variance > 0 else float(bool(n) and errors == 0)


def tree_nodes(number: int, tree: Tree, edges: list[np.ndarray], base: float = 0.0) -> pa.RecordBatch:
    """A tree as rows of ``NODES``; ``base`` is added to all its values."""
    feature, left, right, rows = (np.array(c) for c in (tree.feature, tree.left, tree.right, tree.rows))
    leaf = left < 0
    cuts = np.array([edges[f][c] for f, c in zip(tree.feature, tree.cut) if f >= 0], float)
    thresholds = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(~leaf)].astype(np.int32)), pa.array(cuts))
    stats = np.column_stack([rows, np.array(tree.total) + base * rows, np.zeros(len(rows))]).ravel()
    split = pa.StructArray.from_arrays([pa.array(feature, pa.int32()), thresholds, pa.array(np.full(len(rows), -1), pa.int32())],
                                       ["featureIndex", "leftCategoriesOrThreshold", "numCategories"])
    columns = {"id": pa.array(np.arange(len(rows)), pa.int32()), "prediction": pa.array(np.array(tree.value) + base),
               "impurity": pa.array(np.zeros(len(rows))),
               "impurityStats": pa.ListArray.from_arrays(pa.array(np.arange(0, len(stats) + 1, 3, dtype=np.int32)), pa.array(stats)),
               "rawCount": pa.array(rows.astype(np.int64)), "gain": pa.array(np.where(leaf, -1.0, np.array(tree.gain) / np.maximum(rows, 1))),
               "leftChild": pa.array(left, pa.int32()), "rightChild": pa.array(right, pa.int32()), "split": split}
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), number), pa.int32()),
                                       pa.StructArray.from_arrays(list(columns.values()), list(columns))], ["treeID", "nodeData"])


def load_ensemble(nodes: DataFrame, kind: type, weights: list[float], features: int, label: str, column: str, **params):
    """The trees in ``nodes`` (see ``NODES``) as an MLlib ensemble of class ``kind`` with these ``params``."""
    spark = nodes.sparkSession
    path = os.path.join(work_dir(spark), "staylens", "trees", uuid.uuid4().hex)
    nodes.write.parquet(os.path.join(path, "data"))
    tree = {"class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel", "timestamp": 0, "sparkVersion": spark.version,
            "paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
    info = [(t, json.dumps(tree | {"uid": f"tree_{t}"}), weight) for t, weight in enumerate(weights)]
    spark.createDataFrame(info, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(os.path.join(path, "treesMetadata"))
    meta = {"class": f"org.apache.spark.ml.regression.{kind.__name__}", "timestamp": 0, "sparkVersion": spark.version,
            "uid": f"Trees_{uuid.uuid4().hex[:12]}", "paramMap": {"labelCol": label, "featuresCol": column, "impurity": "variance"} | params,
            "defaultParamMap": {"predictionCol": "prediction"}, "numFeatures": features, "numTrees": len(info)}
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(os.path.join(path, "metadata"))
    return kind.load(path)


def to_mllib(spark: SparkSession, mean: float, trees: list[Tree], edges: list[np.ndarray], rate: float, label: str, features: str) -> GBTRegressionModel:
    """The ensemble as an MLlib model; its first tree is a single leaf with the mean."""
    start = Tree()
    start.value, start.rows = [mean], [trees[0].rows[0] if trees else 1.0]
    nodes = pa.Table.from_batches([tree_nodes(t, tree, edges) for t, tree in enumerate([start, *trees])])
    return load_ensemble(spark.createDataFrame(nodes, NODES).coalesce(1), GBTRegressionModel, [1.0] + [rate] * len(trees), len(edges), label, features)


class BoostedTrees(Estimator, HasFeaturesCol, HasLabelCol, HasSeed):
    """Fits one ``Preset`` on a vector column; see the module's description."""

    preset = Param(Params._dummy(), "preset", "how trees are grown", typeConverter=TypeConverters.identity)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", preset=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def getPreset(self) -> Preset:
        return self.getOrDefault(self.preset)

    def _fit(self, dataset: DataFrame) -> GBTRegressionModel:
        return self.fit_binned(Binned(dataset, vector_to_array(self.getFeaturesCol()), self.getLabelCol()))

    def fit_binned(self, data: Binned) -> GBTRegressionModel:
        """Fit on a table that is in bins already, so several estimators can share one."""
        mean, trees, _ = data.boost([Fit(self.getPreset())])[0]
        return to_mllib(data.spark, mean, trees, data.edges, self.getPreset().rate, self.getLabelCol(), self.getFeaturesCol())
