"""The four price-model candidates, in comparison order."""

from __future__ import annotations

from collections.abc import Callable

from staylens.models.boosting import BoostedTrees, Preset
from staylens.models.forest import BaggedTrees
from staylens.models.least_squares import LeastSquares

SEED = 42


def linear_regression(label: str = "price") -> LeastSquares:
    """Ordinary least squares with intercept, exact minimum-norm solution."""
    return LeastSquares(labelCol=label, featuresCol="features")


def random_forest(label: str = "price") -> BaggedTrees:
    """300 bootstrapped trees, at least 2 rows per leaf, all features at each split."""
    return BaggedTrees(labelCol=label, preset=Preset(rounds=300, depth=10, least_rows=2, seed=SEED))


def boosted_depthwise(label: str = "price") -> BoostedTrees:
    """400 rounds at rate 0.05, depth 6, 80% of rows and of features per round."""
    return BoostedTrees(labelCol=label, preset=Preset(rounds=400, rate=0.05, depth=6, shrinkage=1.0, row_share=0.8,
                                                      feature_share=0.8, seed=SEED))


def boosted_leafwise(label: str = "price") -> BoostedTrees:
    """400 rounds at rate 0.05, up to 31 leaves of at least 20 rows."""
    return BoostedTrees(labelCol=label, preset=Preset(rounds=400, rate=0.05, leaves=31, least_rows=20, seed=SEED))


CANDIDATES: dict[str, Callable] = {
    "linear_regression": linear_regression,
    "random_forest": random_forest,
    "boosted_depthwise": boosted_depthwise,
    "boosted_leafwise": boosted_leafwise,
}
