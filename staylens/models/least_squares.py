"""Ordinary least squares with intercept, solved exactly from distributed sufficient statistics.

Means come from one aggregate, the Gram matrix of the centred [x, y] from one tree aggregate over the
rows (cost n·p², memory p²), both inside the JVM. The normal equations are then solved on the driver, so a rank-deficient design (a constant or duplicated column) gets the solution of
smallest coefficient norm instead of an iterative approximation. Scoring is a dot product of
the feature vector with the coefficients, evaluated JVM-side.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import (
    HasFeaturesCol, HasLabelCol, HasPredictionCol, Param, Params, TypeConverters,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _LsParams(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    pass


class LeastSquares(Estimator, _LsParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="price", predictionCol="prediction"):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="price", predictionCol="prediction")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "LeastSquaresModel":
        rows = dataset.select(F.col(self.getFeaturesCol()).alias("x"), F.col(self.getLabelCol()).cast("double").alias("y"))
        joined = VectorAssembler(inputCols=["x", "y"], outputCol="xy").transform(rows).select("xy")
        means = StandardScaler(inputCol="xy", outputCol="centred", withMean=True, withStd=False).fit(joined)
        centred = MLUtils.convertVectorColumnsFromML(means.transform(joined).select("centred"), "centred")
        coef = smallest_solution(RowMatrix(centred).computeGramianMatrix().toArray())
        mean = means.mean.toArray()
        return self._copyValues(LeastSquaresModel(
            coefficients=coef.tolist(), intercept=float(mean[-1] - mean[:-1] @ coef)))


def smallest_solution(gram: np.ndarray) -> np.ndarray:
    """Coefficients of smallest norm from the Gram matrix of centred [x, y].

    Columns are scaled to unit length for the solve. What the solution then holds along directions
    that do not change any fitted value is taken out in the original units.
    """
    xtx, xty = gram[:-1, :-1], gram[:-1, -1]
    scale = np.sqrt(np.clip(np.diag(xtx), 0, None))
    live = scale > 1e-12 * max(1.0, float(scale.max(initial=0.0)))
    beta = np.zeros(len(xty))
    if live.any():
        d = 1.0 / scale[live]
        values, vectors = np.linalg.eigh(xtx[np.ix_(live, live)] * np.outer(d, d))
        used = values > 1e-12 * values[-1]
        solution = d * (vectors[:, used] @ (vectors[:, used].T @ (xty[live] * d) / values[used]))
        free, _ = np.linalg.qr(d[:, None] * vectors[:, ~used])
        beta[live] = solution - free @ (free.T @ solution)
    return beta


class LeastSquaresModel(Model, _LsParams, DefaultParamsReadable, DefaultParamsWritable):
    coefficients_ = Param(Params._dummy(), "coefficients_", "fitted coefficients",
                          typeConverter=TypeConverters.toListFloat)
    intercept_ = Param(Params._dummy(), "intercept_", "fitted intercept",
                       typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, coefficients=None, intercept=None, featuresCol="features",
                 labelCol="price", predictionCol="prediction"):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="price", predictionCol="prediction")
        kw = dict(self._input_kwargs)
        if "coefficients" in kw:
            kw["coefficients_"] = kw.pop("coefficients")
        if "intercept" in kw:
            kw["intercept_"] = kw.pop("intercept")
        self._set(**kw)

    @property
    def coefficients(self) -> np.ndarray:
        return np.array(self.getOrDefault(self.coefficients_))

    @property
    def intercept(self) -> float:
        return self.getOrDefault(self.intercept_)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        coef = F.array(*[F.lit(float(c)) for c in self.coefficients])
        arr = vector_to_array(F.col(self.getFeaturesCol()))
        dot = F.aggregate(F.zip_with(arr, coef, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        return dataset.withColumn(self.getPredictionCol(), dot + F.lit(self.intercept))
