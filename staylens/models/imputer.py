"""Exact median imputation as a persistable pipeline stage.

MLlib's ``Imputer`` uses an approximate quantile (it gives 2 for 1, 2, 4, 10 where the exact
interpolated median is 3). This stage computes exact medians of all input columns (a sketch
brackets each median, then the bracketed values are ranked exactly; see
``refined_column_quantiles``) and stores them in the fitted model's params, so a saved pipeline
keeps its fitted imputation state.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols, HasOutputCols, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.quantiles import refined_column_quantiles


class _MedianParams(HasInputCols, HasOutputCols):
    pass


class ExactMedianImputer(Estimator, _MedianParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fill NULLs of each input column (cast to double) with its exact median."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ExactMedianImputerModel":
        cols = self.getInputCols()
        found = {r["column_name"]: r["median"]
                 for r in refined_column_quantiles(dataset, cols, {"median": 0.5}).collect()}
        medians = [float(found[c]) if found.get(c) is not None else 0.0 for c in cols]
        model = ExactMedianImputerModel(inputCols=cols, outputCols=self.getOutputCols(), medians=medians)
        return self._copyValues(model)


class ExactMedianImputerModel(Model, _MedianParams, DefaultParamsReadable, DefaultParamsWritable):
    medians = Param(Params._dummy(), "medians", "fitted median of each input column",
                    typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, medians=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def getMedians(self) -> list[float]:
        return self.getOrDefault(self.medians)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills = {out: F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(m))
                 for c, out, m in zip(self.getInputCols(), self.getOutputCols(), self.getMedians())}
        return dataset.withColumns(fills)
