"""User-defined feature steps as Spark ML pipeline stages.

Any Spark ML transformer or estimator can be used as a step. The two defined here wrap plain functions.
Functions are referenced as 'package.module:function', and a saved model stores that name rather than the
code. Numeric and string columns added by a step are treated like any other feature columns.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from pkgutil import resolve_name

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from opinionflow.shipping import ship_package


def _get_qualified_name(function: Callable | str) -> str:
    if isinstance(function, str):
        return function
    if "<" in function.__qualname__:
        raise ValueError(
            f"{function.__qualname__} must be defined at the top of a module to be saved with a model"
        )
    return f"{function.__module__}:{function.__qualname__}"


class PandasFunctionTransformer(
    Transformer,
    HasInputCols,
    HasOutputCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """A transformer that adds a column with a pandas UDF, which takes one Series per input column and returns one."""

    function = Param(Params._dummy(), "function", "the name of the function")
    returns = Param(Params._dummy(), "returns", "the SQL type of the new column")

    def __init__(
        self,
        function: Callable | str = "",
        inputs: Sequence[str] = (),
        output: str = "",
        returns: str = "double",
    ):
        super().__init__()
        self._set(
            function=_get_qualified_name(function),
            inputCols=list(inputs),
            outputCol=output,
            returns=returns,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        function = resolve_name(self.getOrDefault(self.function))
        udf = pandas_udf(
            lambda *series: function(*series), self.getOrDefault(self.returns)
        )
        return dataset.withColumn(self.getOutputCol(), udf(*self.getInputCols()))


class FittedStep(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A model fitted by `FunctionEstimator`."""

    apply = Param(
        Params._dummy(), "apply", "the name of the function that applies the step"
    )
    state = Param(
        Params._dummy(), "state", "what was learned from the train rows, as JSON"
    )

    def __init__(self, apply: str = "", state: str = "null"):
        super().__init__()
        self._set(apply=apply, state=state)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return resolve_name(self.getOrDefault(self.apply))(
            dataset, json.loads(self.getOrDefault(self.state))
        )


class FunctionEstimator(Estimator):
    """An estimator where `fit(train_df)` returns small JSON-serialisable state and `apply(df, state)` adds columns."""

    def __init__(self, fit: Callable | str, apply: Callable | str):
        super().__init__()
        self._learn = resolve_name(fit) if isinstance(fit, str) else fit
        self._apply = _get_qualified_name(apply)

    def _fit(self, dataset: DataFrame) -> FittedStep:
        return FittedStep(self._apply, json.dumps(self._learn(dataset)))
