"""Forward selection and the ridge classifier as ``pyspark.ml`` stages.

Both take labelled team-game rows with one column per feature, so no vector assembly is needed.
Features with missing values are excluded, and the rest are min-max scaled during fitting.
"""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from courtcast.functions.arrays import pack_numbers
from courtcast.ml.examples import Examples, InsufficientHistoryError
from courtcast.ml.ridge import DEFAULT_ALPHA, RidgeModel, fit_ridge, predict
from courtcast.ml.selection import N_FEATURES
from courtcast.ml.studies import Folded
from courtcast.schema import TABLE_ORDER, measure_columns


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base pipeline stage that stores all its state in params, passed as keyword arguments."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)


class _RidgeEstimator(_Stage, Estimator, HasInputCols):
    """Base ridge estimator. ``inputCols`` lists the candidate features (default: all measures)."""

    alpha = Param(
        Params._dummy(), "alpha", "penalty on squared weights", TypeConverters.toFloat
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(alpha=DEFAULT_ALPHA)

    def _examples(self, df: DataFrame, *keep_cols: str) -> Examples:
        feature_names = (
            self.getInputCols() if self.isSet(self.inputCols) else measure_columns(df)
        )
        features = pack_numbers(feature_names).alias("features")
        return Examples(df.select(*keep_cols, "target", features), tuple(feature_names))


class RidgeClassifier(_RidgeEstimator):
    """Fits a ridge classifier to ``target`` in a single pass over the data."""

    def _fit(self, dataset: DataFrame) -> "RidgeClassifierModel":
        summary = self._examples(dataset).summarize()
        model = fit_ridge(
            summary.total, summary.names, summary.bounds, self.getOrDefault("alpha")
        )
        if model is None:
            raise InsufficientHistoryError("there are no rows to fit on")
        return RidgeClassifierModel(fitted=model.to_dict())


class RidgeClassifierModel(_Stage, Model):
    """Adds the ``predicted`` and ``win_score`` columns."""

    fitted = Param(
        Params._dummy(), "fitted", "features, bounds, labels and coefficients"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = RidgeModel.from_dict(self.getOrDefault("fitted"))
        feature_names = tuple(model.bounds)
        return predict(
            Examples(
                dataset.withColumn("features", pack_numbers(feature_names)),
                feature_names,
            ),
            model,
        )


class ForwardSelector(_RidgeEstimator):
    """Greedily selects ``numFeatures`` features by ridge accuracy over expanding-window folds."""

    numFeatures = Param(
        Params._dummy(), "numFeatures", "features to keep", TypeConverters.toInt
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(numFeatures=N_FEATURES)

    def _fit(self, dataset: DataFrame) -> "ForwardSelectorModel":
        examples = self._examples(dataset, *TABLE_ORDER, "season")
        folds = Folded.of(examples, TABLE_ORDER).require_tested_rows()
        selection = folds.select(
            self.getOrDefault("numFeatures"), self.getOrDefault("alpha")
        )
        return ForwardSelectorModel(
            inputCols=examples.names, selectedCols=list(selection.chosen())
        )


class ForwardSelectorModel(_Stage, Model, HasInputCols):
    """Drops the candidate feature columns that were not selected."""

    selectedCols = Param(
        Params._dummy(),
        "selectedCols",
        "the picks in column order",
        TypeConverters.toListString,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(
            *set(self.getInputCols()) - set(self.getOrDefault("selectedCols"))
        )
