"""Walk-forward backtests: each test season is predicted by a model trained on earlier seasons."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import Protocol

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.ml.examples import Examples, InsufficientHistoryError, Summary
from courtcast.ml.ridge import DEFAULT_ALPHA, fit_ridge, predict_by
from courtcast.operators.scaling import Bounds, scale_to_unit_range
from courtcast.schema import NO_NEXT_GAME, WIN
from courtcast.session import cached, run_concurrently

# Zero-based index of the first test season.
FIRST_TEST_SEASON_INDEX = 2


class Learner(Protocol):
    """Interface for models that can be backtested."""

    def predict_seasons(
        self,
        examples: Examples,
        summary: Summary,
        features: Bounds,
        seasons: Sequence[int],
    ) -> DataFrame:
        """Return the rows of ``seasons`` with ``predicted``, training only on earlier seasons."""


class RidgeLearner:
    """Fits each season's ridge classifier from the summary, then predicts in a single pass."""

    def __init__(self, alpha: float = DEFAULT_ALPHA):
        self.alpha = alpha

    def predict_seasons(
        self,
        examples: Examples,
        summary: Summary,
        features: Bounds,
        seasons: Sequence[int],
    ) -> DataFrame:
        fit = partial(
            fit_ridge, names=examples.names, bounds=features, alpha=self.alpha
        )
        models = {
            season: fit(summary.below("season", season).total) for season in seasons
        }
        test_df = examples.rows.where(F.col("season").isin(*seasons))
        return predict_by(examples.with_rows(test_df), "season", models)


class EstimatorLearner:
    """Wraps any ``pyspark.ml`` classifier with default column names, refitting it for each season.

    Features are scaled first. If the classifier outputs probabilities, ``win_probability`` is added.
    """

    def __init__(self, estimator: Estimator):
        self.estimator = estimator

    def predict_seasons(
        self,
        examples: Examples,
        summary: Summary,
        features: Bounds,
        seasons: Sequence[int],
    ) -> DataFrame:
        indices = ", ".join(str(examples.names.index(name)) for name in features)
        selected_features = F.expr(f"transform(array({indices}), i -> features[i])")
        vector = array_to_vector(
            scale_to_unit_range(selected_features, list(features), features)
        )
        df = examples.rows.withColumns(
            {"features": vector, "label": F.expr("double(target)")}
        )
        train_df = df.where(F.col("season") < max(seasons)).select(
            "season", "features", "label"
        )

        def predict_season(season: int) -> DataFrame:
            model = self.estimator.copy().fit(train_df.where(F.col("season") < season))
            scored = model.transform(df.where(F.col("season") == season))
            prediction_cols = [F.expr("int(prediction) AS predicted")]
            if "probability" in scored.columns:
                win_probability = F.coalesce(
                    F.get(vector_to_array("probability"), WIN), F.lit(0.0)
                )
                prediction_cols.append(win_probability.alias("win_probability"))
            return scored.select(
                *examples.rows.drop("features").columns, *prediction_cols
            )

        with cached(train_df):
            jobs = [partial(predict_season, season) for season in seasons]
            return reduce(
                DataFrame.unionByName, run_concurrently(df.sparkSession, *jobs)
            )


def select_test_seasons(
    seasons: Sequence[int], start: int = FIRST_TEST_SEASON_INDEX, step: int = 1
) -> list[int]:
    """Return every ``step``-th distinct season in sorted order, beginning at index ``start``."""
    if start < 1 or step < 1:
        raise ValueError(f"start and step must be at least 1, not {start} and {step}")
    return sorted(set(seasons))[start::step]


def require_test_seasons(
    summary: Summary, start: int = FIRST_TEST_SEASON_INDEX, step: int = 1
) -> list[int]:
    """Apply :func:`select_test_seasons` to a per-season summary; raise if history is too short."""
    seasons = summary.values("season")
    if test_seasons := select_test_seasons(seasons, start, step):
        return test_seasons
    raise InsufficientHistoryError(
        f"a backtest needs at least {start + 1} seasons, but found {seasons}"
    )


def backtest(
    examples: Examples,
    summary: Summary,
    features: Bounds,
    learner: Learner | None = None,
    start: int = FIRST_TEST_SEASON_INDEX,
    step: int = 1,
) -> DataFrame:
    """Return the test seasons' rows with ``actual`` and ``predicted``, using ridge by default.

    ``summary`` must be computed from ``examples`` and grouped at least by season.
    """
    seasons = require_test_seasons(summary, start, step)
    scored = (learner or RidgeLearner()).predict_seasons(
        examples, summary, features, seasons
    )
    return scored.withColumnRenamed("target", "actual")


def accuracy(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_rows``, ``hits`` and ``accuracy`` over rows with an outcome and a prediction."""
    is_scored = f"actual != {NO_NEXT_GAME} AND predicted IS NOT NULL"
    counts = predictions.groupBy(*group_cols).agg(
        F.expr(f"count_if({is_scored}) AS n_rows"),
        F.expr(f"count_if({is_scored} AND predicted = actual) AS hits"),
    )
    return counts.withColumn("accuracy", F.try_divide("hits", "n_rows"))
