"""One-vs-rest ridge classifier: one linear score per label, fitted to +1/-1 targets."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.ml.examples import Examples
from courtcast.ml.moments import Moments
from courtcast.operators.batches import to_matrix
from courtcast.operators.scaling import Bounds
from courtcast.schema import LABELS, WIN
from courtcast.sources.store import Table
from courtcast.sources.tables import create_small_df

DEFAULT_ALPHA = 1.0
# Scores within this tolerance are tied. Ties resolve to the smallest label.
TIE_TOLERANCE = 1e-9

_SAVED_SCHEMA = (
    "features array<string>, bounds array<array<double>>, labels array<int>, "
    "weights array<array<double>>, intercepts array<double>"
)


def compute_scaling(bounds: Bounds) -> tuple[np.ndarray, np.ndarray]:
    """Return the min-max scaling terms in ``(x - low) * factor``; constant features scale to 0."""
    low, high = np.array(list(bounds.values()), dtype=float).reshape(-1, 2).T
    return low, np.divide(1.0, high - low, out=np.zeros_like(low), where=high > low)


@dataclass(frozen=True)
class RidgeModel:
    """Weights on min-max scaled features, a row per entry of ``bounds`` and a column per label.

    The model can only predict the ``labels`` seen in training.
    """

    bounds: Bounds
    labels: tuple[int, ...]
    weights: np.ndarray
    intercepts: np.ndarray

    def scores(self, features: np.ndarray, names: Sequence[str]) -> np.ndarray:
        """Score each row of unscaled ``features`` per label; NaN if a model feature is missing."""
        low, factor = compute_scaling(self.bounds)
        model_features = features[:, [names.index(name) for name in self.bounds]]
        return ((model_features - low) * factor) @ self.weights + self.intercepts

    def winners(self, scores: np.ndarray) -> np.ndarray:
        """Return each row's top-scoring training label, breaking ties by the smallest label."""
        label_scores = scores[:, self.labels]
        is_top = label_scores >= label_scores.max(axis=1, keepdims=True) - TIE_TOLERANCE
        return np.take(self.labels, is_top.argmax(axis=1))

    def terms(self, label: int) -> list[tuple[str, float]]:
        """Return one label's ``(name, coefficient)`` pairs for every feature and the intercept."""
        coefficients = np.append(self.weights[:, label], self.intercepts[label]) + 0.0
        return list(zip([*self.bounds, "intercept"], coefficients.tolist()))

    def to_dict(self) -> dict[str, list]:
        """Serialize the model, including its scaling bounds, to a dict of plain lists."""
        return {
            "features": list(self.bounds),
            "bounds": list(map(list, self.bounds.values())),
            "labels": list(self.labels),
            "weights": self.weights.tolist(),
            "intercepts": self.intercepts.tolist(),
        }

    @classmethod
    def from_dict(cls, data: Mapping[str, list]) -> "RidgeModel":
        """Deserialize a model from the output of :meth:`to_dict`."""
        return cls(
            dict(zip(data["features"], map(tuple, data["bounds"]))),
            tuple(data["labels"]),
            np.array(data["weights"]).reshape(-1, len(LABELS)),
            np.array(data["intercepts"]),
        )

    def save(self, table: Table, batch_id: int | None = None) -> None:
        """Overwrite ``table`` with the model as a single row."""
        row = list(self.to_dict().values())
        table.replace(create_small_df(table.spark, [row], _SAVED_SCHEMA), batch_id)

    @classmethod
    def load(cls, table: Table) -> "RidgeModel | None":
        """Load the latest saved model, or return None if the table does not exist."""
        return (
            cls.from_dict(table.read().collect()[0].asDict())
            if table.exists()
            else None
        )


class NormalEquations:
    """Normal equations over the scaled features in ``bounds``, solvable for any feature subset."""

    def __init__(self, moments: Moments, names: Sequence[str], bounds: Bounds):
        self.n_rows = moments.n_rows
        self.labels = moments.labels()
        self.columns = np.array([names.index(name) for name in bounds], dtype=int)
        self.low, self.factor = compute_scaling(bounds)
        scatter = moments.scatter[self.columns] * self.factor[:, None]
        self._gram = scatter[:, self.columns] * self.factor
        self._mean = (moments.mean[self.columns] - self.low) * self.factor
        # Convert the 0/1 label indicators to +1/-1 targets: 2 * indicator - 1.
        self._cross = 2 * scatter[:, len(names) :]
        self._target_mean = 2 * moments.mean[len(names) :] - 1

    def solve(
        self, subsets: np.ndarray, alpha: float | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return weights and intercepts for each row of ``subsets`` (indices into ``bounds``)."""
        if np.min(alpha) <= 0:
            raise ValueError(f"alpha must be positive, not {alpha}")
        penalty = np.multiply.outer(alpha, np.eye(subsets.shape[1]))
        gram = self._gram[subsets[:, :, None], subsets[:, None, :]]
        weights = np.linalg.solve(gram + penalty, self._cross[subsets])
        return weights, self._best_intercepts(subsets, weights)

    def squared_errors(
        self, subsets: np.ndarray, weights: np.ndarray, intercepts: np.ndarray
    ) -> np.ndarray:
        """Return each model's sum of squared errors on this data, minus a shared constant."""
        gram = self._gram[subsets[:, :, None], subsets[:, None, :]]
        centred_error = (weights * (gram @ weights - 2 * self._cross[subsets])).sum(
            axis=(1, 2)
        )
        bias = intercepts - self._best_intercepts(subsets, weights)
        return centred_error + self.n_rows * (bias**2).sum(axis=1)

    def _best_intercepts(self, subsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return self._target_mean - np.einsum("mf,mfl->ml", self._mean[subsets], weights)


def fit_ridge(
    moments: Moments | None,
    names: Sequence[str],
    bounds: Bounds,
    alpha: float = DEFAULT_ALPHA,
) -> RidgeModel | None:
    """Fit a model that minimizes the sum of squared errors plus an L2 penalty scaled by ``alpha``.

    The intercept is not penalized. Returns None if there are no training rows.
    """
    if moments is None:
        return None
    equations = NormalEquations(moments, names, bounds)
    [weights], [intercepts] = equations.solve(np.arange(len(bounds))[None], alpha)
    return RidgeModel(bounds, equations.labels, weights, intercepts)


def predict(examples: Examples, model: RidgeModel | None) -> DataFrame:
    """Add ``predicted``, the top-scoring label, and ``win_score``, the score of the win label.

    Both are null if there is no model or the row is missing one of the model's features.
    """
    return predict_by(examples, F.lit(0), {0: model})


def predict_by(
    examples: Examples, by: Column | str, models: Mapping[int, RidgeModel | None]
) -> DataFrame:
    """Like :func:`predict`, but apply one model per value of ``by`` in a single pass."""
    names = examples.names
    fitted_models = {key: model for key, model in models.items() if model}

    @F.arrow_udf("predicted int, win_score double")
    def apply_models(keys: pa.Array, arrays: pa.Array) -> pa.Array:
        keys = keys.to_numpy()
        features = to_matrix(arrays)
        predicted = np.zeros(len(keys), np.int32)
        win_score = np.full(len(keys), np.nan)
        for key, model in fitted_models.items():
            scores = model.scores(features[keys == key], names)
            predicted[keys == key] = model.winners(scores)
            win_score[keys == key] = scores[:, WIN]
        fields = [
            pa.array(values, mask=np.isnan(win_score))
            for values in (predicted, win_score)
        ]
        return pa.StructArray.from_arrays(fields, ["predicted", "win_score"])

    scored_df = examples.rows.withColumn("_scored", apply_models(by, "features")).drop(
        "features"
    )
    return scored_df.select(*scored_df.columns[:-1], "_scored.*")


def predict_by_sign(scored_df: DataFrame) -> DataFrame:
    """Predict a win where ``win_score`` is positive. Intended for binary win/loss models."""
    return scored_df.withColumn("predicted", F.expr("int(win_score > 0)"))
