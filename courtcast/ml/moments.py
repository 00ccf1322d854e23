"""Mergeable sufficient statistics for fitting ridge models without rescanning the rows."""

from typing import NamedTuple

import numpy as np

from courtcast.operators.scaling import Bounds
from courtcast.schema import LABELS


class Moments(NamedTuple):
    """Count, means, centred cross products and ranges of a set of examples.

    The columns are the features followed by the one-hot encoded label. Centring preserves
    precision for features far from zero, such as a season. A feature with missing values has a
    NaN mean, which does not affect other features; its range ignores the missing values.
    """

    n_rows: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray, labels: np.ndarray) -> "Moments":
        """Compute the moments of one or more examples."""
        values = np.hstack([features, labels[:, None] == LABELS])
        mean = values.mean(axis=0)
        centred = values - mean
        low = np.fmin.reduce(values)
        high = np.fmax.reduce(values)
        return cls(len(values), mean, centred.T @ centred, low, high)

    def merged(self, other: "Moments") -> "Moments":
        """Return the combined moments of both sets (Chan, Golub and LeVeque, 1979)."""
        n_rows = self.n_rows + other.n_rows
        delta = other.mean - self.mean
        weight = other.n_rows / n_rows
        return Moments(
            n_rows,
            self.mean + delta * weight,
            self.scatter
            + other.scatter
            + np.outer(delta, delta * (self.n_rows * weight)),
            np.fmin(self.low, other.low),
            np.fmax(self.high, other.high),
        )

    def without(self, subset: "Moments") -> "Moments":
        """Subtract the moments of a proper subset of the examples. Ranges are unchanged."""
        return self.merged(
            subset._replace(n_rows=-subset.n_rows, scatter=-subset.scatter)
        )

    def labels(self) -> tuple[int, ...]:
        """Return the labels present in the examples."""
        return tuple(
            label for label, seen in zip(LABELS, self.high[-len(LABELS) :]) if seen
        )

    def complete_bounds(self, names: tuple[str, ...]) -> Bounds:
        """Return the min/max bounds of the features that have no missing values."""
        stats = zip(names, self.mean, self.low.tolist(), self.high.tolist())
        return {
            name: (low, high) for name, mean, low, high in stats if not np.isnan(mean)
        }
