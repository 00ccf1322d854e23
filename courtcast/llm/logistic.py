"""Logistic regression by coordinate descent on a sparse dataset of bounded size."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Feature(NamedTuple):
    """A feature's non-zero ``values`` at indices ``rows``, with weight penalties and bounds."""

    rows: np.ndarray
    values: np.ndarray
    l1: float = 0.0
    l2: float = 1.0
    lowest: float = -np.inf
    highest: float = np.inf


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: Sequence[Feature],
    targets: np.ndarray,
    row_weights: np.ndarray | None = None,
    sweeps: int = 60,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the regularized log loss and return the weights and each row's fitted log odds.

    ``targets`` may be probabilities.
    """
    row_weights = np.ones(len(targets)) if row_weights is None else row_weights
    weights = np.zeros(len(features))
    log_odds = np.zeros(len(targets))
    for _ in range(sweeps):
        for i, (rows, values, l1, l2, lower_bound, upper_bound) in enumerate(features):
            old_weight = weights[i]
            probabilities = sigmoid(log_odds[rows])
            weighted_values = values * row_weights[rows]
            gradient = (
                weighted_values @ (probabilities - targets[rows]) + l2 * old_weight
            )
            hessian = (weighted_values * values) @ (
                probabilities * (1 - probabilities)
            ) + l2
            newton_weight = old_weight - gradient / hessian
            thresholded = np.sign(newton_weight) * max(
                abs(newton_weight) - l1 / hessian, 0
            )
            # Clip the step size to 1, because Newton steps overshoot where the loss is flat.
            weights[i] = min(
                max(thresholded, old_weight - 1, lower_bound),
                old_weight + 1,
                upper_bound,
            )
            log_odds[rows] += (weights[i] - old_weight) * values
    return weights, log_odds
