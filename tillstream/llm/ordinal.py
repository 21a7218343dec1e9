"""Cumulative-link ordinal regression on sparse rows, after McCullagh, "Regression Models for Ordinal Data" (1980).

A single weight vector scores each row, and ordered thresholds map the scores to grades:
``P(grade >= grades[k + 1]) = sigmoid(score - thresholds[k])``.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np


class SparseMatrix(NamedTuple):
    """A sparse matrix with ``size`` rows, in coordinate (COO) format."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.size)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _thresholds(steps: np.ndarray) -> np.ndarray:
    """Convert steps to increasing thresholds: the first is unconstrained, and each later one adds ``exp(step)``."""
    return np.cumsum(np.concatenate([steps[:1], np.exp(steps[1:])]))


def _gradient(
    features: SparseMatrix, levels: np.ndarray, weights: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Return the gradient of the negative log-likelihood with respect to the weights, followed by the steps."""
    edges = np.concatenate([[-np.inf], _thresholds(steps), [np.inf]])
    scores = features.times(weights)
    p_below = _sigmoid(edges[levels] - scores)
    p_above = _sigmoid(scores - edges[levels + 1])
    weight_grad = np.bincount(
        features.columns,
        features.values * (p_above - p_below)[features.rows],
        len(weights),
    )
    gap_term = (1 / np.expm1(np.minimum(np.diff(edges), 500)))[levels]
    threshold_grad = (
        np.bincount(levels, p_below + gap_term)[1:]
        - np.bincount(levels, p_above + gap_term)[:-1]
    )
    step_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
        [[1], np.exp(steps[1:])]
    )
    return np.concatenate([weight_grad, step_grad])


@dataclass(frozen=True)
class OrdinalModel:
    grades: list[int]
    thresholds: list[float]
    weights: list[float]

    @classmethod
    def fit(
        cls,
        features: SparseMatrix,
        n_features: int,
        grades: np.ndarray,
        penalty: float = 0.5,
        n_iterations: int = 400,
    ) -> Self:
        """Maximise the likelihood with Adam, using an L1 ``penalty`` and non-negative weights.

        Features can therefore only raise a grade, so benign text around an insult cannot mask it. If the training
        data has a single grade, the model always predicts it; if the data is empty, it predicts 0.
        """
        classes, levels = np.unique(grades, return_inverse=True)
        if len(classes) < 2:
            return cls(classes.tolist() or [0], [], [0.0] * n_features)
        parameters, first_moment, second_moment = np.zeros(
            (3, n_features + len(classes) - 1)
        )
        weights = parameters[:n_features]
        steps = parameters[n_features:]
        learning_rates = np.concatenate(
            [np.full(n_features, 0.1), [0.3], np.full(len(steps) - 1, 0.05)]
        )
        for iteration in range(1, n_iterations + 1):
            gradient = _gradient(features, levels, weights, steps)
            gradient[:n_features] += penalty
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**iteration)
                / (np.sqrt(second_moment / (1 - 0.95**iteration)) + 1e-9)
            )
            parameters -= learning_rates * (1 - iteration / n_iterations) * direction
            np.maximum(weights, 0, out=weights)
        return cls(classes.tolist(), _thresholds(steps).tolist(), weights.tolist())

    def probabilities(self, features: SparseMatrix) -> np.ndarray:
        """Return the predicted probability of each grade for each row."""
        edges = np.array([-np.inf, *self.thresholds, np.inf])
        p_at_least = _sigmoid(features.times(np.array(self.weights))[:, None] - edges)
        return p_at_least[:, :-1] - p_at_least[:, 1:]
