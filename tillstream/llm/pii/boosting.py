"""Gradient-boosted decision trees, trained on a bounded sample and evaluated as a column expression.

Training takes Newton steps on the logistic loss, following Friedman, Hastie and Tibshirani, "Additive Logistic
Regression" (2000). Trees are complete and stored in level order: node ``n`` has children ``2n + 1`` and ``2n + 2``.
"""

import json
from typing import TypedDict

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM_BINS = 32


class Tree(TypedDict):
    """A binary decision tree. Rows whose feature value exceeds a node's threshold go to the right child."""

    features: list[int]
    thresholds: list[float]
    leaves: list[float]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    count: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
):
    """Return the feature and bin with the highest split gain for each of a level's ``count`` nodes."""
    n_features = bins.shape[1]
    flat_indices = (
        (nodes[:, None] * n_features + np.arange(n_features)) * _NUM_BINS + bins
    ).ravel()
    cum_resid, cum_hess = (
        np.bincount(
            flat_indices, np.repeat(values, n_features), count * n_features * _NUM_BINS
        )
        .reshape(count, n_features, _NUM_BINS)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    gains = cum_resid**2 / (cum_hess + 1) + (cum_resid[..., -1:] - cum_resid) ** 2 / (
        cum_hess[..., -1:] - cum_hess + 1
    )
    return np.divmod(gains.reshape(count, -1).argmax(axis=1), _NUM_BINS)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    count: int = 60,
    depth: int = 4,
    learning_rate: float = 0.4,
) -> list[Tree]:
    """Fit ``count`` trees whose leaf values sum to the log-odds of the positive class."""
    bin_edges = np.empty((samples.shape[1], _NUM_BINS))
    for feature, values in enumerate(samples.T):
        bin_edges[feature] = np.quantile(
            np.unique(values), np.linspace(0, 1, _NUM_BINS), method="nearest"
        )
    bins = np.transpose(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, samples.T)]
    )

    trees, margins = [], np.zeros(len(samples))
    for _ in range(count):
        probs = sigmoid(margins)
        residuals = weights * (labels - probs)
        hessians = weights * probs * (1 - probs)
        tree = Tree(features=[], thresholds=[], leaves=[])
        nodes = np.zeros(len(samples), np.int64)
        for level in range(depth):
            split_features, split_bins = _find_best_splits(
                bins, nodes, 2**level, residuals, hessians
            )
            tree["features"] += split_features.tolist()
            tree["thresholds"] += bin_edges[split_features, split_bins].tolist()
            nodes = 2 * nodes + (
                bins[np.arange(len(samples)), split_features[nodes]] > split_bins[nodes]
            )
        leaves = (
            learning_rate
            * np.bincount(nodes, residuals, 2**depth)
            / (np.bincount(nodes, hessians, 2**depth) + 1)
        )
        tree["leaves"] += leaves.tolist()
        margins += leaves[nodes]
        trees.append(tree)
    return trees


def margin(trees: list[Tree], features: Column) -> Column:
    """Sum the tree outputs for a feature array. The ensemble is one literal in the query plan, whatever its size."""
    schema = "array<struct<features: array<int>, thresholds: array<double>, leaves: array<double>>>"
    n_internal_nodes = len(trees[0]["features"])
    levels = F.sequence(F.lit(1), F.lit(n_internal_nodes.bit_length()))

    def predict_tree(tree: Column) -> Column:
        def descend(node: Column, _level: Column) -> Column:
            return (
                2 * node
                + 1
                + (features[tree["features"][node]] > tree["thresholds"][node]).cast(
                    "int"
                )
            )

        return tree["leaves"][F.aggregate(levels, F.lit(0), descend) - n_internal_nodes]

    return F.aggregate(
        F.from_json(F.lit(json.dumps(trees)), schema),
        F.lit(0.0),
        lambda acc, tree: acc + predict_tree(tree),
    )


def fit_calibration(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map margins to probabilities (Platt, 1999) on held-out rows."""
    pos_weight = weights[labels].sum()
    neg_weight = weights[~labels].sum()
    targets = np.where(
        labels, (pos_weight + 1) / (pos_weight + 2), 1 / (neg_weight + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ coefficients)
        hessian = design.T * (weights * probs * (1 - probs)) @ design + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design.T @ (weights * (targets - probs))
        )
    return float(coefficients[0]), float(coefficients[1])


def find_best_threshold(
    probs: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    false_negative_cost: float,
) -> float:
    """Return the decision threshold with the lowest cost on these rows, where a false positive costs 1.

    Ties are broken by choosing the threshold closest to the optimum for a perfectly calibrated model.
    """
    bayes_threshold = 1 / (1 + false_negative_cost)
    thresholds = np.append(np.linspace(0.05, 0.95, 19), bayes_threshold)
    predictions = probs >= thresholds[:, None]
    costs = (predictions & ~labels) @ weights + false_negative_cost * (
        (~predictions & labels) @ weights
    )
    return float(thresholds[np.lexsort((abs(thresholds - bayes_threshold), costs))[0]])
