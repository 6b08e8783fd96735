"""Gradient-boosted trees for binary classification, trained on a bounded sample and evaluated as Spark SQL.

Based on Friedman, "Greedy Function Approximation" (2001), with Newton steps on the logistic loss.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from swimshed.llm.calibration import sigmoid

_SPLITS_PER_FEATURE = 32
_MIN_GAIN = 0.05
_L2_PENALTY = 1.0


class Split(NamedTuple):
    feature: int
    limit: float
    low: Split | float
    high: Split | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    count: int,
    depth: int,
    learning_rate: float = 0.3,
) -> list:
    """Fit `count` trees whose outputs sum to the log odds of the positive class."""
    quantiles = np.linspace(0, 1, _SPLITS_PER_FEATURE)
    thresholds = (
        np.unique(np.quantile(column, quantiles, method="lower"))
        for column in features.T
    )
    candidate_splits = [
        (feature, float(threshold))
        for feature, values in enumerate(thresholds)
        for threshold in values
    ]
    left_masks = np.column_stack(
        [features[:, feature] <= threshold for feature, threshold in candidate_splits]
    )

    def build_tree(
        rows: np.ndarray, derivatives: np.ndarray, remaining_depth: int
    ) -> Split | float:
        node_sums = derivatives[:, rows].sum(axis=1)
        if remaining_depth:
            left_sums = derivatives[:, rows] @ left_masks[rows]
            gains = (
                _gain(left_sums)
                + _gain(node_sums[:, None] - left_sums)
                - _gain(node_sums)
            )
            if gains.max() > _MIN_GAIN:
                is_left = left_masks[rows, gains.argmax()]
                children = (
                    build_tree(subset, derivatives, remaining_depth - 1)
                    for subset in (rows[is_left], rows[~is_left])
                )
                return Split(*candidate_splits[gains.argmax()], *children)
        return float(learning_rate * node_sums[0] / (node_sums[1] + _L2_PENALTY))

    trees, margin = [], np.zeros(len(labels))
    for _ in range(count):
        probs = sigmoid(margin)
        trees.append(
            build_tree(
                np.arange(len(labels)),
                np.array([labels - probs, probs * (1 - probs)]),
                depth,
            )
        )
        margin += _predict_tree(trees[-1], features)
    return trees


def predict_margins(trees: list, features: np.ndarray) -> np.ndarray:
    return sum(
        (_predict_tree(tree, features) for tree in trees), np.zeros(len(features))
    )


def margin_sql(trees: list, features: str) -> str:
    """Build a SQL expression equivalent to `predict_margins` over the SQL array `features`."""

    def to_sql(tree: Split | float) -> str:
        if isinstance(tree, Split):
            return f"IF({features}[{tree.feature}] <= {tree.limit!r}D, {to_sql(tree.low)}, {to_sql(tree.high)})"
        return f"{tree!r}D"

    return " + ".join(map(to_sql, trees)) or "0D"


def _gain(derivative_sums: np.ndarray) -> np.ndarray:
    return derivative_sums[0] ** 2 / (derivative_sums[1] + _L2_PENALTY)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    return np.where(
        features[:, tree.feature] <= tree.limit,
        _predict_tree(tree.low, features),
        _predict_tree(tree.high, features),
    )
