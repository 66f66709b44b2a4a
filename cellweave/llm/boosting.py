"""Gradient-boosted decision trees that are fitted on a small sample and applied as Spark SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cellweave.llm.training import sigmoid

_LEARNING_RATE = 0.4
_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.05
_MAX_SPLIT_CANDIDATES = 32


@dataclass(frozen=True)
class Split:
    """An internal node of a decision tree. Leaves are plain floats."""

    feature: int
    cut: float
    low: "Split | float"
    high: "Split | float"


def fit_trees(
    features: np.ndarray, labels: np.ndarray, num_trees: int, max_depth: int
) -> list:
    """Fit trees whose outputs sum to a logit, using one Newton step on logistic loss per tree."""
    quantiles = np.linspace(0, 1, _MAX_SPLIT_CANDIDATES)
    thresholds = [
        np.unique(np.quantile(np.unique(x), quantiles, method="lower"))
        for x in features.T
    ]
    bins = np.column_stack(
        [np.searchsorted(edges, x) for edges, x in zip(thresholds, features.T)]
    )
    flat_bins = bins + _MAX_SPLIT_CANDIDATES * np.arange(len(thresholds))

    def grow_tree(
        rows: np.ndarray, grad_hess: np.ndarray, remaining_depth: int
    ) -> Split | float:
        grad, hess = grad_hess[:, rows].sum(axis=1)
        leaf_value = float(-_LEARNING_RATE * grad / (hess + _L2_PENALTY))
        if not remaining_depth:
            return leaf_value
        left_grad, left_hess = (
            np.bincount(
                flat_bins[rows].ravel(),
                np.repeat(x, len(thresholds)),
                _MAX_SPLIT_CANDIDATES * len(thresholds),
            )
            .reshape(-1, _MAX_SPLIT_CANDIDATES)
            .cumsum(axis=1)
            for x in grad_hess[:, rows]
        )
        gain = left_grad**2 / (left_hess + _L2_PENALTY) - grad**2 / (hess + _L2_PENALTY)
        gain += (grad - left_grad) ** 2 / (hess - left_hess + _L2_PENALTY)
        if gain.max() < _MIN_SPLIT_GAIN:
            return leaf_value
        feature, split_bin = divmod(int(gain.argmax()), _MAX_SPLIT_CANDIDATES)
        is_left = bins[rows, feature] <= split_bin
        children = (
            grow_tree(rows[mask], grad_hess, remaining_depth - 1)
            for mask in (is_left, ~is_left)
        )
        return Split(feature, float(thresholds[feature][split_bin]), *children)

    trees, logits = [], np.zeros(len(labels))
    for _ in range(num_trees):
        probs = sigmoid(logits)
        grad_hess = np.stack([probs - labels, probs * (1 - probs)])
        trees.append(grow_tree(np.arange(len(labels)), grad_hess, max_depth))
        logits += predict(trees[-1:], features)
    return trees


def predict(trees: Sequence[Split | float], features: np.ndarray) -> np.ndarray:
    """Return the sum of the tree outputs for each row of ``features``."""

    def evaluate(node: Split | float) -> np.ndarray | float:
        if not isinstance(node, Split):
            return node
        return np.where(
            features[:, node.feature] <= node.cut,
            evaluate(node.low),
            evaluate(node.high),
        )

    return sum(map(evaluate, trees), np.zeros(len(features)))


def trees_to_sql(trees: Sequence[Split | float], columns: Sequence[str]) -> str:
    """Build a SQL expression over the feature columns that sums the tree outputs."""

    def to_sql(node: Split | float) -> str:
        if not isinstance(node, Split):
            return f"{node!r}D"
        return f"if({columns[node.feature]} <= {node.cut!r}D, {to_sql(node.low)}, {to_sql(node.high)})"

    return " + ".join(map(to_sql, trees))
