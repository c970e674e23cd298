"""NumPy reference implementations of the classifiers, computed on unaggregated rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quayside.learning.models import TreeNode
from quayside.plans.features.encoding import FEATURES
from tests.support import run_reference_sql


@dataclass(frozen=True)
class ReferenceDataset:
    """Valid passenger rows, as computed by the DuckDB reference query."""

    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray
    lots: np.ndarray

    @classmethod
    def usable(cls, data_dir: str) -> ReferenceDataset:
        table = run_reference_sql(data_dir, "usable_rows").sort_by("passengerid")
        x = np.array(table["x"].to_pylist())
        ids, y, buckets = (
            table[name].to_numpy() for name in ("passengerid", "survived", "lot")
        )
        return cls(ids, x, y, buckets)

    def where(self, mask: np.ndarray) -> ReferenceDataset:
        return ReferenceDataset(
            self.ids[mask], self.x[mask], self.y[mask], self.lots[mask]
        )

    def lots_in(self, start: int, end: int) -> ReferenceDataset:
        return self.where((start <= self.lots) & (self.lots < end))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def with_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def fit_logistic_regression(dataset: ReferenceDataset) -> np.ndarray:
    """Fit the maximum-likelihood intercept and weights using Newton's method."""
    x = with_intercept(dataset.x)
    weights = np.zeros(x.shape[1])
    for _ in range(60):
        p = sigmoid(x @ weights)
        weights += np.linalg.solve((x.T * p * (1 - p)) @ x, x.T @ (dataset.y - p))
    return weights


def mean_log_loss(dataset: ReferenceDataset, weights: np.ndarray) -> float:
    p = sigmoid(with_intercept(dataset.x) @ weights)
    return -np.log(np.where(dataset.y == 1, p, 1 - p)).mean()


def bayes_scores(
    train: ReferenceDataset, x_test: np.ndarray, features: tuple[str, ...] = FEATURES
) -> list[np.ndarray]:
    """Compute multinomial naive Bayes scores for labels 0 and 1 using the given features."""
    feature_indices = [FEATURES.index(feature) for feature in features]
    scores = []
    for label in (0, 1):
        x = train.x[train.y == label][:, feature_indices]
        weights = np.log((x.sum(axis=0) + 1) / (x.sum() + len(feature_indices)))
        scores.append(
            np.log((len(x) + 1) / (len(train.y) + 2))
            + x_test[:, feature_indices] @ weights
        )
    return scores


def count_bayes_correct(
    train: ReferenceDataset,
    test: ReferenceDataset,
    features: tuple[str, ...] = FEATURES,
) -> int:
    """Count the test rows that naive Bayes classifies correctly using the given features."""
    negative_scores, positive_scores = bayes_scores(train, test.x, features)
    return int(((positive_scores > negative_scores) == test.y).sum())


def impurity(y: np.ndarray) -> float:
    return 2 * y.sum() * (1 - y.mean())


def split_impurities(dataset: ReferenceDataset) -> dict[tuple[int, float], float]:
    """Return the impurity after each candidate split, keyed by feature index and threshold."""
    return {
        (index, threshold): impurity(dataset.y[column <= threshold])
        + impurity(dataset.y[column > threshold])
        for index, column in enumerate(dataset.x.T)
        for threshold in np.unique(column)[:-1]
    }


def can_predict_one_label(dataset: ReferenceDataset, depth: int, label: int) -> bool:
    """Return whether some greedily grown tree of this depth predicts ``label`` for every row."""
    splits = split_impurities(dataset)
    min_impurity = min(splits.values(), default=np.inf)
    if depth == 0 or min_impurity >= impurity(dataset.y) - 1e-9:
        return (dataset.y == label).mean() >= 0.5
    best_splits = [
        split
        for split, split_impurity in splits.items()
        if split_impurity < min_impurity + 1e-9
    ]
    left_masks = (dataset.x[:, index] <= threshold for index, threshold in best_splits)
    return any(
        all(
            can_predict_one_label(dataset.where(mask), depth - 1, label)
            for mask in (left_mask, ~left_mask)
        )
        for left_mask in left_masks
    )


def assert_greedy_tree(node: TreeNode, dataset: ReferenceDataset, depth: int) -> None:
    """Assert that counts are correct, splits are optimal and no leaf is over-pruned."""
    assert (node.rows, node.positives) == (len(dataset.y), dataset.y.sum())
    if not node.children:
        assert can_predict_one_label(dataset, depth, int(node.share > 0.5))
        return
    assert depth > 0
    left_mask = dataset.x[:, FEATURES.index(node.feature)] <= node.threshold
    split_impurity = impurity(dataset.y[left_mask]) + impurity(dataset.y[~left_mask])
    assert split_impurity <= min(split_impurities(dataset).values()) + 1e-9
    for child, mask in zip(node.children, (left_mask, ~left_mask), strict=True):
        assert_greedy_tree(child, dataset.where(mask), depth - 1)


def leaf_probabilities(node: TreeNode, x: np.ndarray) -> np.ndarray:
    """Return the positive-class probability at each row's leaf."""
    if not node.children:
        return np.full(len(x), node.share)
    left, right = (leaf_probabilities(child, x) for child in node.children)
    return np.where(x[:, FEATURES.index(node.feature)] <= node.threshold, left, right)
