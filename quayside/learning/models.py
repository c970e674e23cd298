"""Fitted classifiers as plain dataclasses that compile to column expressions.

Spark ML scores through vector UDFs, at around ten microseconds per row. An expression reads the
feature columns directly, never the label, and works unchanged on a streaming DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from operator import add, and_, attrgetter
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum size of the lookup table that a tree model embeds in a query plan.
MAX_CELLS = 20_000


@dataclass(frozen=True)
class LinearModel:
    """A classifier whose log odds of label 1 are linear: logistic regression or naive Bayes."""

    intercept: float
    weights: Mapping[str, float]
    iterations: int = 0

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.weights)

    def log_odds(self) -> Column:
        terms = (F.col(feature) * weight for feature, weight in self.weights.items())
        return reduce(add, terms, F.lit(self.intercept))

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.log_odds()))

    def raw_scores(self) -> tuple[Column, Column]:
        """Return the log odds of labels 0 and 1."""
        return -self.log_odds(), self.log_odds()


@dataclass(frozen=True, kw_only=True)
class BayesModel(LinearModel):
    """A naive Bayes model, stored as log odds relative to a baseline linear score for label 0."""

    base_prior: float
    base_weights: Mapping[str, float]

    @classmethod
    def of(
        cls, priors: Sequence[float], weights: Mapping[str, Sequence[float]]
    ) -> BayesModel:
        """Build a model from the log priors and log weights of labels 0 and 1."""
        return cls(
            priors[1] - priors[0],
            {
                feature: weight_1 - weight_0
                for feature, (weight_0, weight_1) in weights.items()
            },
            base_prior=priors[0],
            base_weights={
                feature: weight_0 for feature, (weight_0, _) in weights.items()
            },
        )

    def raw_scores(self) -> tuple[Column, Column]:
        """Return the log prior plus the log-likelihood for labels 0 and 1."""
        base_score = LinearModel(self.base_prior, self.base_weights).log_odds()
        return base_score, base_score + self.log_odds()


@dataclass(frozen=True)
class TreeNode:
    """A tree node with its training row counts. Rows at or below the threshold go left."""

    rows: int
    positives: int
    feature: str | None = None
    threshold: float | None = None
    children: tuple[TreeNode, ...] = ()

    @property
    def share(self) -> float:
        """The fraction of the node's training rows with label 1."""
        return self.positives / self.rows if self.rows else 0.0

    def walk(self, path: str = "T") -> Iterator[tuple[str, TreeNode]]:
        """Yield ``(path, node)`` pairs in preorder, appending L or R to the path at each level."""
        yield path, self
        for side, child in zip("LR", self.children, strict=False):
            yield from child.walk(path + side)

    def cut(self, max_depth: int) -> TreeNode:
        """Return the tree pruned to ``max_depth``, as if trained with that depth limit."""
        if max_depth == 0:
            return TreeNode(self.rows, self.positives)
        return replace(
            self, children=tuple(child.cut(max_depth - 1) for child in self.children)
        )

    def evaluate(
        self, leaf_fn: LeafValue, points: Mapping[str, np.ndarray]
    ) -> np.ndarray:
        """Apply ``leaf_fn`` to the leaf that each point falls into."""
        if not self.children:
            return np.array(leaf_fn(self))
        left, right = (child.evaluate(leaf_fn, points) for child in self.children)
        return np.where(points[self.feature] <= self.threshold, left, right)

    def sql(self, leaf_fn: LeafValue) -> str:
        """Build a SQL expression for the ``leaf_fn`` value of the leaf that a row falls into."""
        if not self.children:
            return f"{leaf_fn(self)!r}D"
        left, right = self.children
        column = self.feature.replace("`", "``")
        return f"IF(`{column}` <= {self.threshold!r}D, {left.sql(leaf_fn)}, {right.sql(leaf_fn)})"


LeafValue = Callable[[TreeNode], float]


@dataclass(frozen=True)
class TreeModel:
    """A single decision tree, or a forest that averages its trees."""

    features: tuple[str, ...]
    trees: tuple[TreeNode, ...]

    def probability(self) -> Column:
        return self._mean_of_leaves(attrgetter("share"))

    def raw_scores(self) -> tuple[Column, Column]:
        """Return per-label scores: leaf counts for a tree, or summed probabilities for a forest."""
        if len(self.trees) > 1:
            votes = self.probability() * len(self.trees)
            return len(self.trees) - votes, votes
        negatives = self._mean_of_leaves(lambda leaf: leaf.rows - leaf.positives)
        return negatives, self._mean_of_leaves(attrgetter("positives"))

    def importances(self) -> dict[str, float]:
        """Return Gini feature importances, normalized per tree and averaged over trees."""
        importances = dict.fromkeys(self.features, 0.0)
        trees_with_splits = [tree for tree in self.trees if tree.children]
        for tree in trees_with_splits:
            splits = [
                (node.feature, _gini_gain(node))
                for _, node in tree.walk()
                if node.children
            ]
            total_gain = sum(gain for _, gain in splits)
            for feature, gain in splits:
                importances[feature] += gain / total_gain / len(trees_with_splits)
        return importances

    def _mean_of_leaves(self, leaf_fn: LeafValue) -> Column:
        """Average leaf values with one lookup per row, or by traversal if the table is too large.

        The thresholds partition the feature space into cells of constant probability. Encoded
        features produce a few thousand cells, regardless of the number of trees.
        """
        thresholds = self._thresholds()
        if math.prod(len(edges) + 1 for edges in thresholds.values()) > MAX_CELLS:
            return self._walk_trees(leaf_fn)
        axes = np.meshgrid(
            *([*edges, math.inf] for edges in thresholds.values()), indexing="ij"
        )
        points = dict(zip(thresholds, axes, strict=True))
        lookup_table = sum(tree.evaluate(leaf_fn, points) for tree in self.trees) / len(
            self.trees
        )
        # Send the table to the JVM as a string in a single call. Catalyst then constant-folds it.
        serialized = F.lit(",".join(map(repr, lookup_table.ravel().tolist())))
        return F.get(
            F.split(serialized, ",").cast("array<double>"), _grid_cell_index(thresholds)
        )

    def _thresholds(self) -> dict[str, list[float]]:
        splits = [
            node for tree in self.trees for _, node in tree.walk() if node.children
        ]
        return {
            feature: sorted(
                {node.threshold for node in splits if node.feature == feature}
            )
            for feature in dict.fromkeys(node.feature for node in splits)
        }

    def _walk_trees(self, leaf_fn: LeafValue) -> Column:
        # Codegen would inline a forest into one method too large for the JIT compiler. Inside a
        # higher-order function the tree expressions are interpreted, which is much faster.
        leaves = F.expr(f"array({', '.join(tree.sql(leaf_fn) for tree in self.trees)})")
        return F.aggregate(leaves, F.lit(0.0), lambda acc, leaf: acc + leaf) / len(
            self.trees
        )


Classifier = LinearModel | TreeModel


def predict_label(probability: Column) -> Column:
    """Convert a positive-class probability to a 0/1 label. Exactly 0.5 maps to 0."""
    return (probability > 0.5).cast("int")


def score(
    model: Classifier, df: DataFrame, eligible: Column | None = None
) -> DataFrame:
    """Add ``probability`` and ``prediction``. ``df`` needs the model's features but not the label.

    Both columns are null for rows that have a null feature or are not ``eligible``.
    """
    is_complete = reduce(and_, map(F.isnotnull, model.features))
    probability = F.when(
        is_complete if eligible is None else is_complete & eligible, model.probability()
    )
    scored_df = df.withColumn("probability", probability)
    return scored_df.withColumn("prediction", predict_label(F.col("probability")))


def prediction_columns(model: Classifier) -> dict[str, Column]:
    """Return per-label raw scores and probabilities, and the prediction, for non-null features."""
    raw_0, raw_1 = model.raw_scores()
    probability = model.probability()
    return {
        "raw_0": raw_0,
        "raw_1": raw_1,
        "probability_0": 1 - probability,
        "probability_1": probability,
        "prediction": predict_label(probability),
    }


def model_to_dict(model: Classifier) -> dict[str, Any]:
    """Serialize the model to a JSON-compatible dict that ``model_from_dict`` restores exactly."""
    return asdict(model)


def model_from_dict(data: Mapping[str, Any]) -> Classifier:
    """Deserialize a model from the output of ``model_to_dict``."""

    def parse_node(fields: Mapping[str, Any]) -> TreeNode:
        return TreeNode(
            **{**fields, "children": tuple(map(parse_node, fields["children"]))}
        )

    if "trees" in data:
        return TreeModel(tuple(data["features"]), tuple(map(parse_node, data["trees"])))
    return (BayesModel if "base_prior" in data else LinearModel)(**data)


def _grid_cell_index(thresholds: Mapping[str, Sequence[float]]) -> Column:
    """Return a row's flat index in the ``thresholds`` grid, where the last feature has stride 1."""
    cell_index, stride = F.lit(0), 1
    for feature, edges in reversed(thresholds.items()):
        offset = F.when(F.col(feature) <= edges[0], 0)
        for bucket, edge in enumerate(edges[1:], start=1):
            offset = offset.when(F.col(feature) <= edge, bucket * stride)
        cell_index += offset.otherwise(len(edges) * stride)
        stride *= len(edges) + 1
    return cell_index


def _gini_gain(node: TreeNode) -> float:
    """Compute a split's row-weighted Gini impurity decrease, in a form that is never negative."""
    left, right = node.children
    return 2 * left.rows * right.rows / node.rows * (left.share - right.share) ** 2
