"""Train the four supported classifier types with Spark ML."""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    NaiveBayes,
)
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.learning.cases import WEIGHT_COLUMN, WeightedDataset
from quayside.learning.forest import WeightedRandomForest
from quayside.learning.models import (
    BayesModel,
    Classifier,
    LinearModel,
    TreeNode,
    TreeModel,
)
from quayside.operators.splits import DEFAULT_SEED
from quayside.session import run_concurrently

logger = logging.getLogger(__name__)

DECISION_TREE = "decision_tree"
RANDOM_FOREST = "random_forest"
LOGISTIC_REGRESSION = "logistic_regression"
NAIVE_BAYES = "naive_bayes"
MODEL_TYPES = (DECISION_TREE, RANDOM_FOREST, LOGISTIC_REGRESSION, NAIVE_BAYES)

# Enough bins for a split threshold next to every value that covers 0.1% of the rows. Spark
# allocates at most one bin per distinct value, so this adds no cost for encoded features.
TREE_BINS = 4096

LOGISTIC_DEFAULTS = {"maxIter": 100, "tol": 1e-6}

# For logistic regression, features that exceed this magnitude are scaled down to it.
_MAX_FEATURE_MAGNITUDE = 1000

# Sample weight as a fraction of the total row count.
_WEIGHT_FRACTION_COLUMN = "share"

_TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector column in the given order. Null features raise an error."""
    return _build_assembler(features).transform(df)


def feature_array(features: Sequence[str]) -> Column:
    """Return the same values as ``assemble_features``, as a plain array instead of an ML vector."""
    return F.array(*(F.col(feature).cast("double") for feature in features))


def train(
    cases: WeightedDataset, kind: str, seed: int = DEFAULT_SEED, **params: Any
) -> Classifier:
    """Fit a pipeline of feature assembly, label indexing and a classifier from ``MODEL_TYPES``.

    ``params`` override the Spark ML estimator's defaults: Gini trees of depth 5, twenty trees per
    forest, unregularized logistic regression, and multinomial naive Bayes with smoothing 1. Returns
    a constant model if either class is missing from the training data.
    """
    estimator = _build_estimator(kind, seed, params)
    negatives, positives = cases.label_totals
    if not negatives or not positives:
        return _build_constant_model(kind, cases.features, negatives, positives)
    # Fix the label order so that predicted indices equal the labels regardless of class frequency.
    label_indexer = StringIndexerModel.from_labels(["0", "1"], "outcome", "label")
    outcome = F.col(cases.label).cast("int").alias("outcome")
    weight_fraction = (F.col(WEIGHT_COLUMN) / (negatives + positives)).alias(
        _WEIGHT_FRACTION_COLUMN
    )
    pipeline = Pipeline(
        stages=[_build_assembler(cases.features), label_indexer, estimator]
    )
    scales = (
        _compute_feature_scales(cases)
        if kind == LOGISTIC_REGRESSION
        else dict.fromkeys(cases.features, 1)
    )
    scaled_features = (
        (F.col(feature) / scale).alias(feature) for feature, scale in scales.items()
    )
    pipeline_model = pipeline.fit(
        cases.table.select(*scaled_features, outcome, WEIGHT_COLUMN, weight_fraction)
    )
    return _convert_spark_model(kind, pipeline_model.stages[-1], scales)


def train_classifiers(
    cases: WeightedDataset,
    model_types: Sequence[str] = MODEL_TYPES,
    seed: int = DEFAULT_SEED,
) -> dict[str, Classifier]:
    """Train several classifier types concurrently on the same dataset."""
    tasks = (partial(train, cases, model_type, seed) for model_type in model_types)
    return dict(
        zip(model_types, run_concurrently(cases.table.sparkSession, tasks), strict=True)
    )


def _build_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def _compute_feature_scales(cases: WeightedDataset) -> dict[str, float]:
    """Return the divisor used to scale each feature for logistic regression.

    The solver stops once every coefficient update is below the tolerance. A single extreme value
    makes its coefficient's first updates that small, even when it is far from the optimum.
    """
    max_abs_exprs = (
        F.max(F.abs(F.col(feature).cast("double"))) for feature in cases.features
    )
    magnitudes = zip(
        cases.features, cases.table.agg(*max_abs_exprs).first(), strict=True
    )
    return {
        feature: max(1, (magnitude or 0) / _MAX_FEATURE_MAGNITUDE)
        for feature, magnitude in magnitudes
    }


def _build_estimator(kind: str, seed: int, params: dict[str, Any]) -> Estimator:
    tree_params = {"maxBins": TREE_BINS, "seed": seed, **params}
    if kind == DECISION_TREE:
        return DecisionTreeClassifier(weightCol=WEIGHT_COLUMN, **tree_params)
    if kind == RANDOM_FOREST:
        return WeightedRandomForest(**tree_params)
    if kind == LOGISTIC_REGRESSION:
        # Newton's method converges in fewer passes than LogisticRegression, which stops early at a
        # point that depends on how rows were aggregated. Weights below 1 initialize the solver near
        # probability 0.5; large raw counts would initialize it so far away that it diverges.
        glm_params = {**LOGISTIC_DEFAULTS, **params}
        return GeneralizedLinearRegression(
            family="binomial", weightCol=_WEIGHT_FRACTION_COLUMN, **glm_params
        )
    if kind == NAIVE_BAYES:
        return NaiveBayes(weightCol=WEIGHT_COLUMN, modelType="multinomial", **params)
    raise ValueError(
        f"Unknown kind of classifier {kind!r}; choose from {', '.join(MODEL_TYPES)}"
    )


def _build_constant_model(
    kind: str, features: tuple[str, ...], negatives: int, positives: int
) -> Classifier:
    if kind in (DECISION_TREE, RANDOM_FOREST):
        return TreeModel(features, (TreeNode(negatives + positives, positives),))
    return LinearModel(
        math.log((positives + 1) / (negatives + 1)), dict.fromkeys(features, 0.0)
    )


def _convert_spark_model(
    kind: str, model: Transformer, scales: Mapping[str, float]
) -> Classifier:
    features = tuple(scales)
    if kind == DECISION_TREE:
        return TreeModel(features, (_extract_tree(model, features),))
    if kind == RANDOM_FOREST:
        trees = (_extract_tree(forest.trees[0], features) for forest in model.stages)
        return TreeModel(features, tuple(trees))
    if kind == LOGISTIC_REGRESSION:
        iterations = model.summary.numIterations
        if iterations >= model.getMaxIter():
            logger.warning(
                "Logistic regression used all %d iterations and may be off", iterations
            )
        scaled_weights = zip(
            features, model.coefficients.toArray().tolist(), strict=True
        )
        weights = {
            feature: weight / scales[feature] for feature, weight in scaled_weights
        }
        return LinearModel(model.intercept, weights, iterations)
    likelihoods = zip(features, model.theta.toArray().T.tolist(), strict=True)
    return BayesModel.of(model.pi.toArray().tolist(), dict(likelihoods))


def _extract_tree(
    model: DecisionTreeClassificationModel, features: tuple[str, ...]
) -> TreeNode:
    """Reconstruct a fitted tree, which PySpark exposes only via its debug string and predictions.

    The debug string lists the splits in preorder. A leaf's label counts are the raw prediction for
    any point that reaches it, and such a point is built from the thresholds along its path.
    """
    lines: Iterator[str] = (
        line for line in model.toDebugString.splitlines()[1:] if "Else (" not in line
    )

    def parse_node(point: list[float]) -> TreeNode:
        split_match = _TREE_SPLIT_PATTERN.search(next(lines))
        if split_match is None:
            negatives, positives = model.predictRaw(Vectors.dense(point))
            return TreeNode(round(negatives + positives), round(positives))
        index = int(split_match[1])
        threshold = float(split_match[2])
        left, right = (
            parse_node([*point[:index], value, *point[index + 1 :]])
            for value in (threshold, math.nextafter(threshold, math.inf))
        )
        totals = (left.rows + right.rows, left.positives + right.positives)
        return TreeNode(*totals, features[index], threshold, (left, right))

    root = parse_node([0.0] * len(features))
    if (num_nodes := len(list(root.walk()))) != model.numNodes:
        raise RuntimeError(
            f"Read {num_nodes} nodes from the text of a tree that has {model.numNodes}"
        )
    return root
