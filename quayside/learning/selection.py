"""Model selection: cross-validation, learning curves, tree depth tuning and feature elimination."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from quayside.learning.cases import WeightedDataset
from quayside.learning.evaluation import compute_accuracies
from quayside.learning.models import Classifier
from quayside.learning.training import (
    DECISION_TREE,
    MODEL_TYPES,
    train,
    train_classifiers,
)
from quayside.operators.reshape import union_by_name
from quayside.operators.splits import DEFAULT_SEED
from quayside.session import create_local_dataframe, run_concurrently


def compare_models(
    train_set: WeightedDataset,
    test_set: WeightedDataset,
    model_types: Sequence[str] = MODEL_TYPES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train each model type on the same data and return its test accuracy, one row per model."""
    train_rows = F.lit(train_set.rows).cast("bigint").alias("train_rows")
    accuracies_df = compute_accuracies(
        test_set, train_classifiers(train_set, model_types, seed)
    )
    return accuracies_df.select("model", train_rows, "test_rows", "correct", "accuracy")


def cross_validate(
    cases: WeightedDataset,
    fold_column: str,
    num_folds: int,
    model_types: Sequence[str] = MODEL_TYPES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run k-fold cross-validation with ``compare_models``. Fold numbers start at 0."""

    def evaluate_fold(fold: int) -> DataFrame:
        is_held_out = F.col(fold_column) == fold
        metrics_df = compare_models(
            cases.where(~is_held_out), cases.where(is_held_out), model_types, seed
        )
        return metrics_df.select(
            "model", F.lit(fold).alias(fold_column), *metrics_df.columns[1:]
        )

    fold_results = run_concurrently(
        cases.table.sparkSession, (partial(evaluate_fold, n) for n in range(num_folds))
    )
    mean_accuracy = F.avg("accuracy").over(Window.partitionBy("model"))
    return union_by_name(fold_results).withColumn("mean_accuracy", mean_accuracy)


def learning_curve(
    train_set: WeightedDataset,
    test_set: WeightedDataset,
    model_type: str,
    fold_column: str,
    num_folds: int,
) -> DataFrame:
    """Return the test accuracy after training on the first 1, 2, ..., ``num_folds`` folds."""

    def evaluate_subset(folds_used: int) -> DataFrame:
        train_subset = train_set.where(F.col(fold_column) < folds_used)
        metrics_df = compare_models(train_subset, test_set, [model_type]).drop("model")
        return metrics_df.select(F.lit(folds_used).alias("folds_used"), "*")

    tasks = (
        partial(evaluate_subset, folds_used) for folds_used in range(1, num_folds + 1)
    )
    return union_by_name(run_concurrently(test_set.table.sparkSession, tasks))


def search_tree_depth(
    train_set: WeightedDataset,
    validation_set: WeightedDataset,
    test_set: WeightedDataset,
    max_depth: int,
) -> DataFrame:
    """Return the training and validation accuracy for each tree depth up to ``max_depth``.

    The depth with the best validation accuracy is flagged as ``chosen`` and is the only one
    evaluated on the test set. Ties go to the smaller depth. Trees are grown greedily from the root,
    so a single tree is trained at the maximum depth and truncated to get the shallower ones.
    """
    spark = train_set.table.sparkSession
    full_tree = train(train_set, DECISION_TREE, maxDepth=max_depth)
    (root,) = full_tree.trees
    trees = {
        depth: replace(full_tree, trees=(root.cut(depth),))
        for depth in range(1, max_depth + 1)
    }
    train_metrics, validation_metrics = run_concurrently(
        spark,
        (
            partial(_collect_accuracies, dataset, trees)
            for dataset in (train_set, validation_set)
        ),
    )
    best_depth = max(trees, key=lambda depth: validation_metrics[depth].correct)
    test_metrics = _collect_accuracies(test_set, {best_depth: trees[best_depth]})[
        best_depth
    ]
    rows = [
        (
            depth,
            train_metrics[depth].test_rows,
            validation_metrics[depth].test_rows,
            train_metrics[depth].accuracy,
            validation_metrics[depth].accuracy,
            depth == best_depth,
            test_metrics.accuracy if depth == best_depth else None,
        )
        for depth in trees
    ]
    schema = (
        "max_depth int, fit_rows bigint, validation_rows bigint, fit_accuracy double, "
        "validation_accuracy double, chosen boolean, test_accuracy double"
    )
    return create_local_dataframe(spark, rows, schema)


def eliminate_features(
    train_fn: Callable[[Sequence[str]], Classifier],
    validation_set: WeightedDataset,
    min_features: int,
) -> DataFrame:
    """Run backward feature elimination until ``min_features`` features remain.

    ``train_fn`` returns a model for a list of features. Each round evaluates all candidates in one
    pass and drops the feature whose removal gives the best validation accuracy. Ties drop the
    earliest feature.
    """
    remaining = list(validation_set.features)
    (baseline,) = _collect_accuracies(
        validation_set, {"all": train_fn(remaining)}
    ).values()
    rows = [(0, None, ",".join(remaining), baseline.correct, baseline.accuracy)]
    while len(remaining) > min_features:
        candidates = {
            name: train_fn([other for other in remaining if other != name])
            for name in remaining
        }
        results = _collect_accuracies(validation_set, candidates)
        best = max(
            (results[name] for name in remaining), key=lambda result: result.correct
        )
        remaining.remove(best.model)
        rows.append(
            (len(rows), best.model, ",".join(remaining), best.correct, best.accuracy)
        )
    schema = "round_no int, dropped string, features_left string, correct bigint, accuracy double"
    return create_local_dataframe(validation_set.table.sparkSession, rows, schema)


def _collect_accuracies(
    cases: WeightedDataset, models: Mapping[str | int, Classifier]
) -> dict[str | int, Row]:
    return {row.model: row for row in compute_accuracies(cases, models).collect()}
