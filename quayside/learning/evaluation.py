"""Classifier evaluation on held-out data.

Models are applied to a ``WeightedDataset``, so each distinct row is scored once and weighted by its
count. Predictions are computed from the features alone before being compared with the label. Ratios
are unrounded, and null when the denominator is zero.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.buckets import EqualWidthBuckets
from quayside.learning.cases import WeightedDataset, weighted_count, weighted_sum
from quayside.learning.models import Classifier, LinearModel, predict_label, score
from quayside.operators.rates import fill_missing_buckets
from quayside.operators.reshape import aggregate_to_rows, union_by_name

# ROC AUC ranks probabilities within this many buckets, then combines the per-bucket results.
_RANK_BUCKETS = 65_536


def accuracy(
    scored_df: DataFrame, label: str, prediction_col: str = "prediction"
) -> DataFrame:
    """Compute ``test_rows``, ``correct`` and ``accuracy`` from existing predictions."""
    correct = F.count_if(F.col(label) == F.col(prediction_col))
    return scored_df.agg(
        F.count("*").alias("test_rows"),
        correct.alias("correct"),
        F.try_divide(correct, F.count("*")).alias("accuracy"),
    )


def compute_accuracies(
    dataset: WeightedDataset, models: Mapping[str, Classifier]
) -> DataFrame:
    """Compute ``test_rows``, ``correct`` and ``accuracy`` for each ``model``."""
    scored_df, predictions = _add_predictions(dataset, models)
    rows = (
        {"model": F.lit(name), **_accuracy_columns(dataset, prediction)}
        for name, prediction in predictions.items()
    )
    return aggregate_to_rows(scored_df, rows)


def compute_accuracy_by_group(
    dataset: WeightedDataset, model: Classifier, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy and actual and predicted positive counts per group of feature values."""
    prediction = F.col("prediction")
    metrics = {
        "positives": weighted_count(dataset.is_positive),
        "predicted_positives": weighted_count(prediction == 1),
        **_accuracy_columns(dataset, prediction),
    }
    aggregates = (column.alias(name) for name, column in metrics.items())
    return score(model, dataset.table).groupBy(*keys).agg(*aggregates)


def compute_confusion_metrics(
    dataset: WeightedDataset, models: Mapping[str, Classifier]
) -> DataFrame:
    """Compute each model's confusion matrix and its precision, recall and F1 for label 1."""
    scored_df, predictions = _add_predictions(dataset, models)
    is_positive = dataset.is_positive

    def count_outcomes(name: str, predicted_positive: Column) -> dict[str, Column]:
        return {
            "model": F.lit(name),
            "positives": weighted_count(is_positive),
            "negatives": weighted_count(~is_positive),
            "true_pos": weighted_count(is_positive & predicted_positive),
            "false_neg": weighted_count(is_positive & ~predicted_positive),
            "false_pos": weighted_count(~is_positive & predicted_positive),
            "true_neg": weighted_count(~is_positive & ~predicted_positive),
        }

    rows = (
        count_outcomes(name, prediction == 1)
        for name, prediction in predictions.items()
    )
    true_pos = F.col("true_pos")
    false_pos = F.col("false_pos")
    false_neg = F.col("false_neg")
    return aggregate_to_rows(scored_df, rows).withColumns(
        {
            "precision_score": F.try_divide(true_pos, true_pos + false_pos),
            "recall_score": F.try_divide(true_pos, true_pos + false_neg),
            "f1_score": F.try_divide(
                2 * true_pos, 2 * true_pos + false_pos + false_neg
            ),
        }
    )


def compute_model_agreement(
    dataset: WeightedDataset, models: Mapping[str, Classifier]
) -> DataFrame:
    """For each model pair, count the rows that both, only one or neither classifies correctly."""
    scored_df, predictions = _add_predictions(dataset, models)
    correct = {
        name: prediction == F.col(dataset.label)
        for name, prediction in predictions.items()
    }

    def compare_pair(a: str, b: str) -> dict[str, Column]:
        return {
            "model_a": F.lit(a),
            "model_b": F.lit(b),
            "test_rows": weighted_count(),
            "both_right": weighted_count(correct[a] & correct[b]),
            "only_a_right": weighted_count(correct[a] & ~correct[b]),
            "only_b_right": weighted_count(~correct[a] & correct[b]),
            "both_wrong": weighted_count(~correct[a] & ~correct[b]),
            "agreement": F.try_divide(
                weighted_count(correct[a] == correct[b]), weighted_count()
            ),
        }

    return aggregate_to_rows(
        scored_df, (compare_pair(a, b) for a, b in combinations(models, 2))
    )


def log_loss(dataset: WeightedDataset, model: LinearModel) -> Column:
    """Return an aggregate expression for the mean negative log-likelihood of the true label.

    It is computed from the log odds, so it stays finite when the probability rounds to 0 or 1.
    """
    neg_margin = F.when(dataset.is_positive, -1).otherwise(1) * model.log_odds()
    loss = F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))
    return F.try_divide(weighted_sum(loss), weighted_count())


def compute_calibration_curve(
    dataset: WeightedDataset, model: Classifier, num_buckets: int = 20
) -> DataFrame:
    """Compute mean predicted probability and observed positive rate per equal-width bucket."""
    probability = F.col("probability")
    bucket = F.least(
        EqualWidthBuckets(0, 1, num_buckets).bucket(probability), F.lit(num_buckets)
    )
    bucket_stats_df = (
        score(model, dataset.table)
        .groupBy(bucket.alias("bucket"))
        .agg(
            weighted_count().alias("test_rows"),
            (weighted_sum(probability) / weighted_count()).alias("mean_probability"),
            (weighted_count(dataset.is_positive) / weighted_count()).alias(
                "observed_rate"
            ),
        )
    )
    return fill_missing_buckets(
        bucket_stats_df, range(1, num_buckets + 1), {"test_rows": 0}
    )


def threshold_curve(dataset: WeightedDataset, model: Classifier) -> DataFrame:
    """Compute true positives, false positives and accuracy at each whole-percent threshold.

    A row is predicted positive if its probability is strictly above the threshold.
    """
    pct_buckets = EqualWidthBuckets(0, 1, 100)
    probability = F.col("probability")
    bucket = pct_buckets.bucket(probability)
    max_threshold = bucket - F.when(
        probability == pct_buckets.lower_edge(bucket), 2
    ).otherwise(1)
    counts_df = _count_labels(
        score(model, dataset.table), dataset, max_threshold.alias("bucket")
    )
    # A probability of 0 exceeds no threshold and falls in bucket -1. The windows span 102 rows.
    buckets_df = fill_missing_buckets(
        counts_df, range(-1, 101), {"positives": 0, "negatives": 0}
    )
    window = Window.orderBy(F.desc("bucket"))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_pos = F.sum("positives").over(window)
    false_pos = F.sum("negatives").over(window)
    total_negatives = F.sum("negatives").over(full_window)
    total_rows = F.sum("positives").over(full_window) + total_negatives
    return buckets_df.select(
        F.col("bucket").cast("int").alias("threshold_pct"),
        true_pos.alias("true_pos"),
        false_pos.alias("false_pos"),
        F.try_divide(true_pos + total_negatives - false_pos, total_rows).alias(
            "accuracy"
        ),
    ).where(F.col("threshold_pct") >= 0)


def compute_roc_auc(dataset: WeightedDataset, model: Classifier) -> DataFrame:
    """Compute the exact ``auc``: how often a positive outranks a negative, ties counting as half.

    Avoids a pairwise join. The number of negatives ranked below each positive row is a cumulative
    sum within its probability bucket plus a cumulative sum over the lower buckets.
    """
    positives = F.col("positives").cast("double")
    negatives = F.col("negatives").cast("double")
    bucket_window = Window.partitionBy("_slice").orderBy("probability")
    buckets_df = (
        _count_labels(score(model, dataset.table), dataset, F.col("probability"))
        .withColumn("_slice", F.floor(F.col("probability") * _RANK_BUCKETS))
        .withColumn(
            "_wins", positives * (F.sum(negatives).over(bucket_window) - negatives / 2)
        )
        .groupBy("_slice")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("positives", "negatives", "_wins")
            )
        )
    )
    lower_negatives = F.sum(negatives).over(Window.orderBy("_slice")) - negatives
    return buckets_df.withColumn(
        "_wins", F.col("_wins") + positives * lower_negatives
    ).agg(
        F.try_divide(F.sum("_wins"), F.sum(positives) * F.sum(negatives)).alias("auc")
    )


def evaluate_models(
    dataset: WeightedDataset, models: Mapping[str, Classifier]
) -> DataFrame:
    """Compute accuracy, ``auc`` and ``brier_score`` (mean squared error) for each ``model``."""
    squared_error = F.pow(F.col("probability") - F.col(dataset.label), 2)

    def evaluate_model(name: str, model: Classifier) -> DataFrame:
        metrics = {
            "model": F.lit(name),
            **_accuracy_columns(dataset, F.col("prediction")),
            "brier_score": F.try_divide(weighted_sum(squared_error), weighted_count()),
        }
        metrics_df = aggregate_to_rows(score(model, dataset.table), [metrics])
        return metrics_df.withColumn("auc", compute_roc_auc(dataset, model).scalar())

    return union_by_name(evaluate_model(name, model) for name, model in models.items())


def _add_predictions(
    dataset: WeightedDataset, models: Mapping[str, Classifier]
) -> tuple[DataFrame, dict[str, Column]]:
    """Add a prediction column per model. Return the DataFrame and those columns by model name."""
    columns = {name: f"_prediction_{index}" for index, name in enumerate(models)}
    scored_df = dataset.table.withColumns(
        {
            columns[name]: predict_label(model.probability())
            for name, model in models.items()
        }
    )
    return scored_df, {name: F.col(column) for name, column in columns.items()}


def _accuracy_columns(
    dataset: WeightedDataset, prediction: Column
) -> dict[str, Column]:
    total = weighted_count()
    correct = weighted_count(prediction == F.col(dataset.label))
    return {
        "test_rows": total,
        "correct": correct,
        "accuracy": F.try_divide(correct, total),
    }


def _count_labels(
    scored_df: DataFrame, dataset: WeightedDataset, key: Column
) -> DataFrame:
    return scored_df.groupBy(key).agg(
        weighted_count(dataset.is_positive).alias("positives"),
        weighted_count(~dataset.is_positive).alias("negatives"),
    )
