"""Multinomial naive Bayes fitted from sufficient statistics.

The model depends on the training data only through a few sums. These are additive across batches,
which allows streaming updates, and can be reused for any feature subset without retraining.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.learning.cases import WeightedDataset, weighted_count, weighted_sum
from quayside.learning.models import BayesModel
from quayside.operators.reshape import aggregate_to_rows

LABELS = (0, 1)
SMOOTHING = 1


def compute_bayes_counts(dataset: WeightedDataset) -> DataFrame:
    """Compute ``label_rows`` and ``feature_sum`` per label and ``feature``, defaulting to 0."""

    def build_aggregates(label: int, feature: str) -> dict[str, Column]:
        has_label = F.col(dataset.label) == label
        return {
            dataset.label: F.lit(label),
            "feature": F.lit(feature),
            "label_rows": weighted_count(has_label),
            "feature_sum": weighted_sum(F.when(has_label, F.col(feature))),
        }

    rows = (
        build_aggregates(label, feature)
        for label in LABELS
        for feature in dataset.features
    )
    return aggregate_to_rows(dataset.table, rows)


def with_log_parameters(counts: DataFrame, label: str) -> DataFrame:
    """Add ``log_prior`` and ``log_weight`` to the output of ``compute_bayes_counts``."""

    def smoothed_log_prob(column: str, partition_col: str) -> Column:
        smoothed = F.col(column) + SMOOTHING
        return F.log(smoothed / F.sum(smoothed).over(Window.partitionBy(partition_col)))

    return counts.withColumns(
        {
            "log_prior": smoothed_log_prob("label_rows", partition_col="feature"),
            "log_weight": smoothed_log_prob("feature_sum", partition_col=label),
        }
    )


def make_bayes_fitter(
    dataset: WeightedDataset,
) -> Callable[[Sequence[str]], BayesModel]:
    """Collect the counts once and return a function that fits a model on any feature subset."""
    counts = {
        (row[dataset.label], row.feature): row
        for row in compute_bayes_counts(dataset).collect()
    }

    def fit(features: Sequence[str]) -> BayesModel:
        def log_weight(label: int, feature: str) -> float:
            total = sum(
                counts[label, name].feature_sum + SMOOTHING for name in features
            )
            return math.log((counts[label, feature].feature_sum + SMOOTHING) / total)

        class_counts = [
            counts[label, features[0]].label_rows + SMOOTHING for label in LABELS
        ]
        return BayesModel.of(
            [math.log(class_count / sum(class_counts)) for class_count in class_counts],
            {
                feature: [log_weight(label, feature) for label in LABELS]
                for feature in features
            },
        )

    return fit
