from itertools import product

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from quayside.learning import evaluation
from quayside.learning.cases import WeightedDataset
from quayside.learning.models import LinearModel, score
from quayside.session import create_local_dataframe
from tests.support import collect_sorted_rows


class StubClassifier:
    """A classifier that returns column ``p`` as its predicted probability."""

    features = ("p",)

    def probability(self):
        return F.col("p")


# Probabilities exactly on thresholds, at 0 and 1, tied across labels, and nearly tied.
ROWS = [
    *[
        (0.0, 0),
        (0.0, 1),
        (0.07, 0),
        (0.29, 1),
        (0.29, 0),
        (0.29, 0),
        (0.5, 1),
        (0.55, 0),
    ],
    *[
        (0.7, 1),
        (0.7 + 1e-12, 0),
        (0.7 + 2e-12, 1),
        (0.95, 1),
        (1.0, 1),
        (1.0, 1),
        (1.0, 0),
    ],
]
MODEL = StubClassifier()


@pytest.fixture(scope="module")
def rows(spark):
    return create_local_dataframe(spark, ROWS, "p double, y int")


@pytest.fixture(scope="module")
def cases(rows):
    return WeightedDataset.count(rows, ["p"], "y")


def test_accuracy_matches_spark_ml(rows, cases):
    scored_df = score(MODEL, rows)
    evaluator_df = scored_df.selectExpr(
        "double(y) AS label", "double(prediction) AS prediction"
    )
    expected = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(
        evaluator_df
    )
    assert evaluation.accuracy(scored_df, "y").first().accuracy == pytest.approx(
        expected
    )
    weighted_accuracy_df = evaluation.compute_accuracies(cases, {"m": MODEL})
    assert weighted_accuracy_df.first().accuracy == pytest.approx(expected)
    assert collect_sorted_rows(evaluation.accuracy(scored_df.limit(0), "y")) == [
        (0, 0, None)
    ]


def test_precision_is_null_without_positive_predictions(cases):
    always_negative = LinearModel(-1.0, {"p": 0.0})
    assert collect_sorted_rows(
        evaluation.compute_confusion_metrics(
            cases, {"given": MODEL, "never": always_negative}
        )
    ) == [
        ("given", 8, 7, 5, 3, 3, 4, 5 / 8, 5 / 8, 10 / 16),
        ("never", 8, 7, 0, 8, 0, 7, None, 0.0, 0.0),
    ]
    assert collect_sorted_rows(
        evaluation.compute_model_agreement(
            cases, {"given": MODEL, "never": always_negative}
        )
    ) == [("given", "never", 15, 4, 5, 3, 3, 7 / 15)]


def test_probability_equal_to_threshold_is_predicted_negative(cases):
    def compute_expected_row(percent):
        flagged_labels = [y for p, y in ROWS if p > percent / 100]
        num_correct = sum((p > percent / 100) == y for p, y in ROWS)
        return (
            percent,
            sum(flagged_labels),
            len(flagged_labels) - sum(flagged_labels),
            num_correct / len(ROWS),
        )

    assert collect_sorted_rows(evaluation.threshold_curve(cases, MODEL)) == [
        compute_expected_row(n) for n in range(101)
    ]


def test_roc_auc_matches_pairwise_definition(cases):
    positives, negatives = ([p for p, y in ROWS if y == label] for label in (1, 0))
    pair_scores = [(a > b) + (a == b) / 2 for a, b in product(positives, negatives)]
    actual = evaluation.compute_roc_auc(cases, MODEL).first().auc
    assert actual == pytest.approx(sum(pair_scores) / len(pair_scores))
    assert (
        evaluation.compute_roc_auc(cases.where(F.col("y") == 1), MODEL).first().auc
        is None
    )


def test_calibration_assigns_probability_one_to_last_bucket(cases):
    buckets = {
        row.bucket: row
        for row in evaluation.compute_calibration_curve(cases, MODEL).collect()
    }
    assert sum(row.test_rows for row in buckets.values()) == len(ROWS)
    assert buckets[20][1:] == (4, pytest.approx(3.95 / 4), 0.75)
    assert buckets[12][1:] == (1, 0.55, 0.0)
    assert buckets[3][1:] == (0, None, None)


def test_log_loss_is_finite_for_confident_misclassification(cases):
    overconfident_model = LinearModel(1000.0, {"p": 0.0})
    loss = cases.table.agg(evaluation.log_loss(cases, overconfident_model)).first()[0]
    assert loss == pytest.approx(1000 * 7 / 15)
