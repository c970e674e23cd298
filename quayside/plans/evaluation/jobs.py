"""Jobs that evaluate the classifiers on held-out passengers.

Jobs that evaluate a single classifier take its ``kind``. The default is naive Bayes, which is
deterministic for a given dataset.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.learning import evaluation, selection
from quayside.learning.bayes import make_bayes_fitter
from quayside.learning.cases import WeightedDataset, weighted_count
from quayside.learning.labels import join_ground_truth
from quayside.learning.models import score
from quayside.learning.training import NAIVE_BAYES, train, train_classifiers
from quayside.operators.reshape import filter_without_pushdown
from quayside.operators.upsert import get_latest_records
from quayside.plans.features.encoding import FEATURES, is_scorable
from quayside.plans.holdout import FOLD, FOLDS, Holdout, build_valid_cases
from quayside.plans.models.jobs import predict_test_set
from quayside.plans.models.scorer import Scorer
from quayside.plans.tables import (
    KEY,
    LABEL,
    OUTCOME_REPORTS,
    UNLABELLED_PASSENGERS,
    load,
)
from quayside.session import run_concurrently

MAX_TREE_DEPTH = 10
MIN_FEATURES = 2


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four classifiers on one 80:20 split and compare their holdout accuracy."""
    holdout = Holdout.of(load(spark, data_dir))
    return selection.compare_models(holdout.training, holdout.test)


def cross_validated_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the four classifiers over five folds to avoid relying on a single split."""
    return selection.cross_validate(
        Holdout.of(load(spark, data_dir)).cases, FOLD, FOLDS
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's confusion matrix, precision, recall and F1 on the test set."""
    holdout = Holdout.of(load(spark, data_dir))
    return evaluation.compute_confusion_metrics(
        holdout.test, train_classifiers(holdout.training)
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise model agreement, to show whether equal accuracy hides different errors."""
    holdout = Holdout.of(load(spark, data_dir))
    return evaluation.compute_model_agreement(
        holdout.test, train_classifiers(holdout.training)
    )


def accuracy(spark: SparkSession, data_dir: str, kind: str = NAIVE_BAYES) -> DataFrame:
    """Compute accuracy from row-level predictions on the test set."""
    return evaluation.accuracy(predict_test_set(load(spark, data_dir), kind), LABEL)


def holdout_accuracy(
    spark: SparkSession, data_dir: str, kind: str = NAIVE_BAYES
) -> DataFrame:
    """Compare holdout accuracy with a baseline that predicts the training set's majority class."""
    holdout = Holdout.of(load(spark, data_dir))
    negatives, positives = holdout.training.label_totals
    majority_label = int(positives > negatives)
    total = F.col("test_rows")
    survivors = F.col("positives")
    return evaluation.compute_accuracy_by_group(
        holdout.test, train(holdout.training, kind)
    ).select(
        total,
        "correct",
        "accuracy",
        F.lit(majority_label).alias("majority_label"),
        F.try_divide(survivors if majority_label else total - survivors, total).alias(
            "baseline_accuracy"
        ),
    )


def accuracy_by_segment(
    spark: SparkSession, data_dir: str, kind: str = NAIVE_BAYES
) -> DataFrame:
    """Compute accuracy by passenger class, sex and age band for error analysis."""
    holdout = Holdout.of(load(spark, data_dir))
    keys = ["pclass", "sex", "age"]
    return evaluation.compute_accuracy_by_group(
        holdout.test, train(holdout.training, kind), keys
    ).select(
        *keys,
        "test_rows",
        F.col("positives").alias("survivors"),
        F.col("predicted_positives").alias("predicted_survivors"),
        "correct",
        "accuracy",
    )


def calibration_histogram(
    spark: SparkSession, data_dir: str, kind: str = NAIVE_BAYES
) -> DataFrame:
    """Compare predicted survival probabilities with observed survival rates in twenty bins."""
    holdout = Holdout.of(load(spark, data_dir))
    return evaluation.compute_calibration_curve(
        holdout.test, train(holdout.training, kind)
    )


def threshold_curve(
    spark: SparkSession, data_dir: str, kind: str = NAIVE_BAYES
) -> DataFrame:
    """Report true positives, false positives and accuracy at each threshold, plus the ROC AUC."""
    holdout = Holdout.of(load(spark, data_dir))
    model = train(holdout.training, kind)
    auc = evaluation.compute_roc_auc(holdout.test, model).scalar()
    return evaluation.threshold_curve(holdout.test, model).withColumn("auc", auc)


def learning_curve(
    spark: SparkSession, data_dir: str, kind: str = NAIVE_BAYES
) -> DataFrame:
    """Fit on one to four training folds, to show whether more labelled data would help."""
    holdout = Holdout.of(load(spark, data_dir))
    return selection.learning_curve(
        holdout.training, holdout.test, kind, FOLD, FOLDS - 1
    )


def tree_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth on the validation set, and evaluate only the best tree on the test set."""
    holdout = Holdout.of(load(spark, data_dir))
    return selection.search_tree_depth(
        holdout.fitting, holdout.validation, holdout.test, MAX_TREE_DEPTH
    )


def backward_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features by dropping the least useful one in each of five rounds."""
    holdout = Holdout.of(load(spark, data_dir))
    fit = make_bayes_fitter(holdout.fitting)
    return selection.eliminate_features(fit, holdout.validation, MIN_FEATURES)


def prediction_truth_join(
    spark: SparkSession, data_dir: str, kind: str = NAIVE_BAYES
) -> DataFrame:
    """Join predictions for unlabelled passengers to reported outcomes and flag the correct ones."""
    scorer = Scorer.fit(load(spark, data_dir), kind)
    predictions = scorer.predictions(load(spark, data_dir, UNLABELLED_PASSENGERS))
    outcomes = latest_outcomes(load(spark, data_dir, OUTCOME_REPORTS))
    return join_ground_truth(
        predictions.select(KEY, "prediction"), outcomes, KEY, LABEL
    )


def reported_outcome_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all four classifiers against the outcomes reported for unlabelled passengers.

    The result includes accuracy, Brier score and ROC AUC, plus counts of the predictions that have
    an outcome and the outcomes that have no prediction.
    """
    holdout = Holdout.of(load(spark, data_dir))
    features = holdout.statistics.encode(load(spark, data_dir, UNLABELLED_PASSENGERS))
    scorable = filter_without_pushdown(features, is_scorable()).withColumn(
        "scored", F.lit(True)
    )
    # Predictions depend only on the features, so all models can share a single join on ID.
    joined = scorable.join(
        latest_outcomes(load(spark, data_dir, OUTCOME_REPORTS)), KEY, "full"
    )
    models, dataset = run_concurrently(
        spark,
        [
            lambda: train_classifiers(build_valid_cases(holdout.features)),
            lambda: WeightedDataset.count(joined, FEATURES, LABEL, ["scored"]),
        ],
    )
    is_scored = F.isnotnull("scored")
    scored_count, unmatched_count = dataset.table.agg(
        weighted_count(is_scored), weighted_count(~is_scored)
    ).first()
    return evaluation.evaluate_models(
        dataset.where(is_scored & F.isnotnull(LABEL)), models
    ).select(
        "model",
        F.lit(scored_count).cast("bigint").alias("scored_rows"),
        F.col("test_rows").alias("matched_rows"),
        F.lit(unmatched_count).cast("bigint").alias("unmatched_outcomes"),
        "correct",
        "accuracy",
        "brier_score",
        "auc",
    )


def retrain_with_reported_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add passengers with late-arriving labels to the training set and compare old and new models.

    Both models are evaluated on the same test set, with the same feature statistics.
    """
    holdout = Holdout.of(load(spark, data_dir))
    unlabelled = holdout.statistics.encode(load(spark, data_dir, UNLABELLED_PASSENGERS))
    newly_labelled = unlabelled.join(
        latest_outcomes(load(spark, data_dir, OUTCOME_REPORTS)), KEY
    )
    tasks = [lambda: holdout.training, lambda: build_valid_cases(newly_labelled)]
    original_data, new_data = run_concurrently(spark, tasks)

    def train_and_evaluate(stage: str, training: WeightedDataset) -> DataFrame:
        model = train(training, NAIVE_BAYES)
        correct_count = weighted_count(F.col("prediction") == F.col(LABEL))
        return score(model, holdout.test.table).agg(
            F.lit(stage).alias("stage"),
            F.lit(training.rows).cast("bigint").alias("train_rows"),
            weighted_count().alias("test_rows"),
            correct_count.alias("correct"),
            F.try_divide(correct_count, weighted_count()).alias("accuracy"),
            evaluation.log_loss(holdout.test, model).alias("log_loss"),
        )

    stages = {"before": original_data, "after": original_data.plus(new_data)}
    before, after = run_concurrently(
        spark, (partial(train_and_evaluate, *stage) for stage in stages.items())
    )
    return before.unionByName(after)


def latest_outcomes(reports: DataFrame) -> DataFrame:
    """Return the latest valid label reported for each passenger. The highest report ID wins ties."""
    valid_reports = reports.where(F.isnotnull(KEY) & F.col(LABEL).isin(0, 1)).drop(
        "received_at"
    )
    return get_latest_records(valid_reports, KEY, ["reported_at", "report_id"]).select(
        KEY, LABEL
    )
