"""End-to-end workflows from CSV files or a catalog table to model evaluation and predictions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.learning.evaluation import compute_accuracies
from quayside.learning.training import train_classifiers
from quayside.operators.reshape import union_by_name
from quayside.plans.features.encoding import invalid_feature_conditions
from quayside.plans.holdout import Holdout
from quayside.plans.loading.jobs import (
    ingest_lines,
    register_passengers,
    read_unlabelled_upload,
)
from quayside.plans.models.scorer import Scorer
from quayside.plans.profiling.jobs import profile
from quayside.plans.survival.report import build_exploration_report
from quayside.plans.tables import KEY, load_table, read_uploaded_lines
from quayside.session import run_concurrently
from quayside.sources.catalog import publish_table
from quayside.sources.csv import write_csv
from quayside.sources.storage import make_shared_path


@dataclass(frozen=True)
class WorkflowResult:
    """Outputs of a workflow run. ``profile`` and ``survival`` are backed by catalog tables."""

    passengers: DataFrame
    profile: DataFrame
    survival: DataFrame
    accuracy: DataFrame
    scorers: dict[str, Scorer]

    def report(self) -> DataFrame:
        """Union the profile, survival rates and accuracies, labelled by ``section`` and ``item``."""
        keys = ["section", "item"]
        measures = ["row_count", "mean_value"]
        profile_df = self.profile.select(
            F.lit("profile"), "column_name", "filled_rows", "mean"
        )
        accuracy_df = self.accuracy.select(
            F.lit("model"), "model", "test_rows", "accuracy"
        )
        sections = [
            profile_df.toDF(*keys, *measures),
            self.survival.toDF(*keys, "subitem", *measures),
            accuracy_df.toDF(*keys, "row_count", "accuracy"),
        ]
        return union_by_name(sections).select(*keys, "subitem", *measures, "accuracy")


def run_workflow(lines: DataFrame, output_dir: str | None = None) -> WorkflowResult:
    """Ingest CSV lines into a table and run ``analyse`` on it, so the text is parsed only once."""
    return analyse(ingest_lines(lines, output_dir), output_dir)


def run_table_workflow(
    spark: SparkSession, table: str, output_dir: str | None = None
) -> WorkflowResult:
    """Run ``analyse`` on an existing catalog table without modifying it."""
    return analyse(load_table(spark, table), output_dir)


def analyse(passengers: DataFrame, output_dir: str | None = None) -> WorkflowResult:
    """Profile and explore the passengers, build features, and compare four classifiers.

    Rows are not deduplicated, and rows that share an id are assigned to the same split.
    """
    loaded_rows, profile_table, survival_table, (holdout, scorers) = run_concurrently(
        passengers.sparkSession,
        [
            passengers.count,
            lambda: publish_table(profile(passengers), "profile_report", output_dir),
            lambda: publish_table(
                build_exploration_report(passengers), "survival_report", output_dir
            ),
            partial(_fit_all, passengers),
        ],
    )
    models = {kind: scorer.model for kind, scorer in scorers.items()}
    accuracy = compute_accuracies(holdout.test, models).select(
        "model",
        F.lit(loaded_rows).cast("bigint").alias("loaded_rows"),
        F.lit(holdout.training.rows).cast("bigint").alias("train_rows"),
        "test_rows",
        "correct",
        "accuracy",
    )
    return WorkflowResult(passengers, profile_table, survival_table, accuracy, scorers)


def csv_to_model_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_files: str | None = None,
) -> DataFrame:
    """Run the full workflow on the uploaded CSV files, and report each classifier's accuracy."""
    return run_workflow(
        read_uploaded_lines(spark, data_dir, csv_files), output_dir
    ).accuracy


def catalog_table_workflow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Run the full workflow on a catalog table, and report profile, survival rates and accuracy."""
    table = table or register_passengers(spark, data_dir)
    return run_table_workflow(spark, table, output_dir).report()


def csv_to_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_files: str | None = None,
    unlabelled_files: str | None = None,
) -> DataFrame:
    """Train on labelled uploads, save the best classifier, and score an unlabelled upload with it.

    The model with the most correct test predictions (the first listed on a tie) is saved to
    ``<output_dir>/model``. Ids and predictions are written as CSV to
    ``<output_dir>/predicted_survival``. Every uploaded row is returned, either with a prediction
    or with the columns that failed validation listed in ``faults``.
    """
    output_dir = output_dir or make_shared_path(spark, "predictions")
    result = run_workflow(read_uploaded_lines(spark, data_dir, csv_files), output_dir)
    best = max(result.accuracy.collect(), key=lambda row: row.correct)
    model_dir = f"{output_dir}/model"
    result.scorers[best.model].save(spark, model_dir)

    scorer = Scorer.load(spark, model_dir)
    unlabelled = read_unlabelled_upload(spark, data_dir, unlabelled_files)
    checks = {KEY: F.isnull(KEY), **invalid_feature_conditions()}
    invalid_columns = F.concat_ws(
        ",", *(F.when(is_invalid, column) for column, is_invalid in checks.items())
    )
    is_scored = F.col("scored") & F.isnotnull(KEY)
    scored = scorer.score(unlabelled).select(
        KEY,
        F.when(~is_scored, invalid_columns).alias("faults"),
        F.lit(best.model).alias("model"),
        F.lit(best.accuracy).cast("double").alias("accuracy"),
        *(
            F.when(is_scored, F.col(name)).alias(name)
            for name in ("probability", "prediction")
        ),
    )
    scored_table = publish_table(scored, "scored_upload", output_dir)
    write_csv(
        scored_table.select(KEY, "prediction").dropna(),
        f"{output_dir}/predicted_survival",
    )
    return scored_table


def _fit_all(passengers: DataFrame) -> tuple[Holdout, dict[str, Scorer]]:
    holdout = Holdout.of(passengers)
    models = train_classifiers(holdout.training)
    return holdout, {
        kind: Scorer(holdout.statistics, model) for kind, model in models.items()
    }
