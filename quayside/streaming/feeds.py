"""Passenger streams. Each builder creates a ``StreamJob`` for one feed and state directory.

Anything fitted on the labelled passengers is persisted on the first run and reloaded on restart,
so a resumed job uses the same model even if that table has changed.
"""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import utc_date
from quayside.learning.bayes import compute_bayes_counts, with_log_parameters
from quayside.learning.training import NAIVE_BAYES
from quayside.operators.joins import prefilter_by_keys
from quayside.operators.profiling import null_counts
from quayside.operators.rates import (
    LABEL_COUNT_COLUMNS,
    aggregate_label_counts,
    with_rate,
)
from quayside.plans.features.encoding import FeatureStatistics
from quayside.plans.holdout import build_valid_cases
from quayside.plans.loading.jobs import create_passenger_store
from quayside.plans.models.scorer import Scorer
from quayside.plans.profiling.jobs import SPARSE_COLUMNS
from quayside.plans.survival.jobs import count_and_rate
from quayside.plans.tables import (
    KEY,
    LABEL,
    LABELLED_SCHEMA,
    OUTCOME_REPORTS,
    SCHEMAS,
    UNLABELLED_SCHEMA,
    UPDATES,
    UPLOADED_LINES,
)
from quayside.sources.batches import BatchTable
from quayside.sources.csv import parse_lines
from quayside.sources.storage import materialize
from quayside.streaming.runner import StreamJob, read_feed
from quayside.streaming.state import (
    INITIAL_BATCH,
    RunningTotals,
    deduplicate_stream,
    load_or_create_document,
)


def build_ingest_stream(spark: SparkSession, feed: str, state_dir: str) -> StreamJob:
    """Append valid uploaded lines to a typed table, with their upload ID and line number."""
    lines = read_feed(spark, feed, SCHEMAS[UPLOADED_LINES])
    records = parse_lines(lines, LABELLED_SCHEMA, keep=["upload_id", "line_no"])
    return StreamJob.appending(records, state_dir)


def build_scoring_stream(passengers: DataFrame, feed: str, state_dir: str) -> StreamJob:
    """Append a naive Bayes prediction for each incoming unlabelled passenger."""
    spark = passengers.sparkSession
    document = load_or_create_document(
        spark,
        f"{state_dir}/scorer",
        lambda: Scorer.fit(passengers, NAIVE_BAYES).to_document(),
    )
    scored_df = Scorer.from_document(document).score(
        read_feed(spark, feed, UNLABELLED_SCHEMA)
    )
    return StreamJob.appending(
        scored_df.select(KEY, "scored", "probability", "prediction"), state_dir
    )


def build_bayes_training_stream(
    passengers: DataFrame, feed: str, state_dir: str
) -> StreamJob:
    """Train naive Bayes incrementally, matching a full fit on ``passengers`` and all uploads."""
    spark = passengers.sparkSession
    statistics = FeatureStatistics.from_document(
        load_or_create_document(
            spark,
            f"{state_dir}/statistics",
            lambda: asdict(FeatureStatistics.fit(passengers)),
        )
    )
    model = RunningTotals(
        spark,
        f"{state_dir}/model",
        keys=f"{LABEL} int, feature string",
        sums=["label_rows", "feature_sum"],
        finish=partial(with_log_parameters, label=LABEL),
    )

    def update_model(labelled_df: DataFrame, batch_id: int) -> None:
        model.add(
            compute_bayes_counts(build_valid_cases(statistics.encode(labelled_df))),
            batch_id,
        )

    if not model.is_started():
        update_model(passengers, INITIAL_BATCH)
    records = parse_lines(
        read_feed(spark, feed, SCHEMAS[UPLOADED_LINES]), LABELLED_SCHEMA
    )
    return StreamJob.per_batch(records, state_dir, update_model, model.read)


def build_survival_rate_stream(
    passengers: DataFrame, feed: str, state_dir: str
) -> StreamJob:
    """Maintain survival rates by class and sex as corrections move passengers between groups.

    Each correction retracts the old record from its group and adds the new record to its group, so
    a batch only looks up and re-aggregates the affected passengers.
    """
    spark = passengers.sparkSession
    group_keys = ["pclass", "sex"]
    store = create_passenger_store(
        spark, f"{state_dir}/records", [KEY, LABEL, *group_keys], for_lookups=True
    )
    rates = RunningTotals(
        spark,
        f"{state_dir}/rates",
        keys="pclass int, sex string",
        sums=LABEL_COUNT_COLUMNS,
        finish=lambda counts: with_rate(counts.where(F.col("row_count") > 0)),
    )
    if not rates.is_started():
        store.create(passengers)
        rates.add(
            aggregate_label_counts(store.read(), LABEL, group_keys), INITIAL_BATCH
        )

    def apply_updates(updates: DataFrame, batch_id: int) -> None:
        store.apply(updates, batch_id)
        sign = F.col("sign")
        deltas = store.effect_of(batch_id).select(
            *group_keys,
            sign.alias("row_count"),
            F.when(F.isnotnull(LABEL), sign).alias("labelled_rows"),
            (sign * F.col(LABEL).cast("bigint")).alias("label_sum"),
        )
        rates.add(deltas, batch_id)

    updates = read_feed(spark, feed, SCHEMAS[UPDATES]).select(store.schema.names)
    return StreamJob.per_batch(
        updates,
        state_dir,
        apply_updates,
        lambda: rates.read().select(*group_keys, *count_and_rate()),
    )


def build_null_count_stream(
    spark: SparkSession, feed: str, state_dir: str
) -> StreamJob:
    """Count distinct updates per day, along with their null ages, ports and cabins."""
    updates = (
        read_feed(spark, feed, SCHEMAS[UPDATES])
        .dropna(subset="changed_at")
        .select("update_id", _utc_day("changed_at", "change_day"), *SPARSE_COLUMNS)
    )
    sum_columns = [
        "update_count",
        *(f"null_{column}_rows" for column in SPARSE_COLUMNS),
    ]
    daily_totals = RunningTotals(
        spark, f"{state_dir}/daily", "change_day date", sum_columns
    )

    def update_null_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts = null_counts(materialize(batch_df), SPARSE_COLUMNS, ["change_day"])
        daily_totals.add(
            counts.withColumnRenamed("row_count", "update_count"), batch_id
        )

    return StreamJob.per_batch(
        deduplicate_stream(updates), state_dir, update_null_counts, daily_totals.read
    )


def build_accuracy_stream(
    passengers: DataFrame, unlabelled_df: DataFrame, feed: str, state_dir: str
) -> StreamJob:
    """Count distinct outcome reports per day, and how many agree with the stored prediction."""
    spark = passengers.sparkSession
    schema = f"{KEY} bigint, prediction int"
    predictions_table = BatchTable(spark, f"{state_dir}/predictions", schema, KEY)
    if not predictions_table.has(INITIAL_BATCH):
        scored_df = Scorer.fit(passengers, NAIVE_BAYES).predictions(unlabelled_df)
        predictions_table.write(scored_df, INITIAL_BATCH)

    reports = (
        read_feed(spark, feed, SCHEMAS[OUTCOME_REPORTS])
        .where(F.col(LABEL).isin(0, 1) & F.isnotnull("reported_at"))
        .select("report_id", _utc_day("reported_at", "report_day"), KEY, LABEL)
    )
    daily_totals = RunningTotals(
        spark,
        f"{state_dir}/daily",
        keys="report_day date",
        sums=["report_count", "matched_reports", "correct"],
        finish=lambda totals: totals.withColumn(
            "accuracy", F.try_divide("correct", "matched_reports")
        ),
    )

    def update_accuracy(batch_df: DataFrame, batch_id: int) -> None:
        new_reports = materialize(batch_df)
        received_df = new_reports.select("report_day", F.lit(1).alias("report_count"))
        # Pre-aggregate to at most two rows per passenger per day to avoid skew in the join.
        report_counts = new_reports.groupBy("report_day", KEY, LABEL).count()
        predictions = prefilter_by_keys(
            predictions_table.read(INITIAL_BATCH), new_reports, KEY
        )
        matched_df = report_counts.join(predictions, KEY).select(
            "report_day",
            F.col("count").alias("matched_reports"),
            F.when(F.col(LABEL) == F.col("prediction"), F.col("count")).alias(
                "correct"
            ),
        )
        daily_totals.add(
            received_df.unionByName(matched_df, allowMissingColumns=True), batch_id
        )

    return StreamJob.per_batch(
        deduplicate_stream(reports), state_dir, update_accuracy, daily_totals.read
    )


def _utc_day(timestamp_column: str, alias: str) -> Column:
    return utc_date(F.col(timestamp_column)).alias(alias)
