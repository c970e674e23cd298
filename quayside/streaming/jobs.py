"""Streaming jobs that process all available input and return their output table.

Each job reads its feed from ``data_dir``, or from ``feed`` if given. Rerunning with the same
``state_dir`` processes only new files. To run a job continuously, call ``start`` on the
``StreamJob`` from ``quayside.streaming.feeds``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.tables import (
    OUTCOME_REPORTS,
    UNLABELLED_PASSENGERS,
    UPDATES,
    UPLOADED_LINES,
    load,
    table_path,
)
from quayside.sources.storage import make_shared_path
from quayside.streaming import feeds


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Load CSV lines into a typed table as uploads arrive."""
    feed = feed or table_path(data_dir, UPLOADED_LINES)
    return feeds.build_ingest_stream(
        spark, feed, _resolve_state_dir(spark, state_dir)
    ).catch_up()


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Score incoming unlabelled passengers with a pretrained model."""
    feed = feed or table_path(data_dir, UNLABELLED_PASSENGERS)
    return feeds.build_scoring_stream(
        load(spark, data_dir), feed, _resolve_state_dir(spark, state_dir)
    ).catch_up()


def stream_naive_bayes_fit(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Incrementally update the naive Bayes model as labelled uploads arrive."""
    feed = feed or table_path(data_dir, UPLOADED_LINES)
    return feeds.build_bayes_training_stream(
        load(spark, data_dir), feed, _resolve_state_dir(spark, state_dir)
    ).catch_up()


def stream_corrected_rates(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Update survival rates by class and sex as corrections arrive."""
    feed = feed or table_path(data_dir, UPDATES)
    return feeds.build_survival_rate_stream(
        load(spark, data_dir), feed, _resolve_state_dir(spark, state_dir)
    ).catch_up()


def stream_daily_null_counts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Count null ages, ports and cabins in incoming records, by UTC change date."""
    feed = feed or table_path(data_dir, UPDATES)
    return feeds.build_null_count_stream(
        spark, feed, _resolve_state_dir(spark, state_dir)
    ).catch_up()


def stream_daily_accuracy(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Track the deployed model's accuracy as outcomes arrive, by UTC report date."""
    feed = feed or table_path(data_dir, OUTCOME_REPORTS)
    labelled_df = load(spark, data_dir)
    unlabelled_df = load(spark, data_dir, UNLABELLED_PASSENGERS)
    return feeds.build_accuracy_stream(
        labelled_df, unlabelled_df, feed, _resolve_state_dir(spark, state_dir)
    ).catch_up()


def _resolve_state_dir(spark: SparkSession, state_dir: str | None) -> str:
    return state_dir or make_shared_path(spark, "stream")
