"""Outcome rates by segment and by bucket.

A rate is the mean of the non-null labels, rounded half up to two decimals, or null if there are
none. It is derived from the *label counts*: ``row_count``, ``labelled_rows`` and ``label_sum``.
These are additive, so a table is aggregated once and can then be regrouped, rolled up or updated
without another scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.buckets import EqualWidthBuckets
from quayside.operators.reshape import aggregate_to_rows

LABEL_COUNT_COLUMNS = ("row_count", "labelled_rows", "label_sum")

# Histogram bucket index for null values.
NULL_BUCKET = -1


def aggregate_label_counts(
    df: DataFrame, target: str, keys: Sequence[Column | str]
) -> DataFrame:
    """Compute the label counts for each group. Null keys are grouped like any other value."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count(target).alias("labelled_rows"),
        F.coalesce(F.sum(target), F.lit(0)).alias("label_sum"),
    )


def sum_label_counts() -> list[Column]:
    """Return the aggregate expressions that roll label counts up to coarser groups."""
    return [F.sum(column).alias(column) for column in LABEL_COUNT_COLUMNS]


def with_rate(counts_df: DataFrame) -> DataFrame:
    """Add a ``rate`` column computed from the label counts."""
    return counts_df.withColumn(
        "rate", F.round(F.try_divide("label_sum", "labelled_rows"), 2)
    )


def rate_by(df: DataFrame, target: str, keys: Sequence[Column | str]) -> DataFrame:
    """Compute the label counts and ``rate`` for each group."""
    return with_rate(aggregate_label_counts(df, target, keys))


def rate_by_each_column(
    df: DataFrame, target: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the label counts and ``rate`` for each ``column_name`` and ``value``.

    The columns must be categorical and of the same type.
    """
    unpivoted_df = aggregate_label_counts(df, target, columns).unpivot(
        list(LABEL_COUNT_COLUMNS), list(columns), "column_name", "value"
    )
    return with_rate(
        unpivoted_df.groupBy("column_name", "value").agg(*sum_label_counts())
    )


def rate_cube(df: DataFrame, target: str, keys: Sequence[str]) -> DataFrame:
    """Compute label counts and rates for every subset of ``keys``.

    ``grouped_by`` lists the grouping set, or is ``all`` for the grand total. The cube expands
    pre-aggregated counts rather than the input rows.
    """
    grouping_set = F.concat_ws(
        ",", *(F.when(F.grouping(key) == 0, key) for key in keys)
    )
    grouped_by = (
        F.when(grouping_set == "", "all").otherwise(grouping_set).alias("grouped_by")
    )
    return with_rate(
        aggregate_label_counts(df, target, keys)
        .cube(*keys)
        .agg(grouped_by, *sum_label_counts())
    )


def cohort_rates(
    df: DataFrame, target: str, cohorts: Mapping[str, Column]
) -> DataFrame:
    """Compute label counts and ``rate`` per named ``cohort``. Cohorts may overlap or be empty."""

    def build_cohort_counts(name: str, in_cohort: Column) -> dict[str, Column]:
        label = F.when(in_cohort, F.col(target))
        return {
            "cohort": F.lit(name),
            "row_count": F.count_if(in_cohort),
            "labelled_rows": F.count(label),
            "label_sum": F.coalesce(F.sum(label), F.lit(0)),
        }

    return with_rate(
        aggregate_to_rows(
            df, (build_cohort_counts(*cohort) for cohort in cohorts.items())
        )
    )


def fill_missing_buckets(
    df: DataFrame, buckets: range, fill_values: Mapping[str, Any]
) -> DataFrame:
    """Return exactly one row per ``bucket`` in the range, replacing nulls with ``fill_values``."""
    spine_df = df.sparkSession.range(buckets.start, buckets.stop, buckets.step, 1)
    return spine_df.toDF("bucket").join(df, "bucket", "left").fillna(dict(fill_values))


def rate_histogram(
    df: DataFrame, column: str, target: str, buckets: EqualWidthBuckets
) -> DataFrame:
    """Return the edges, label counts and ``rate`` per bucket of ``column``, including empty ones.

    Every row is assigned a bucket: 0 for values below the range, ``count + 1`` for values above it,
    and ``NULL_BUCKET`` for nulls.
    """
    bucket_expr = F.coalesce(buckets.bucket(F.col(column)), F.lit(NULL_BUCKET)).alias(
        "bucket"
    )
    all_buckets = range(NULL_BUCKET, buckets.count + 2)
    counts_df = fill_missing_buckets(
        aggregate_label_counts(df, target, [bucket_expr]),
        all_buckets,
        dict.fromkeys(LABEL_COUNT_COLUMNS, 0),
    )
    bucket = F.col("bucket")
    return with_rate(counts_df).withColumns(
        {
            "lower_edge": buckets.lower_edge(bucket),
            "upper_edge": buckets.upper_edge(bucket),
        }
    )
