"""Exact frequency counts for values and records."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.reshape import union_by_name


def top_values(df: DataFrame, column: str, k: int = 1) -> DataFrame:
    """Return the ``k`` most frequent non-null values, with ``row_count`` and ``frequency_rank``.

    Ties go to the smaller value. Each task keeps only its local top ``k``, so the ranking window
    never processes more than ``k`` rows.
    """
    sort_order = [F.desc("row_count"), F.asc(column)]
    return (
        df.dropna(subset=column)
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
        .orderBy(*sort_order)
        .limit(k)
        .withColumn("frequency_rank", F.row_number().over(Window.orderBy(*sort_order)))
    )


def most_frequent(df: DataFrame, column: str) -> Any:
    """Return the most frequent non-null value (the smallest on a tie), or None if there is none."""
    rows = top_values(df, column).select(column).collect()
    return rows[0][0] if rows else None


def most_frequent_value(column: str, count_column: str) -> Column:
    """Build an aggregate expression for the non-null mode, given one row per value and its count.

    Ties go to the smaller value. Unlike Spark's ``mode``, it does not buffer a group's values.
    """
    return F.min_by(
        column, F.when(F.isnotnull(column), F.struct(-F.col(count_column), column))
    )


def profile_uniqueness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null, distinct and duplicate counts, and its largest group size."""
    value_count = F.col("count")
    is_duplicate = value_count > 1

    def profile_column(column: str) -> DataFrame:
        counts_df = (
            df.dropna(subset=column).groupBy(F.col(column).alias("value")).count()
        )
        return counts_df.agg(
            F.lit(column).alias("column_name"),
            F.sum(value_count).alias("filled_rows"),
            F.count("*").alias("distinct_values"),
            F.count_if(is_duplicate).alias("repeated_values"),
            F.sum(F.when(is_duplicate, value_count)).alias("rows_in_repeats"),
            F.max(value_count).alias("largest_group"),
        )

    return union_by_name(map(profile_column, columns)).fillna(0)


def find_duplicate_keys(df: DataFrame, key: str, source: str, label: str) -> DataFrame:
    """Return each duplicated non-null ``key``, with metrics on how its rows differ.

    ``sources`` counts the distinct values of ``source``, and ``versions`` the distinct records over
    all other columns. ``label_conflict`` is true if the rows have different non-null labels.

    Uses a single scan and no joins. Records are compared by a 128-bit hash, and identical ones are
    pre-aggregated before the shuffle, so a hot key is spread across all tasks.
    """
    content_columns = [column for column in df.columns if column not in (key, source)]
    # xxhash64 ignores nulls, so also hash a null indicator for each column.
    hash_inputs = [*content_columns, *map(F.isnull, content_columns)]
    hash_columns = {
        "_high": F.xxhash64(*hash_inputs),
        "_low": F.xxhash64(*reversed(hash_inputs)),
    }
    return (
        df.dropna(subset=key)
        .withColumns(hash_columns)
        .groupBy(key, source, label, *hash_columns)
        .count()
        .groupBy(key)
        .agg(
            F.sum("count").alias("copies"),
            F.count_distinct(source).alias("sources"),
            F.count_distinct(*hash_columns).alias("versions"),
            F.coalesce(F.min(label) != F.max(label), F.lit(False)).alias(
                "label_conflict"
            ),
        )
        .where(F.col("copies") > 1)
    )


def compare_distributions(
    samples: dict[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Return ``<sample>_rows`` and ``<sample>_share`` for each ``column_name`` and ``value``.

    The columns must be categorical and of the same type. Null counts as a category. An empty
    sample has null shares.
    """
    counts_df = (
        union_by_name(
            df.groupBy(*columns).agg(F.count("*").alias(name))
            for name, df in samples.items()
        )
        .unpivot(list(samples), list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(f"{name}_rows")
                for name in samples
            )
        )
    )
    return counts_df.withColumns(
        {
            f"{name}_share": F.try_divide(f"{name}_rows", df.agg(F.count("*")).scalar())
            for name, df in samples.items()
        }
    )
