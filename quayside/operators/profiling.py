"""Column summary statistics. Each report scans every column once."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quayside.operators.reshape import aggregate_to_rows, record, union_by_name
from quayside.session import create_local_dataframe

_NUMBER_STATISTICS = {
    "mean": F.avg,
    "stddev": F.stddev,
    "min_number": F.min,
    "max_number": F.max,
}
_TEXT_STATISTICS = {"min_text": F.min, "max_text": F.max}


def describe(
    df: DataFrame, columns: Sequence[str], exact_extremes: bool = False
) -> DataFrame:
    """Return one typed row per column with its non-null count, null count and statistics.

    Numeric columns come first, with ``mean``, sample ``stddev``, ``min_number`` and ``max_number``.
    Other columns get ``min_text`` and ``max_text``. The two groups are aggregated separately, since
    a single string aggregate would disable whole-stage codegen for all the others.

    With ``exact_extremes``, numeric columns also get the two text statistics, at full precision.
    """
    schema = df.select(*columns).schema
    numeric_columns = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]
    text_columns = [name for name in schema.names if name not in numeric_columns]

    def build_summary(name: str) -> dict[str, Column]:
        value = F.col(name).cast("double") if name in numeric_columns else F.col(name)
        statistics = _NUMBER_STATISTICS if name in numeric_columns else _TEXT_STATISTICS
        aggregates = {
            statistic: agg_func(value) for statistic, agg_func in statistics.items()
        }
        if exact_extremes:
            aggregates |= {
                statistic: agg_func(name)
                for statistic, agg_func in _TEXT_STATISTICS.items()
            }
        return {
            "column_name": F.lit(name),
            "filled_rows": F.count(value),
            "null_rows": F.count("*") - F.count(value),
            **{
                key: aggregates.get(key, F.lit(None)).cast("double")
                for key in _NUMBER_STATISTICS
            },
            **{
                key: aggregates.get(key, F.lit(None)).cast("string")
                for key in _TEXT_STATISTICS
            },
        }

    return union_by_name(
        aggregate_to_rows(df, map(build_summary, group))
        for group in (numeric_columns, text_columns)
        if group
    )


def null_counts(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count`` and ``null_<column>_rows`` for the whole table, or for each group."""
    null_counts = (
        F.count_if(F.isnull(column)).alias(f"null_{column}_rows") for column in columns
    )
    return df.groupBy(*keys).agg(F.count("*").alias("row_count"), *null_counts)


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` for each pair of encoded categorical columns.

    Each pair uses the rows where both are non-null, and yields null if either is constant over
    those rows. Identical rows are pre-aggregated, so pairs are built from a small set of distinct
    rows rather than the full table.
    """
    pair_keys = ["column_a", "column_b"]
    pairs = list(combinations(columns, 2))
    x = F.col("x")
    y = F.col("y")
    weight = F.col("count")
    pair_structs = F.array(
        *(
            record(
                {
                    "column_a": F.lit(a),
                    "column_b": F.lit(b),
                    "x": F.col(a),
                    "y": F.col(b),
                }
            )
            for a, b in pairs
        )
    )
    points_df = (
        df.groupBy(*(F.col(column).cast("double").alias(column) for column in columns))
        .count()
        .select(F.inline(pair_structs), weight)
        .dropna()
    )
    # Safe to broadcast: one row per column pair.
    means_df = points_df.groupBy(*pair_keys).agg(
        (F.sum(weight * x) / F.sum(weight)).alias("mean_x"),
        (F.sum(weight * y) / F.sum(weight)).alias("mean_y"),
    )
    dx, dy = x - F.col("mean_x"), y - F.col("mean_y")
    pearson = F.sum(weight * dx * dy) / F.sqrt(
        F.sum(weight * dx * dx) * F.sum(weight * dy * dy)
    )
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlations_df = (
        points_df.join(F.broadcast(means_df), pair_keys)
        .groupBy(*pair_keys)
        .agg(
            F.sum(weight).alias("pair_rows"),
            F.when(
                has_variance, F.greatest(F.least(pearson, F.lit(1.0)), F.lit(-1.0))
            ).alias("correlation"),
        )
    )
    all_pairs_df = create_local_dataframe(
        df.sparkSession, pairs, "column_a string, column_b string"
    )
    return all_pairs_df.join(correlations_df, pair_keys, "left").fillna(
        {"pair_rows": 0}
    )
