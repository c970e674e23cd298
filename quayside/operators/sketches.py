"""Approximate aggregations with known error bounds, using fixed-size sketches.

Each task builds a sketch of up to a few hundred kilobytes. On a very large table that is too much
for one final task to merge, so sketches are merged in two stages: first within buckets of input
partitions, then across buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from quayside.operators.reshape import aggregate_to_rows, union_by_name

TASKS_PER_BUNDLE = 512

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_LOG_REGISTERS = 14

# A KLL sketch of size k has a rank error below 3/k with 99% confidence. This includes a 4x
# safety margin.
_KLL_SIZE_PER_UNIT_ERROR = 12

# A frequent-items sketch that tracks m items has a count error below 4/m of the row count.
_ITEMS_PER_UNIT_ERROR = 4


def approx_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    keys: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return ``keys``, the exact ``known_values`` count and an array of quantile ``estimates``.

    Each estimate is an input value whose rank is off by at most ``rank_error * known_values``, and
    may vary within that bound between runs. ``estimates`` is null for a group with no values.
    """
    sketch_size = math.ceil(_KLL_SIZE_PER_UNIT_ERROR / rank_error)
    partial_df = _group_by_partition_bucket(
        df, [F.col(column).cast("double").alias("_value")], keys
    ).agg(
        F.count("_value").alias("_rows"),
        F.kll_sketch_agg_double("_value", sketch_size).alias("_sketch"),
    )
    merged_df = partial_df.groupBy(*keys).agg(
        _sum_counts("_rows").alias("known_values"),
        F.kll_merge_agg_double("_sketch", sketch_size).alias("_sketch"),
    )
    quantile_array = F.kll_sketch_get_quantile_double(
        "_sketch", F.lit([float(p) for p in probabilities])
    )
    estimates = F.when(F.col("known_values") > 0, quantile_array)
    return merged_df.select(*keys, "known_values", estimates.alias("estimates"))


def approx_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact ``filled_rows`` and a ``distinct_estimate`` within a few percent."""

    def build_sketch(column: str) -> Column:
        hll_sketch = F.hll_sketch_agg(column, _LOG_REGISTERS)
        return F.struct(
            F.count(column).alias("rows"), hll_sketch.alias("sketch")
        ).alias(column)

    def estimate_distinct(column: str) -> dict[str, Column]:
        non_null_count = _sum_counts(F.col(column)["rows"])
        distinct_count = F.hll_sketch_estimate(F.hll_union_agg(F.col(column)["sketch"]))
        return {
            "column_name": F.lit(column),
            "filled_rows": non_null_count,
            "distinct_estimate": F.least(distinct_count, non_null_count),
        }

    # The HLL sketch does not support doubles or empty strings, so hash the values first.
    hashes = (
        F.when(F.isnotnull(column), F.xxhash64(column)).alias(column)
        for column in columns
    )
    partial_df = _group_by_partition_bucket(df, hashes).agg(*map(build_sketch, columns))
    return aggregate_to_rows(partial_df, map(estimate_distinct, columns))


def frequent_values(
    df: DataFrame, value: Column, min_share: float, error: float
) -> DataFrame:
    """Return each ``value`` estimated to make up at least ``min_share`` of the non-null rows.

    ``count_estimate`` is off by at most ``error`` times the non-null count, ``filled_rows``. Values
    whose share is within ``error`` of ``min_share`` may or may not be included.
    """
    if not 0 < error < min_share:
        raise ValueError("The error must be positive and smaller than the share")
    k = math.ceil(1 / (min_share - error))
    max_items_tracked = F.lit(max(math.ceil(_ITEMS_PER_UNIT_ERROR / error), k))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("_value"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("_sketch"), max_items_tracked
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("_sketch"), F.lit(k))
    return (
        _group_by_partition_bucket(df.where(value.isNotNull()), [value.alias("_value")])
        .agg(F.count("*").alias("_rows"), sketch.alias("_sketch"))
        # Group by a constant so that empty input, which has no sketch to merge, yields no rows.
        .groupBy(F.lit(True))
        .agg(F.sum("_rows").alias("filled_rows"), merged_sketch.alias("_sketch"))
        .select("filled_rows", F.inline(top_k).alias("value", "count_estimate"))
        .where(F.col("count_estimate") >= F.col("filled_rows") * min_share)
    )


def approx_frequent_by_column(
    df: DataFrame, columns: Sequence[str], min_share: float, error: float
) -> DataFrame:
    """Return the ``frequent_values`` of each ``column_name``, cast to strings."""
    return union_by_name(
        frequent_values(df, F.col(column).cast("string"), min_share, error).select(
            F.lit(column).alias("column_name"), "value", "filled_rows", "count_estimate"
        )
        for column in columns
    )


def _group_by_partition_bucket(
    df: DataFrame, columns: Iterable[Column], keys: Sequence[str] = ()
) -> GroupedData:
    partition_bucket = F.floor(F.spark_partition_id() / TASKS_PER_BUNDLE).alias(
        "_bundle"
    )
    return df.select(*keys, partition_bucket, *columns).groupBy(*keys, "_bundle")


def _sum_counts(counts: Column | str) -> Column:
    return F.coalesce(F.sum(counts), F.lit(0))
