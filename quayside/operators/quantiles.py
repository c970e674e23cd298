"""Exact quantiles and medians for groups of any size.

Spark's ``percentile`` buffers all distinct values of a group in a single task's memory. This module
never buffers or sorts a large group. A histogram locates the bin containing each target rank, and
subsequent passes refine only those bins until the values at those ranks are resolved.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, GroupedData, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.sketches import frequent_values
from quayside.session import create_local_dataframe, get_shuffle_partitions

# Each pass splits a range into this many bins. Data such as prices and ages takes one or two
# passes, and no set of doubles takes more than five.
BINS = 4096

# A group below this size is never worth the extra passes, however large its share of the table.
MIN_HOT_ROWS = 10_000

# Up to this many bins, one range predicate per bin is cheaper than looking up each value's bin.
_MAX_RANGE_TESTS = 16

# Offset that makes log(abs(x)) positive for every non-zero double.
_LOG_SHIFT = 746


@dataclass(frozen=True)
class Quantiles:
    """A group's count of non-null, non-NaN values and their quantiles (None if the count is 0)."""

    known: int
    values: tuple[float | None, ...]


def quantiles(df: DataFrame, column: str, probabilities: Sequence[float]) -> Quantiles:
    """Compute the exact quantiles of ``column``, ignoring null and NaN.

    For n sorted values, the quantile for p is at zero-based position p(n - 1), linearly
    interpolated between the adjacent values.
    """
    empty_result = Quantiles(0, (None,) * len(probabilities))
    return collect_group_quantiles(df, column, probabilities, {}).get((), empty_result)


def collect_group_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    group_filters: Mapping[str, Collection],
) -> dict[tuple, Quantiles]:
    """Compute exact quantiles for the specified groups and collect them to the driver.

    ``group_filters`` maps each key column to the values to include, which bounds the result size.
    For all groups of a table, use ``group_quantiles``.
    """
    _validate_probabilities(probabilities)
    for key, allowed_values in group_filters.items():
        df = df.where(
            F.col(key).isin(*allowed_values)
            | (F.isnull(key) & F.lit(None in allowed_values))
        )
    return _histogram_quantiles(
        _select_numeric_values(df, column, group_filters),
        probabilities,
        list(group_filters),
    )


def group_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], keys: Sequence[str]
) -> DataFrame:
    """Return ``keys``, ``known_values`` and exact ``quantiles`` for any number and size of groups.

    Regular groups are sorted in one shuffle. Hot groups that would overload a task (at most four
    per shuffle partition) are excluded from the sort and computed with histograms.
    """
    _validate_probabilities(probabilities)
    values = _select_numeric_values(df, column, keys)
    key_hash = F.xxhash64(*keys)
    hot_hashes = _find_hot_values(values, key_hash)
    regular_df = _sorted_quantiles(
        values.where(~key_hash.isin(hot_hashes)), probabilities, keys
    )
    if not hot_hashes:
        return regular_df
    hot_quantiles = _histogram_quantiles(
        values.where(key_hash.isin(hot_hashes)), probabilities, keys
    )
    rows = [
        (*key, result.known, list(result.values))
        for key, result in hot_quantiles.items()
    ]
    return regular_df.unionByName(
        create_local_dataframe(df.sparkSession, rows, regular_df.schema)
    )


def group_median(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Return ``keys``, ``known_values`` and the exact ``median`` for each group."""
    quantiles_df = group_quantiles(df, column, [0.5], keys)
    return quantiles_df.select(
        *keys, "known_values", F.col("quantiles")[0].alias("median")
    )


def _validate_probabilities(probabilities: Sequence[float]) -> None:
    if not probabilities or not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(f"Expected probabilities from 0 to 1, found {probabilities}")


def _histogram_quantiles(
    values: DataFrame, probabilities: Sequence[float], keys: Sequence[str]
) -> dict[tuple, Quantiles]:
    values = values.withColumn("_scale", _log_bin(F.col("_value")))
    resolved_bins: dict[tuple, list[Row]] = defaultdict(list)
    histogram_df = _build_initial_histogram(values, keys)
    while True:
        unresolved_bins = []
        for bin_row in _collect_quantile_bins(histogram_df, probabilities):
            if _is_bin_resolved(bin_row, probabilities):
                resolved_bins[bin_row[: len(keys)]].append(bin_row)
            else:
                unresolved_bins.append(bin_row)
        if not unresolved_bins:
            return {
                key: _quantiles_from_bins(bins, probabilities)
                for key, bins in resolved_bins.items()
            }
        histogram_df = _refine_histogram(
            values, keys, unresolved_bins, histogram_df.schema
        )


def _select_numeric_values(
    df: DataFrame, column: str, keys: Collection[str]
) -> DataFrame:
    return df.select(
        *keys, F.nanvl(F.col(column).cast("double"), F.lit(None)).alias("_value")
    )


def _log_bin(value: Column) -> Column:
    """Map any double to an order-preserving log-scale bin, so no min/max pass is needed first."""
    magnitude = F.coalesce(F.log(F.abs(value)) + _LOG_SHIFT, F.lit(0.0))
    return F.floor(F.signum(value) * magnitude * BINS)


def _summarise_bins(bins: GroupedData) -> DataFrame:
    return bins.agg(
        F.count("_value").alias("size"),
        F.min("_value").alias("low"),
        F.max("_value").alias("high"),
    )


def _build_initial_histogram(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each non-empty bin, with the count of values ``before`` it and its group's ``total``.

    The windows run over bins rather than rows: at most 10,000 per order of magnitude spanned.
    """
    group_window = Window.partitionBy(*keys)
    return _summarise_bins(values.groupBy(*keys, "_scale")).withColumns(
        {
            "before": F.sum("size").over(group_window.orderBy("low")) - F.col("size"),
            "total": F.sum("size").over(group_window),
        }
    )


def _refine_histogram(
    values: DataFrame, keys: Sequence[str], bins: Sequence[Row], schema: StructType
) -> DataFrame:
    """Split each of ``bins`` into equal-width sub-bins, keeping the same histogram schema."""
    # Safe to broadcast: at most two bins per probability for each requested or hot group.
    parent_bins_df = create_local_dataframe(values.sparkSession, bins, schema)
    value = F.col("_value")
    low = F.col("low")
    high = F.col("high")
    join_conditions = [
        values[name].eqNullSafe(parent_bins_df[name]) for name in (*keys, "_scale")
    ]
    parent_columns = [*keys, "_scale", "before", "total"]
    matched_df = (
        values.where(_bin_range_predicate(value, bins))
        .join(F.broadcast(parent_bins_df), [*join_conditions, value.between(low, high)])
        .select(*(parent_bins_df[name] for name in parent_columns), value, low, high)
    )
    sub_bin = F.floor((value - low) / (high - low) * BINS)
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*parent_columns).orderBy("low")
    )
    return (
        _summarise_bins(matched_df.groupBy(*parent_columns, sub_bin))
        .withColumn("before", F.col("before") + cumulative_count - F.col("size"))
        .select(schema.names)
    )


def _bin_range_predicate(value: Column, bins: Sequence[Row]) -> Column:
    """Build a cheap prefilter that matches every value in ``bins``, and possibly others."""
    if len(bins) > _MAX_RANGE_TESTS:
        return value.between(min(b.low for b in bins), max(b.high for b in bins))
    return reduce(or_, (value.between(b.low, b.high) for b in bins))


def _collect_quantile_bins(
    histogram_df: DataFrame, probabilities: Sequence[float]
) -> list[Row]:
    """Collect the bins that contain a target rank: at most two per group and probability."""
    before = F.col("before")
    size = F.col("size")
    total = F.col("total")
    positions = [(total - 1) * float(p) for p in probabilities]
    has_target_rank = reduce(
        or_,
        ((before <= F.ceil(pos)) & (F.floor(pos) < before + size) for pos in positions),
    )
    return histogram_df.where((has_target_rank & (size > 0)) | (total == 0)).collect()


def _is_bin_resolved(bin_row: Row, probabilities: Sequence[float]) -> bool:
    """Check whether the bin's min and max determine the value at every target rank it contains."""
    last_rank = bin_row.before + bin_row.size - 1
    positions = [p * (bin_row.total - 1) for p in probabilities]
    ranks = [rank for pos in positions for rank in (math.floor(pos), math.ceil(pos))]
    return bin_row.low == bin_row.high or not any(
        bin_row.before < rank < last_rank for rank in ranks
    )


def _quantiles_from_bins(
    bins: Sequence[Row], probabilities: Sequence[float]
) -> Quantiles:
    total = bins[0].total

    def get_value_at(rank: int) -> float:
        bin_row = next(b for b in bins if b.before <= rank < b.before + b.size)
        return bin_row.low if rank == bin_row.before else bin_row.high

    def interpolate_quantile(p: float) -> float:
        position = p * (total - 1)
        lower = get_value_at(math.floor(position))
        upper = get_value_at(math.ceil(position))
        fraction = position % 1
        return lower if lower == upper else (1 - fraction) * lower + fraction * upper

    return Quantiles(
        total, tuple(interpolate_quantile(p) if total else None for p in probabilities)
    )


def _find_hot_values(df: DataFrame, value: Column) -> list[int]:
    """Return the values whose row count exceeds a quarter of an average shuffle partition.

    Counts are estimated with a sketch and must also exceed ``MIN_HOT_ROWS``. Misclassifying a value
    near the threshold only changes which algorithm handles its group.
    """
    min_share = 1 / (4 * get_shuffle_partitions(df.sparkSession))
    frequent_df = frequent_values(df, value, min_share, error=min_share / 2)
    return [
        row.value
        for row in frequent_df.where(F.col("count_estimate") > MIN_HOT_ROWS).collect()
    ]


def _sorted_quantiles(
    values: DataFrame, probabilities: Sequence[float], keys: Sequence[str]
) -> DataFrame:
    value = F.col("_value")
    group_window = Window.partitionBy(*keys)
    rank_columns = {
        "_rank": F.row_number().over(group_window.orderBy(value.asc_nulls_last())) - 1,
        "_last": F.count(value).over(group_window) - 1,
    }

    def interpolate_quantile(p: float) -> Column:
        position = F.col("_last") * float(p)
        adjacent_value = F.when(
            F.col("_rank").between(F.floor(position), F.ceil(position)), value
        )
        lower = F.min(adjacent_value)
        upper = F.max(adjacent_value)
        fraction = F.max(position % 1)
        return F.when(lower == upper, lower).otherwise(
            (1 - fraction) * lower + fraction * upper
        )

    quantile_array = F.array(*map(interpolate_quantile, probabilities)).alias(
        "quantiles"
    )
    return (
        values.withColumns(rank_columns)
        .groupBy(*keys)
        .agg(F.count(value).alias("known_values"), quantile_array)
    )
