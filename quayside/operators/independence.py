"""Pearson's chi-squared test of independence between a column and a binary label."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quayside.operators.rates import aggregate_label_counts, sum_label_counts
from quayside.operators.reshape import union_by_name
from quayside.session import create_local_dataframe
from quayside.sources.storage import materialize

_RESULT_SCHEMA = (
    "column_name string, labelled_rows bigint, categories bigint, chi_square double, "
    "p_value double, strength double"
)

# Above this many degrees of freedom, the normal approximation of the p-value is accurate to 1e-7.
_MOST_EXACT_DEGREES = 100_000


def run_independence_tests(
    df: DataFrame,
    label: str,
    codes: Sequence[str],
    high_cardinality_columns: Sequence[str] = (),
) -> DataFrame:
    """Return ``categories``, ``chi_square``, ``p_value`` and ``strength`` per ``column_name``.

    Only rows labelled 0 or 1 are used, and null counts as a category. ``strength`` is the
    bias-corrected Cramér's V. The three statistics are null unless there are at least two
    categories and both labels occur.

    ``codes`` are categorical columns with low combined cardinality, aggregated in a single scan.
    Each of ``high_cardinality_columns`` is aggregated separately to one row per value, then summed.
    """
    labelled_df = df.where(F.col(label).isin(0, 1))
    joint_counts_df = materialize(aggregate_label_counts(labelled_df, label, codes))
    _, num_rows, num_positives = (
        total or 0 for total in joint_counts_df.agg(*sum_label_counts()).first()
    )
    positive_rate = num_positives / num_rows if num_rows else 0.0
    expected = F.col("row_count") * positive_rate
    chi_squared_term = F.try_divide(
        F.pow(F.col("label_sum") - expected, 2), expected * (1 - positive_rate)
    )
    counts_by_column = {
        column: joint_counts_df.groupBy(column).agg(*sum_label_counts())
        for column in codes
    }
    counts_by_column |= {
        column: aggregate_label_counts(labelled_df, label, [column])
        for column in high_cardinality_columns
    }
    statistics_df = union_by_name(
        counts_df.agg(
            F.lit(name).alias("name"),
            F.count("*"),
            F.sum(chi_squared_term).alias("statistic"),
        )
        for name, counts_df in counts_by_column.items()
    )

    def build_result(row: Row) -> tuple:
        name, num_categories, statistic = row
        if num_categories < 2 or statistic is None:
            return name, num_rows, num_categories, None, None, None
        cramers_v = math.sqrt(
            max(0, statistic / num_rows - (num_categories - 1) / (num_rows - 1))
        )
        p_value = chi_squared_p_value(statistic, num_categories - 1)
        return name, num_rows, num_categories, statistic, p_value, cramers_v

    return create_local_dataframe(
        df.sparkSession, map(build_result, statistics_df.collect()), _RESULT_SCHEMA
    )


def chi_squared_p_value(statistic: float, dof: int) -> float:
    """Return the upper-tail probability of a chi-squared statistic with ``dof`` degrees of freedom."""
    if statistic <= 0:
        return 1.0
    if dof > _MOST_EXACT_DEGREES:
        # The cube root of a chi-squared variable is nearly normal (Wilson and Hilferty, 1931).
        variance = 2 / (9 * dof)
        deviation = (statistic / dof) ** (1 / 3) - (1 - variance)
        return math.erfc(deviation / math.sqrt(2 * variance)) / 2
    # Start from the tail probability for 0 or 1 degrees of freedom; every two more add one term.
    half_statistic = statistic / 2
    powers = (n / 2 for n in range(dof % 2, dof, 2))
    terms = (
        math.exp(
            power * math.log(half_statistic) - half_statistic - math.lgamma(power + 1)
        )
        for power in powers
    )
    return min(1.0, dof % 2 * math.erfc(math.sqrt(half_statistic)) + math.fsum(terms))
