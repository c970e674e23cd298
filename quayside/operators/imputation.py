"""Null imputation and quantile bucketing using statistics fitted on a DataFrame.

Statistics are computed from ``fit_on``, which defaults to the input DataFrame. Pass the training
set to avoid leaking holdout data into a feature. Nulls remain where no statistic is available.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.coding import bucketize, toward_zero
from quayside.operators.frequencies import most_frequent
from quayside.operators.joins import lookup_join
from quayside.operators.quantiles import group_median, quantiles
from quayside.sources.storage import materialize


def impute_median(
    df: DataFrame,
    column: str,
    keys: Sequence[str] = (),
    *,
    truncate: bool = False,
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls with the exact median, computed per group if ``keys`` are given.

    Rows with a null key match no group. ``truncate`` rounds the median toward zero and does not
    affect existing values. Medians are computed only for groups that contain nulls, and joined
    only to the null rows. Both subsets are materialized so that the median passes do not rescan
    the full table.
    """
    fit_df = df if fit_on is None else fit_on
    value = F.col(column).cast("double")

    def fill_nulls(median: Column) -> Column:
        return F.coalesce(value, toward_zero(median) if truncate else median)

    if not keys:
        (median,) = quantiles(fit_df, column, [0.5]).values
        return df.withColumn(column, fill_nulls(F.lit(median).cast("double")))

    missing_df = materialize(df.where(value.isNull()))
    keys_to_impute_df = (
        missing_df.select(*keys).distinct().withColumn("_has_gap", F.lit(True))
    )
    fit_values_df = lookup_join(
        fit_df.select(*keys, column).dropna(), keys_to_impute_df, keys
    ).where("_has_gap")
    group_stats_df = group_median(materialize(fit_values_df), column, keys)
    medians_df = group_stats_df.select(*keys, F.col("median").alias("_median"))
    imputed_df = lookup_join(missing_df, medians_df, keys).withColumn(
        column, fill_nulls(F.col("_median"))
    )
    non_null_df = df.where(value.isNotNull()).withColumn(column, value)
    return non_null_df.unionByName(imputed_df.drop("_median"))


def impute_mode(
    df: DataFrame, column: str, *, fit_on: DataFrame | None = None
) -> DataFrame:
    """Fill nulls with the most frequent value, choosing the smallest on a tie."""
    mode = most_frequent(df if fit_on is None else fit_on, column)
    return df.withColumn(column, F.coalesce(column, F.lit(mode)))


def add_quantile_bucket(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    output_column: str,
    *,
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based bucket index for ``column``, using its exact quantiles as boundaries.

    ``probabilities`` must be ascending. Equal values share a bucket, so duplicate boundaries
    produce an empty bucket.
    """
    boundaries = quantiles(df if fit_on is None else fit_on, column, probabilities)
    return df.withColumn(output_column, bucketize(F.col(column), boundaries.values))
