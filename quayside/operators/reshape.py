"""Reshaping helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def record(columns: Mapping[str, Column]) -> Column:
    """Build a struct column with the given field names and values."""
    return F.struct(*(column.alias(name) for name, column in columns.items()))


def aggregate_to_rows(
    df: DataFrame, row_exprs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Evaluate all aggregates in one pass and return one row per mapping in ``row_exprs``.

    The rows are returned even when ``df`` is empty.
    """
    return df.agg(F.array(*map(record, row_exprs)).alias("_rows")).select(
        F.inline("_rows")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``df.where(condition)``, but prevent predicate pushdown.

    Use this for conditions on expensive columns: Catalyst would push a regular filter below their
    projection and evaluate them twice. A generator that emits zero or one row is not pushed down.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.lit([True])))).drop(
        "_kept"
    )
