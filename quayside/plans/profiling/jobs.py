"""Jobs that profile the raw passenger table, exactly or within a stated error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import profiling, sketches
from quayside.operators.frequencies import top_values, profile_uniqueness
from quayside.operators.quantiles import quantiles
from quayside.operators.reshape import union_by_name
from quayside.plans.features.encoding import (
    AGE_GROUP_COLUMNS,
    QUARTILES,
    compute_age_medians,
    in_age_group,
)
from quayside.plans.tables import KEY, LABEL, load
from quayside.session import create_local_dataframe

PROFILED_COLUMNS = (
    KEY,
    LABEL,
    "pclass",
    "age",
    "sibsp",
    "parch",
    "fare",
    "embarked",
    "cabin",
)
SPARSE_COLUMNS = ("age", "embarked", "cabin")
FREQUENT_VALUE_COLUMNS = ("embarked", "cabin", "ticket")
TOP_VALUES = 5


def profile(passengers: DataFrame) -> DataFrame:
    """Compute summary statistics for any DataFrame with the labelled passenger schema."""
    return profiling.describe(passengers, PROFILED_COLUMNS)


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-null and null counts, mean, standard deviation, min and max for nine columns."""
    return profile(load(spark, data_dir))


def describe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the profile to one row per statistic and one string column per profiled column."""
    statistics = {
        "count": "filled_rows",
        "mean": "mean",
        "stddev": "stddev",
        "min": "min_text",
        "max": "max_text",
    }
    string_columns = (
        F.col(column).cast("string").alias(name) for name, column in statistics.items()
    )
    profile_df = profiling.describe(
        load(spark, data_dir), PROFILED_COLUMNS, exact_extremes=True
    )
    stats_df = profile_df.select("column_name", *string_columns)
    return (
        stats_df.unpivot("column_name", list(statistics), "summary", "value")
        .groupBy("summary")
        .pivot("column_name", list(PROFILED_COLUMNS))
        .agg(F.max("value"))
        .orderBy(F.array_position(F.lit(list(statistics)), F.col("summary")))
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in ``age``, ``embarked`` and ``cabin``."""
    return profiling.null_counts(load(spark, data_dir), SPARSE_COLUMNS)


def uniqueness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the uniqueness of the id, name, sex, ticket, cabin and port columns."""
    return profile_uniqueness(
        load(spark, data_dir), [KEY, "name", "sex", "ticket", "cabin", "embarked"]
    )


def most_frequent_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent port of embarkation."""
    top_port = top_values(load(spark, data_dir), "embarked")
    return top_port.select("embarked", F.col("row_count").alias("passenger_count"))


def most_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most frequent ports, cabins and tickets."""
    passengers = load(spark, data_dir)
    top_value_dfs = (
        top_values(passengers, column, TOP_VALUES).select(
            F.lit(column).alias("column_name"),
            "frequency_rank",
            F.col(column).alias("value"),
            F.col("row_count").alias("passenger_count"),
        )
        for column in FREQUENT_VALUE_COLUMNS
    )
    return union_by_name(top_value_dfs)


def group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median age by class and sex, and the integer age used for imputation."""
    medians = sorted(compute_age_medians(load(spark, data_dir)).items())
    rows = [
        (*group, age_stats.known, *age_stats.values) for group, age_stats in medians
    ]
    schema = "pclass int, sex string, known_ages bigint, median_age double"
    fill_age = F.col("median_age").try_cast("bigint")
    return create_local_dataframe(spark, rows, schema).withColumn("fill_age", fill_age)


def fare_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles of all fares, used as bin edges for the fare feature."""
    fare_stats = quantiles(load(spark, data_dir), "fare", QUARTILES)
    schema = "known_fares bigint, q1 double, q2 double, q3 double"
    return create_local_dataframe(
        spark, [(fare_stats.known, *fare_stats.values)], schema
    )


def approx_fare_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fare quartiles in one pass, with a rank error of at most 0.1%."""
    estimates = sketches.approx_quantiles(load(spark, data_dir), "fare", QUARTILES)
    quartile = F.explode(F.sequence(F.lit(1), F.lit(len(QUARTILES)))).alias("quartile")
    return estimates.select(quartile, "*").select(
        "quartile",
        F.col("known_values").alias("known_fares"),
        F.element_at("estimates", F.col("quartile")).alias("estimate"),
    )


def approx_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median age by class and sex in one pass, with a rank error of at most 0.1%."""
    eligible_df = load(spark, data_dir).where(in_age_group())
    return sketches.approx_quantiles(
        eligible_df, "age", [0.5], AGE_GROUP_COLUMNS
    ).select(
        *AGE_GROUP_COLUMNS,
        F.col("known_values").alias("known_ages"),
        F.col("estimates")[0].alias("estimate"),
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, to distinguish identifiers from categorical columns."""
    passengers = load(spark, data_dir)
    return sketches.approx_distinct(passengers, passengers.columns)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets, cabins and ports with a frequency above 0.4%, estimated to within 0.05%."""
    passengers = load(spark, data_dir)
    return sketches.approx_frequent_by_column(
        passengers, FREQUENT_VALUE_COLUMNS, min_share=0.004, error=0.0005
    )
