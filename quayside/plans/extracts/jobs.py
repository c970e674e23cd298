"""Jobs that filter, project, sort and query passenger data. Most are plain DataFrame calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.coding import sum_as_long
from quayside.operators.ordering import add_row_number
from quayside.plans.features.encoding import prepare_features
from quayside.plans.tables import KEY, LABEL, load
from quayside.sources.catalog import run_sql

# Spark SQL over the ``passengers`` and ``features`` views. Identifiers are case-insensitive.
FARE_LEVELS_BY_CLASS_SQL = """
WITH levels AS (
  SELECT raw.Pclass AS pclass, coded.Fare AS fare_level, count(*) AS passenger_count,
         min(raw.Fare) AS min_fare, max(raw.Fare) AS max_fare,
         sum(raw.Survived) AS survivors, count(raw.Survived) AS labelled
  FROM passengers AS raw
  JOIN features AS coded ON coded.PassengerId = raw.PassengerId
  GROUP BY raw.Pclass, coded.Fare
)
SELECT pclass, fare_level, passenger_count, min_fare, max_fare,
       round(try_divide(survivors, labelled), 2) AS survival_rate,
       round(try_divide(sum(survivors) OVER class, sum(labelled) OVER class), 2) AS class_rate
FROM levels
WINDOW class AS (PARTITION BY pclass)
"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the free-text columns, which identify a passenger or are mostly empty."""
    return load(spark, data_dir).drop("name", "ticket", "cabin")


def rename_and_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the class, port, age and fare columns, and truncate age and fare to integers."""
    passengers = load(spark, data_dir).select(KEY, "pclass", "embarked", "age", "fare")
    int_columns = {column: F.col(column).try_cast("int") for column in ("age", "fare")}
    return passengers.withColumns(int_columns).withColumnsRenamed(
        {
            "pclass": "travel_class",
            "embarked": "port",
            "age": "age_years",
            "fare": "whole_fare",
        }
    )


def filter_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passengers with a null age and a non-null port."""
    return load(spark, data_dir).where(F.isnull("age") & F.isnotnull("embarked"))


def filter_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the female first-class passengers who travelled with relatives."""
    has_relatives = sum_as_long(F.col("sibsp"), F.col("parch")) > 0
    is_first_class_female = (F.col("pclass") == 1) & (F.col("sex") == "female")
    return load(spark, data_dir).where(is_first_class_female & has_relatives)


def cohort_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the third-class passengers with relatives aboard, a non-null age and a null cabin."""
    num_relatives = sum_as_long(F.col("sibsp"), F.col("parch"))
    in_cohort = (
        (F.col("pclass") == 3)
        & (num_relatives > 0)
        & F.isnotnull("age")
        & F.isnull("cabin")
    )
    return (
        load(spark, data_dir)
        .where(in_cohort)
        .select(
            KEY,
            LABEL,
            "sex",
            F.col("embarked").alias("port"),
            F.col("age").try_cast("int").alias("age_years"),
            num_relatives.alias("relatives"),
        )
    )


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers by port descending, then by sex, name and ID. Nulls sort lowest."""
    passengers = load(spark, data_dir).select(KEY, "embarked", "sex", "name")
    return add_row_number(
        passengers, [F.desc("embarked"), "sex", "name", KEY], "sort_position"
    )


def sql_over_view(
    spark: SparkSession, data_dir: str, question: str = FARE_LEVELS_BY_CLASS_SQL
) -> DataFrame:
    """Run the SQL query in ``question`` against the ``passengers`` and ``features`` views.

    The default query summarizes each fare level by passenger class.
    """
    passengers = load(spark, data_dir)
    return run_sql(
        spark, question, passengers=passengers, features=prepare_features(passengers)
    )
