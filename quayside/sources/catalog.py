"""Helpers for catalog tables and temporary views."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.sources.storage import qualify_path, make_shared_path, make_unique_name

logger = logging.getLogger(__name__)


def store_table(df: DataFrame, table: str, location: str | None = None) -> str:
    """Save ``df`` as a new Parquet table in the catalog and return its qualified name.

    ``location`` defaults to a new path in the shared directory. The write fails if the table
    already exists.
    """
    spark = df.sparkSession
    table = _qualified(spark, table)
    location = location or make_shared_path(spark, "table")
    df.write.saveAsTable(table, format="parquet", path=qualify_path(spark, location))
    logger.info("Stored the table %s in %s", table, location)
    return table


def register_table(
    spark: SparkSession, table: str, location: str, schema: StructType
) -> str:
    """Register existing Parquet files as an external table and return its qualified name."""
    table = _qualified(spark, table)
    spark.catalog.createTable(table, qualify_path(spark, location), "parquet", schema)
    return table


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a catalog table by its qualified or unqualified name."""
    return spark.read.table(table)


def publish_table(df: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    """Save a run's result as a table and read it back from the catalog.

    The table name is ``name`` plus a unique suffix. If ``output_dir`` is set, the files are
    written to ``<output_dir>/<name>``.
    """
    location = f"{output_dir}/{name}" if output_dir else None
    return read_table(
        df.sparkSession, store_table(df, make_unique_name(name), location)
    )


def run_sql(spark: SparkSession, sql_text: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view named by its keyword, then run ``sql_text``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql_text)


def _qualified(spark: SparkSession, table: str) -> str:
    return table if "." in table else f"{spark.catalog.currentDatabase()}.{table}"
