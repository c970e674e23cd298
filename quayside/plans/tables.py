"""Schemas and readers for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.sources.catalog import read_table
from quayside.sources.csv import read_lines

KEY = "passengerid"
LABEL = "survived"

PASSENGERS = "passengers"
UNLABELLED_PASSENGERS = "passengers_unlabelled"
UPLOADED_LINES = "manifest_lines"
POSITIONAL_LABELLED = "positional_labelled"
POSITIONAL_UNLABELLED = "positional_unlabelled"
UPDATES = "passenger_updates"
OUTCOME_REPORTS = "outcome_reports"


def _build_schema(**column_types: str) -> StructType:
    schema = StructType()
    for name, type_name in column_types.items():
        schema.add(name, type_name)
    return schema


_PASSENGER_COLUMNS = {
    KEY: "long",
    LABEL: "integer",
    "pclass": "integer",
    "name": "string",
    "sex": "string",
    "age": "double",
    "sibsp": "integer",
    "parch": "integer",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
}

LABELLED_SCHEMA = _build_schema(**_PASSENGER_COLUMNS)
UNLABELLED_SCHEMA = StructType(
    [field for field in LABELLED_SCHEMA if field.name != LABEL]
)

SCHEMAS = {
    PASSENGERS: LABELLED_SCHEMA,
    UNLABELLED_PASSENGERS: UNLABELLED_SCHEMA,
    UPLOADED_LINES: _build_schema(
        upload_id="long", line_no="long", received_at="timestamp", line_text="string"
    ),
    POSITIONAL_LABELLED: _build_schema(
        **{f"_c{n}": "string" for n in range(len(LABELLED_SCHEMA))}
    ),
    POSITIONAL_UNLABELLED: _build_schema(
        **{f"_c{n}": "string" for n in range(len(UNLABELLED_SCHEMA))}
    ),
    UPDATES: _build_schema(
        update_id="long",
        **_PASSENGER_COLUMNS,
        changed_at="timestamp",
        received_at="timestamp",
    ),
    OUTCOME_REPORTS: _build_schema(
        report_id="long",
        passengerid="long",
        survived="integer",
        reported_at="timestamp",
        received_at="timestamp",
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str = PASSENGERS) -> DataFrame:
    """Read a table with its declared schema. Defaults to the labelled passengers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_table(spark: SparkSession, table: str) -> DataFrame:
    """Read labelled passengers from a catalog table, ignoring column name case and column order."""
    source_df = read_table(spark, table)
    return source_df.select(
        [
            source_df[field.name].try_cast(field.dataType).alias(field.name)
            for field in LABELLED_SCHEMA
        ]
    )


def read_uploaded_lines(
    spark: SparkSession, data_dir: str, csv_files: str | None = None
) -> DataFrame:
    """Read raw lines from ``csv_files`` (file, directory or glob), or the uploads table if unset."""
    return (
        read_lines(spark, csv_files)
        if csv_files
        else load(spark, data_dir, UPLOADED_LINES)
    )
