"""Apply a schema to tables imported without a header or column types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quayside.functions.parsing import parse_as


def apply_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast the string columns of ``df`` by position to match ``schema``.

    All rows are preserved. Values that cannot be parsed as their type become null.
    """
    if len(df.columns) != len(schema):
        raise ValueError(f"Expected {len(schema)} columns, found {len(df.columns)}")
    # Header names may contain dots, so reference columns by position.
    positional_df = df.toDF(*(f"_{position}" for position in range(len(schema))))
    typed_columns = (
        parse_as(positional_df[position], field.dataType)
        for position, field in enumerate(schema)
    )
    return positional_df.select(*typed_columns).toDF(*schema.names)
