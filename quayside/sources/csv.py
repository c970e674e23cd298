"""CSV parsing, validation, schema inference and writing.

Input is a batch or streaming DataFrame with a ``line_text`` column, read from files or an uploads
table. Each record occupies one line, so lines are processed independently: parsing and validation
need no shuffle, and a large file is split into one task per block. Quoted line breaks are
supported only by ``read_text_columns`` and when reading without a schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from quayside.functions.parsing import empty_to_null, parse_as, split_fields
from quayside.sources.catalog import read_table, store_table
from quayside.sources.positional import apply_schema

LINE = "line_text"

# Candidate types for inference, narrowest first. Each accepts all values of the preceding types.
_INFERRED_TYPES = ["int", "bigint", "double", "string"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as one row per line."""
    return spark.read.text(path).toDF(LINE)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with a header.

    If ``schema`` is given, lines are parsed with ``parse_lines``. Otherwise, column names come from
    the header and types from ``infer_types``, which requires extra passes over the files.
    """
    if schema is None:
        raw_df = read_text_columns(spark, path)
        return apply_schema(raw_df, infer_types(raw_df))
    return parse_lines(read_lines(spark, path), schema)


def read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read RFC 4180 files as string columns named by the header.

    Empty fields become null, and records with the wrong field count are dropped. Files are split
    across tasks unless a line ends inside quotes, which requires multiline mode.
    """
    has_unclosed_quote = F.octet_length(F.regexp_replace(LINE, '[^"]++', "")) % 2 == 1
    is_multiline = read_lines(spark, path).where(has_unclosed_quote).count() > 0
    return spark.read.csv(
        path, header=True, escape='"', multiLine=is_multiline, mode="DROPMALFORMED"
    )


def infer_types(raw_df: DataFrame) -> StructType:
    """Infer the narrowest type (int, bigint, double or string) for each string column.

    Spark's built-in inference would also treat ``20d``, ``NaN`` and dates as non-string values.
    """
    fields = (F.col(f"`{name.replace('`', '``')}`") for name in raw_df.columns)
    rank_exprs = (
        F.max(_type_rank(field, parse_as(field, LongType()))) for field in fields
    )
    max_ranks = raw_df.agg(*rank_exprs).first()
    types = (
        DataType.fromDDL(_INFERRED_TYPES[-1 if rank is None else rank])
        for rank in max_ranks
    )
    return StructType(list(map(StructField, raw_df.columns, types)))


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` to a new directory as RFC 4180 files, one per task, each with a header."""
    df.write.csv(
        output_dir,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def ingest_csv(
    spark: SparkSession,
    path: str,
    table: str,
    schema: StructType | None = None,
    location: str | None = None,
) -> DataFrame:
    """Load CSV files with a header into a new catalog table and read it back by name."""
    return read_table(
        spark, store_table(read_csv(spark, path, schema), table, location)
    )


def parse_lines(
    lines: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse valid lines into typed rows, preceded by the passthrough columns in ``keep``.

    A valid line has one field per ``schema`` column and a valid ID in the first field. This drops
    headers at any position, as well as blank and malformed lines. Other fields become null if they
    are empty or cannot be parsed as their type.
    """
    parsed_columns = [
        parse_as(empty_to_null(F.col("_fields")[position]), column.dataType).alias(
            column.name
        )
        for position, column in enumerate(schema)
    ]
    return (
        _with_fields(lines, len(schema))
        .where(parsed_columns[0].isNotNull())
        .select(*keep, *parsed_columns)
    )


def find_invalid_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return each invalid line with its first error (``fault``) and the offending ``column_name``.

    ``blank``, ``malformed`` and ``bad_id`` lines are dropped on load. A ``bad_number`` line is
    loaded with a null in the offending column.
    """
    fields = F.col("_fields")

    def is_parseable(position: int) -> Column:
        return parse_as(fields[position], schema[position].dataType).isNotNull()

    def make_error(error_type: str, column_name: str | None = None) -> Column:
        invalid_column = F.lit(column_name).cast("string")
        return F.array(
            F.struct(
                F.lit(error_type).alias("fault"), invalid_column.alias("column_name")
            )
        )

    errors = (
        F.when(F.trim(LINE) == "", make_error("blank"))
        .when(fields.isNull(), make_error("malformed"))
        .when(~is_parseable(0), make_error("bad_id"))
    )
    for position, column in enumerate(schema[1:], start=1):
        if not isinstance(column.dataType, StringType):
            is_invalid = (fields[position] != "") & ~is_parseable(position)
            errors = errors.when(is_invalid, make_error("bad_number", column.name))
    return _with_fields(lines, len(schema)).select(*lines.columns, F.inline(errors))


def infer_schemas(
    lines: DataFrame, file_key: str, is_header: Column, num_columns: int
) -> DataFrame:
    """Return the name, non-empty field count and narrowest type of each column in each file.

    Only lines with exactly ``num_columns`` fields contribute. Partial aggregation reduces the lines
    to ``num_columns`` rows per file before the shuffle, so large files do not cause skew.
    """
    fields = F.coalesce("_fields", F.array_repeat(F.lit(""), num_columns))
    cells = _with_fields(lines, num_columns).select(
        file_key,
        is_header.alias("_is_header"),
        F.posexplode(fields).alias("_position", "_field"),
    )
    field = F.col("_field")
    type_rank = F.when(~F.col("_is_header"), _type_rank(field, F.col("_whole")))
    column_stats = (
        cells.withColumn("_whole", parse_as(field, LongType()))
        .select(file_key, "_position", type_rank.alias("_rank"))
        .groupBy(file_key, "_position")
        .agg(F.count("_rank").alias("filled_fields"), F.max("_rank").alias("_rank"))
    )
    return column_stats.join(
        cells.where("_is_header"), [file_key, "_position"], "left"
    ).select(
        file_key,
        (F.col("_position") + 1).alias("column_no"),
        empty_to_null(field).alias("column_name"),
        "filled_fields",
        F.coalesce(F.get(F.lit(_INFERRED_TYPES), "_rank"), F.lit("string")).alias(
            "inferred_type"
        ),
    )


def _type_rank(field: Column, long_value: Column) -> Column:
    """Return the index in ``_INFERRED_TYPES`` of the narrowest type for a non-empty field.

    ``long_value`` is the same field parsed as a long.
    """
    # Use a range check because a failed cast incurs an exception for every out-of-range value.
    return (
        F.when(long_value.between(-(2**31), 2**31 - 1), 0)
        .when(long_value.isNotNull(), 1)
        .when(parse_as(field, DoubleType()).isNotNull(), 2)
        .when(field != "", 3)
    )


def _with_fields(lines: DataFrame, num_columns: int) -> DataFrame:
    """Add a ``_fields`` array, which is null unless the line has exactly ``num_columns`` fields."""
    split_df = lines.withColumn("_fields", split_fields(F.col(LINE)))
    valid_fields = F.when(F.size("_fields") == num_columns, F.col("_fields"))
    # The explode blocks predicate pushdown, which would make later filters re-evaluate the split.
    return split_df.withColumn("_fields", F.explode(F.array(valid_fields)))
