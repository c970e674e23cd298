"""Shared test helpers."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.duckdb_sql import build_query
from quayside.plans.tables import SCHEMAS, table_path
from quayside.session import create_local_dataframe


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        path_glob = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path_glob}'")
    return connection


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference query in DuckDB and return the result as an Arrow table."""
    with connect(data_dir) as connection:
        return connection.sql(build_query(query_name)).to_arrow_table()


def write_tables(data_dir: Path, **tables: Sequence[dict[str, Any]]) -> str:
    """Write all input tables as Parquet. Omitted columns are null and omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)


def evaluate(
    spark: SparkSession,
    values: Sequence[Any],
    data_type: str,
    expr_fn: Callable[[Column], Column],
) -> list[Any]:
    """Evaluate a column expression for each value, in Spark tasks rather than at planning time."""
    df = create_local_dataframe(
        spark, enumerate(values), f"n int, value {data_type}"
    ).repartition(2)
    return [result for _, result in sorted(df.select("n", expr_fn(df.value)).collect())]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def count_rows_read(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Return the number of rows read from storage across all tasks while ``action`` runs."""
    context = spark.sparkContext._jsc.sc()

    def get_records_read() -> int:
        metrics = (
            context.env()
            .metricsSystem()
            .getSourcesByName("executor")
            .head()
            .metricRegistry()
        )
        return metrics.counter("recordsRead").getCount()

    initial_count = get_records_read()
    action()
    return get_records_read() - initial_count


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples with nulls first, selecting only ``columns`` if given."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows sorted in ascending order with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_tables_equal(actual_df: DataFrame, wanted: pa.Table) -> None:
    """Assert that column names, types and rows match, in any order, with floats to nine digits."""
    actual = actual_df.toArrow()
    assert sorted(actual.column_names) == sorted(wanted.column_names)
    # Sort by floating-point columns last so rounding errors do not change how rows are paired.
    names = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual, wanted = actual.select(names), wanted.select(names)
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, wanted.schema.types)
    )
    assert actual.num_rows == wanted.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(wanted), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
