"""Synthetic documents and shared helpers for the corpus tests."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.duckdb_sql import build_query
from quayside.session import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "Two WORDS",
    "  ÉCOLE  école İ ß 😀 漢字かな é ́ ",
    "nul\x00inside\x0bvertical\x0cfeed\r\nline\x1cgroup\x85next",
    "it's <|endoftext|> <s> 12,345.6 x^2 ^",
]

# Column names the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "id kept digest keep_id group_size node fingerprint component_id text_hash score toxic length "
    "start offset ids rank count rows row found gram host paths path payload size sha1 record_id "
    "headers vector scope identity cell key_0 _salt"
).split() + ["a.b", "two words"]


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng: random.Random, num_words: int) -> str:
    """Generate synthetic text with a few frequent words and many rare ones."""
    syllables = "ka lo mi ren tas ul ve dor shi bé".split()
    lengths = rng.choices([1, 2, 3, 4], k=num_words)
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def make_edge_case_rows(
    texts: Sequence[str] = (),
) -> list[tuple[int | None, str | None]]:
    """Number ``texts`` from 0, then add edge cases, long texts, a null ID and a duplicate row."""
    rng = random.Random(1)
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, prose(rng, 80_000), "a" * 70_001]))
    duplicate_row = (2**62, prose(rng, 40))
    return [*rows, (None, prose(rng, 30)), duplicate_row, duplicate_row]


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    return (
        create_local_dataframe(spark, rows, schema)
        .coalesce(3)
        .withColumns(extra_columns)
    )


def read(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns), strict=True))


def run_reference_sql(query_name: str, **tables: pa.Table) -> pa.Table:
    """Run the named DuckDB query against the given tables and return the result."""
    with duckdb.connect() as connection:
        for table_name, table in tables.items():
            connection.register(table_name, table)
        return connection.sql(build_query(query_name)).to_arrow_table()


def min_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum non-null ID in each node's connected component.

    Each edge is a pair of indices into ``ids``.
    """
    components = [{index} for index in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for index in merged:
                components[index] = merged
    return [
        min({ids[n] for n in component} - {None}, default=None)
        for component in components
    ]


def get_query_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out
