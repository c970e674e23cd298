from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.session import create_local_dataframe
from quayside.sources import batches, storage
from quayside.sources.batches import BatchHistory, BatchTable
from quayside.sources.catalog import publish_table, read_table, run_sql, store_table
from quayside.sources.csv import (
    find_invalid_lines,
    infer_schemas,
    ingest_csv,
    read_csv,
    write_csv,
)
from quayside.sources.positional import apply_schema
from tests.support import collect_sorted_rows


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("id bigint, name string, price double")


def test_ingest_csv_loads_files_into_named_table(spark, schema, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'Id,Name,Price\r\n1,"Oak, ""Al""",2.5\r\n2,,free\r\n\r\n'
    )
    (tmp_path / "b.csv").write_bytes(b"id,name,price\n3,cut off\n1,Elm,1e1")
    loaded_df = ingest_csv(spark, str(tmp_path), "strict_prices", schema)
    assert collect_sorted_rows(loaded_df) == [
        (1, "Elm", 10.0),
        (1, 'Oak, "Al"', 2.5),
        (2, None, None),
    ]
    assert collect_sorted_rows(
        read_table(spark, "default.strict_prices")
    ) == collect_sorted_rows(loaded_df)


def test_ingest_csv_infers_types_without_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Id,Name,Price\n1,"Oak, ""Al""",2.5\n2,,3\n')
    loaded_df = ingest_csv(spark, str(tmp_path), "inferred_prices")
    assert loaded_df.dtypes == [("Id", "int"), ("Name", "string"), ("Price", "double")]
    assert collect_sorted_rows(loaded_df) == [(1, 'Oak, "Al"', 2.5), (2, None, 3.0)]


def test_csv_round_trip_preserves_values(spark, schema, tmp_path):
    names = ['Oak, "Al"', 'say "hi"', '"', " padded ", "back\\slash", "é😀", None]
    df = create_local_dataframe(
        spark, [(i, name, i / 3) for i, name in enumerate(names)], schema
    )
    write_csv(df, str(tmp_path / "files"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "files"), schema)
    ) == collect_sorted_rows(df)


def test_find_invalid_lines_reports_first_error_per_line(spark, schema):
    # Synthetic input with deliberately invalid lines.
    lines = [
        "1,a,2",
        "2,a,",
        "  ",
        "3,a",
        '4,a,"2',
        "x,a,y",
        ",a,2",
        "5,a, ",
        "6,a,NaN",
    ]
    lines_df = create_local_dataframe(
        spark, enumerate(lines), "n int, line_text string"
    )
    assert collect_sorted_rows(
        find_invalid_lines(lines_df, schema), "n", "fault", "column_name"
    ) == [
        (2, "blank", None),
        (3, "malformed", None),
        (4, "malformed", None),
        (5, "bad_id", None),
        (6, "bad_id", None),
        (7, "bad_number", "price"),
        (8, "bad_number", "price"),
    ]


def test_infer_schemas_widens_type_on_single_incompatible_value(spark):
    rows = [
        (1, 1, "a,b,c,d,"),
        (1, 2, "1,1,1,1,"),
        (1, 3, "2,3000000000,.5, ,"),
        (2, 2, "short"),
    ]
    lines_df = create_local_dataframe(spark, rows, "file int, n int, line_text string")
    assert collect_sorted_rows(infer_schemas(lines_df, "file", F.col("n") == 1, 5)) == [
        (1, 1, "a", 2, "int"),
        (1, 2, "b", 2, "bigint"),
        (1, 3, "c", 2, "double"),
        (1, 4, "d", 2, "string"),
        (1, 5, None, 0, "string"),
        *((2, position, None, 0, "string") for position in range(1, 6)),
    ]


def test_apply_schema_preserves_all_rows(spark, schema):
    rows = [(" 1 ", "", "abc"), ("Id", "Name", "Price"), (None, None, "2")]
    raw_df = create_local_dataframe(spark, rows, "_c0 string, _c1 string, _c2 string")
    typed_df = apply_schema(raw_df, schema)
    assert collect_sorted_rows(typed_df) == [
        (None, None, 2.0),
        (None, "Name", None),
        (1, "", None),
    ]
    with pytest.raises(ValueError, match="Expected 3 columns"):
        apply_schema(raw_df.drop("_c2"), schema)


def test_store_table_does_not_overwrite_existing_table(spark):
    assert store_table(spark.range(3), "kept") == "default.kept"
    with pytest.raises(AnalysisException):
        store_table(spark.range(1), "kept")
    assert read_table(spark, "kept").count() == 3


def test_publish_table_does_not_overwrite_existing_output(spark, tmp_path):
    publish_table(spark.range(3), "numbers", str(tmp_path))
    with pytest.raises(AnalysisException):
        publish_table(spark.range(1), "numbers", str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 3


def test_run_sql_resolves_views_case_insensitively(spark):
    query = (
        "WITH big AS (SELECT ID FROM Numbers n WHERE n.Id > 1) SELECT sum(id) FROM big"
    )
    assert collect_sorted_rows(run_sql(spark, query, numbers=spark.range(4))) == [(5,)]


def test_shared_paths_are_unique_and_under_checkpoint_dir(spark):
    path = storage.make_shared_path(spark, "scratch")
    assert path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert path != storage.make_shared_path(spark, "scratch")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://somewhere:7077", "local-cluster[2,1,1024]"]
)
def test_get_shared_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_document_round_trip_preserves_values(spark, tmp_path):
    document = {"text": 'two\nlines, "é" 😀', "numbers": [0.1 + 0.2, None, 2**70]}
    storage.save_document(spark, document, str(tmp_path / "document"))
    assert storage.load_document(spark, str(tmp_path / "document")) == document


def test_batch_write_skips_existing_batch_id(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "with_underscores"), "id bigint")
    assert (table.next_id(), table.read().count()) == (0, 0)
    for batch_id, row_count in [(10, 1), (-1, 2), (2, 3), (2, 99)]:
        table.write(spark.range(row_count), batch_id)
    assert list(filter(table.has, range(-2, 12))) == [-1, 2, 10]
    assert (table.read(-1, 2, 10).count(), table.read(2).count()) == (6, 3)


@pytest.mark.parametrize("complete", [0, 1, 2, 7, 8, 525_600])
def test_next_id_uses_bounded_number_of_lookups(spark, monkeypatch, complete):
    lookups = []
    monkeypatch.setattr(
        BatchTable, "has", lambda _, n: lookups.append(n) or n < complete
    )
    assert BatchTable(spark, "anywhere", "id bigint").next_id() == complete
    assert len(lookups) <= 41


def test_uncommitted_batch_is_ignored_and_can_be_rewritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(5), 0)
    (success_marker,) = Path(tmp_path).rglob("_SUCCESS")
    success_marker.unlink()
    assert not table.has(0)
    table.write(spark.range(2), 0)
    assert table.read(0).count() == 2


def test_reading_missing_batch_raises(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(5), 10)
    with pytest.raises(FileNotFoundError, match=r"lacks the batches \[1\]"):
        table.read(1, 10)


def test_batch_history_reads_compacted_ranges_of_bounded_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "DIGEST_SPANS", (4, 2))
    history = BatchHistory(
        spark, str(tmp_path), "id bigint", "id", lambda df: df.distinct()
    )
    for batch_id in range(8):
        history.write(spark.range(batch_id, batch_id + 2), batch_id)
    ids = [
        [row[0] for row in collect_sorted_rows(history.between(0, end))]
        for end in (0, 1, 3, 5, 8)
    ]
    assert ids[:4] == [[], [0, 1], [0, 1, 2, 2, 3], [0, 1, 2, 3, 4, 4, 5]]
    assert ids[4] == [0, 1, 2, 3, 4, 4, 5, 6, 7, 8]
    assert len({Path(file).parent for file in history.between(0, 7).inputFiles()}) == 3
