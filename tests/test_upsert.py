from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from quayside.operators.upsert import UpsertTable, get_latest_records
from quayside.plans.loading.jobs import merge_passenger_updates
from quayside.plans.tables import table_path
from quayside.session import create_local_dataframe
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    collect_sorted_rows,
    write_tables,
)

SCHEMA = "id int, text string, time int, serial int"
INITIAL_ROWS = [(1, "one"), (2, "two"), (3, "three")]
BATCHES = [
    [(1, "newest", 9, 1), (2, "untimed", None, 2), (4, "inserted", 5, 3)],
    [(1, "late", 3, 4), (4, None, 5, 5), (4, "tied but earlier", 5, 0)],
    [(1, "newest", 9, 1)],
]
MERGED = [
    (1, "newest", 9, 1),
    (2, "untimed", None, 2),
    (3, "three", None, None),
    (4, None, 5, 5),
]


@pytest.fixture
def table(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), "id", ["time", "serial"]
    )
    table.create(create_local_dataframe(spark, INITIAL_ROWS, "id int, text string"))
    return table


def test_get_latest_records_returns_full_row_per_key(spark):
    changes_df = create_local_dataframe(
        spark, [row for batch in BATCHES for row in batch], SCHEMA
    )
    assert collect_sorted_rows(
        get_latest_records(changes_df, "id", ["time", "serial"])
    ) == [MERGED[0], MERGED[1], MERGED[3]]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_upsert_is_order_independent_and_idempotent(spark, table, order):
    for batch_index in order:
        table.apply(create_local_dataframe(spark, BATCHES[batch_index], SCHEMA))
    assert collect_sorted_rows(table.read()) == MERGED


def test_batch_deltas_reconstruct_merged_table(spark, table):
    for batch_id, batch in enumerate(BATCHES):
        table.apply(create_local_dataframe(spark, batch, SCHEMA), batch_id)
    row_counts = Counter((*row, None, None) for row in INITIAL_ROWS)
    for batch_id in range(len(BATCHES)):
        for *row, sign in table.effect_of(batch_id).collect():
            row_counts[tuple(row)] += sign
    assert {row: count for row, count in row_counts.items() if count} == dict.fromkeys(
        MERGED, 1
    )


def test_interrupted_merge_matches_reference_after_rerun(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_apply = UpsertTable.apply
    applied_batches = []

    def fail_after_two_batches(self, changes):
        if len(applied_batches) == 2:
            raise InterruptedError
        applied_batches.append(original_apply(self, changes))

    with monkeypatch.context() as patch:
        patch.setattr(UpsertTable, "apply", fail_after_two_batches)
        with pytest.raises(InterruptedError):
            merge_passenger_updates(spark, awkward_dir, str(tmp_path))
    merged_df = merge_passenger_updates(spark, awkward_dir, str(tmp_path))
    assert_tables_equal(
        merged_df, run_reference_sql(awkward_dir, "merge_passenger_updates")
    )


def test_merge_is_idempotent_and_applies_incremental_updates(
    spark, awkward_dir, tmp_path, capsys
):
    passengers, updates = (
        pq.read_table(table_path(awkward_dir, name)).to_pylist()
        for name in ("passengers", "passenger_updates")
    )
    partial_dir = write_tables(
        tmp_path, passengers=passengers, passenger_updates=updates[::2]
    )
    state_dir = tmp_path / "state"
    for data_dir in (partial_dir, awkward_dir):
        merge_passenger_updates(spark, data_dir, str(state_dir))
        files_before = set(state_dir.rglob("*"))
        merged_df = merge_passenger_updates(spark, data_dir, str(state_dir))
        assert set(state_dir.rglob("*")) == files_before
        assert_tables_equal(
            merged_df, run_reference_sql(data_dir, "merge_passenger_updates")
        )
    merged_df.explain()
    assert "Exchange" not in capsys.readouterr().out
