import hashlib
import re

import pyarrow.parquet as pq
import pytest

from quayside.llm import exact_dedup, jobs
from quayside.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import (
    make_edge_case_rows,
    make_dataframe,
    get_query_plan,
    run_reference_sql,
)
from tests.support import assert_tables_equal, collect_sorted_rows, sort_rows

TEXTS = ["hot"] * 100 + [f"pair {n // 2}" for n in range(200)] + ["Hot", "hot "]
ROWS = [*make_edge_case_rows(TEXTS), (None, "hot"), (99, "hot")]


def reference_dedup(rows):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(set(group_ids) - {None}, default=None)
        digest = hashlib.sha256((text or "").encode()).digest()
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, digest


@pytest.mark.parametrize("heavy_share", [0.001, 0.2, 0.9])
def test_result_is_independent_of_hot_key_threshold(spark, heavy_share):
    docs = make_dataframe(spark, ROWS)
    expected = list(reference_dedup(ROWS))
    assert collect_sorted_rows(
        mark_exact_duplicates(docs, heavy_share=heavy_share)
    ) == sort_rows(expected)

    deduped_df = drop_exact_duplicates(docs, heavy_share=heavy_share)
    expected_deduped = {
        row for row, marked_row in zip(ROWS, expected, strict=True) if marked_row[3]
    }
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(
        expected_deduped
    )


def test_hot_key_rows_are_not_shuffled(spark, capsys):
    digests_df = exact_dedup._materialize_digests(
        make_dataframe(spark, ROWS), "doc_id", "text"
    )
    hot_digests_df = exact_dedup._aggregate_hot_digests(digests_df, None)
    assert collect_sorted_rows(hot_digests_df, "keep_id", "group_size") == [(99, 102)]
    hot_df, non_hot_df = exact_dedup._mark_duplicates(digests_df, hot_digests_df)
    assert "hashpartitioning" not in get_query_plan(hot_df, capsys)
    assert non_hot_df.count() == len(ROWS) - 102


def test_empty_input(spark):
    assert mark_exact_duplicates(make_dataframe(spark, [])).collect() == []
    assert drop_exact_duplicates(make_dataframe(spark, [])).collect() == []


def test_job_matches_reference_sql_without_python_udfs(spark, medium_dir, capsys):
    result_df = jobs.exact_duplicates(spark, medium_dir)
    documents = pq.read_table(f"{medium_dir}/documents.parquet")
    assert_tables_equal(
        result_df, run_reference_sql("exact_duplicates", documents=documents)
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df, capsys))
