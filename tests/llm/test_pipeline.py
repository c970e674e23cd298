import shutil

import pytest

import corpus_pipeline
from quayside.llm import jobs
from tests.llm.corpus import make_edge_case_rows, make_dataframe, read
from tests.llm.test_packing import assert_valid_packing
from tests.llm.test_simhash import reference_components
from tests.support import collect_sorted_rows, sort_rows

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_consumes_previous_stage_output(spark, medium_dir, tmp_path):
    texts = dict(read(medium_dir, "documents", "doc_id", "text"))
    texts |= {10_000 + doc_id: f"{texts[doc_id]} Appended." for doc_id in range(30)}
    data_dir = str(tmp_path)
    make_dataframe(spark, texts.items()).write.parquet(f"{data_dir}/documents.parquet")
    shutil.copy(f"{medium_dir}/labels.parquet", data_dir)

    scores = jobs.score_toxicity(spark, data_dir).collect()
    non_toxic_ids = sorted(row.doc_id for row in scores if not row.predicted)
    distinct_rows = [
        (doc_id, text) for text, doc_id in {texts[n]: n for n in non_toxic_ids}.items()
    ]
    retained_ids = {
        component_id for _, _, component_id in reference_components(distinct_rows)
    }
    assert (
        len(texts)
        > len(non_toxic_ids)
        > len(distinct_rows)
        > len(retained_ids)
        > 0.7 * len(texts)
    )
    pieces = corpus_pipeline.run_pipeline(spark, data_dir).collect()
    assert_valid_packing(
        pieces, [(doc_id, texts[doc_id]) for doc_id in retained_ids], 2048
    )


@pytest.mark.parametrize(
    ("name", "dropped_ids"),
    [
        ("toxicity", []),
        ("exact_dedup", [0, 2**62]),
        ("simhash_near_dedup", [1, 2, 2**62]),
    ],
)
def test_filtering_stages_handle_edge_cases(spark, small_dir, name, dropped_ids):
    rows = make_edge_case_rows()
    docs = make_dataframe(spark, rows)
    for doc_id in dropped_ids:
        rows.remove(next(row for row in rows if row[0] == doc_id))
    filtered_df = STAGES[name](spark, docs, small_dir)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(rows)


def test_packing_stage_handles_edge_cases(spark, small_dir):
    rows = make_edge_case_rows()
    assert_valid_packing(
        STAGES["packing"](spark, make_dataframe(spark, rows), small_dir).collect(),
        rows,
        2048,
    )


def test_empty_tables(spark, tmp_path):
    make_dataframe(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
