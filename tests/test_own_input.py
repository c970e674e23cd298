"""Test user-supplied catalog tables and CSV files. All passenger data is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside.learning.training import MODEL_TYPES
from quayside.plans import workflow
from quayside.plans.evaluation.jobs import model_comparison
from quayside.plans.features.encoding import FEATURES
from quayside.plans.loading.jobs import csv_inferred_ingest
from quayside.plans.models.jobs import saved_model_scoring
from quayside.plans.models.scorer import Scorer
from quayside.plans.tables import UNLABELLED_SCHEMA, load, table_path
from quayside.session import create_local_dataframe
from quayside.sources.catalog import read_table
from quayside.sources.csv import read_csv, write_csv
from tests.support import (
    run_reference_sql,
    collect_sorted_rows,
    sort_rows,
    write_tables,
)


def test_passengers_round_trip_through_csv_with_inferred_schema(
    spark, awkward_dir, tmp_path
):
    passengers_df = load(spark, awkward_dir)
    write_csv(passengers_df, f"{tmp_path}/passengers.csv")
    loaded_df = csv_inferred_ingest(spark, str(tmp_path), table="inferred_passengers")
    assert (
        read_table(spark, "default.inferred_passengers").dtypes == passengers_df.dtypes
    )
    types = "bigint,int,int,string,string,double,int,int,string,double,string,string"
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(
        passengers_df.replace("", None).select("*", F.lit(types))
    )


def test_infers_numeric_types_only_for_plain_numbers(spark, tmp_path):
    lines = [
        "a.b,big,suffix,nan,day,none",
        " 7 ,1,1,1,2024-03-01,",
        "8,3000000000,20d,NaN,,",
        "9,",
    ]
    (tmp_path / "list.csv").write_text("\r\n".join(lines))
    loaded_df = csv_inferred_ingest(spark, "", csv_files=str(tmp_path))
    types = "int,bigint,string,string,string,string"
    assert collect_sorted_rows(loaded_df) == [
        (7, 1, "1", "1", "2024-03-01", None, types),
        (8, 3_000_000_000, "20d", "NaN", None, None, types),
    ]


@pytest.mark.parametrize(
    "breaks", [[], ["two\nlines", "cr\r\nlf", "cr\ronly", '"\n",']]
)
def test_csv_round_trip_preserves_strings(spark, tmp_path, breaks):
    texts = [" ", "\t", '""', '"a" b', "\\", 'a\\"', "#", "null", "nul\x00", *breaks]
    df = create_local_dataframe(
        spark, [(text, n) for n, text in enumerate(texts)], "text string, n int"
    )
    write_csv(df.coalesce(2), f"{tmp_path}/files")
    assert collect_sorted_rows(
        read_csv(spark, f"{tmp_path}/files")
    ) == collect_sorted_rows(df)


def test_workflow_saves_best_model_and_scores_unlabelled_csv(
    spark, awkward_dir, tmp_path
):
    input_dir = f"{tmp_path}/upload"
    output_dir = f"{tmp_path}/output"
    unlabelled_df = load(spark, awkward_dir, "positional_unlabelled")
    extra_header_df = create_local_dataframe(
        spark, [UNLABELLED_SCHEMA.names], unlabelled_df.schema
    )
    write_csv(
        unlabelled_df.union(extra_header_df).coalesce(1).toDF(*UNLABELLED_SCHEMA.names),
        input_dir,
    )
    result_df = workflow.csv_to_predictions(
        spark, awkward_dir, output_dir, unlabelled_files=input_dir
    )

    trained = workflow.run_workflow(load(spark, awkward_dir, "manifest_lines"))
    ranking = sorted(
        trained.accuracy.collect(),
        key=lambda r: (-r.correct, MODEL_TYPES.index(r.model)),
    )
    assert set(collect_sorted_rows(result_df, "model", "accuracy")) == {
        (ranking[0].model, ranking[0].accuracy)
    }
    assert (
        Scorer.load(spark, f"{output_dir}/model") == trained.scorers[ranking[0].model]
    )

    reference_dir = write_tables(
        tmp_path,
        passengers=pq.read_table(table_path(output_dir, "passengers")).to_pylist(),
        positional_unlabelled=unlabelled_df.union(extra_header_df)
        .replace("", None)
        .toArrow()
        .to_pylist(),
    )
    encoded_rows = [
        r
        for r in run_reference_sql(reference_dir, "coded_lists").to_pylist()
        if r["list"] == "positional"
    ]

    def format_invalid_columns(row):
        invalid_features = [
            name for name in FEATURES if row[name] is None or row[name] < 0
        ]
        return (
            ",".join(["passengerid"] * (row["passengerid"] is None) + invalid_features)
            or None
        )

    expected = sort_rows(
        (row["passengerid"], format_invalid_columns(row)) for row in encoded_rows
    )
    assert collect_sorted_rows(result_df, "passengerid", "faults") == expected
    assert result_df.where("(faults IS NULL) = (probability IS NULL)").count() == 0

    scored_df = result_df.where("faults IS NULL")
    exported_df = read_csv(spark, f"{output_dir}/predicted_survival")
    assert collect_sorted_rows(exported_df) == collect_sorted_rows(
        scored_df, "passengerid", "prediction"
    )
    rescored_df = saved_model_scoring(
        spark, "", model_dir=f"{output_dir}/model", unlabelled_files=input_dir
    )
    assert collect_sorted_rows(rescored_df) == collect_sorted_rows(
        scored_df, *rescored_df.columns
    )
