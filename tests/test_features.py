from itertools import product

import pytest
from pyspark.sql import functions as F

from quayside.plans.features import jobs
from quayside.plans.features.encoding import (
    FeatureStatistics,
    prepare_features,
    encode_title,
    title_of,
    extract_title,
)
from quayside.plans.tables import LABELLED_SCHEMA, load
from quayside.session import create_local_dataframe
from tests.support import evaluate, collect_sorted_rows

# Synthetic passengers and their expected features, computed by hand.
PASSENGERS = [
    (1, 0, 3, "Alder, Mr. Tom", "male", 28.0, 0, 0, "T1", 5.0, None, "S"),
    (2, 0, 3, "Birch, Mr. Ian", "male", 29.0, 1, 0, "T2", 7.0, None, "S"),
    (3, 0, 3, "Cedar, Mr. Sam", "male", None, 0, 0, "T3", 8.0, None, "Q"),
    (4, 1, 3, "Dale, Miss. Eve", "female", 14.0, 0, 2, "T4", 10.0, None, "S"),
    (5, 1, 3, "Elm, Mlle. Zoe", "female", None, 0, 0, "T5", None, None, "C"),
    (6, 1, 2, "Fern, Master. Leo", "male", 0.5, 1, 1, "T6", 12.0, "F2", "S"),
    (7, 0, 2, "Gorse, Rev. Abe", "male", 56.0, 0, 0, "T7", 15.0, None, "S"),
    (8, 1, 2, "Hazel, Mrs. Ann J.", "female", 42.0, 1, 0, "T8", 20.0, None, None),
    (9, 1, 1, "Ivy, the Countess. of Ash", "female", 14.5, 0, 0, "T9", 30.0, "B7", "C"),
    (10, 0, 1, "Juniper, Col. Max", "male", 56.5, 0, 0, "T10", 100.0, "A1", "S"),
    (11, 1, 1, "Kale, Mme. Ida", "female", 42.5, 0, 1, "T11", 112.5, "B7", "C"),
    (12, 0, 1, "Larch, Dr. Ray", "male", 100.0, 0, 0, "T12", 200.0, None, "Q"),
]
FEATURES = [
    (1, 0, 3, 1, 0, 2, 1, 3, 1),
    (2, 0, 3, 1, 0, 3, 1, 3, 0),
    (3, 0, 3, 1, 0, 2, 1, 1, 1),
    (4, 1, 3, 2, 1, 1, 2, 3, 0),
    (5, 1, 3, 2, 1, 1, 2, 2, 1),
    (6, 1, 2, 4, 0, 1, 2, 3, 0),
    (7, 0, 2, 5, 0, 4, 2, 3, 1),
    (8, 1, 2, 3, 1, 3, 3, 3, 0),
    (9, 1, 1, 5, 1, 2, 3, 2, 1),
    (10, 0, 1, 5, 0, 5, 4, 3, 1),
    (11, 1, 1, 3, 1, 4, 4, 2, 0),
    (12, 0, 1, 5, 0, 5, 4, 1, 1),
]


@pytest.fixture
def passengers(spark):
    return create_local_dataframe(spark, PASSENGERS, LABELLED_SCHEMA)


def test_features_match_hand_computed_values(passengers):
    statistics = FeatureStatistics.fit(passengers)
    assert statistics.fare_quartiles == (9, 15, 65)
    assert statistics.commonest_port == "S"
    assert (3, "male", 28) in statistics.fill_ages
    assert collect_sorted_rows(statistics.encode(passengers)) == FEATURES


def test_column_names_are_case_insensitive(passengers):
    uppercase_df = passengers.toDF(*(name.upper() for name in passengers.columns))
    assert collect_sorted_rows(prepare_features(uppercase_df)) == FEATURES


def test_empty_statistics_preserve_nulls_and_default_age_to_first_bucket(passengers):
    features = prepare_features(passengers, fit_on=passengers.limit(0))
    incomplete_df = features.where("passengerid IN (3, 8)")
    actual = collect_sorted_rows(
        incomplete_df, "passengerid", "age", "fare", "embarked"
    )
    assert actual == [(3, 1, None, 1), (8, 3, None, None)]


def test_title_is_first_word_followed_by_period(spark):
    expected_by_name = {
        "Oak, Prof. Al": ("Prof.", None),
        "St. Clair, Mr. Bo": ("St.", None),
        "Pine, mr. Cy": ("mr.", None),
        "ÉMr. Di": ("Mr.", 1),
        "Ash, XMrs. Em": ("XMrs.", None),
        "No Title": ("", None),
        "a" * 500_000 + ", Dona. Fi": ("Dona.", 5),
        None: (None, None),
    }
    actual = evaluate(
        spark,
        list(expected_by_name),
        "string",
        lambda n: F.struct(extract_title(n), encode_title(extract_title(n))),
    )
    assert list(map(tuple, actual)) == list(expected_by_name.values())


def test_title_fast_path_matches_regex_extraction(spark):
    parts = ["", "Mr", "Dona", "x", "É", ".", " ", ","]
    names = [None, *map("".join, product(parts, repeat=5))]
    expected = evaluate(
        spark, names, "string", lambda name: encode_title(extract_title(name))
    )
    assert evaluate(spark, names, "string", title_of) == expected


def test_rejects_are_stored_with_their_raw_values(spark, awkward_dir, tmp_path):
    rejected_df = jobs.feature_rejects(spark, awkward_dir, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / "rejected_passengers"))
    raw_df = load(spark, awkward_dir).join(rejected_df, "passengerid", "left_semi")
    assert stored_df.count() > 0
    assert collect_sorted_rows(stored_df, *raw_df.columns) == collect_sorted_rows(
        raw_df
    )


def test_assemble_features_stores_and_logs_rejected_rows(
    spark, awkward_dir, tmp_path, caplog
):
    vectors = jobs.assemble_features(spark, awkward_dir, str(tmp_path))
    num_rejected = spark.read.parquet(str(tmp_path / "refused_features")).count()
    assert num_rejected + vectors.count() == load(spark, awkward_dir).count()
    assert f"Refused {num_rejected} passengers" in caplog.text
