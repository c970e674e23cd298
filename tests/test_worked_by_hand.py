"""Test reports on small synthetic passenger datasets against hand-calculated expected values."""

import math
from datetime import datetime, timezone

import pytest

from quayside.plans.evaluation import jobs as evaluation
from quayside.plans.features.jobs import feature_mix_comparison
from quayside.plans.holdout import split_name
from quayside.plans.profiling.jobs import uniqueness_report
from quayside.plans.survival import jobs as survival
from quayside.plans.tables import LABELLED_SCHEMA
from quayside.streaming.jobs import stream_daily_accuracy
from tests.support import collect_sorted_rows, write_tables
from tests.test_features import PASSENGERS

BOOKING_COLUMNS = ("survived", "age", "ticket", "cabin", "embarked")
BOOKINGS = [
    (1, 10.0, "A", "C1", "S"),
    (0, 21.0, "A", "C1", "C"),
    (1, None, "A", "c1", None),
    (None, 40.0, "a", "C1", "Q"),
    (None, None, "", "", None),
    (None, 5.0, None, "D", "S"),
    (None, 6.0, None, "D", "S"),
    (0, 7.0, None, "", "S"),
]

# With identical fares, MAN encodes as (3, 1, 0, 3, 1, 3, 1) and WOMAN as (1, 3, 1, 3, 1, 3, 0).
_COMMON_FIELDS = {"age": 30.0, "fare": 9.0, "embarked": "S", "parch": 0}
MAN = {**_COMMON_FIELDS, "pclass": 3, "name": "Oak, Mr. Al", "sex": "male", "sibsp": 0}
WOMAN = {
    **_COMMON_FIELDS,
    "pclass": 1,
    "name": "Elm, Mrs. Bo",
    "sex": "female",
    "sibsp": 1,
}


@pytest.fixture
def bookings(tmp_path):
    rows = [dict(zip(BOOKING_COLUMNS, row, strict=True)) for row in BOOKINGS]
    return write_tables(
        tmp_path, passengers=[{"passengerid": i, **row} for i, row in enumerate(rows)]
    )


@pytest.fixture
def twelve(tmp_path):
    rows = [dict(zip(LABELLED_SCHEMA.names, row, strict=True)) for row in PASSENGERS]
    unlabelled_rows = [
        {"passengerid": 20, "sex": "female", "fare": 65.5},
        {"passengerid": 21},
    ]
    return write_tables(
        tmp_path, passengers=rows, passengers_unlabelled=unlabelled_rows
    )


@pytest.fixture
def two_kinds(spark, tmp_path):
    """Write a training set (male non-survivor, female survivor) and a test set (two men, one woman)."""
    splits = collect_sorted_rows(
        spark.range(40).toDF("passengerid").select("passengerid", split_name())
    )
    train_ids, test_ids = (
        [pid for pid, split in splits if split == name] for name in ("train", "test")
    )
    passengers = [(train_ids[0], MAN, 0), (train_ids[1], WOMAN, 1)]
    passengers += [
        (test_ids[0], MAN, 0),
        (test_ids[1], MAN, 1),
        (test_ids[2], WOMAN, 1),
    ]
    reports = [
        (1, 100, 0, 1),
        (1, 100, 0, 1),
        (2, 100, 1, 2),
        (3, 999, 1, 2),
        (4, 100, None, 3),
    ]
    reports += [(5, None, 1, 4), (0, 100, 0, 2)]
    return write_tables(
        tmp_path,
        passengers=[
            {"passengerid": pid, **fields, "survived": label}
            for pid, fields, label in passengers
        ],
        passengers_unlabelled=[{"passengerid": 100, **WOMAN}],
        outcome_reports=[
            {
                "report_id": report_id,
                "passengerid": pid,
                "survived": label,
                "reported_at": datetime(2024, 3, day, 23, 59, tzinfo=timezone.utc),
            }
            for report_id, pid, label, day in reports
        ],
    )


def test_uniqueness_report(spark, bookings):
    assert collect_sorted_rows(uniqueness_report(spark, bookings)) == [
        ("cabin", 8, 4, 3, 7, 3),
        ("embarked", 6, 3, 1, 4, 4),
        ("name", 0, 0, 0, 0, 0),
        ("passengerid", 8, 8, 0, 0, 1),
        ("sex", 0, 0, 0, 0, 0),
        ("ticket", 5, 3, 1, 3, 3),
    ]


def test_shared_cabins(spark, bookings):
    actual = collect_sorted_rows(survival.shared_cabins(spark, bookings))
    assert actual == [("C1", 3, 2, 0.5), ("D", 2, 0, None)]


def test_ticket_group_profile(spark, bookings):
    assert collect_sorted_rows(survival.ticket_group_profile(spark, bookings)) == [
        ("", 1, None, None, None),
        ("A", 3, 0.67, 15.5, "C"),
        ("a", 1, None, 40.0, "Q"),
    ]


def test_rate_by_feature_code(spark, twelve):
    rates_df = survival.rate_by_feature_code(spark, twelve).where(
        "feature IN ('sex', 'embarked')"
    )
    assert collect_sorted_rows(rates_df) == [
        ("embarked", 1, 2, 2, 0.0),
        ("embarked", 2, 3, 3, 1.0),
        ("embarked", 3, 7, 7, 0.43),
        ("sex", 0, 7, 7, 0.14),
        ("sex", 1, 5, 5, 1.0),
    ]


def test_feature_mix_comparison(spark, twelve):
    assert collect_sorted_rows(
        feature_mix_comparison(spark, twelve).where("feature IN ('sex', 'fare')")
    ) == [
        ("fare", 1, 3, 0, 3 / 12, 0.0),
        ("fare", 2, 4, 1, 4 / 12, 0.5),
        ("fare", 3, 2, 0, 2 / 12, 0.0),
        ("fare", 4, 3, 1, 3 / 12, 0.5),
        ("sex", None, 0, 1, 0.0, 0.5),
        ("sex", 0, 7, 0, 7 / 12, 0.0),
        ("sex", 1, 5, 1, 5 / 12, 0.5),
    ]


def test_survival_independence_tests(spark, twelve):
    results_df = survival.survival_independence_tests(spark, twelve)
    stats_by_feature = {row[0]: row[1:] for row in results_df.collect()}
    # One of seven men and all five women survived: chi-square = 2 * 2.5^2 / 3.5 + 2 * 2.5^2 / 2.5.
    assert stats_by_feature["sex"] == pytest.approx(
        (12, 2, 60 / 7, 0.0034148, 0.789542), abs=1e-6
    )
    assert stats_by_feature["ticket"] == pytest.approx(
        (12, 12, 12, 0.363643, 0), abs=1e-6
    )


def test_accuracy_by_segment(spark, two_kinds):
    assert collect_sorted_rows(evaluation.accuracy_by_segment(spark, two_kinds)) == [
        (1, 1, 3, 1, 1, 1, 1, 1.0),
        (3, 0, 3, 2, 1, 0, 1, 0.5),
    ]


def test_retrain_with_reported_outcomes(spark, two_kinds):
    def expected_log_loss(man_odds, woman_odds):
        label_probs = [
            1 / (1 + man_odds),
            man_odds / (1 + man_odds),
            woman_odds / (1 + woman_odds),
        ]
        return pytest.approx(-sum(map(math.log, label_probs)) / 3)

    # The smoothed feature sums are (4, 2, 1, 4, 2, 4, 2) for non-survivors and
    # (2, 4, 2, 4, 2, 4, 1) for survivors, each totalling 19. Adding one female survivor changes
    # the latter to (3, 7, 3, 7, 3, 7, 1), totalling 31, and the prior survival odds to 3:2.
    common_factor = 3 / 2 * (19 / 31) ** 12 * (7 / 4) ** 6 * 3 / 2
    retrained_loss = expected_log_loss(
        common_factor * (3 / 4) ** 3 * 7 / 2 / 2,
        common_factor * 3 / 4 * (7 / 2) ** 3 * 3,
    )
    assert collect_sorted_rows(
        evaluation.retrain_with_reported_outcomes(spark, two_kinds)
    ) == [
        ("after", 3, 3, 2, 2 / 3, retrained_loss),
        ("before", 2, 3, 2, 2 / 3, expected_log_loss(1 / 8, 8)),
    ]


def test_stream_daily_accuracy(spark, two_kinds):
    actual = [
        (day.day, *metrics)
        for day, *metrics in collect_sorted_rows(
            stream_daily_accuracy(spark, two_kinds)
        )
    ]
    assert actual == [(1, 1, 1, 0, 0.0), (2, 3, 2, 1, 0.5), (4, 1, 0, 0, None)]
