import math
from datetime import date, datetime, timezone
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from quayside.functions.buckets import EqualWidthBuckets
from quayside.functions.coding import bucketize, encode, toward_zero, zero_sum_flag
from quayside.functions.dates import utc_date
from tests.support import evaluate

INT_MAX = 2**31 - 1


def test_encode_requires_exact_match(spark):
    values = ["male", "female", "Male", "male ", "", None]
    codes = {"male": 0, "female": 1}
    assert evaluate(spark, values, "string", lambda v: encode(v, codes)) == [
        0,
        1,
        *[None] * 4,
    ]
    assert evaluate(spark, values, "string", lambda v: encode(v, codes, 9)) == [
        0,
        1,
        9,
        9,
        9,
        9,
    ]
    assert evaluate(spark, values[:1], "string", lambda v: encode(v, {}, 9)) == [9]


def test_bucketize_upper_edges_are_inclusive(spark):
    ages = [-1.0, 14.0, 14.5, 28.0, 28.5, 42.0, 56.0, 56.5, None]
    buckets = evaluate(
        spark, ages, "double", lambda v: bucketize(v, (14, 28, 42, 56), null_code=1)
    )
    assert buckets == [1, 1, 2, 2, 3, 3, 4, 5, 1]


def test_duplicate_edges_leave_bucket_empty_and_null_edges_return_null(spark):
    values = [1.0, 2.0, 3.0, None]
    assert evaluate(spark, values, "double", lambda v: bucketize(v, (2, 2))) == [
        1,
        1,
        3,
        None,
    ]
    assert (
        evaluate(spark, values, "double", lambda v: bucketize(v, (None, None)))
        == [None] * 4
    )


def test_zero_sum_flag_does_not_overflow(spark):
    pairs = [[0, 0], [1, 0], [0, 2], [None, 0], [-1, 0], [-1, 1], [INT_MAX, INT_MAX]]
    flags = evaluate(spark, pairs, "array<int>", lambda v: zero_sum_flag(v[0], v[1]))
    assert flags == [1, 0, 0, None, None, 1, 0]


def test_toward_zero(spark):
    values = [28.5, -28.5, 0.9, 1e300, None]
    assert evaluate(spark, values, "double", toward_zero) == [
        28.0,
        -28.0,
        0.0,
        1e300,
        None,
    ]


def test_out_of_range_values_use_underflow_and_overflow_buckets(spark):
    values = [-1.0, 0.0, 4.99, 5.0, 99.9, 100.0, 1e300, None]
    buckets = evaluate(spark, values, "double", EqualWidthBuckets(0, 100, 20).bucket)
    assert buckets == [0, 1, 1, 2, 20, 21, 21, None]


@pytest.mark.parametrize(("high", "count"), [(100, 20), (150, 20), (1, 20), (1, 100)])
def test_bucket_assignment_is_exact_near_edges(spark, high, count):
    edges = [float(Fraction(high * step, count)) for step in range(count + 1)]
    values = [
        math.nextafter(edge, target)
        for edge in edges
        for target in (-math.inf, edge, math.inf)
    ]
    buckets = evaluate(
        spark, values, "double", EqualWidthBuckets(0, high, count).bucket
    )
    assert buckets == [sum(value >= edge for edge in edges) for value in values]


def test_unbounded_edges_are_null(spark):
    buckets = EqualWidthBuckets(10, 20, 2)
    edges = evaluate(
        spark,
        [-1, 0, 1, 2, 3],
        "int",
        lambda b: F.array(buckets.lower_edge(b), buckets.upper_edge(b)),
    )
    assert edges == [[None, None], [None, 10], [10, 15], [15, 20], [20, None]]


def test_empty_range_raises_value_error():
    with pytest.raises(ValueError, match="low < high"):
        EqualWidthBuckets(5, 5, 3)


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 1, 23, 59, 59, 999_999, timezone.utc),
        datetime(2024, 3, 2, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc),
        None,
    ]
    dates = evaluate(spark, timestamps, "timestamp", utc_date)
    assert dates == [date(2024, 3, 1), date(2024, 3, 2), date(1969, 12, 31), None]
