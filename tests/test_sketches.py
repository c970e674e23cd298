"""Test the documented error bounds of the approximate jobs against exact counts."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.operators import sketches
from quayside.plans.profiling import jobs
from quayside.plans.tables import load


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def passengers(spark, data_dir):
    return load(spark, data_dir).collect()


def known(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def assert_rank_within(values, estimate, p, error=0.001):
    values = np.asarray(values)
    assert (values < estimate).sum() <= (p + error) * len(values) + 1
    assert (values <= estimate).sum() >= (p - error) * len(values) - 1


def test_fare_quartiles(spark, data_dir, passengers):
    fares = known(passengers, "fare")
    rows = jobs.approx_fare_quartiles(spark, data_dir).collect()
    assert [(row.quartile, row.known_fares) for row in rows] == [
        (n, len(fares)) for n in (1, 2, 3)
    ]
    for row in rows:
        assert_rank_within(fares, row.estimate, row.quartile / 4)


def test_group_medians(spark, data_dir, passengers):
    rows = jobs.approx_group_median(spark, data_dir).collect()
    assert len(rows) == 6
    for row in rows:
        ages = known(
            [p for p in passengers if (p.pclass, p.sex) == (row.pclass, row.sex)], "age"
        )
        assert row.known_ages == len(ages)
        assert_rank_within(ages, row.estimate, 0.5)


def test_distinct_counts(spark, data_dir, passengers):
    rows = jobs.approx_distinct_counts(spark, data_dir).collect()
    assert len(rows) == 12
    for row in rows:
        values = known(passengers, row.column_name)
        assert row.distinct_estimate <= row.filled_rows == len(values)
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_frequent_values(spark, data_dir, passengers):
    rows = jobs.approx_frequent_values(spark, data_dir).collect()
    for column in jobs.FREQUENT_VALUE_COLUMNS:
        counts = Counter(known(passengers, column))
        total = counts.total()
        rows_by_value = {row.value: row for row in rows if row.column_name == column}
        assert {
            value for value, count in counts.items() if count >= 0.005 * total
        } <= set(rows_by_value)
        for value, row in rows_by_value.items():
            assert counts[value] >= 0.003 * total
            assert row.filled_rows == total
            assert abs(row.count_estimate - counts[value]) <= 0.001 * total


def test_approx_quantiles_returns_null_for_all_null_group(spark):
    df = spark.range(4).selectExpr("id % 2 AS k", "if(id = 1, 2.5D, null) AS x")
    actual = sketches.approx_quantiles(df, "x", [0.5], ["k"]).collect()
    assert sorted(map(tuple, actual)) == [(0, 0, None), (1, 1, [2.5])]


def test_approx_distinct_treats_signed_zeros_as_equal_and_counts_empty_string(spark):
    df = spark.range(2).selectExpr(
        "if(id = 0, 0D, -0D) AS x", "'' AS t", "string(null) AS nothing"
    )
    actual = sketches.approx_distinct(df, df.columns).collect()
    assert [row.distinct_estimate for row in actual] == [1, 1, 0]


@pytest.mark.parametrize("tasks_per_bundle", [3, 512])
def test_error_bounds_hold_when_merging_many_saturated_sketches(
    spark, monkeypatch, tasks_per_bundle
):
    monkeypatch.setattr(sketches, "TASKS_PER_BUNDLE", tasks_per_bundle)
    total = 1_200_000
    value = F.when(F.col("id") % 3 == 0, -(F.col("id") % 180) - 1).otherwise(
        F.col("id")
    )
    df = spark.range(total, numPartitions=40).select(value.alias("v"))

    frequent_rows = sketches.approx_frequent_by_column(
        df, ["v"], min_share=0.004, error=0.0005
    ).collect()
    assert {int(row.value) for row in frequent_rows} == set(range(-1, -181, -3))
    assert all(
        abs(row.count_estimate - total / 180) <= 0.0005 * total for row in frequent_rows
    )

    (distinct_row,) = sketches.approx_distinct(df, ["v"]).collect()
    assert distinct_row.distinct_estimate == pytest.approx(total * 2 / 3 + 60, rel=0.05)

    (quantile_row,) = sketches.approx_quantiles(df, "v", [0.5, 0.75]).collect()
    for p, estimate in zip([0.5, 0.75], quantile_row.estimates, strict=True):
        assert_rank_within(df.toArrow()["v"], estimate, p)
