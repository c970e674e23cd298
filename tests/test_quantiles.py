import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.operators import quantiles as module
from quayside.operators.quantiles import (
    Quantiles,
    group_median,
    group_quantiles,
    quantiles,
    collect_group_quantiles,
)
from quayside.session import create_local_dataframe
from tests.support import collect_sorted_rows

PROBABILITIES = [0, 0.1, 0.25, 0.5, 0.75, 0.999, 1]

rng = random.Random(1)
SAMPLES = {
    "one value": [3.5],
    "all equal": [0.1] * 100,
    "both signs and zeros": [-5.0, -0.0, 0.0, 0.0, 2.5, -1e-300, 1e-300, 7.0],
    "one value on a third of the rows": [8.05] * 3000
    + [rng.uniform(8, 8.1) for _ in range(6000)],
    "neighbouring doubles": [1 + step * 2**-52 for step in range(5000)] + [1.0001],
    "all magnitudes": [
        rng.choice([-1, 1]) * 10 ** rng.uniform(-320, 300) for _ in range(3000)
    ],
    "nested clusters": [
        1 + rng.random() * 10.0 ** -rng.randrange(3, 16) for _ in range(9000)
    ],
}


def make_values_df(spark, values):
    return create_local_dataframe(spark, [(value,) for value in values], "x double")


def assert_exact_quantiles(spark, values):
    actual = quantiles(
        make_values_df(spark, [*values, None, math.nan]), "x", PROBABILITIES
    )
    assert actual.known == len(values)
    sorted_values = sorted(values)
    for p, quantile in zip(PROBABILITIES, actual.values, strict=True):
        position = p * (len(values) - 1)
        lower = sorted_values[math.floor(position)]
        upper = sorted_values[math.ceil(position)]
        assert lower <= quantile <= upper
        tolerance = 1e-12 * max(abs(lower), abs(upper))
        assert quantile == pytest.approx(np.quantile(values, p), rel=0, abs=tolerance)


@pytest.mark.parametrize("name", SAMPLES)
def test_quantiles_are_exact(spark, name):
    assert_exact_quantiles(spark, SAMPLES[name])


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.floats(-1e300, 1e300) | st.floats(1, 1.00001), min_size=1, max_size=60)
)
def test_quantiles_of_arbitrary_doubles(spark, values):
    assert_exact_quantiles(spark, values)


def test_quantiles_interpolate(spark):
    actual = quantiles(
        make_values_df(spark, [1.0, 2.0, 3.0, 4.0, None]), "x", [0.25, 0.5, 0.75]
    )
    assert actual == Quantiles(4, (1.75, 2.5, 3.25))


@pytest.mark.parametrize("values", [[], [None, None]])
def test_quantile_is_none_for_empty_or_all_null_input(spark, values):
    assert quantiles(make_values_df(spark, values), "x", [0.5]) == Quantiles(0, (None,))


@pytest.mark.parametrize("probabilities", [[], [1.5], [-0.1]])
def test_rejects_invalid_probabilities(spark, probabilities):
    with pytest.raises(ValueError, match="probabilities"):
        quantiles(make_values_df(spark, [1.0]), "x", probabilities)


@pytest.fixture(scope="module")
def groups():
    rows = [
        ("hot", 1, rng.choice([None, 7.0, 7 + rng.random() / 1e6]))
        for _ in range(25_000)
    ]
    rows += [(None, 1, 3 + rng.random() / 1e6) for _ in range(12_000)]
    rows += [("hot", None, None)] * 11_000
    rows += [
        (f"k{rng.randrange(300)}", 2, rng.choice([None, rng.random()]))
        for _ in range(900)
    ]
    values_by_key = defaultdict(list)
    for *key, value in rows:
        values_by_key[tuple(key)] += [] if value is None else [value]
    medians = {
        key: (len(v), statistics.median(v) if v else None)
        for key, v in values_by_key.items()
    }
    return rows, medians


def test_quantiles_by_group(spark, groups):
    rows, medians = groups
    df = create_local_dataframe(spark, rows, "a string, b int, x double")
    actual = collect_group_quantiles(
        df, "x", [0.5], {"a": {a for a, _ in medians}, "b": [None, 1, 2]}
    )
    assert {key: (q.known, *q.values) for key, q in actual.items()} == medians
    assert list(
        collect_group_quantiles(df, "x", [0.5], {"a": ["hot", "absent"], "b": [1]})
    ) == [("hot", 1)]


def test_group_median_excludes_skewed_groups_from_sort(spark, groups, monkeypatch):
    rows, medians = groups
    sorted_row_counts = []
    original_sort = module._sorted_quantiles

    def count_and_sort(df, *args):
        sorted_row_counts.append(df.count())
        return original_sort(df, *args)

    monkeypatch.setattr(module, "_sorted_quantiles", count_and_sort)
    result_df = group_median(
        create_local_dataframe(spark, rows, "a string, b int, x double"),
        "x",
        ["a", "b"],
    )
    assert {
        (a, b): (count, median)
        for a, b, count, median in collect_sorted_rows(result_df)
    } == medians
    assert sorted_row_counts == [900]


def test_group_quartiles_are_exact_with_high_cardinality_and_skew(spark):
    df = spark.range(330_000).selectExpr(
        "if(id % 3 = 0, -1, id % 50000) AS k", "hash(id) / 1000D AS x"
    )
    expected = (
        df.toArrow().to_pandas().groupby("k").x.quantile([0.25, 0.5, 0.75]).unstack()
    )
    actual = group_quantiles(df, "x", [0.25, 0.5, 0.75], ["k"]).toArrow().sort_by("k")
    assert len(actual) == 50_001
    np.testing.assert_allclose(
        actual["quantiles"].to_pylist(), expected, rtol=0, atol=1e-8
    )
