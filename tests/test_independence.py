import math
from collections import Counter

import pytest

from quayside.operators import independence
from quayside.operators.independence import chi_squared_p_value, run_independence_tests
from quayside.plans.survival.jobs import survival_independence_tests
from quayside.session import create_local_dataframe
from tests.support import run_reference_sql, collect_sorted_rows


@pytest.mark.parametrize(
    ("statistic", "degrees"),
    [(3.841459, 1), (5.991465, 2), (14.067140, 7), (124.342113, 100)],
)
def test_p_value_at_five_percent_critical_values(statistic, degrees):
    assert chi_squared_p_value(statistic, degrees) == pytest.approx(0.05, abs=1e-7)
    assert (chi_squared_p_value(0, degrees), chi_squared_p_value(1e9, degrees)) == (
        1,
        0,
    )


@pytest.mark.parametrize("statistic", [99_000, 99_800, 100_000, 100_500, 101_500])
def test_approximate_p_value_matches_exact_at_cutoff(monkeypatch, statistic):
    exact_p_value = chi_squared_p_value(statistic, 100_000)
    monkeypatch.setattr(independence, "_MOST_EXACT_DEGREES", 0)
    assert chi_squared_p_value(statistic, 100_000) == pytest.approx(
        exact_p_value, abs=2e-7
    )


def test_single_category_or_label_returns_null_statistics(spark):
    df = create_local_dataframe(
        spark, [(1, "a", 1), (1, None, 0), (2, "b", 7)], "c int, t string, y int"
    )
    assert collect_sorted_rows(run_independence_tests(df, "y", ["c"]))[0] == (
        "c",
        2,
        1,
        None,
        None,
        None,
    )
    assert collect_sorted_rows(
        run_independence_tests(df.replace(0, 1), "y", ["t"])
    ) == [("t", 2, 2, *[None] * 3)]


def test_job_computes_chi_squared_over_full_contingency_table(spark, awkward_dir):
    raw = run_reference_sql(awkward_dir, "table_scan").select(
        ["passengerid", "ticket", "cabin"]
    )
    rows = (
        run_reference_sql(awkward_dir, "feature_table")
        .join(raw, "passengerid")
        .to_pylist()
    )
    rows = [row for row in rows if row["survived"] in (0, 1)]
    label_counts = Counter(row["survived"] for row in rows)
    results = survival_independence_tests(spark, awkward_dir).collect()
    assert len(results) == 9
    for column, n, num_categories, statistic, _, cramers_v in results:
        value_counts = Counter(row[column] for row in rows)
        observed_counts = Counter((row[column], row["survived"]) for row in rows)
        expected_counts = {
            (v, y): value_counts[v] * label_counts[y] / len(rows)
            for v in value_counts
            for y in label_counts
        }
        expected_statistic = sum(
            (observed_counts[cell] - expected) ** 2 / expected
            for cell, expected in expected_counts.items()
        )
        assert (n, num_categories, statistic) == (
            len(rows),
            len(value_counts),
            pytest.approx(expected_statistic),
        )
        assert cramers_v == pytest.approx(
            math.sqrt(max(0, expected_statistic / n - (num_categories - 1) / (n - 1)))
        )
