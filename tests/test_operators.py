import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.functions.buckets import EqualWidthBuckets
from quayside.operators import frequencies, profiling, rates
from quayside.operators.imputation import (
    impute_median,
    impute_mode,
    add_quantile_bucket,
)
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import add_row_number
from quayside.operators.splits import split
from quayside.session import create_local_dataframe
from tests.support import collect_sorted_rows, session_settings


def test_rate_rounds_half_up_and_ignores_null_labels(spark):
    rows = [("a", 1)] * 29 + [("a", 0)] * 171 + [("a", None), (None, 1), ("b", None)]
    rates_df = rates.rate_by(
        create_local_dataframe(spark, rows, "k string, y int"), "y", ["k"]
    )
    assert collect_sorted_rows(rates_df, "k", "row_count", "rate") == [
        (None, 1, 1.0),
        ("a", 201, 0.15),
        ("b", 1, None),
    ]


def test_rate_rounding_matches_integer_arithmetic_for_small_counts(spark):
    counts_df = spark.range(1, 401).selectExpr(
        "id AS labelled_rows", "explode(sequence(0, id)) AS label_sum"
    )
    expected_rate = F.expr(
        "((200 * label_sum + labelled_rows) DIV (2 * labelled_rows)) / 100D"
    )
    assert rates.with_rate(counts_df).where(F.col("rate") != expected_rate).count() == 0


def test_cohorts_may_overlap_or_be_empty(spark):
    df = create_local_dataframe(spark, [(1, 1), (2, 0), (None, 1)], "x int, y int")
    cohorts = {
        "one": F.col("x") == 1,
        "positive": F.col("x") > 0,
        "nobody": F.col("x") > 5,
    }
    assert collect_sorted_rows(
        rates.cohort_rates(df, "y", cohorts), "cohort", "row_count", "rate"
    ) == [
        ("nobody", 0, None),
        ("one", 1, 1.0),
        ("positive", 2, 0.5),
    ]


def test_histogram_counts_every_row(spark):
    rows = [(None, 1), (-1.0, 0), (0.0, 1), (4.9, 0), (10.0, None)]
    df = create_local_dataframe(spark, rows, "x double, y int")
    histogram_df = rates.rate_histogram(df, "x", "y", EqualWidthBuckets(0, 10, 2))
    assert collect_sorted_rows(histogram_df, "bucket", "row_count", "rate") == [
        (-1, 1, 1.0),
        (0, 1, 0.0),
        (1, 2, 0.5),
        (2, 0, None),
        (3, 1, None),
    ]


def test_rate_cube_distinguishes_null_key_from_grand_total(spark):
    df = create_local_dataframe(spark, [(None, 1), (1, 0), (1, 0)], "k int, y int")
    assert collect_sorted_rows(
        rates.rate_cube(df, "y", ["k"]), "grouped_by", "k", "rate"
    ) == [
        ("all", None, 0.33),
        ("k", None, 1.0),
        ("k", 1, 0.0),
    ]


def test_top_values_breaks_ties_by_smallest_code_point(spark):
    df = create_local_dataframe(
        spark, [(v,) for v in ["😀", "～", "S", "S", None, None, None]], "v string"
    )
    top_df = frequencies.top_values(df, "v", 2)
    assert collect_sorted_rows(top_df, "frequency_rank", "v", "row_count") == [
        (1, "S", 2),
        (2, "～", 1),
    ]
    assert frequencies.most_frequent(df.where("v IS NULL"), "v") is None


def test_find_duplicate_keys_treats_nulls_as_equal(spark):
    rows = [(1, "a", None, "x"), (1, "b", None, "x")]
    rows += [(2, "a", 0, "x"), (2, "a", 1, "x"), (3, "a", 0, "x")]
    df = create_local_dataframe(
        spark, rows, "id int, source string, y int, text string"
    )
    assert collect_sorted_rows(
        frequencies.find_duplicate_keys(df, "id", "source", "y")
    ) == [
        (1, 2, 2, 1, False),
        (2, 2, 1, 2, True),
    ]


def test_describe_returns_null_stddev_for_single_value(spark):
    df = create_local_dataframe(spark, [(2, ""), (None, "b")], "n int, t string")
    assert collect_sorted_rows(profiling.describe(df, ["n", "t"])) == [
        ("n", 1, 1, 2.0, None, 2.0, 2.0, None, None),
        ("t", 2, 0, None, None, None, None, "", "b"),
    ]


def test_correlations_are_numerically_stable_and_null_for_constants(spark):
    rng = random.Random(3)
    rows = [
        (2_000_000_000 + x, x + rng.randrange(3), 7)
        for x in rng.choices(range(3), k=200)
    ]
    df = create_local_dataframe(spark, [*rows, (None, 5, 8)], "a int, b int, c int")
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            profiling.compute_correlations(df, ["a", "b", "c"])
        )
    }
    a, b, _ = zip(*rows, strict=True)
    assert actual["a", "b"] == (200, pytest.approx(np.corrcoef(a, b)[0, 1], rel=1e-9))
    assert actual["a", "c"] == (200, None)
    assert actual["b", "c"][0] == 201


@pytest.fixture
def gaps(spark):
    rows = [(1, "a", 28.0), (2, "a", 29.0), (3, "a", None)]
    rows += [(4, "b", None), (5, None, 0.5), (6, None, None)]
    return create_local_dataframe(spark, rows, "id int, k string, x double")


def filled_values(df):
    return [x for _, x in collect_sorted_rows(df, "id", "x")]


def test_median_imputation_preserves_rows_and_non_null_values(gaps):
    assert filled_values(impute_median(gaps, "x")) == [28, 29, 28, 28, 0.5, 28]
    assert filled_values(impute_median(gaps, "x", ["k"])) == [
        28,
        29,
        28.5,
        None,
        0.5,
        None,
    ]
    truncated_df = impute_median(gaps, "x", ["k"], truncate=True)
    assert filled_values(truncated_df) == [28, 29, 28, None, 0.5, None]


def test_imputation_can_fit_on_another_dataframe(gaps):
    assert filled_values(impute_median(gaps, "x", fit_on=gaps.where("id = 2")))[2] == 29
    assert (
        filled_values(impute_median(gaps, "x", fit_on=gaps.where("id = 3")))[2] is None
    )
    assert collect_sorted_rows(impute_mode(gaps, "k"), "id", "k")[-1] == (6, "a")
    assert collect_sorted_rows(
        impute_mode(gaps, "k", fit_on=gaps.where("id = 4")), "id", "k"
    )[-1] == (6, "b")


def test_quantile_buckets(spark):
    df = create_local_dataframe(
        spark, [(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double"
    )
    bucketed_df = add_quantile_bucket(df, "x", [0.25, 0.5, 0.75], "level")
    assert collect_sorted_rows(bucketed_df, "level", "x") == [
        (None, None),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_lookup_join_matches_left_join(spark, max_broadcast_bytes):
    df = spark.range(3000).selectExpr(
        "id", "nullif(if(id % 3 = 0, 1, id % 50), 7) AS k"
    )
    lookup_df = spark.range(40).selectExpr("nullif(id, 7) AS k", "-id AS v")
    joined_df = lookup_join(df, lookup_df, ["k"], max_broadcast_bytes)
    assert collect_sorted_rows(joined_df, "id", "k", "v") == collect_sorted_rows(
        df.join(lookup_df, "k", "left"), "id", "k", "v"
    )


@pytest.mark.parametrize("content", ["id", "id DIV 8000 AS the_same_in_all_rows"])
def test_lookup_join_distributes_skewed_key_without_broadcast(spark, content):
    df = spark.range(8000, numPartitions=64).selectExpr(
        content, "int(id DIV 8000) AS k"
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = lookup_join(
            df, spark.range(5).selectExpr("id AS k", "id AS v"), ["k"], 0
        )
        partition_sizes = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id(), "v").collect()
        )
    assert max(partition_sizes.values()) < 8000 / 3
    assert joined_df.where("v = 0").count() == 8000


def test_rows_are_numbered_across_partitions(spark):
    rng = random.Random(5)
    rows = [
        (n, rng.choice([None, "hot", "hot", f"v{rng.randrange(99)}"]))
        for n in range(5000)
    ]
    df = create_local_dataframe(spark, rows, "id int, v string")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_row_number(df, [F.desc("v"), "id"], "position")
        assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    expected = sorted(rows, key=lambda row: row[1] or "", reverse=True)
    actual = collect_sorted_rows(numbered_df, "position", "id", "v")
    assert actual == [(n, *row) for n, row in enumerate(expected, 1)]


@pytest.mark.parametrize("key", [None, "id"])
def test_splits_are_disjoint_and_complete(spark, key):
    parts = [
        collect_sorted_rows(part)
        for part in split(spark.range(5000), [3, 1, 1], key=key)
    ]
    assert sorted(row for part in parts for row in part) == [(n,) for n in range(5000)]
    assert [len(part) / 5000 for part in parts] == pytest.approx(
        [0.6, 0.2, 0.2], abs=0.03
    )


def test_keyed_split_depends_only_on_key_and_seed(spark):
    def collect_test_split(df, seed):
        return collect_sorted_rows(split(df, [0.8, 0.2], seed, "id")[1])

    assert collect_test_split(spark.range(500), 1) == collect_test_split(
        spark.range(500).repartition(7), 1
    )
    assert collect_test_split(spark.range(500), 1) != collect_test_split(
        spark.range(500), 2
    )
