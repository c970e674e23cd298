"""Jobs that report survival rates by passenger segment.

``passenger_count`` includes passengers without a label. ``survival_rate`` is the mean of non-null
labels, rounded half up to two decimals. It is null if there are none, unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.coding import sum_as_long, zero_sum_flag
from quayside.operators import rates
from quayside.operators.frequencies import most_frequent_value
from quayside.operators.independence import run_independence_tests
from quayside.operators.quantiles import group_median
from quayside.operators.reshape import union_by_name
from quayside.plans.features.encoding import (
    FEATURES,
    prepare_features,
    encode_title,
    extract_title,
)
from quayside.plans.survival.report import (
    AGE_BUCKETS,
    FARE_BUCKETS,
    FARE_LABEL_STEP,
    LAST_REPORTED_FARE_BUCKET,
    family_cohort_conditions,
    build_exploration_report,
)
from quayside.plans.tables import KEY, LABEL, load


def count_and_rate() -> list[Column]:
    """Return ``row_count`` and ``rate`` aliased as ``passenger_count`` and ``survival_rate``."""
    return [
        F.col("row_count").alias("passenger_count"),
        F.col("rate").alias("survival_rate"),
    ]


def survival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report survival rates by class, sex, port and sex, family cohort, and age and fare bucket."""
    return build_exploration_report(load(spark, data_dir))


def rate_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate by passenger class, in ascending class order."""
    by_class = rates.rate_by(load(spark, data_dir), LABEL, ["pclass"])
    return by_class.select("pclass", *count_and_rate()).orderBy("pclass")


def rate_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate for each raw value of ``sex``."""
    return rates.rate_by(load(spark, data_dir), LABEL, ["sex"]).select(
        "sex", *count_and_rate()
    )


def rate_by_port_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate by non-null port and sex, in descending port order."""
    with_port = load(spark, data_dir).dropna(subset="embarked")
    by_port = rates.rate_by(with_port, LABEL, ["embarked", "sex"])
    return by_port.select("embarked", "sex", *count_and_rate()).orderBy(
        F.desc("embarked"), "sex"
    )


def rate_alone_vs_accompanied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the survival rates of passengers travelling alone and with relatives."""
    by_cohort = rates.cohort_rates(
        load(spark, data_dir), LABEL, family_cohort_conditions()
    )
    return by_cohort.select("cohort", *count_and_rate())


def rate_by_family_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate by number of relatives, a finer breakdown than ``beingalone``."""
    relatives = sum_as_long(F.col("sibsp"), F.col("parch")).alias("relatives")
    return rates.rate_by(load(spark, data_dir), LABEL, [relatives]).select(
        "relatives",
        zero_sum_flag(F.col("relatives")).alias("beingalone"),
        *count_and_rate(),
    )


def rate_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the code and survival rate of each title in ``name``, including unmapped titles."""
    title_token = extract_title(F.col("name")).alias("title_token")
    return rates.rate_by(load(spark, data_dir), LABEL, [title_token]).select(
        "title_token",
        encode_title(F.col("title_token")).alias("title"),
        *count_and_rate(),
    )


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate for each combination of nulls in age, fare, cabin and port."""
    null_flags = {
        f"no_{column}": F.isnull(column)
        for column in ("age", "fare", "cabin", "embarked")
    }
    flagged = load(spark, data_dir).withColumns(null_flags)
    return rates.rate_by(flagged, LABEL, list(null_flags)).select(
        *null_flags, *count_and_rate()
    )


def rate_by_feature_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate per encoded feature value, to identify predictive features."""
    count, rate = count_and_rate()
    return rates.rate_by_each_column(
        prepare_features(load(spark, data_dir)), LABEL, FEATURES
    ).select(
        F.col("column_name").alias("feature"),
        F.col("value").alias("code"),
        count,
        "labelled_rows",
        rate,
    )


def survival_independence_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether survival is statistically independent of each feature, ticket and cabin."""
    extra_columns = ["ticket", "cabin"]
    features = prepare_features(load(spark, data_dir), keep=extra_columns)
    return run_independence_tests(features, LABEL, FEATURES, extra_columns)


def segment_rate_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates over a cube of class, sex and age band, including all subtotals."""
    keys = ["pclass", "sex", "age"]
    subtotals = rates.rate_cube(prepare_features(load(spark, data_dir)), LABEL, keys)
    return subtotals.select("grouped_by", *keys, *count_and_rate())


def equal_width_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each passenger an age and a fare bucket, with 0 for underflow and 21 for overflow."""
    return load(spark, data_dir).select(
        KEY,
        AGE_BUCKETS.bucket(F.col("age")).alias("age_bucket"),
        FARE_BUCKETS.bucket(F.col("fare")).alias("fare_bucket"),
    )


def bucket_spine_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the passengers in each of the twenty fare buckets, with 0 for empty buckets."""
    bucket = FARE_BUCKETS.bucket(F.col("fare")).alias("bucket")
    counts = (
        load(spark, data_dir).groupBy(bucket).agg(F.count("*").alias("passenger_count"))
    )
    return rates.fill_missing_buckets(
        counts, range(1, FARE_BUCKETS.count + 1), {"passenger_count": 0}
    )


def age_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate in twenty five-year age buckets.

    ``value`` is the bucket's upper edge. The rate is 0 for a bucket with no labelled rows.
    """
    histogram = rates.rate_histogram(load(spark, data_dir), "age", LABEL, AGE_BUCKETS)
    in_range = histogram.where(F.col("bucket").between(1, AGE_BUCKETS.count))
    return _label_buckets(in_range, F.col("upper_edge").cast("bigint"))


def fare_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate in the first fifteen fare buckets, omitting empty buckets.

    The rate is 0 for a bucket with no labelled rows. ``value`` increases in steps of 10 although
    the bucket width is 7.5. See ``full_range_histograms`` for the actual edges.
    """
    histogram = rates.rate_histogram(load(spark, data_dir), "fare", LABEL, FARE_BUCKETS)
    is_reported = F.col("bucket").between(1, LAST_REPORTED_FARE_BUCKET) & (
        F.col("row_count") > 0
    )
    return _label_buckets(
        histogram.where(is_reported), F.col("bucket") * FARE_LABEL_STEP
    )


def full_range_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build age and fare histograms that cover every passenger, with the actual bucket edges."""
    passengers = load(spark, data_dir)
    histograms = (
        rates.rate_histogram(passengers, column, LABEL, buckets).select(
            F.lit(column).alias("column_name"),
            "bucket",
            "lower_edge",
            "upper_edge",
            *count_and_rate(),
        )
        for column, buckets in (("age", AGE_BUCKETS), ("fare", FARE_BUCKETS))
    )
    return union_by_name(histograms)


def shared_cabins(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cabins with multiple passengers, with their distinct ticket count and survival rate."""
    with_cabin = load(spark, data_dir).where(F.col("cabin") != "")
    cabin_stats = (
        rates.aggregate_label_counts(with_cabin, LABEL, ["cabin", "ticket"])
        .groupBy("cabin")
        .agg(*rates.sum_label_counts(), F.count("ticket").alias("ticket_count"))
        .where(F.col("row_count") > 1)
    )
    count, rate = count_and_rate()
    return rates.with_rate(cabin_stats).select("cabin", count, "ticket_count", rate)


def ticket_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ticket groups of any size: count, survival rate, median age and most frequent port."""
    with_ticket = load(spark, data_dir).dropna(subset="ticket")
    ticket_stats = (
        rates.aggregate_label_counts(with_ticket, LABEL, ["ticket", "embarked"])
        .groupBy("ticket")
        .agg(
            *rates.sum_label_counts(),
            most_frequent_value("embarked", "row_count").alias("usual_port"),
        )
    )
    return (
        rates.with_rate(ticket_stats)
        .join(
            group_median(with_ticket.dropna(subset="age"), "age", ["ticket"]),
            "ticket",
            "left",
        )
        .select(
            "ticket",
            *count_and_rate(),
            F.col("median").alias("median_age"),
            "usual_port",
        )
    )


def _label_buckets(histogram: DataFrame, value: Column) -> DataFrame:
    filled = histogram.fillna({"rate": 0})
    return filled.select("bucket", value.alias("value"), *count_and_rate()).orderBy(
        "bucket"
    )
