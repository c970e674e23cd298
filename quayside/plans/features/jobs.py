"""Jobs that build the feature table, run its individual transformations and validate the result."""

from __future__ import annotations

import logging
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.coding import bucketize, encode, toward_zero
from quayside.learning.training import feature_array
from quayside.operators.frequencies import compare_distributions
from quayside.operators.imputation import impute_median, impute_mode
from quayside.operators.profiling import compute_correlations
from quayside.operators.quantiles import quantiles
from quayside.operators.reshape import aggregate_to_rows, filter_without_pushdown
from quayside.plans.features import encoding
from quayside.plans.features.encoding import (
    FEATURES,
    FeatureStatistics,
    prepare_features,
)
from quayside.plans.holdout import is_training, split_name
from quayside.plans.tables import KEY, LABEL, UNLABELLED_PASSENGERS, load
from quayside.session import cached
from quayside.sources.catalog import publish_table
from quayside.sources.storage import write_scratch

logger = logging.getLogger(__name__)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each passenger as seven integer features, imputing from the table's own statistics."""
    return prepare_features(load(spark, data_dir))


def train_fitted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features with statistics fitted on the training set, to avoid data leakage."""
    passengers = load(spark, data_dir)
    # Cache the split: fitting takes several passes, and hashing the IDs costs more than any of them.
    with cached(
        passengers.where(is_training()).select(*encoding.STATISTIC_COLUMNS)
    ) as training:
        statistics = FeatureStatistics.fit(training)
    return statistics.encode(passengers.withColumn("side", split_name()), keep=["side"])


def unlabelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode unlabelled passengers for scoring, with statistics fitted on the labelled data."""
    unlabelled = load(spark, data_dir, UNLABELLED_PASSENGERS)
    return prepare_features(unlabelled, fit_on=load(spark, data_dir))


def title_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first word ending in a period from each name."""
    token = encoding.extract_title(F.col("name"))
    return load(spark, data_dir).select(KEY, token.alias("title_token"))


def title_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each passenger's title and map it to one of five codes."""
    code = encoding.encode_title(F.col("title_token"))
    return title_extract(spark, data_dir).withColumn("title", code)


def sex_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode ``male`` as 0 and ``female`` as 1. Any other value becomes null."""
    code = encode(F.col("sex"), encoding.SEX_CODES)
    return load(spark, data_dir).select(KEY, "sex", code.alias("sex_code"))


def port_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the three ports without imputing missing values."""
    code = encode(F.col("embarked"), encoding.PORT_CODES)
    return load(spark, data_dir).select(KEY, "embarked", code.alias("port_code"))


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketize raw ages into five 14-year bands. Missing ages default to the first band."""
    code = encoding.age_band(F.col("age"))
    return load(spark, data_dir).select(KEY, "age", code.alias("age_band"))


def alone_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the ``sibsp`` and ``parch`` counts with a single flag for travelling alone."""
    return load(spark, data_dir).select(
        KEY, encoding.travels_alone().alias("beingalone")
    )


def age_impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the truncated median by class and sex, then bucketize the ages."""
    passengers = load(spark, data_dir)
    imputed_age = encoding.impute_age(encoding.learn_fill_ages(passengers))
    return passengers.withColumn("age_filled", imputed_age).select(
        KEY,
        "age_filled",
        _was_imputed("age"),
        encoding.age_band(F.col("age_filled")).alias("age_band"),
    )


def age_imputation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the age imputation error of the median by class and sex with the global median's.

    Both medians are fitted on the training set, truncated to whole years and evaluated against the
    non-null test set ages, as if those were missing. Only the six imputation groups are included.
    """
    observed = load(spark, data_dir).where(encoding.in_age_group() & F.isnotnull("age"))
    with cached(
        observed.where(is_training()).select(*encoding.AGE_GROUP_COLUMNS, "age")
    ) as training:
        group_median = encoding.group_fill_age(encoding.learn_fill_ages(training))
        (global_median,) = quantiles(training, "age", [0.5]).values
    fill_values = {
        "class_and_sex": group_median,
        "overall": toward_zero(F.lit(global_median).cast("double")),
    }

    def build_error_metrics(method: str) -> dict[str, Column]:
        age, imputed = F.col("age"), F.col(method)
        same_band = F.when(
            imputed.isNotNull(), encoding.age_band(imputed) == encoding.age_band(age)
        )
        return {
            "method": F.lit(method),
            "checked_rows": F.count(imputed),
            "mean_error_years": F.avg(F.abs(age - imputed)),
            "right_band_share": F.avg(same_band.cast("int")),
        }

    return aggregate_to_rows(
        observed.where(~is_training()).withColumns(fill_values),
        map(build_error_metrics, fill_values),
    )


def port_impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ports with the mode, then encode the ports."""
    ports = load(spark, data_dir).withColumn("embarked_filled", F.col("embarked"))
    return impute_mode(ports, "embarked_filled").select(
        KEY,
        "embarked_filled",
        _was_imputed("embarked"),
        encode(F.col("embarked_filled"), encoding.PORT_CODES).alias("port_code"),
    )


def fare_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fares with the exact global median."""
    fares = load(spark, data_dir).withColumn("fare_filled", F.col("fare"))
    return impute_median(fares, "fare_filled").select(
        KEY, "fare_filled", _was_imputed("fare")
    )


def fare_quartile_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fares with the median, then bucketize by the quartiles of observed fares."""
    passengers = load(spark, data_dir)
    quartiles = quantiles(passengers, "fare", encoding.QUARTILES).values
    return passengers.withColumn("fare_filled", encoding.impute_fare(quartiles)).select(
        KEY,
        "fare_filled",
        _was_imputed("fare"),
        bucketize(F.col("fare_filled"), quartiles).alias("fare_level"),
    )


def fare_impute_ticket_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fares with the per-ticket median, falling back to the global median."""
    fares = load(spark, data_dir).select(KEY, "ticket", "fare")
    ticket_imputed = impute_median(
        fares.withColumn("own_fare", F.col("fare")), "fare", ["ticket"]
    )
    ticket_imputed = ticket_imputed.withColumn("ticket_fare", F.col("fare"))
    fare_source = (
        F.when(F.isnotnull("own_fare"), "own")
        .when(F.isnotnull("ticket_fare"), "ticket")
        .when(F.isnotnull("fare"), "overall")
    )
    return impute_median(ticket_imputed, "fare", fit_on=fares).select(
        KEY, F.col("fare").alias("fare_filled"), fare_source.alias("filled_from")
    )


def assemble_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble the seven features into the classifiers' input vector.

    Rows with a null feature are rejected. They are written to a table and their count is logged.
    """
    is_complete = reduce(and_, map(F.isnotnull, FEATURES))
    features = feature_table(spark, data_dir).withColumn("complete", is_complete)
    staged = write_scratch(features, partition_by="complete")
    incomplete = staged.where("NOT complete").drop("complete")
    rejected_count = publish_table(incomplete, "refused_features", output_dir).count()
    if rejected_count:
        logger.warning(
            "Refused %d passengers because a feature is null", rejected_count
        )
    vector = feature_array(FEATURES).alias("features")
    return staged.where("complete").select(KEY, LABEL, vector)


def feature_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the records that would make training fail, with raw values and reject reasons."""
    passengers = load(spark, data_dir)
    features = prepare_features(
        passengers.withColumn("raw", F.struct("*")), keep=["raw"]
    )
    invalid_columns = F.array_compact(
        F.array(
            *(
                F.when(is_invalid, column)
                for column, is_invalid in encoding.invalid_training_conditions().items()
            )
        )
    )
    rejects = filter_without_pushdown(features, ~encoding.is_trainable()).select(
        "raw.*",
        F.array_join(invalid_columns, ",").alias("faults"),
        F.size(invalid_columns).alias("fault_count"),
    )
    return publish_table(rejects, "rejected_passengers", output_dir).select(
        KEY, "faults", "fault_count"
    )


def feature_mix_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feature distributions of the labelled and unlabelled datasets.

    Large drift from the training data makes predictions less reliable.
    """
    labelled = load(spark, data_dir)
    statistics = FeatureStatistics.fit(labelled)
    datasets = {
        "labelled": statistics.encode(labelled),
        "unlabelled": statistics.encode(load(spark, data_dir, UNLABELLED_PASSENGERS)),
    }
    comparison = compare_distributions(datasets, FEATURES)
    return comparison.withColumnsRenamed({"column_name": "feature", "value": "code"})


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the survival label."""
    return compute_correlations(feature_table(spark, data_dir), [LABEL, *FEATURES])


def _was_imputed(column: str) -> Column:
    return (F.isnull(column) & F.isnotnull(f"{column}_filled")).alias("imputed")
