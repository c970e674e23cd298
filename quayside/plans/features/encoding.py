"""Encoding of raw passenger records into seven integer features.

Strings are matched exactly, and unmapped values become null. Imputation needs ten numbers and one
port, which are fitted once and inlined in the query plan as literals. Encoding is therefore a
projection without joins, and works the same for batch and streaming DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.coding import bucketize, encode, extract_token, zero_sum_flag
from quayside.operators.frequencies import most_frequent
from quayside.operators.quantiles import Quantiles, quantiles, collect_group_quantiles
from quayside.plans.tables import KEY, LABEL
from quayside.session import run_concurrently

# Listed in the order the classifiers expect.
FEATURES = ("pclass", "title", "sex", "age", "fare", "embarked", "beingalone")

# Matches a full run of ASCII letters followed by a period. The lookbehind anchors the match to the
# start of a run, which keeps the search linear on very long names.
TITLE_PATTERN = r"(?<![A-Za-z])[A-Za-z]++\."

# Titles grouped by code: men, unmarried women, married women, boys, and rare titles.
TITLES = {
    1: ("Mr",),
    2: ("Miss", "Mlle", "Ms"),
    3: ("Mrs", "Mme"),
    4: ("Master",),
    5: (
        "Capt",
        "Col",
        "Countess",
        "Don",
        "Dona",
        "Dr",
        "Jonkheer",
        "Lady",
        "Major",
        "Rev",
        "Sir",
    ),
}
TITLE_CODES = {title: code for code, titles in TITLES.items() for title in titles}
SEX_CODES = {"male": 0, "female": 1}
PORT_CODES = {"Q": 1, "C": 2, "S": 3}

# The upper bounds of the first four age bands, and the default band for ages that cannot be imputed.
AGE_EDGES = (14, 28, 42, 56)
UNKNOWN_AGE_BAND = 1

# Missing ages are imputed for each combination of these classes and the sexes in SEX_CODES.
CLASSES = (1, 2, 3)
AGE_GROUP_COLUMNS = ("pclass", "sex")

QUARTILES = (0.25, 0.5, 0.75)

# The only columns that FeatureStatistics.fit reads.
STATISTIC_COLUMNS = (*AGE_GROUP_COLUMNS, "age", "fare", "embarked")


def extract_title(name: Column) -> Column:
    """Extract the first word ending in a period from a name. It need not be a known title."""
    return extract_token(name, TITLE_PATTERN)


def encode_title(token: Column) -> Column:
    """Map a token returned by ``extract_title`` to its title code."""
    return encode(token, {f"{title}.": code for title, code in TITLE_CODES.items()})


def title_of(name: Column) -> Column:
    """Compute ``encode_title(extract_title(name))``, with a fast path that avoids the regex.

    A known title between a space and the first period must be the token that the regex would match.
    Checking there first is several times faster, and only a few unusual names need the fallback.
    """
    last_word = F.substring_index(F.substring_index(name, ".", 1), " ", -1)
    fast_path_code = F.when(name.contains("."), encode(last_word, TITLE_CODES))
    return F.coalesce(fast_path_code, encode_title(extract_title(name)))


def age_band(age: Column) -> Column:
    """Bucketize an age into a band from 1 to 5."""
    return bucketize(age, AGE_EDGES, UNKNOWN_AGE_BAND)


def travels_alone() -> Column:
    """Return 1 for a passenger with no relatives aboard, and 0 for one with relatives."""
    return zero_sum_flag(F.col("sibsp"), F.col("parch"))


def in_age_group() -> Column:
    """Return whether a passenger belongs to one of the six age imputation groups."""
    return F.col("pclass").isin(*CLASSES) & F.col("sex").isin(*SEX_CODES)


def compute_age_medians(passengers: DataFrame) -> dict[tuple[int, str], Quantiles]:
    """Compute the exact median age for each (class, sex) group present in the data."""
    return collect_group_quantiles(
        passengers, "age", [0.5], {"pclass": CLASSES, "sex": SEX_CODES}
    )


def learn_fill_ages(passengers: DataFrame) -> tuple[tuple[int, str, int], ...]:
    """Return (class, sex, truncated median age) for each group that has a non-null age."""
    medians = sorted(compute_age_medians(passengers).items())
    return tuple(
        (*group, math.trunc(median.values[0]))
        for group, median in medians
        if median.known
    )


def group_fill_age(fill_ages: Sequence[tuple[int, str, int]]) -> Column:
    """Return the age fill value for the passenger's class and sex, or null if there is none."""
    age = F.lit(None).cast("double")
    for pclass, sex, median_age in fill_ages:
        in_group = (F.col("pclass") == pclass) & (F.col("sex") == sex)
        age = F.when(in_group, float(median_age)).otherwise(age)
    return age


def impute_age(fill_ages: Sequence[tuple[int, str, int]]) -> Column:
    """Impute a null age with the fill value for the passenger's group."""
    return F.coalesce("age", group_fill_age(fill_ages))


def impute_fare(quartiles: Sequence[float | None]) -> Column:
    """Impute a null fare with the median of the non-null fares."""
    return F.coalesce("fare", F.lit(quartiles[1]))


@dataclass(frozen=True)
class FeatureStatistics:
    """Fitted statistics used for feature encoding. A statistic is None if it had no input data."""

    fill_ages: tuple[tuple[int, str, int], ...]
    fare_quartiles: tuple[float | None, ...]
    commonest_port: str | None

    @classmethod
    def fit(cls, passengers: DataFrame) -> FeatureStatistics:
        """Fit the statistics on non-null values. The three aggregations read different columns."""
        fill_ages, fare_quartiles, port_mode = run_concurrently(
            passengers.sparkSession,
            [
                partial(learn_fill_ages, passengers),
                partial(quantiles, passengers, "fare", QUARTILES),
                partial(most_frequent, passengers, "embarked"),
            ],
        )
        return cls(fill_ages, fare_quartiles.values, port_mode)

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> FeatureStatistics:
        """Deserialize the statistics from a parsed JSON document."""
        return cls(
            tuple(map(tuple, document["fill_ages"])),
            tuple(document["fare_quartiles"]),
            document["commonest_port"],
        )

    def encode(self, passengers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return each passenger's ID, ``keep`` columns, label (if present) and ``FEATURES``."""
        imputed = passengers.withColumns(
            {
                "age": impute_age(self.fill_ages),
                "fare": impute_fare(self.fare_quartiles),
                "embarked": F.coalesce("embarked", F.lit(self.commonest_port)),
            }
        )
        has_label = LABEL in (column.lower() for column in passengers.columns)
        return imputed.select(
            KEY,
            *keep,
            *([LABEL] if has_label else []),
            "pclass",
            title_of(F.col("name")).alias("title"),
            encode(F.col("sex"), SEX_CODES).alias("sex"),
            age_band(F.col("age")).alias("age"),
            bucketize(F.col("fare"), self.fare_quartiles).alias("fare"),
            encode(F.col("embarked"), PORT_CODES).alias("embarked"),
            travels_alone().alias("beingalone"),
        )


def prepare_features(
    passengers: DataFrame, fit_on: DataFrame | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the feature table, with statistics fitted on ``fit_on`` (default: ``passengers``)."""
    return FeatureStatistics.fit(passengers if fit_on is None else fit_on).encode(
        passengers, keep
    )


def invalid_feature_conditions() -> dict[str, Column]:
    """Map each feature to a predicate that matches null or negative values."""
    return {feature: F.coalesce(feature, F.lit(-1)) < 0 for feature in FEATURES}


def invalid_training_conditions() -> dict[str, Column]:
    """Map the label and each feature to a predicate for values that would make training fail."""
    return {
        LABEL: ~F.coalesce(F.col(LABEL).isin(0, 1), F.lit(False)),
        **invalid_feature_conditions(),
    }


def is_scorable() -> Column:
    """Return whether a row of the feature table has no null or negative features."""
    return ~reduce(or_, invalid_feature_conditions().values())


def is_trainable() -> Column:
    """Return whether a row of the feature table is scorable and has a label of 0 or 1."""
    return ~reduce(or_, invalid_training_conditions().values())
