"""Deterministic training, validation and test splits of the passenger data.

Each passenger ID is hashed to a bucket from 0 to 99, with twenty buckets per fold. The last fold
is the test set, and jobs that need a validation set use the preceding fold.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.learning.cases import WeightedDataset
from quayside.operators.reshape import filter_without_pushdown
from quayside.operators.splits import NUM_HASH_BUCKETS, hash_bucket
from quayside.plans.features.encoding import FEATURES, FeatureStatistics, is_trainable
from quayside.plans.tables import KEY, LABEL

FOLD = "fold"
FOLDS = 5
TEST_FOLD = 4
VALIDATION_FOLD = 3


def split_bucket() -> Column:
    """Return the hash bucket of a passenger's ID."""
    return hash_bucket(F.col(KEY))


def fold() -> Column:
    """Return a passenger's fold index."""
    return F.floor(split_bucket() / (NUM_HASH_BUCKETS // FOLDS)).cast("int")


def is_training() -> Column:
    """Return whether a passenger is in the training set, which holds about 80% of rows."""
    return fold() != TEST_FOLD


def split_name() -> Column:
    """Return the name of a passenger's split: ``train`` or ``test``."""
    return F.when(is_training(), "train").otherwise("test")


def build_valid_cases(features: DataFrame, *group_columns: Column) -> WeightedDataset:
    """Build a weighted dataset from the feature rows that are valid for training or evaluation."""
    # Filter after aggregating to avoid computing each feature twice.
    return WeightedDataset.count(features, FEATURES, LABEL, group_columns).where(
        is_trainable()
    )


@dataclass(frozen=True)
class Holdout:
    """The feature table of labelled passengers, split for training and evaluation."""

    statistics: FeatureStatistics
    features: DataFrame

    @classmethod
    def of(cls, passengers: DataFrame) -> Holdout:
        """Encode ``passengers`` with statistics fitted on the full dataset."""
        statistics = FeatureStatistics.fit(passengers)
        return cls(statistics, statistics.encode(passengers))

    @cached_property
    def cases(self) -> WeightedDataset:
        """All valid rows with their fold, computed in a single scan shared by the splits below."""
        return build_valid_cases(self.features, fold().alias(FOLD))

    @cached_property
    def training(self) -> WeightedDataset:
        return self.cases.where(F.col(FOLD) != TEST_FOLD)

    @property
    def test(self) -> WeightedDataset:
        return self.cases.where(F.col(FOLD) == TEST_FOLD)

    @property
    def fitting(self) -> WeightedDataset:
        """The training set, excluding the validation fold."""
        return self.training.where(F.col(FOLD) != VALIDATION_FOLD)

    @property
    def validation(self) -> WeightedDataset:
        return self.cases.where(F.col(FOLD) == VALIDATION_FOLD)

    @property
    def test_rows(self) -> DataFrame:
        """The valid test rows without aggregation, for jobs with per-passenger output."""
        return filter_without_pushdown(
            self.features.where(~is_training()), is_trainable()
        )
