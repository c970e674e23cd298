"""Frequency-weighted labelled datasets for training and evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.sources.storage import materialize

WEIGHT_COLUMN = "weight"


@dataclass(frozen=True)
class WeightedDataset:
    """Distinct combinations of features and a 0/1 label, weighted by row count.

    Encoded features have low cardinality regardless of table size, so one scan replaces the many
    that iterative learners would make. Continuous features give no size reduction but still work,
    since the dataset is an ordinary distributed table.
    """

    table: DataFrame
    features: tuple[str, ...]
    label: str

    @classmethod
    def count(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        extra_keys: Sequence[Column | str] = (),
    ) -> WeightedDataset:
        """Group, count and materialize ``df``. ``extra_keys`` adds columns to filter on later."""
        counts_df = df.groupBy(*features, label, *extra_keys).agg(
            F.count("*").alias(WEIGHT_COLUMN)
        )
        return cls(materialize(counts_df), tuple(features), label)

    def where(self, condition: Column) -> WeightedDataset:
        """Return the dataset filtered by ``condition``."""
        return replace(self, table=self.table.where(condition))

    def plus(self, other: WeightedDataset) -> WeightedDataset:
        """Return the union of this dataset and ``other``."""
        columns = [*self.features, self.label, WEIGHT_COLUMN]
        return replace(
            self, table=self.table.select(columns).union(other.table.select(columns))
        )

    @property
    def is_positive(self) -> Column:
        """Boolean column that is true where the label is 1."""
        return F.col(self.label) == 1

    @property
    def rows(self) -> int:
        """The number of source rows that the dataset represents."""
        return sum(self.label_totals)

    @cached_property
    def label_totals(self) -> tuple[int, int]:
        """The source row counts for labels 0 and 1. Any other label raises ``ValueError``."""
        total, negatives, positives = self.table.agg(
            weighted_count(),
            weighted_count(F.col(self.label) == 0),
            weighted_count(self.is_positive),
        ).first()
        if negatives + positives != total:
            raise ValueError(
                f"{total - negatives - positives} rows have a label other than 0 or 1"
            )
        return negatives, positives


def weighted_sum(value: Column) -> Column:
    """Return an aggregate expression for the sum of ``value``, weighted by row count."""
    return F.coalesce(F.sum(F.col(WEIGHT_COLUMN) * value), F.lit(0))


def weighted_count(condition: Column | None = None) -> Column:
    """Return an aggregate expression counting source rows, optionally filtered by ``condition``."""
    weight = (
        F.col(WEIGHT_COLUMN)
        if condition is None
        else F.when(condition, F.col(WEIGHT_COLUMN))
    )
    return F.coalesce(F.sum(weight), F.lit(0))
