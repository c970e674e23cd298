"""Equal-width buckets over a numeric range."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class EqualWidthBuckets:
    """``count`` buckets from ``low`` to ``high``, each a half-open interval ``[lower, upper)``."""

    low: float
    high: float
    count: int

    def __post_init__(self) -> None:
        if self.low >= self.high or self.count < 1:
            raise ValueError(f"{self} needs low < high and at least one bucket")

    def bucket(self, value: Column) -> Column:
        """Return the 1-based bucket of ``value``: 0 for underflow, ``count + 1`` for overflow."""
        estimate = F.width_bucket(
            value, F.lit(self.low), F.lit(self.high), F.lit(self.count)
        )
        # Rounding in width_bucket can put a value near an edge into the wrong bucket.
        return (
            F.when(value < self.lower_edge(estimate), estimate - 1)
            .when(value >= self.upper_edge(estimate), estimate + 1)
            .otherwise(estimate)
        )

    def lower_edge(self, bucket: Column) -> Column:
        """Return the inclusive lower bound of ``bucket``, or null if unbounded."""
        return self.upper_edge(bucket - 1)

    def upper_edge(self, bucket: Column) -> Column:
        """Return the exclusive upper bound of ``bucket``, or null if unbounded."""
        edge = bucket * float(self.high - self.low) / self.count + self.low
        return F.when(bucket.between(0, self.count), edge)
