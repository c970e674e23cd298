"""The exploration report: six survival rate breakdowns computed in a single scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.buckets import EqualWidthBuckets
from quayside.functions.coding import sum_as_long
from quayside.operators.rates import (
    LABEL_COUNT_COLUMNS,
    aggregate_label_counts,
    sum_label_counts,
    with_rate,
)
from quayside.operators.reshape import record
from quayside.plans.tables import LABEL
from quayside.session import create_local_dataframe

AGE_BUCKETS = EqualWidthBuckets(0, 100, 20)
FARE_BUCKETS = EqualWidthBuckets(0, 150, 20)

# The fare report stops at this bucket, and labels its buckets in steps of ten.
LAST_REPORTED_FARE_BUCKET = 15
FARE_LABEL_STEP = 10

# Report sections, in display order.
REPORTS = ("class", "sex", "port_sex", "company", "age", "fare")


def family_cohort_conditions() -> dict[str, Column]:
    """Return the filter conditions for the ``alone`` and ``accompanied`` cohorts.

    Rows with a null or negative ``sibsp`` or ``parch`` may match neither.
    """
    siblings, parents = F.col("sibsp"), F.col("parch")
    return {
        "alone": (siblings == 0) & (parents == 0),
        "accompanied": sum_as_long(siblings, parents) > 0,
    }


def build_exploration_report(passengers: DataFrame) -> DataFrame:
    """Compute the count and rate per ``report``, ``segment`` and ``subsegment``, in display order.

    The table is pre-aggregated once by all report dimensions. That small result is then exploded
    to one row per matching segment and summed.
    """
    cohorts = family_cohort_conditions()
    family_cohort = F.coalesce(
        *(F.when(condition, name) for name, condition in cohorts.items())
    )
    label_counts = aggregate_label_counts(
        passengers,
        LABEL,
        [
            "pclass",
            "sex",
            "embarked",
            family_cohort.alias("company"),
            AGE_BUCKETS.bucket(F.col("age")).alias("age"),
            FARE_BUCKETS.bucket(F.col("fare")).alias("fare"),
        ],
    )
    segments = F.array(
        _segment_struct("class", "pclass"),
        _segment_struct("sex", "sex"),
        F.when(F.isnotnull("embarked"), _segment_struct("port_sex", "embarked", "sex")),
        F.when(F.isnotnull("company"), _segment_struct("company", "company")),
        F.when(
            F.col("age").between(1, AGE_BUCKETS.count), _segment_struct("age", "age")
        ),
        F.when(
            F.col("fare").between(1, LAST_REPORTED_FARE_BUCKET),
            _segment_struct("fare", "fare"),
        ),
    )
    segment_counts = label_counts.select(
        F.inline(segments), *LABEL_COUNT_COLUMNS
    ).dropna(subset="report")

    required_segments = [("company", name) for name in cohorts]
    required_segments += [
        ("age", str(bucket)) for bucket in range(1, AGE_BUCKETS.count + 1)
    ]
    zero_rows = [
        (report, segment, None, 0, 0, 0) for report, segment in required_segments
    ]
    zero_counts = create_local_dataframe(
        passengers.sparkSession, zero_rows, segment_counts.schema
    )

    report = F.col("report")
    segment = F.col("segment")
    totals = (
        segment_counts.union(zero_counts)
        .groupBy(report, segment, "subsegment")
        .agg(*sum_label_counts())
    )
    rates = with_rate(totals)
    default_rate = F.when(report.isin("age", "fare"), 0.0)
    return rates.select(
        report,
        segment,
        "subsegment",
        F.col("row_count").alias("passenger_count"),
        F.coalesce("rate", default_rate).alias("survival_rate"),
    ).orderBy(
        F.array_position(F.lit(list(REPORTS)), report),
        F.when(report.isin("class", "age", "fare"), segment.try_cast("bigint")),
        F.when(report == "port_sex", segment).desc(),
        segment,
        "subsegment",
    )


def _segment_struct(report: str, segment: str, subsegment: str | None = None) -> Column:
    return record(
        {
            "report": F.lit(report),
            "segment": F.col(segment).cast("string"),
            "subsegment": (
                F.col(subsegment) if subsegment else F.lit(None).cast("string")
            ),
        }
    )
