"""Encode labels as class indices and join predictions to ground truth that arrives separately."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.operators.ordering import add_row_number


@dataclass(frozen=True)
class LabelIndex:
    """A one-to-one lookup table from label values to 0-based indices in the ``label`` column."""

    table: DataFrame
    column: str

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> LabelIndex:
        """Index the non-null values by descending frequency, breaking ties by string value."""
        counts = (
            df.dropna(subset=column).groupBy(column).agg(F.count("*").alias("_rows"))
        )
        ranked = add_row_number(
            counts, [F.desc("_rows"), F.col(column).cast("string")], "_rank"
        )
        return cls(ranked.select(column, (F.col("_rank") - 1.0).alias("label")), column)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``label`` index column, which is null for null or unseen values."""
        return lookup_join(df, self.table, [self.column]).select(*df.columns, "label")

    def decode(self, df: DataFrame, index_col: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the original label value for each index in ``index_col``."""
        lookup_df = self.table.select(
            F.col("label").alias(index_col), F.col(self.column).alias(output_col)
        )
        return lookup_join(df, lookup_df, [index_col]).select(*df.columns, output_col)


def join_ground_truth(
    scored_df: DataFrame, labels_df: DataFrame, join_key: str, label: str
) -> DataFrame:
    """Inner join predictions to their ground-truth ``label`` and add ``is_correct``.

    ``labels_df`` must have one row per join key, or predictions would be counted more than once.
    See ``quayside.operators.upsert.get_latest_records`` for deduplicating a feed.
    """
    joined_df = scored_df.join(labels_df.select(join_key, label), join_key)
    return joined_df.withColumn("is_correct", F.col("prediction") == F.col(label))
