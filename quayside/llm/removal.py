"""Filtering documents by keep flags computed on a narrow projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import fits_broadcast
from quayside.sources.storage import materialize


def filter_by_keep_flags(
    docs: DataFrame, keys: Sequence[str], keep_flags: DataFrame
) -> DataFrame:
    """Return the rows of ``docs`` that are flagged to keep, deduplicated on ``keys``.

    ``keep_flags`` has one row per document: the values of ``keys`` in order, then the keep flag.
    Key comparison is null-safe. Only dropped or duplicated keys are joined, and if they are few
    enough to broadcast, the documents are not shuffled.
    """
    key_aliases = [f"key_{position}" for position in range(len(keys))]
    affected_keys = materialize(
        keep_flags.toDF(*key_aliases, "kept")
        .groupBy(*key_aliases)
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .where(~F.col("kept") | (F.col("rows") > 1))
    )
    can_broadcast = fits_broadcast(affected_keys)

    def join_on_keys(keys_df: DataFrame, how: str) -> DataFrame:
        conditions = [
            docs[key].eqNullSafe(keys_df[alias])
            for key, alias in zip(keys, key_aliases, strict=True)
        ]
        return docs.join(
            F.broadcast(keys_df) if can_broadcast else keys_df, conditions, how
        )

    unaffected_docs = join_on_keys(affected_keys, "left_anti")
    duplicate_keys = affected_keys.where("kept")
    if duplicate_keys.count() == 0:
        return unaffected_docs
    return unaffected_docs.union(
        join_on_keys(duplicate_keys, "left_semi").dropDuplicates(list(keys))
    )
