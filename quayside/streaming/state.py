"""State that streaming jobs persist across micro-batches.

Deduplication uses Spark's state store. Running totals are regular tables: each update reads only
the previous batch and writes only its own, so replays are idempotent. Rows are always partially
aggregated before a shuffle, so a heavily duplicated message does not cause skew.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.session import create_local_dataframe
from quayside.sources.batches import BatchTable

# Batch ID of the initial state, written before the stream's first micro-batch.
INITIAL_BATCH = -1


def load_or_create_document(
    spark: SparkSession, path: str, factory: Callable[[], Any]
) -> Any:
    """Load a persisted JSON document, creating it with ``factory`` on the first run."""
    table = BatchTable(spark, path, "document string")
    if not table.has(INITIAL_BATCH):
        table.write(
            create_local_dataframe(spark, [(json.dumps(factory()),)], table.schema),
            INITIAL_BATCH,
        )
    return json.loads(table.read(INITIAL_BATCH).first().document)


class RunningTotals:
    """A persisted table of per-key sums, updated incrementally by each micro-batch.

    ``keys`` is a DDL string of the grouping columns. ``finish`` derives output columns, such as
    ratios, which are stored alongside the sums. Each batch writes a full snapshot of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: str,
        sums: Sequence[str],
        finish: Callable[[DataFrame], DataFrame] = lambda totals: totals,
    ) -> None:
        self._keys = StructType.fromDDL(keys).names
        self._sums = list(sums)
        self._finish = finish
        empty_df = create_local_dataframe(
            spark, [], ", ".join([keys, *(f"{name} bigint" for name in sums)])
        )
        self._versions = BatchTable(spark, path, finish(empty_df).schema)

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Add ``deltas``, which may have duplicate keys, negative values or missing sum columns."""
        previous_totals = self._after(batch_id - 1)
        totals = (
            previous_totals.unionByName(deltas, allowMissingColumns=True)
            .groupBy(*self._keys)
            .agg(
                *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in self._sums)
            )
        )
        self._versions.write(self._finish(totals), batch_id)

    def is_started(self) -> bool:
        """Return whether any batch has been committed."""
        return self._versions.has(INITIAL_BATCH) or self._versions.has(0)

    def read(self) -> DataFrame:
        """Return the totals as of the latest committed batch."""
        return self._after(self._versions.next_id() - 1)

    def _after(self, batch_id: int) -> DataFrame:
        if batch_id < 0 and not self._versions.has(batch_id):
            return self._versions.read()
        return self._versions.read(batch_id)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, regardless of how often or how late duplicates arrive.

    Unlike ``dropDuplicates``, an aggregation combines duplicates map-side before the shuffle. A row
    is new if its first-seen and last-seen micro-batches are the same. Only rows in the current
    batch are looked up in the state store. The query must run in update mode.
    """
    # current_timestamp() is the micro-batch timestamp, which stays the same on replay.
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(is_new)
        .where("_is_new")
        .drop("_is_new")
    )
