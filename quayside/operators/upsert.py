"""Upsert operators that keep the latest version of each record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.joins import prefilter_by_keys
from quayside.sources.batches import BatchHistory, BatchTable
from quayside.sources.storage import materialize


def get_latest_records(
    df: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordered by ``version_columns``. Nulls sort lowest.

    Partial aggregation picks each task's latest row first, so a skewed key is not shuffled in full.
    """
    value_columns = [column for column in df.columns if column != key]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*version_columns))
    return (
        df.groupBy(key)
        .agg(latest_row.alias("_row"))
        .select(key, "_row.*")
        .select(df.columns)
    )


class UpsertTable:
    """A merge-on-read table with one row per key that accepts batches of updates and inserts.

    Each batch stores only its latest row per key, and on read the latest change for a key replaces
    its base row. The cost of applying a batch therefore scales with the batch, not the table, and
    reordering or replaying batches does not affect the result. ``fold`` compacts the changes into a
    new table version, which can then be read without a join.

    ``schema`` includes the ``version_columns``, which are null in rows that were never updated.
    ``for_lookups`` clusters the files by key, so that ``effect_of`` scans few rows for small batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        version_columns: Sequence[str],
        for_lookups: bool = False,
    ) -> None:
        self.schema = schema
        self.key = key
        self.version = list(version_columns)
        sort_key = key if for_lookups else None
        # The version number is the number of batches compacted into it, so the base table is 0.
        self._versions = BatchTable(spark, f"{path}/versions", schema, sort_key)
        self._changes = BatchHistory(
            spark, f"{path}/changes", schema, sort_key, self._latest
        )

    def create(self, df: DataFrame) -> None:
        """Write the base table, unless a previous run already wrote it."""
        self._versions.write(
            df.withColumns(dict.fromkeys(self.version, F.lit(None))), 0
        )

    def not_yet_applied(self, changes: DataFrame) -> DataFrame:
        """Filter out ``changes`` whose key has a stored change with the same or a newer version."""
        next_batch_id = self._changes.next_id()
        if not next_batch_id:
            return changes
        version = F.struct(*self.version)
        applied = self._changes.between(0, next_batch_id).select(self.key, version)
        is_stale = (F.col(self.key) == F.col("_key")) & (version <= F.col("_version"))
        pending = self._latest(changes).join(
            applied.toDF("_key", "_version"), is_stale, "anti"
        )
        return materialize(pending)

    def apply(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Write a batch of changes. ``batch_id`` defaults to the next available ID."""
        batch_id = self._changes.next_id() if batch_id is None else batch_id
        self._changes.write(self._latest(changes.select(self.schema.names)), batch_id)

    def fold(self) -> None:
        """Compact the applied batches into a new table version, unless it already exists."""
        self._versions.write(self.read(), self._changes.next_id())

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        next_batch_id = self._changes.next_id()
        if self._versions.has(next_batch_id):
            return self._versions.read(next_batch_id)
        changes = self._changes.between(0, next_batch_id)
        unchanged = self._versions.read(0).join(changes, self.key, "left_anti")
        return self._latest(changes).unionByName(unchanged)

    def effect_of(self, batch_id: int) -> DataFrame:
        """Return the changelog of an applied batch, for updating aggregates incrementally.

        Each key in the batch emits its pre-image with ``sign`` -1, unless the key is new, and its
        post-image with ``sign`` 1. The two cancel out if the change was already superseded.
        """
        batch = self._changes.read(batch_id)
        history = self._versions.read(0).union(self._changes.between(0, batch_id))
        previous = prefilter_by_keys(history, batch, self.key).join(
            batch, self.key, "left_semi"
        )
        combined = previous.withColumn("_earlier", F.lit(True)).unionByName(
            batch.withColumn("_earlier", F.lit(False))
        )
        row = F.struct(*batch.columns)
        version = F.struct(*self.version)
        pre_image = F.max_by(row, F.when(F.col("_earlier"), version))
        rows_by_sign = F.create_map(
            F.lit(-1), pre_image, F.lit(1), F.max_by(row, version)
        )
        return (
            combined.groupBy(self.key)
            .agg(rows_by_sign.alias("_signed"))
            .select(F.explode("_signed").alias("sign", "_row"))
            .dropna()
            .select("_row.*", "sign")
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self.key, self.version)
