"""Fault-tolerant Parquet tables written in numbered batches."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.session import create_local_dataframe
from quayside.sources.storage import glob_paths, make_unique_name

# Batches per digest at each compaction level. Each span divides the previous one.
DIGEST_SPANS = (4096, 256, 16)

# Keyed tables use small pages so Parquet can skip more data using page-level min/max statistics.
KEYED_PAGE_ROWS = 256

_SUCCESS_MARKER = "_SUCCESS"


class BatchTable:
    """A table with one directory per batch, committed by Spark's ``_SUCCESS`` marker.

    Each write attempt uses a new directory, so failed attempts are never read and nothing is
    overwritten. Writing an already committed batch is a no-op, which makes micro-batch replays
    idempotent. Batches are looked up by ID, without listing the whole table.

    If ``key`` is set, each file is sorted by it for ``quayside.operators.joins.prefilter_by_keys``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = key

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return self._location(batch_id) is not None

    def next_id(self) -> int:
        """Return the next batch ID, assuming committed IDs are contiguous from 0."""
        upper_bound = 1
        while self.has(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda n: not self.has(n),
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id``, unless that batch is already committed."""
        if self.has(batch_id):
            return
        typed_df = df.select(
            [df[field.name].cast(field.dataType) for field in self.schema]
        )
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        if self.key:
            typed_df = typed_df.sortWithinPartitions(self.key)
            options["parquet.page.row.count.limit"] = KEYED_PAGE_ROWS
        typed_df.write.options(**options).parquet(
            f"{self.folder}/{batch_id}/{make_unique_name('attempt')}"
        )

    def read(self, *batch_ids: int) -> DataFrame:
        """Read the given batches, raising ``FileNotFoundError`` if any are missing."""
        if not batch_ids:
            return create_local_dataframe(self.spark, [], self.schema)
        locations = {batch_id: self._location(batch_id) for batch_id in batch_ids}
        if missing := [
            batch_id for batch_id, location in locations.items() if not location
        ]:
            raise FileNotFoundError(f"{self.folder} lacks the batches {missing}")
        return self.spark.read.schema(self.schema).parquet(*locations.values())

    def _location(self, batch_id: int) -> str | None:
        markers = glob_paths(
            self.spark, f"{self.folder}/{batch_id}/*/{_SUCCESS_MARKER}"
        )
        return markers[0].removesuffix(f"/{_SUCCESS_MARKER}") if markers else None


class BatchHistory(BatchTable):
    """A batch table with tiered compaction, for jobs that repeatedly read all earlier batches.

    Batch IDs must be contiguous from 0. For each span in ``DIGEST_SPANS``, every complete range of
    that many batches is compacted by ``condense`` into a digest, which later reads use instead.
    A digest covers only its own range, so each row is rewritten at most once per compaction level,
    regardless of history length.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: str | None,
        condense: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, folder, schema, key)
        self._condense = condense
        self._digests = {
            span: BatchTable(spark, f"{folder}/digests_of_{span}", schema, key)
            for span in DIGEST_SPANS
        }

    def write(self, df: DataFrame, batch_id: int) -> None:
        super().write(df, batch_id)
        end = batch_id + 1
        for span, digest_table in reversed(self._digests.items()):
            if end % span == 0:
                digest_table.write(
                    self._condense(self.between(end - span, end)), end - span
                )

    def between(self, start: int, end: int) -> DataFrame:
        """Read the batches in ``[start, end)``, using compacted digests where available."""
        digest_dfs, uncompacted_ids = [], []
        while start < end:
            candidate_spans = (
                span
                for span in self._digests
                if start % span == 0 and start + span <= end
            )
            if span := next(
                (span for span in candidate_spans if self._digests[span].has(start)),
                None,
            ):
                digest_dfs.append(self._digests[span].read(start))
            else:
                uncompacted_ids.append(start)
            start += span or 1
        return reduce(DataFrame.union, digest_dfs, self.read(*uncompacted_ids))
