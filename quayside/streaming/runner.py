"""Helpers for reading file streams and running streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quayside.sources.storage import glob_paths

# Maximum input per core in each micro-batch, which bounds batch size when processing a backlog.
BYTES_PER_CORE = 256 * 1024 * 1024


def read_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a single Parquet file or a directory of incoming Parquet files as a stream."""
    if not glob_paths(spark, path):
        raise FileNotFoundError(path)
    parent, separator, name = path.rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        # By default, Spark silently skips files more than a week older than the newest file.
        .option("maxFileAge", "36500d")
        # The file source only accepts a single file if its path is a glob pattern.
        .parquet(f"{parent}{separator}{{{name}}}")
    )


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a ``read`` callable that returns its output table."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    @classmethod
    def appending(cls, stream_df: DataFrame, state_dir: str) -> StreamJob:
        """Append ``stream_df`` to a Parquet table using Spark's exactly-once file sink."""
        output_path = f"{state_dir}/table"
        writer = (
            _checkpointed_writer(stream_df, state_dir)
            .format("parquet")
            .option("path", output_path)
        )
        return cls(
            writer,
            lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(
                output_path
            ),
        )

    @classmethod
    def per_batch(
        cls,
        stream_df: DataFrame,
        state_dir: str,
        process_batch: Callable[[DataFrame, int], None],
        read: Callable[[], DataFrame],
    ) -> StreamJob:
        """Pass each micro-batch to ``process_batch``.

        The callback must be idempotent because the last batch may be replayed. If ``stream_df``
        has keyed state, the callback must evaluate each batch exactly once and in full.
        """
        return cls(
            _checkpointed_writer(stream_df, state_dir)
            .outputMode("update")
            .foreachBatch(process_batch),
            read,
        )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the output table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query with the given processing-time trigger interval."""
        return self.writer.trigger(processingTime=interval).start()


def _checkpointed_writer(stream_df: DataFrame, state_dir: str) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", f"{state_dir}/progress")
