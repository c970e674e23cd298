"""Shared storage that survives executor loss.

Intermediate results and job state are stored under the cluster's ``spark.checkpoint.dir``.
Nothing is overwritten, and only a run's own scratch tables are deleted.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    Local sessions fall back to a temporary directory. On a cluster, it must be configured.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not _LOCAL_MASTER.fullmatch(sc.master):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-"))
    return sc.getCheckpointDir()


def make_unique_name(prefix: str) -> str:
    """Generate a directory or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def make_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{make_unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory and return the checkpointed DataFrame."""
    shared_dir = get_shared_dir(df.sparkSession)
    sc = df.sparkSession.sparkContext
    # Spark only picks up the setting automatically if it was set before the context started.
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def write_scratch(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back.

    Compared with ``materialize``, this is more compact for large data and allows column pruning.
    The table is written to a new directory, which is deleted when the application exits. Filters
    on the ``partition_by`` column benefit from partition pruning.
    """
    spark = df.sparkSession
    scratch_dir = make_shared_path(spark, "scratch")
    df.write.parquet(scratch_dir, partitionBy=partition_by, compression="zstd")
    file_system, path = _get_filesystem_and_path(spark, scratch_dir)
    file_system.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern on any Hadoop-compatible file system."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, resolved the same way as by Spark readers.

    The catalog would otherwise resolve a relative path against its warehouse directory.
    """
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def save_document(spark: SparkSession, document: Any, path: str) -> None:
    """Write a small JSON document to a new directory."""
    spark.range(1, numPartitions=1).select(F.lit(json.dumps(document))).write.text(path)


def load_document(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by ``save_document``."""
    return json.loads(spark.read.text(path).first().value)


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Get the Hadoop FileSystem and Path via the JVM, since PySpark has no API for them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
