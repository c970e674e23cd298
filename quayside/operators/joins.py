"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from quayside.operators.sketches import frequent_values
from quayside.session import get_shuffle_partitions
from quayside.sources.storage import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Maximum number of keys to push down as a filter. Beyond this, it costs as much as it saves.
MAX_PUSHDOWN_KEYS = 256


def fits_broadcast(materialized_df: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether a materialized table fits in ``max_bytes`` (default ``MAX_BROADCAST_BYTES``)."""
    estimated_bytes = (
        materialized_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    return estimated_bytes <= (MAX_BROADCAST_BYTES if max_bytes is None else max_bytes)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Left join ``rows`` to a lookup ``table`` with one row per key. Null keys never match.

    The lookup table is materialized and its size estimated first. If small enough, it is broadcast
    to avoid shuffling ``rows``. Otherwise this falls back to ``salted_join``.
    """
    table = materialize(table)
    if fits_broadcast(table, max_broadcast_bytes):
        return rows.join(F.broadcast(table), list(keys), "left")
    return salted_join(rows, table, keys)


def salted_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join with salting, so that no hot key in ``rows`` dominates a shuffle partition.

    Hot keys are detected with a frequent-items sketch. Each gets a number of salts proportional to
    its row count, and its rows in ``table`` are replicated for every salt. A row's salt is a hash of
    its values and input partition ID, so duplicate rows also spread and retries are deterministic.
    """
    num_slices = 4 * get_shuffle_partitions(rows.sparkSession)
    key_schema = rows.select(*keys).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).try_cast(field.dataType) for field in key_schema)
    )
    required_salts = F.ceil(F.col("count_estimate") / F.col("filled_rows") * num_slices)
    hot_keys_df = frequent_values(
        rows, key_hash, 1 / num_slices, error=0.5 / num_slices
    )
    # Safe to broadcast: there are at most num_slices hot keys.
    hot_keys_df = F.broadcast(
        materialize(
            hot_keys_df.select("value", required_salts).toDF("_key_hash", "_salts")
        )
    )

    num_salts = F.coalesce("_salts", F.lit(1))
    atomic_columns = (
        f"`{field.name}`"
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
    )
    salted_df, replicated_df = (
        side_df.join(hot_keys_df, key_hash == F.col("_key_hash"), "left")
        .withColumn("_salt", salt)
        .drop("_key_hash", "_salts")
        for side_df, salt in (
            (
                rows,
                F.pmod(F.xxhash64(F.spark_partition_id(), *atomic_columns), num_salts),
            ),
            (table, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        )
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")


def prefilter_by_keys(stored_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``stored_df`` for a join, keeping at least the rows whose key is in ``keys_df``.

    A small key set is pushed down to the scan, which reads only one page per key from files sorted
    by ``key``. A large key set would touch most pages anyway, so ``stored_df`` is returned as is.
    """
    key_rows = (
        keys_df.select(key).dropna().distinct().orderBy(key).take(MAX_PUSHDOWN_KEYS + 1)
    )
    if len(key_rows) > MAX_PUSHDOWN_KEYS:
        return stored_df
    # Use ORed equality predicates: Parquet pushdown reduces a long IN list to a min/max range.
    return stored_df.where(
        _any_of([F.col(key) == value for (value,) in key_rows] or [F.lit(False)])
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )
