"""Dividing rows into training and held-out sets."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_HASH_BUCKETS = 100
DEFAULT_SEED = 42


def hash_bucket(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """A number from 0 to 99 that depends on the key and the seed alone.

    It is the first 32 bits of the MD5 of ``<seed>:<key>``, modulo 100, so that any other tool can
    reproduce it.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))
    return (
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % NUM_HASH_BUCKETS
    ).cast("int")


def split(
    df: DataFrame,
    weights: Sequence[float],
    seed: int = DEFAULT_SEED,
    key: str | None = None,
) -> list[DataFrame]:
    """Disjoint parts that together hold every row, sized by ``weights``.

    With a ``key``, a row's part follows from its lot, in steps of one percent, and is the same in
    every run and after any retry. Without one, the parts change with the partitioning of ``df``.
    """
    if key is None:
        return df.randomSplit([float(weight) for weight in weights], seed)
    cuts = [
        round(NUM_HASH_BUCKETS * reached / sum(weights))
        for reached in accumulate(weights, initial=0)
    ]
    lot = hash_bucket(F.col(key), seed)
    return [df.where(lot.between(start, end - 1)) for start, end in pairwise(cuts)]
