"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated, then bucketed so that any two within the maximum Hamming distance
share a bucket (Manku, Jain and Das Sarma, 2007). Each fingerprint therefore probes a few small
trees instead of the whole corpus. Oversized buckets are split into shards with one tree each, and
every pair of shards in a bucket is compared, so sharding loses no matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from quayside.llm.arrays import slice_batches
from quayside.llm.bk_trees import FINGERPRINT_BITS, build_trees, search_trees
from quayside.llm.components import (
    EDGE_SCHEMA,
    assign_component_ids,
    compute_spanning_edges,
)
from quayside.llm.removal import filter_by_keep_flags
from quayside.llm.texts import map_text
from quayside.operators.joins import fits_broadcast, lookup_join
from quayside.sources.storage import materialize, make_unique_name, write_scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Approximate maximum number of fingerprints per BK-tree.
SHARD_SIZE = 2048

# Bit blocks per bucket key. A maximum distance of 3 gives ten keys of about 26 bits each.
_KEY_BLOCKS = 2

_SHINGLES_PER_STEP = 1 << 16


def simhash_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    The text is split on ASCII whitespace, and only ASCII letters are lowercased. A bit is set if it
    is set in the XXH64 hash of more than half of the shingles, counting duplicates. Text with fewer
    than ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array([_simhash(data, shingle_words) for data in encoded], pa.int64())

    return map_text(text, "bigint", lambda: compute_fingerprints)


def simhash_components(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the component's minimum id).

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits, including the
    zero fingerprint of null and empty texts. Duplicate rows are preserved. Rows with null ids are
    connected as usual, and a component with only null ids has a null ``component_id``. Empty input
    returns no rows.
    """
    clustered = _cluster_documents(
        docs, id_column, text_column, shingle_words, max_distance
    )
    column_mapping = {"id": id_column, "node": "fingerprint"}
    return clustered.select(*column_mapping, "component_id").withColumnsRenamed(
        column_mapping
    )


def drop_simhash_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the minimum id in each component from ``simhash_components``.

    If several rows share that id, one row is kept for each distinct text.
    """
    clustered = _cluster_documents(
        docs, id_column, text_column, shingle_words, max_distance
    )
    keep_flags = clustered.select(
        "id", "text_hash", F.col("id").eqNullSafe(F.col("component_id"))
    )
    hash_column = make_unique_name("text_hash")
    hashed_docs = docs.withColumn(hash_column, F.xxhash64(docs[text_column]))
    return filter_by_keep_flags(hashed_docs, [id_column, hash_column], keep_flags).drop(
        hash_column
    )


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges with the same connectivity as all fingerprint pairs within ``max_distance``.

    The ``node`` column holds the distinct fingerprints. BK-trees are built on the executors, then
    broadcast if small enough or sort-merge joined to the probes by bucket and shard. Each task
    reduces its matches to one edge per fingerprint, so a large cluster of near-duplicates is never
    materialized as all pairs.
    """

    @F.arrow_udf("array<int>")
    def build_trees_udf(shards: pa.Array) -> pa.Array:
        return build_trees(shards)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield compute_spanning_edges(search_trees(*batch.columns, max_distance))

    shards = _shards(nodes, max_distance, shard_size)
    trees = write_scratch(shards.withColumn("parents", build_trees_udf("members")))
    # An oversized bucket has far more lookups than shards, so repartition to spread the load.
    probes = trees.select(
        "bucket",
        F.explode(F.sequence(F.lit(0), "shard")).alias("shard"),
        F.col("members").alias("probes"),
    ).repartition("bucket", "shard")
    hinted_trees = F.broadcast(trees) if fits_broadcast(trees) else trees.hint("merge")
    lookups = probes.join(hinted_trees, ["bucket", "shard"]).select(
        "members", "parents", "probes"
    )
    return lookups.mapInArrow(search_partition, EDGE_SCHEMA)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_digest, map(b" ".join, zip(*shifted, strict=False)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _cluster_documents(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return ``id``, ``text_hash``, ``node`` (the fingerprint) and ``component_id`` per row."""
    text = docs[text_column]
    hashed = docs.select(
        docs[id_column], F.xxhash64(text), simhash_fingerprint(text, shingle_words)
    )
    fingerprints = write_scratch(hashed.toDF("id", "text_hash", "node"))
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min("id").alias("first_id"), F.count("*").alias("rows")
        )
    )
    near_matches = assign_component_ids(nodes, find_hamming_edges(nodes, max_distance))
    exact_matches = nodes.where(F.col("rows") > 1).select("node", "first_id")
    components = (
        near_matches.union(exact_matches)
        .groupBy("node")
        .agg(F.min("component_id").alias("component_id"))
    )
    joined = lookup_join(fingerprints, components, ["node"])
    return joined.withColumn("component_id", F.coalesce("component_id", "id"))


def _shards(nodes: DataFrame, max_distance: int, shard_size: int) -> DataFrame:
    """Collect fingerprints as ``members`` per ``bucket`` and ``shard``; skip singleton buckets."""
    node = F.col("node")
    bucket_keys = (
        F.xxhash64(F.lit(mask), node.bitwiseAND(mask))
        for mask in _key_masks(max_distance)
    )
    bucketed_nodes = nodes.select(
        node, F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    oversized_buckets = (
        bucketed_nodes.groupBy("bucket")
        .agg(F.ceil(F.count("*") / shard_size).alias("shards"))
        .where(F.col("shards") > 1)
    )
    shard = F.coalesce(F.pmod(F.xxhash64(node), F.col("shards")), F.lit(0)).alias(
        "shard"
    )
    return (
        lookup_join(bucketed_nodes, oversized_buckets, ["bucket"])
        .groupBy("bucket", "shards", shard)
        .agg(F.collect_list(node).alias("members"))
        .where(F.isnotnull("shards") | (F.size("members") > 1))
        .drop("shards")
    )


def _key_masks(max_distance: int) -> list[int]:
    """Return signed bitmasks; fingerprints within ``max_distance`` match under at least one."""
    num_blocks = max_distance + _KEY_BLOCKS
    if not _KEY_BLOCKS <= num_blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"Expected a distance of 0 to {FINGERPRINT_BITS - _KEY_BLOCKS}, found {max_distance}"
        )
    boundaries = [
        FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)
    ]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    masks = [sum(combination) for combination in combinations(block_masks, _KEY_BLOCKS)]
    return np.array(masks, np.uint64).view(np.int64).tolist()
