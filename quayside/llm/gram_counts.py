"""Compute exact corpus-wide n-gram counts and look them up for each text block.

The count table is far too large to broadcast, so it is sharded. Each block sends its distinct
n-grams and their counts to the shards that own them, one message per shard. A shard aggregates all
its messages, then responds to each with the totals. A single shuffle therefore handles both
aggregation and lookup, and responses do not need to repeat the n-grams.

A block sends each n-gram once, regardless of its frequency. N-grams are hash-partitioned evenly
across shards, and each shard streams its messages and keeps only its distinct n-grams in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    slice_batches,
    array_from_buffers,
    list_lengths,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    get_string_buffers,
)

MODELS = ("target", "background")

# Messages from the target corpus have a null block and receive no response.
MESSAGE_SCHEMA = "block bigint, shard bigint, grams binary, counts array<int>"
_RESPONSE_SCHEMA = (
    "block bigint, shard bigint, target array<bigint>, background array<bigint>"
)

# Approximate maximum number of distinct n-grams per shard. Aggregation uses about 100 bytes each.
GRAMS_PER_SHARD = 1_000_000

# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Smallest values whose varint encoding needs two bytes, three bytes, and so on.
_VARINT_THRESHOLDS = np.array([2**bits for bits in range(7, 64, 7)], np.uint64)


def to_ngram_keys(numbers: np.ndarray, width: int) -> np.ndarray:
    """Return one sortable key per n-gram, where each n-gram is ``width`` 64-bit integers."""
    return numbers if width == 1 else numbers.view(f"V{8 * width}")


class BlockNgrams:
    """N-gram counts for one block, built from ``to_ngram_keys`` output including duplicates."""

    def __init__(self, grams: np.ndarray, num_shards: int) -> None:
        self._grams, self._places, self._counts = np.unique(
            grams, return_inverse=True, return_counts=True
        )
        self._width = grams.itemsize // 8
        hashes = np.zeros(len(self._grams), np.uint64)
        for key_column in self._grams.view(np.uint64).reshape(-1, self._width).T:
            hashes = (hashes + key_column) * _HASH_MULTIPLIER
        self._shards = (hashes >> 32).astype(np.int64) % num_shards
        self._order = np.argsort(self._shards, kind="stable")

    def messages(self, block: int | None) -> pa.RecordBatch:
        """Build one message row for each shard that owns any of this block's n-grams."""
        shard_ids, sizes = np.unique(self._shards, return_counts=True)
        keys = self._grams[self._order].view(np.uint64).reshape(-1, self._width)
        return pa.record_batch(
            {
                "block": pa.repeat(pa.scalar(block, pa.int64()), len(shard_ids)),
                "shard": shard_ids,
                "grams": _encode_ngrams(keys, sizes),
                "counts": build_list_array(
                    self._counts[self._order].astype(np.int32), sizes
                ),
            }
        )

    def totals(self, responses: pa.Table, model: str) -> np.ndarray:
        """Return the model's corpus count of each n-gram, in input order, given all responses."""
        counts_by_shard = (
            responses[model]
            .combine_chunks()
            .take(np.argsort(responses["shard"].to_numpy()))
        )
        totals = np.empty(len(self._grams), np.int64)
        totals[self._order] = counts_by_shard.flatten().to_numpy()
        return totals[self._places]


def lookup_ngram_counts(messages: DataFrame, num_partitions: int) -> DataFrame:
    """Return the ``target`` and ``background`` n-gram counts for each message from a block."""
    # Emit each block message twice: an even turn to aggregate it, then an odd turn to respond.
    turns = F.sequence(
        2 * F.col("shard"), 2 * F.col("shard") + F.isnotnull("block").cast("int")
    )
    return (
        messages.repartition(num_partitions, "shard")
        .withColumn("turn", F.explode(turns))
        .sortWithinPartitions("turn")
        .mapInArrow(_process_shard_messages, _RESPONSE_SCHEMA)
    )


class _ShardCounts:
    """Running counts for one shard, as chunks of (n-grams, target counts, background counts)."""

    def __init__(self) -> None:
        self._parts: list[tuple[np.ndarray, ...]] = []
        self._waiting = 0

    def count(self, messages: pa.RecordBatch) -> None:
        ngrams = _decode_ngrams(messages)
        counts = messages["counts"].flatten().to_numpy()
        is_target = np.repeat(
            messages["block"].is_null(), list_lengths(messages["counts"])
        )
        self._parts.append((ngrams, counts * is_target, counts * ~is_target))
        self._waiting += len(ngrams)
        if self._waiting > GRAMS_PER_SHARD:
            self._add_up()

    def answer(self, messages: pa.RecordBatch) -> pa.RecordBatch:
        if self._waiting:
            self._add_up()
        ngrams, *totals = self._parts[0]
        indices = np.searchsorted(ngrams, _decode_ngrams(messages))
        count_arrays = (
            build_list_array(counts[indices], list_lengths(messages["counts"]))
            for counts in totals
        )
        columns = [messages["block"], messages["shard"], *count_arrays]
        return pa.record_batch(columns, names=["block", "shard", *MODELS])

    def _add_up(self) -> None:
        ngrams, *counts = map(np.concatenate, zip(*self._parts, strict=True))
        unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
        totals = (
            np.bincount(inverse_indices, column).astype(np.int64) for column in counts
        )
        self._parts, self._waiting = [(unique_ngrams, *totals)], 0


def _encode_ngrams(numbers: np.ndarray, run_lengths: np.ndarray) -> pa.Array:
    """Delta-encode each run of n-grams as varints. Runs are sorted, so the deltas are small.

    Deltas wrap around at 2^64. Each byte holds seven data bits and a continuation bit.
    """
    run_offsets = lengths_to_offsets(run_lengths)
    deltas = numbers - np.roll(numbers, 1, axis=0)
    deltas[run_offsets[:-1]] = numbers[run_offsets[:-1]]
    byte_lengths = 1 + np.searchsorted(_VARINT_THRESHOLDS, deltas.ravel(), side="right")
    data = (
        np.repeat(deltas.ravel(), byte_lengths) >> _varint_shifts(byte_lengths)
    ).astype(np.uint8) | 0x80
    byte_offsets = lengths_to_offsets(byte_lengths)
    data[byte_offsets[1:] - 1] &= 0x7F
    return array_from_buffers(
        data, byte_offsets[run_offsets * numbers.shape[1]], pa.binary()
    )


def _decode_ngrams(messages: pa.RecordBatch) -> np.ndarray:
    """Decode the ``_encode_ngrams`` payloads of all messages into one array of n-gram keys."""
    data, _ = get_string_buffers(messages["grams"].cast(pa.binary()))
    run_lengths = list_lengths(messages["counts"])
    byte_lengths = np.diff(np.flatnonzero(data < 0x80), prepend=-1)
    bits = (data & 0x7F) << _varint_shifts(byte_lengths)
    deltas = np.add.reduceat(bits, lengths_to_offsets(byte_lengths)[:-1]).reshape(
        run_lengths.sum(), -1
    )
    prefix_sums = np.cumsum(deltas, axis=0)
    run_bases = np.repeat(
        (prefix_sums - deltas)[lengths_to_offsets(run_lengths)[:-1]],
        run_lengths,
        axis=0,
    )
    return to_ngram_keys((prefix_sums - run_bases).ravel(), deltas.shape[1])


def _varint_shifts(byte_lengths: np.ndarray) -> np.ndarray:
    return 7 * concat_ranges(np.zeros_like(byte_lengths), byte_lengths).view(np.uint64)


def _process_shard_messages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, shard_batches in groupby(
        _split_by_turn(batches), lambda batch: batch["shard"][0].as_py()
    ):
        shard_counts = _ShardCounts()
        for batch in shard_batches:
            if batch["turn"][0].as_py() % 2:
                yield shard_counts.answer(batch)
            else:
                shard_counts.count(batch)
        pa.default_memory_pool().release_unused()


def _split_by_turn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into size-bounded slices that each contain a single ``turn`` value."""
    for batch in slice_batches(batches):
        boundaries = np.flatnonzero(np.diff(batch["turn"].to_numpy())) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )
