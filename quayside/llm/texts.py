"""Arrow UDF helpers for text processing, with per-worker and per-word caching."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from quayside.llm.arrays import slice_batches, lengths_to_offsets

# Size limit in bytes for the words in a cache, which allows fewer than a million words.
CACHE_BYTES = 11 * 1024 * 1024

_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N} ]+"

T = TypeVar("T")


def sanitize_text(text: Column) -> Column:
    """Replace null with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_text(
    text: Column,
    return_type: str,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array]],
) -> Column:
    """Map each text to one value with an Arrow UDF, applying ``sanitize_text`` first.

    Each task calls ``mapper_factory`` once and applies the returned function to every batch slice.
    """

    @F.arrow_udf(return_type)
    def map_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for texts in slice_batches(batches):
            yield mapper(texts.cast(pa.string()))
            # Otherwise Arrow retains the largest slice's memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()

    return map_text_udf(sanitize_text(text))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *inputs: Any
) -> Callable[[], T]:
    """Return a getter that lazily evaluates ``factory(*inputs)`` once per Python worker.

    The inputs are broadcast, and a worker caches the result for as long as it holds the broadcast.
    """
    broadcast_state = spark.sparkContext.broadcast({"inputs": inputs})

    def get_or_create() -> T:
        if "result" not in broadcast_state.value:
            broadcast_state.value["result"] = factory(*broadcast_state.value["inputs"])
        return broadcast_state.value["result"]

    return get_or_create


def count_items(
    docs: DataFrame,
    text_column: str,
    item_type: str,
    extract_items: Callable[[pa.Array], pa.Array],
) -> DataFrame:
    """Count the ``occurrences`` of each ``item`` returned by ``extract_items`` across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slice_batches(batch[0].cast(pa.string()) for batch in batches):
            yield pa.RecordBatch.from_struct_array(
                pc.value_counts(extract_items(texts))
            )

    return (
        docs.select(sanitize_text(docs[text_column]).alias("text"))
        .mapInArrow(count_partition, f"values {item_type}, counts bigint")
        .groupBy(F.col("values").alias("item"))
        .agg(F.sum("counts").alias("occurrences"))
    )


def split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
    offsets = lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()].astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, tokens.values.filter(is_nonempty))


def extract_lowercase_words(texts: pa.Array) -> pa.ListArray:
    """Extract lowercase alphanumeric words from each text."""
    return split_on_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_WORD_PATTERN, " ")
    )


class WordCache:
    """Memoizes ``compute``, a vectorized function that returns one value per word.

    Words are looked up by hash and then checked for equality, so a collision causes a recomputation
    but never a wrong value. A full cache evicts the most recently added quarter of its words.
    Frequent words tend to be added early, so they stay cached.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)
        # Sorted index: each entry packs a word's hash (high 32 bits) and position (low 32 bits).
        self._index = np.empty(0, np.uint64)

    def __call__(self, words: pa.Array) -> pa.Array:
        while len(self._words) and self._words.nbytes > self._max_bytes:
            self._keep_first(len(self._words) * 3 // 4)
        encoded = words.dictionary_encode()
        positions = self._remember(encoded.dictionary)
        return self._values.take(positions[encoded.indices.to_numpy()])

    def _remember(self, unique_words: pa.Array) -> np.ndarray:
        """Cache any missing words and return the cache position of every input word."""
        encoded = unique_words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        keys = (
            np.fromiter(map(xxh32_intdigest, encoded), np.uint64, len(unique_words))
            << 32
        )
        positions = np.zeros(len(keys), np.uint32)
        is_new = np.ones(len(keys), bool)
        if len(self._index):
            entries = self._index.take(np.searchsorted(self._index, keys), mode="clip")
            positions = entries.astype(np.uint32)
            hash_matches = np.flatnonzero(entries == keys | positions)
            is_new[hash_matches] = pc.not_equal(
                self._words.take(positions[hash_matches]),
                unique_words.take(hash_matches),
            )

        new_words = unique_words.filter(is_new)
        positions[is_new] = len(self._words) + np.arange(len(new_words))
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        self._index = np.sort(np.append(self._index, (keys | positions)[is_new]))
        return positions

    def _keep_first(self, count: int) -> None:
        self._words, self._values = self._words[:count], self._values[:count]
        self._index = self._index[self._index.astype(np.uint32) < count]
