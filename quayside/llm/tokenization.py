"""Text tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from quayside.llm.arrays import (
    slice_batches,
    array_from_buffers,
    list_lengths,
    merge_lists,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_on_terminator,
)
from quayside.llm.texts import (
    WordCache,
    map_text,
    cache_per_worker,
    split_on_whitespace,
)

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Limit the input per call: the tokenizer uses on the order of 100 bytes of memory per input byte.
_BYTES_PER_CALL = 64 * 1024

# Words are encoded in batches of this size. A rare separator marks the end of each word's ids.
_WORDS_PER_CALL = 200
_WORD_SEPARATOR = " ^ "

_SPACING_PROBE = " One\ttwo's,\n3\x0bfour\x0cfünf\r\nsix  . seven "
_EMPTY_LIST_ARRAY = pa.array([], pa.list_(pa.int32()))


def tokenize_into_windows(
    spark: SparkSession,
    text: Column,
    tokenizer_file: str,
    eos_id: int,
    window_size: int,
) -> Column:
    """Tokenize the full text, append ``eos_id`` and split into windows of ``window_size`` ids.

    Each window is a binary string, and the last one holds the remainder. No other special tokens
    are added. Null text is treated as empty.
    """
    get_encoder = cache_per_worker(
        spark, TextEncoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        return _split_into_windows(get_encoder().encode(texts), eos_id, window_size)

    return map_text(text, "array<binary>", lambda: tokenize_batch)


class TextEncoder:
    """Encodes texts as token ids using the tokenizer serialized in ``tokenizer_json``.

    If the tokenizer splits on whitespace and discards it, token ids are cached per distinct word.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Disable tokenizer parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probes = [_WORD_SEPARATOR, _SPACING_PROBE, *_SPACING_PROBE.split()]
        self._word_end, full_text_ids, *per_word_ids = self._ids(probes)
        can_cache_words = (
            full_text_ids == list(chain(*per_word_ids)) and len(self._word_end) == 1
        )
        self._cache = WordCache(self._encode_words) if can_cache_words else None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._cache is None:
            return self._encode_each(texts)
        words = split_on_whitespace(texts)
        return merge_lists(self._cache(words.flatten()), list_lengths(words))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        parts = [_EMPTY_LIST_ARRAY]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            (ids,) = self._ids(
                [
                    _WORD_SEPARATOR.join(batch.to_numpy(zero_copy_only=False))
                    + _WORD_SEPARATOR
                ]
            )
            per_word_ids = split_on_terminator(np.array(ids, np.int32), *self._word_end)
            # A word containing the separator causes extra splits; fall back to per-word encoding.
            parts.append(
                per_word_ids
                if len(per_word_ids) == len(batch)
                else self._encode_each(batch)
            )
        return pa.concat_arrays(parts)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        id_batches = (
            self._ids(batch.to_pylist())
            for batch in slice_batches([texts], _BYTES_PER_CALL)
        )
        return pa.concat_arrays(
            [
                _EMPTY_LIST_ARRAY,
                *(pa.array(ids, _EMPTY_LIST_ARRAY.type) for ids in id_batches),
            ]
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _split_into_windows(
    tokenized_docs: pa.ListArray, eos_id: int, window_size: int
) -> pa.ListArray:
    lengths = list_lengths(tokenized_docs)
    ids = np.insert(
        tokenized_docs.flatten().to_numpy(), np.cumsum(lengths), eos_id
    ).astype(ID_TYPE)
    num_windows = lengths // window_size + 1
    doc_starts = np.repeat(lengths_to_offsets(lengths + 1)[:-1], num_windows)
    offsets = np.append(
        doc_starts
        + window_size * concat_ranges(np.zeros_like(num_windows), num_windows),
        len(ids),
    )
    return build_list_array(
        array_from_buffers(ids, offsets * ID_TYPE.itemsize, pa.binary()), num_windows
    )
