"""Helpers for processing Arrow batches within a task in size-bounded slices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

# Intermediate arrays are roughly ten times the size of the input text.
MAX_SLICE_BYTES = 6 * 1024 * 1024

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def slice_batches(
    batches: Iterable[Batch], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[Batch]:
    """Yield slices of at most ``max_bytes`` in row order. An oversized row gets its own slice."""
    for batch in batches:
        midpoint = len(batch) // 2
        if midpoint and batch.nbytes > max_bytes:
            yield from slice_batches([batch[:midpoint], batch[midpoint:]], max_bytes)
        elif len(batch):
            yield batch


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list. Lists must not be null."""
    return np.diff(lists.offsets.to_numpy())


def build_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def split_on_terminator(values: np.ndarray, terminator: int) -> pa.ListArray:
    """Split ``values`` into lists that end at each ``terminator``, dropping the terminators."""
    ends = np.flatnonzero(values == terminator)
    return build_list_array(np.delete(values, ends), np.diff(ends, prepend=-1) - 1)


def merge_lists(lists: pa.ListArray, run_lengths: np.ndarray) -> pa.ListArray:
    """Concatenate each run of consecutive lists into one list."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(run_lengths)), lists.values
    )


def get_string_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 data and the offsets of the strings within it."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from a ``data`` buffer and byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
