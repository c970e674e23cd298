"""Spherical k-means for partitioning the unit sphere into Voronoi cells."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    list_lengths,
    build_list_array,
    lengths_to_parent_indices,
    concat_ranges,
)
from quayside.sources.storage import write_scratch

# Maximum number of elements in the centroid matrix, which caps the broadcast at 32 MB.
MAX_CENTROID_NUMBERS = 1 << 22

# Maximum number of cosine similarities a task holds in memory at once.
BLOCK_COSINES = 1 << 20


def to_unit_vectors(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """L2-normalise non-zero vectors in float64, then truncate or zero-pad to ``dimensions``."""
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max())))
    matrix[
        lengths_to_parent_indices(lengths),
        concat_ranges(np.zeros_like(lengths), lengths),
    ] = vectors.flatten()
    # Scale by the largest absolute component first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dimensions]


def fit_centroids(
    vectors: DataFrame, cell_size: int, samples_per_cell: int = 64, iterations: int = 4
) -> np.ndarray:
    """Fit unit-length centroids to the ``vector`` column, about one per ``cell_size`` rows.

    Training uses a hash-based sample of about ``samples_per_cell`` vectors per cell. The sample
    stays on the executors, and each iteration collects only the per-cell sums to the driver.
    """
    num_rows, dimensions = vectors.agg(
        F.count("*"), F.mode(F.size("vector"), True)
    ).first()
    if not num_rows:
        return np.ones((1, 1))
    num_cells = min(
        math.ceil(num_rows / cell_size), max(1, MAX_CENTROID_NUMBERS // dimensions)
    )
    sample_key = F.pmod(F.xxhash64("vector"), F.lit(num_rows))
    sample = write_scratch(
        vectors.select("vector").where(sample_key < num_cells * samples_per_cell)
    )
    seeds = (
        sample.distinct()
        .orderBy(sample_key, "vector")
        .limit(num_cells)
        .toArrow()["vector"]
    )
    if not len(seeds):
        return np.ones((1, 1))
    centroids = _normalise_rows(
        to_unit_vectors(seeds.combine_chunks(), dimensions), np.eye(1, dimensions)
    )
    for _ in range(iterations if num_cells > 1 else 0):
        centroids = _normalise_rows(_sum_vectors_by_cell(sample, centroids), centroids)
    return centroids


def find_nearby_cells(
    vectors: pa.ListArray, centroids: np.ndarray, margin: float
) -> pa.ListArray:
    """Return each vector's nearest cell, then cells whose boundary with it is within ``margin``."""
    parts = []
    for block in _iter_vector_blocks(vectors, len(centroids)):
        similarities = to_unit_vectors(block, centroids.shape[1]) @ centroids.T
        row_indices = np.arange(len(block))
        nearest_cells = similarities.argmax(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(2 - 2 * centroids[nearest_cells] @ centroids.T, 0)
        )
        is_nearby = (
            similarities[row_indices, nearest_cells, None] - similarities
            <= margin * centroid_distances + 1e-7
        )
        is_nearby[row_indices, nearest_cells] = False
        num_nearby = is_nearby.sum(axis=1)
        cell_ids = np.insert(
            np.nonzero(is_nearby)[1], np.cumsum(num_nearby) - num_nearby, nearest_cells
        )
        parts.append(build_list_array(cell_ids.astype(np.int32), num_nearby + 1))
    return pa.concat_arrays(parts)


def _iter_vector_blocks(
    vectors: pa.ListArray, num_cells: int
) -> Iterator[pa.ListArray]:
    block_size = max(1, BLOCK_COSINES // max(num_cells, list_lengths(vectors).max()))
    return (
        vectors[start : start + block_size]
        for start in range(0, len(vectors), block_size)
    )


def _sum_vectors_by_cell(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    broadcast_centroids = sample.sparkSession.sparkContext.broadcast(centroids)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(broadcast_centroids.value)
        for batch in batches:
            for block in _iter_vector_blocks(batch["vector"], len(sums)):
                unit_vectors = to_unit_vectors(block, sums.shape[1])
                np.add.at(
                    sums,
                    (unit_vectors @ broadcast_centroids.value.T).argmax(axis=1),
                    unit_vectors,
                )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"entry": nonzero_indices, "total": sums.flat[nonzero_indices]}
        )

    totals = (
        sample.mapInArrow(sum_partition, "entry bigint, total double")
        .groupBy("entry")
        .sum("total")
    )
    flat_indices, values = (column.to_numpy() for column in totals.toArrow().columns)
    broadcast_centroids.unpersist()
    sums = np.zeros_like(centroids)
    sums.flat[flat_indices] = values
    return sums


def _normalise_rows(matrix: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.where(norms > 0, matrix / np.where(norms > 0, norms, 1), fallback)
