"""Cluster-based near-duplicate detection for embeddings (Abbas et al., "SemDeDup", 2023).

Identical vectors are deduplicated first, then spherical k-means assigns each a primary cell. If two
similar vectors have different primary cells, one of them is within half their distance of the cell
boundary. Vectors that close to a boundary are replicated to the neighbouring cell, so no pair is
missed. Oversized cells are split into tiles. Each tile is compared using blocked matrix
multiplication and returns one row per linked vector rather than one per pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import list_lengths, lengths_to_parent_indices
from quayside.llm.components import merge_components, assign_component_ids
from quayside.llm.spherical_kmeans import (
    BLOCK_COSINES,
    fit_centroids,
    find_nearby_cells,
    to_unit_vectors,
)
from quayside.operators.joins import lookup_join
from quayside.sources.storage import materialize, write_scratch

MIN_COSINE = 0.98
CELL_SIZE = 1024

# Approximate maximum number of vectors in one part of a cell. Each tile compares two parts.
PART_SIZE = 2048

_CELL_KEYS = ["scope", "dimensions", "cell"]


def embedding_components(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scope_column: str | None = None,
    min_cosine: float = MIN_COSINE,
    cell_size: int = CELL_SIZE,
    margin_factor: float = 1.0,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns each row's ID, ``n_links``, ``component_id`` and ``kept`` flag. Rows are linked if their
    double-precision cosine similarity is at least ``min_cosine``, their vectors have the same
    dimension and, if ``scope_column`` is set, they share a non-null value in it. The smallest ID in
    a component is its ``component_id``, and that row is kept.

    ``cell_size`` is the target number of distinct vectors per primary cell and scope. Smaller cells
    mean fewer comparisons but more replication.

    A ``margin_factor`` of 1 finds every link. Lower values replicate to fewer cells and miss only
    pairs that differ mostly across a cell boundary, which is rare in high dimensions. Replicas are
    shuffled, so about ``4 / sqrt(dimensions)`` is a good trade-off for high-dimensional vectors.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Duplicate rows link to each other and get the same result. Rows with null IDs link normally, and
    a component containing only such rows has a null ID. Empty input returns no rows.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError(f"Expected a cosine above 0 and up to 1, found {min_cosine}")
    scope = embeddings[scope_column] if scope_column else F.lit(0)
    hashed_df = (
        embeddings.select(embeddings[id_column], embeddings[vector_column], scope)
        .toDF("id", "vector", "scope")
        .withColumn("identity", _vector_hash(F.col("vector"), F.col("scope")))
    )
    nodes_df = write_scratch(
        hashed_df.groupBy("identity")
        .agg(
            F.first("scope").alias("scope"),
            F.first("vector").alias("vector"),
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
        .dropna(subset="identity")
    )
    margin = margin_factor * math.sqrt(2 - 2 * min_cosine) / 2
    centroids = fit_centroids(
        nodes_df, round(cell_size * _effective_scope_count(nodes_df))
    )
    edges_df = materialize(
        _assign_tiles(nodes_df, centroids, margin)
        .groupBy(*_CELL_KEYS, "low", "high")
        .applyInArrow(
            lambda tile: _link_similar_nodes(tile, min_cosine),
            "a bigint, b bigint, links bigint",
        )
    )
    degrees_df = edges_df.groupBy(F.col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    components_df = (
        nodes_df.join(
            assign_component_ids(nodes_df, edges_df).join(degrees_df, "node"),
            "node",
            "left",
        )
        .select(
            "identity",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "first_id").alias("component_id"),
        )
        .where(F.col("n_links") > 0)
    )
    component_id = F.coalesce("component_id", "id")
    return lookup_join(
        hashed_df.select("id", "identity"), components_df, ["identity"]
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _vector_hash(vector: Column, scope: Column) -> Column:
    """Return a 128-bit hash of the vector and its scope, or null if the row cannot be linked."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        scope.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    return F.when(
        is_valid, F.array(F.xxhash64(scope, vector), F.xxhash64(vector, scope))
    )


def _effective_scope_count(nodes: DataFrame) -> float:
    """Return the number of equal-sized scopes that would give as many pairs as the actual ones."""
    size = F.col("count").cast("double")
    return (
        nodes.groupBy("scope").count().agg(F.sum(size) ** 2 / F.sum(size**2)).first()[0]
        or 1.0
    )


def _assign_tiles(nodes: DataFrame, centroids: np.ndarray, margin: float) -> DataFrame:
    """Return one row per node and tile. Tiles are keyed by cell and ``low`` and ``high`` part."""
    broadcast_centroids = nodes.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("array<int>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        return find_nearby_cells(vectors, broadcast_centroids.value, margin)

    assigned_df = nodes.select("node", "copies", "scope", "vector").withColumns(
        {"dimensions": F.size("vector"), "cells": assign_cells("vector")}
    )
    cell_members_df = write_scratch(assigned_df).withColumn("cell", F.explode("cells"))
    is_primary = F.col("cell") == F.col("cells")[0]
    oversized_cells_df = (
        cell_members_df.groupBy(*_CELL_KEYS)
        .agg(
            F.count_if(is_primary).alias("residents"),
            F.count_if(~is_primary).alias("visitors"),
        )
        .where(F.col("residents") + F.col("visitors") > 2 * PART_SIZE)
    )
    num_primary_parts = F.greatest(F.ceil(F.col("residents") / PART_SIZE), F.lit(1))
    num_replica_parts = F.coalesce(F.ceil(F.col("visitors") / PART_SIZE), F.lit(0))
    # Replicas are never compared with each other, so pair replica parts only with primary parts.
    in_replica_part = ~is_primary & (num_replica_parts > 0)
    node_hash = F.xxhash64("node")
    part = F.when(
        in_replica_part, num_primary_parts + F.pmod(node_hash, num_replica_parts)
    )
    num_paired_parts = F.when(in_replica_part, num_primary_parts).otherwise(
        num_primary_parts + num_replica_parts
    )
    return (
        lookup_join(cell_members_df, oversized_cells_df, _CELL_KEYS)
        .withColumn("part", part.otherwise(F.pmod(node_hash, num_primary_parts)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_parts - 1)))
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .drop("residents", "visitors", "other")
    )


def _link_similar_nodes(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked node ``a`` in a tile with its component root ``b`` and its link count.

    A pair is counted in the primary cell of one of its nodes. If each node is replicated to the
    other's primary cell, the lower node ID breaks the tie, so every pair is counted exactly once.
    """
    node_ids, row_counts, part_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "part")
    )
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    unit_vectors = to_unit_vectors(
        tile["vector"].combine_chunks(), tile["dimensions"][0].as_py()
    )
    cells = tile["cells"].combine_chunks()
    primary_cells = pc.list_element(cells, 0).to_numpy()

    degrees = np.zeros(len(node_ids), np.int64)
    roots = np.arange(len(node_ids))
    primary_indices = np.flatnonzero(primary_cells == cell)
    block_size = max(1, BLOCK_COSINES // len(node_ids))
    for start in range(0, len(primary_indices), block_size):
        block = primary_indices[start : start + block_size]
        is_match = unit_vectors[block] @ unit_vectors.T >= min_cosine
        is_match &= ~_cell_membership_mask(cells.take(block), primary_cells) | (
            node_ids[block, None] < node_ids
        )
        if low != high:
            is_match &= part_ids[block, None] != part_ids
        block_rows, neighbours = np.nonzero(is_match)
        np.add.at(degrees, block[block_rows], row_counts[neighbours])
        np.add.at(degrees, neighbours, row_counts[block[block_rows]])
        roots = merge_components(roots, block[block_rows], neighbours)
    is_linked = degrees > 0
    return pa.table(
        {
            "a": node_ids[is_linked],
            "b": node_ids[roots[is_linked]],
            "links": degrees[is_linked],
        }
    )


def _cell_membership_mask(
    cell_lists: pa.ListArray, primary_cells: np.ndarray
) -> np.ndarray:
    """Return a mask where ``[i, j]`` is true if ``cell_lists[i]`` contains ``primary_cells[j]``."""
    unique_cells, cell_indices = np.unique(
        np.append(primary_cells, cell_lists.flatten()), return_inverse=True
    )
    mask = np.zeros((len(cell_lists), len(unique_cells)), bool)
    mask[
        lengths_to_parent_indices(list_lengths(cell_lists)),
        cell_indices[len(primary_cells) :],
    ] = True
    return mask[:, cell_indices[: len(primary_cells)]]
