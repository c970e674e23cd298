"""Vectorized Burkhard-Keller trees (BK-trees) over 64-bit fingerprints.

A node has at most one child per Hamming distance, and that child's entire subtree is at that
distance from the node. If a query is d bits from a node, its neighbours within r bits can therefore
only be in the subtrees keyed d - r to d + r.

The trees in a batch are stored contiguously in one array, each with its root first. Each NumPy step
processes one level of every tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import (
    list_lengths,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)

FINGERPRINT_BITS = 64

# Maximum number of (query, node) pairs processed in one search step.
_FRONTIER = 1 << 16


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between signed 64-bit integers."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def build_trees(shards: pa.ListArray) -> pa.ListArray:
    """Build a BK-tree per list of distinct fingerprints, as parent indices with the root at 0."""
    fingerprints = shards.flatten().to_numpy()
    sizes = list_lengths(shards)
    roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    parents = roots.copy()
    pending = np.flatnonzero(roots != np.arange(len(roots)))
    while len(pending):
        candidate_parents = parents[pending]
        edge_keys = _edge_key(
            candidate_parents,
            hamming_distance(fingerprints[pending], fingerprints[candidate_parents]),
        )
        # The first node with each edge key becomes the child; the rest descend into its subtree.
        _, first_indices, inverse_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices][inverse_indices]
        has_collision = children != pending
        pending = pending[has_collision]
        parents[pending] = children[has_collision]
    return build_list_array((parents - roots).astype(np.int32), sizes)


def search_trees(
    shards: pa.ListArray, parents: pa.ListArray, queries: pa.ListArray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each row's tree for fingerprints within ``radius`` of that row's queries.

    Yields parallel arrays of queries and neighbours. Exact matches are excluded.
    """
    fingerprints = shards.flatten().to_numpy()
    sizes = list_lengths(shards)
    roots = lengths_to_offsets(sizes)[:-1]
    parent_indices = parents.flatten().to_numpy() + np.repeat(roots, sizes)
    edge_keys = _edge_key(
        parent_indices, hamming_distance(fingerprints, fingerprints[parent_indices])
    )
    children = np.argsort(edge_keys)
    edge_keys = edge_keys[children]

    frontiers = [
        (queries.flatten().to_numpy(), np.repeat(roots, list_lengths(queries)))
    ]
    while frontiers:
        query_batch, nodes = frontiers.pop()
        if len(query_batch) > _FRONTIER:
            frontiers.append((query_batch[_FRONTIER:], nodes[_FRONTIER:]))
            query_batch = query_batch[:_FRONTIER]
            nodes = nodes[:_FRONTIER]
        distance = hamming_distance(query_batch, fingerprints[nodes])
        is_match = (distance > 0) & (distance <= radius)
        yield query_batch[is_match], fingerprints[nodes[is_match]]
        starts = np.searchsorted(
            edge_keys, _edge_key(nodes, np.maximum(distance - radius, 1))
        )
        ends = np.searchsorted(
            edge_keys,
            _edge_key(nodes, np.minimum(distance + radius, FINGERPRINT_BITS)),
            "right",
        )
        if (child_counts := ends - starts).any():
            frontiers.append(
                (
                    np.repeat(query_batch, child_counts),
                    children[concat_ranges(starts, child_counts)],
                )
            )


def _edge_key(parent: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Encode each edge as an integer key that sorts by parent, then by distance."""
    return parent * (FINGERPRINT_BITS + 1) + distance
