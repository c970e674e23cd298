"""Connected components of a graph with 64-bit integer node IDs.

Edges are a DataFrame with columns ``a`` and ``b``. The graph is contracted with joins until it fits
in a single task (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions", 2018). Near-duplicate groups are almost cliques, so most collapse in one iteration.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.sources.storage import materialize

EDGE_SCHEMA = "a bigint, b bigint"

# Maximum number of edges processed locally in a single task, using about 50 MB of memory.
LINKS_PER_TASK = 500_000


def merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union ``a`` with ``b`` and return each node's new root, the lowest index in its component."""
    roots = roots.copy()
    while (is_unmerged := roots[a] != roots[b]).any():
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def compute_spanning_edges(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Return one edge from each node ``a`` to the smallest node ``b`` in its component.

    ``pairs`` is reduced incrementally, so memory scales with the number of nodes rather than pairs.
    """

    def reduce_edges(chunks: list[np.ndarray]) -> np.ndarray:
        nodes, endpoints = np.unique(np.hstack(chunks), return_inverse=True)
        return np.stack(
            [
                nodes,
                nodes[
                    merge_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
                ],
            ]
        )

    buffer = [np.empty((2, 0), np.int64)]
    num_pending = 0
    for a, b in pairs:
        buffer.append(np.stack([a, b]))
        num_pending += len(a)
        if num_pending > LINKS_PER_TASK:
            buffer, num_pending = [reduce_edges(buffer)], 0
    return pa.record_batch(list(reduce_edges(buffer)), names=["a", "b"])


def connected_components(links: DataFrame, iteration: int = 0) -> DataFrame:
    """Map each ``node`` with an edge to another node to the representative of its ``component``."""
    normalized_df = links.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    links = materialize(normalized_df.where(F.col("a") < F.col("b")).distinct())
    if links.count() <= LINKS_PER_TASK:
        return (
            links.coalesce(1)
            .mapInArrow(_compute_local_components, EDGE_SCHEMA)
            .toDF("node", "component")
        )

    # Label each node with the first node, in a random order, among itself and its neighbours.
    endpoints = F.explode(F.array("a", "b"))
    labels_df = materialize(
        links.withColumn("node", endpoints)
        .withColumn("near", endpoints)
        .groupBy("node")
        .agg(F.min_by("near", F.xxhash64("near", F.lit(iteration))).alias("class"))
    )
    for endpoint in ("a", "b"):
        joined_df = lookup_join(
            links, labels_df.withColumnRenamed("node", endpoint), [endpoint]
        )
        links = joined_df.withColumn(endpoint, F.col("class")).drop("class")
    components_df = connected_components(links, iteration + 1).withColumnRenamed(
        "node", "class"
    )
    component = F.coalesce("component", "class").alias("component")
    return lookup_join(labels_df, components_df, ["class"]).select("node", component)


def assign_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each linked ``node`` the minimum ``first_id`` in its component as ``component_id``."""
    first_ids_df = nodes.select("node", "first_id")
    members_df = materialize(connected_components(links).join(first_ids_df, "node"))
    component_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(members_df, component_ids_df, ["component"]).select(
        "node", "component_id"
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    yield compute_spanning_edges(
        (batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches
    )
