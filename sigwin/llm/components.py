"""Connected components using alternating large-star/small-star (Kiveris et al., 2014) and per-partition contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, when

from sigwin.llm.documents import prepare_join_side
from sigwin.runtime import materialize_as_parquet, materialize

EDGES_PER_TASK = 1_000_000


def _compute_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its component. ``edges`` has shape (2, n)."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[left] != parents[right]
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
    is_child = parents != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_child], "parent": nodes[parents[is_child]]}
    )


def _contract_local_components(adjacency: DataFrame, links_per_task: int) -> DataFrame:
    """Replace each chunk of a partition's edges with stars of the same connectivity. The edge count never increases."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_buffer, edge_count = [], 0
        for batch in batches:
            nodes, neighbours = batch.columns
            edge_buffer.append(
                np.stack(
                    [
                        np.repeat(nodes.to_numpy(), neighbours.value_lengths()),
                        neighbours.flatten().to_numpy(),
                    ]
                )
            )
            edge_count += edge_buffer[-1].shape[1]
            if edge_count >= links_per_task:
                yield _compute_star_edges(np.hstack(edge_buffer))
                edge_buffer, edge_count = [], 0
        if edge_buffer:
            yield _compute_star_edges(np.hstack(edge_buffer))

    return materialize(
        adjacency.mapInArrow(contract_partition, "node long, parent long")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("node", "1 AS parents", "0 AS children").union(
        edges.selectExpr("parent", "0", "1")
    )
    return (
        endpoints.groupBy("node")
        .agg((F.sum("parents") + F.max("children")).alias("n"))
        .filter("n > 1")
        .isEmpty()
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return prepare_join_side(
        edges.groupBy("node").agg(F.min("parent").alias("smallest")), 32
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    reparented = edges.join(min_grandparents, "parent", "left").select(
        "node", coalesce("smallest", "parent").alias("parent")
    )
    return materialize_as_parquet(reparented.distinct(), "links")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return edges.join(_get_min_parents(edges), "node").select(
        child.alias("node"), col("smallest").alias("parent")
    )


def connected_components(
    adjacency: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its component. Roots and isolated nodes are omitted.

    ``adjacency`` has two non-null columns: a long node id and an array of its neighbours' ids. A node may appear in
    multiple rows. Each task holds at most about ``links_per_task`` edges in memory. Iterates until convergence.
    """
    edges = _contract_local_components(adjacency, links_per_task)
    num_partitions = max(math.ceil(edges.count() / links_per_task), 1)
    while True:
        edges = _contract_local_components(
            edges.repartition(num_partitions).select("node", array("parent")),
            links_per_task,
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "root")
        edges = _small_star(_large_star(edges))
