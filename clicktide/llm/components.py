"""Distributed union-find over edges between 64-bit integer node IDs."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm.documents import stored

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 500_000

Edges = tuple[np.ndarray, np.ndarray]


def _union_find(edge_batches: list[Edges]) -> Edges:
    """Run union-find in memory, returning each non-root node and its root, the smallest node in its component."""
    nodes, endpoints = np.unique(
        np.concatenate([np.stack(edges) for edges in edge_batches], axis=1),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parents != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parents[is_non_root]]


def build_spanning_forest(
    edge_batches: Iterable[Edges], max_edges: int = EDGES_PER_TASK
) -> Iterator[pa.RecordBatch]:
    """Reduce a task's edges to a forest with the same connectivity, buffering about ``max_edges`` edges at a time."""
    buffer, edge_count = [], 0
    for edges in edge_batches:
        if len(edges[0]):
            buffer.append(edges)
            edge_count += len(edges[0])
        if edge_count >= max_edges:
            forest = _union_find(buffer)
            buffer, edge_count = [forest], len(forest[0])
            if edge_count >= max_edges // 2:
                yield pa.record_batch(list(forest), ["node", "parent"])
                buffer, edge_count = [], 0
    if buffer:
        yield pa.record_batch(list(_union_find(buffer)), ["node", "parent"])


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce ``(node, parent)`` edges to one per node, pointing to the smallest node in its connected component.

    These root nodes have no row. Each iteration first runs union-find within partitions, leaving about one edge per
    node per task regardless of its degree. It then merges each node's parents and halves every path by pointer
    jumping. The number of iterations until convergence is logarithmic in the length of the longest path.
    """

    def reduce_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_batches = (
            (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
        )
        return build_spanning_forest(edge_batches, links_per_task)

    is_min_parent = F.col("parent") == F.col("least")
    edges = stored(edges, "links")
    while True:
        num_partitions = max(1, math.ceil(edges.count() / links_per_task))
        reduced_edges = (
            edges.select("node", "parent")
            .coalesce(num_partitions)
            .mapInArrow(reduce_partition_edges, EDGE_SCHEMA)
        )
        distinct_edges = reduced_edges.repartition("node").distinct()
        forest = stored(
            distinct_edges.withColumn(
                "least", F.min("parent").over(Window.partitionBy("node"))
            ),
            "forest",
        )
        grandparents = forest.filter(is_min_parent).select(
            F.col("node").alias("parent"), F.col("least").alias("grandparent")
        )
        compressed_edges = forest.join(grandparents, "parent", "left").select(
            F.when(is_min_parent, F.col("node"))
            .otherwise(F.col("least"))
            .alias("node"),
            F.coalesce("grandparent", "parent").alias("parent"),
            (~is_min_parent | F.col("grandparent").isNotNull()).alias("changed"),
        )
        edges = stored(compressed_edges, "links")
        if edges.filter("changed").isEmpty():
            return edges.drop("changed")


def with_component_root(
    df: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    """Add a ``root`` column holding the smallest node connected to ``node_col`` in ``components``."""
    roots = components.select(
        F.col("node").alias(node_col), F.col("parent").alias("root")
    )
    return df.join(roots, node_col, "left").withColumn(
        "root", F.coalesce("root", node_col)
    )
