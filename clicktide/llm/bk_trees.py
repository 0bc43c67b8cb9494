"""BK-trees for finding pairs of 64-bit fingerprints within a Hamming radius.

A node has at most one child per distance. Matches within ``radius`` of a probe can only be in subtrees whose edge
distance is within ``radius`` of the probe's distance to the node, so all other subtrees are pruned.

Using a single tree, or probing every tree, would still be quadratic in the corpus size. Fingerprints are therefore
first bucketed into *shards* by subsets of their bits, so that any two within the radius share at least one shard.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.columns import sum_or_zero
from clicktide.llm.arrays import (
    to_list_array,
    expand_ranges,
    from_list_array,
    counts_to_offsets,
)
from clicktide.llm.components import EDGE_SCHEMA, Edges, build_spanning_forest
from clicktide.llm.documents import stored
from clicktide.llm.grouping import collect_salted_groups
from clicktide.runtime import get_shuffle_partitions

FINGERPRINT_BITS = 64
# Target number of unrelated fingerprints per shard. Shards may be larger when limited by MAX_MASKS.
SHARD_SIZE = 128
MAX_MASKS = 128
TREE_SIZE = 1024
MAX_BROADCAST_BYTES = 4 << 20

_EDGES_PER_NODE = FINGERPRINT_BITS + 1
_VISIT_BATCH_SIZE = 1 << 16
# Estimated size of a stored tree: fixed row overhead and bytes per node.
_TREE_BYTES, _NODE_BYTES = 96, 12


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_bk_trees(nodes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one BK-tree per sequence of distinct fingerprints, processing all trees level by level.

    Return the index of each node's parent within its tree. The first node is the root and its own parent.
    """
    roots = np.repeat(counts_to_offsets(sizes)[:-1], sizes)
    parents = roots.copy()
    pending = np.flatnonzero(roots != np.arange(len(nodes)))
    while len(pending):
        edge_keys = parents[pending] * _EDGES_PER_NODE + _hamming_distance(
            nodes[pending], nodes[parents[pending]]
        )
        _, first_indices, edge_ids = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices][edge_ids]
        has_collision = children != pending
        pending = pending[has_collision]
        parents[pending] = children[has_collision]
    return parents - roots


def search(
    nodes: np.ndarray,
    parents: np.ndarray,
    sizes: np.ndarray,
    probes: np.ndarray,
    probe_counts: np.ndarray,
    radius: int,
) -> Iterator[Edges]:
    """Yield non-identical (probe, node) pairs within ``radius``. Tree ``i`` is searched with ``probe_counts[i]`` probes."""
    roots = counts_to_offsets(sizes)[:-1]
    parents = parents + np.repeat(roots, sizes)
    edge_keys = parents * _EDGES_PER_NODE + _hamming_distance(nodes, nodes[parents])
    children = np.argsort(edge_keys)
    edge_keys = edge_keys[children]
    pending = [(probes, np.repeat(roots, probe_counts))]
    while pending:
        probe_batch, node_indices = pending.pop()
        if len(node_indices) > _VISIT_BATCH_SIZE:
            pending += zip(
                np.array_split(probe_batch, 2), np.array_split(node_indices, 2)
            )
        elif len(node_indices):
            distances = _hamming_distance(probe_batch, nodes[node_indices])
            is_match = (distances > 0) & (distances <= radius)
            yield probe_batch[is_match], nodes[node_indices[is_match]]
            child_starts = np.searchsorted(
                edge_keys,
                node_indices * _EDGES_PER_NODE + np.maximum(distances - radius, 1),
            )
            child_counts = (
                np.searchsorted(
                    edge_keys,
                    node_indices * _EDGES_PER_NODE
                    + np.minimum(distances + radius, FINGERPRINT_BITS),
                    "right",
                )
                - child_starts
            )
            pending.append(
                (
                    np.repeat(probe_batch, child_counts),
                    children[expand_ranges(child_starts, child_counts)],
                )
            )


def shard_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    Bits are assigned to blocks round-robin, and each mask omits ``radius`` blocks. Larger inputs use more, smaller
    blocks, which keeps the shards small without changing the results.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(
            f"the radius must be between 0 and {FINGERPRINT_BITS - 1} bits"
        )
    masks = []
    for block_count in range(radius + 1, FINGERPRINT_BITS + 1):
        blocks = [
            sum(1 << bit for bit in range(first_bit, FINGERPRINT_BITS, block_count))
            for first_bit in range(block_count)
        ]
        candidate_masks = [
            sum(selected_blocks)
            for selected_blocks in combinations(blocks, block_count - radius)
        ]
        if len(candidate_masks) > MAX_MASKS:
            break
        masks = candidate_masks
        if num_fingerprints <= SHARD_SIZE << masks[-1].bit_count():
            break
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_parent_arrays(members: pa.Array) -> pa.Array:
    nodes, sizes = from_list_array(members)
    return to_list_array(build_bk_trees(nodes, sizes).astype(np.int32), sizes)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int,
    tree_size: int = TREE_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``(node, parent)`` edges with the same connected components as the graph of all pairs within ``radius``.

    ``fingerprints`` is a materialized table of distinct ``fingerprint`` values. Skewed shards are split into trees of
    about ``tree_size`` nodes, searched by separate tasks. Trees are broadcast if they total at most
    ``max_broadcast_bytes``, and shuffle-joined to their probes otherwise. Tasks emit a spanning forest, not all pairs.
    """
    shard_cols = ["mask", "bits"]
    masks = F.lit(shard_masks(radius, fingerprints.count())).cast("array<long>")
    sharded = fingerprints.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
    salted_groups = collect_salted_groups(
        sharded, shard_cols, "fingerprint", tree_size
    ).filter(F.size("members") * F.col("parts") > 1)
    forest = stored(
        salted_groups.withColumn(
            "parents", F.arrow_udf(_build_parent_arrays, "array<int>")("members")
        ),
        "trees",
    )

    trees = forest.select(*shard_cols, "part", "members", "parents")
    tree_bytes = forest.agg(
        sum_or_zero(_TREE_BYTES + _NODE_BYTES * F.size("parents"))
    ).first()[0]
    trees = (
        F.broadcast(trees) if tree_bytes <= max_broadcast_bytes else trees.hint("merge")
    )
    parts_to_probe = F.explode(F.sequence(F.lit(0), "part")).alias("part")
    probes = forest.select(
        *shard_cols, parts_to_probe, F.col("members").alias("probes")
    )

    def search_batch(batch: pa.RecordBatch) -> Iterator[Edges]:
        nodes, sizes = from_list_array(batch["members"])
        return search(
            nodes,
            from_list_array(batch["parents"])[0],
            sizes,
            *from_list_array(batch["probes"]),
            radius,
        )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return build_spanning_forest(
            edges for batch in batches for edges in search_batch(batch)
        )

    partitioned_probes = probes.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), *shard_cols, "part"
    )
    return (
        partitioned_probes.join(trees, [*shard_cols, "part"])
        .select("probes", "members", "parents")
        .mapInArrow(find_partition_edges, EDGE_SCHEMA)
    )
