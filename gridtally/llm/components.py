"""Connected components by iterative local contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    xxhash64,
)

from gridtally.llm.arrays import splitmix64
from gridtally.scratch import broadcast_if_small, materialize

_EDGES_AT_ONCE = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its component's `root`, given an edge list with two id columns.

    Edges are partitioned by node, with high-degree nodes split across tasks. Each task contracts
    its edges towards the lowest-ranked nodes in a random ordering. When a node is assigned several
    roots, they are linked to form a smaller graph for the next iteration. O(log n) iterations are
    expected for any topology. Each iteration is materialized, so losing an executor reruns only
    that executor's tasks. The choice of root within a component is arbitrary.
    """
    is_not_self_loop = col("node") != col("other")
    edges = materialize(edges.toDF("node", "other").filter(is_not_self_loop).distinct())
    root_mappings = []
    while (size := edges.count()) or not root_mappings:
        roots = materialize(_find_local_roots(edges, size, order=len(root_mappings)))
        root_mappings.append(roots.select("node", array_min("roots").alias("root")))
        root_edges = roots.select(array_min("roots"), explode("roots"))
        edges = root_edges.toDF("node", "other").filter(is_not_self_loop)

    components = root_mappings[0]
    for mapping in root_mappings[1:]:
        root_updates = broadcast_if_small(mapping.toDF("root", "new_root"))
        components = components.join(root_updates, "root", "left").select(
            "node", coalesce("new_root", "root").alias("root")
        )
    return components


def _find_local_roots(edges: DataFrame, size: int, order: int) -> DataFrame:
    """Return each node's local roots: at most one per chunk of edges containing the node."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _EDGES_AT_ONCE:
                yield _contract_edges(pa.Table.from_batches(buffer), order)
                buffer = []
        if buffer:
            yield _contract_edges(pa.Table.from_batches(buffer), order)

    # Use fewer buckets as the graph shrinks, so each one contracts a larger share of it.
    bucket = pmod(xxhash64("node", lit(order)), lit(2 * size // _EDGES_AT_ONCE + 1))
    return (
        edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")
        .withColumn("portion", bucket)
        .hint("rebalance", "portion")
        .drop("portion")
        .sortWithinPartitions("node")
        .mapInArrow(contract_partition, "node long, root long")
        .groupBy("node")
        .agg(collect_set("root").alias("roots"))
    )


def _contract_edges(edges: pa.Table, order: int) -> pa.RecordBatch:
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    _, first_idx, node_idx = np.unique(
        splitmix64(endpoints, order), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_idx]
    parents = np.arange(len(first_idx))
    left, right = node_idx.reshape(2, -1)
    while not np.array_equal(left, right):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        left, right = parents[left], parents[right]
    return pa.record_batch({"node": nodes, "root": nodes[parents]})
