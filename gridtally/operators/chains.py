"""Traverse directed acyclic graphs of any depth by pointer jumping.

`edges` point from `node` to `next_node` and must not form a cycle. Each iteration doubles the path
length with a self-join, so a chain of n edges takes about log2(n) iterations. Intermediate results
are materialized to shared storage, which truncates the lineage and survives executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from gridtally.scratch import materialize


def traverse_edges(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per path from `start_nodes`, with its destination `node` and length in `steps`.

    A node may have several outgoing edges. The start nodes are included, with 0 steps.
    """
    # Paths from the start nodes and jumps between nodes are extended by the same join, so they
    # share a DataFrame. Only jumps have an `origin`.
    is_jump = isnotnull("origin")
    jumps = edges.select(
        col("node").alias("origin"),
        col("next_node").alias("node"),
        lit(1).alias("steps"),
    )
    paths = jumps.unionByName(
        start_nodes.select("node", lit(0).alias("steps")), allowMissingColumns=True
    )
    while not jumps.isEmpty():
        next_jumps = jumps.toDF("node", "next_node", "more_steps")
        extended_paths = paths.join(next_jumps, "node").select(
            "origin",
            col("next_node").alias("node"),
            (col("steps") + col("more_steps")).alias("steps"),
        )
        paths = materialize(extended_paths.unionByName(paths.filter(~is_jump)))
        jumps = paths.filter(is_jump)
    return paths.select("node", "steps")


def find_terminal_nodes(edges: DataFrame, max_depth: int) -> DataFrame:
    """Return the terminal `end_node` and its distance in `steps` for each node with an outgoing edge.

    Each node must have at most one outgoing edge, and no chain may exceed `max_depth` edges.
    """
    paths = edges.select(
        "node", col("next_node").alias("end_node"), lit(1).alias("steps")
    )
    for _ in range(max(max_depth - 1, 0).bit_length()):
        paths = materialize(paths)
        next_jumps = paths.toDF("end_node", "further_node", "more_steps")
        paths = paths.join(next_jumps, "end_node", "left").select(
            "node",
            coalesce("further_node", "end_node").alias("end_node"),
            (col("steps") + coalesce("more_steps", lit(0))).alias("steps"),
        )
    return paths
