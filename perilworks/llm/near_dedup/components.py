"""Connected components by iterative contraction, checkpointing each iteration to shared storage."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import alias_columns
from perilworks.llm.batches import Columns, map_batches
from perilworks.llm.workspace import Workspace
from perilworks.operators.graphs import resolve_roots
from perilworks.operators.relational import join_lookup


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the root of ``node_col``; a node not in ``roots`` is its own root."""
    joined = join_lookup(df, roots.toDF(node_col, "_root"), [node_col])
    return joined.withColumn(output_col, F.coalesce("_root", node_col)).drop("_root")


def merge_components(
    roots: DataFrame, edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Merge components connected by ``edges``; return ``node`` and ``root`` for non-root nodes.

    Each iteration hooks every root to its smallest adjacent root. The number of connected roots at
    least halves every two iterations, so both long chains and large clusters converge quickly.
    """
    while True:
        root_edges = with_root(
            with_root(edges, roots, "left", "left"), roots, "right", "right"
        )
        cross_edges = root_edges.filter(F.col("left") != F.col("right")).hint(
            "rebalance"
        )
        edges = workspace.write(
            map_batches(cross_edges, _contract_to_stars, "left bigint, right bigint")
        )
        if edges.isEmpty():
            return roots
        parents = edges.groupBy(F.col("right").alias("node")).agg(
            F.min("left").alias("ancestor")
        )
        root_updates = resolve_roots(parents, []).select(
            *alias_columns(node="node", root="ancestor")
        )
        roots = workspace.write(
            root_updates.unionByName(with_root(roots, root_updates, "root", "root"))
        )


def _contract_to_stars(batch: pa.RecordBatch) -> Columns:
    """Rewrite each component in the batch as a star graph with its smallest node in ``left``."""
    nodes, endpoints = np.unique([batch["left"], batch["right"]], return_inverse=True)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
    has_parent = nodes[parent] != nodes
    return {"left": nodes[parent][has_parent], "right": nodes[has_parent]}
