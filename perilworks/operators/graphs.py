"""Graph traversal to arbitrary depth in O(log depth) iterations.

Each iteration is materialized to the shared directory. This keeps query plans small and bounds
recomputation after executor loss. Unlike a recursive query, there is no limit on depth or rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import alias_columns, fill_null, named_struct
from perilworks.operators.relational import join_lookup, union_all
from perilworks.sources.scratch import materialize


def find_reachable_leaves(
    edges: DataFrame, scope: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return reachable (``node``, ``leaf``) pairs with minimum ``depth``, and the nodes on cycles.

    ``edges`` has ``source``, ``target`` and ``is_leaf``, which refers to the target. Each iteration
    contracts an independent set of nodes, adding shortcut edges from their predecessors to their
    successors. The nodes are then restored in reverse order, each inheriting its successors'
    leaves. New pairs of internal nodes therefore arise only where a node between them was
    contracted, and a chain shrinks by a third per iteration.
    """
    key = [*scope, "node"]
    min_depth = F.min("depth").alias("depth")
    edges = edges.withColumn("depth", F.lit(1))
    contractions = []
    self_loops = []
    while True:
        edges = materialize(
            edges.groupBy(*scope, "source", "target", "is_leaf").agg(min_depth)
        )
        is_self_loop = F.col("source") == F.col("target")
        self_loops.append(
            edges.filter(is_self_loop).select(*scope, F.col("source").alias("node"))
        )
        edges = edges.filter(~is_self_loop)
        if edges.filter(~F.col("is_leaf")).isEmpty():
            break
        incoming, outgoing, remaining = _split_edges_for_contraction(
            edges, scope, len(contractions)
        )
        contractions.append((incoming, outgoing))
        shortcuts = join_lookup(
            incoming.withColumnRenamed("depth", "before"), outgoing, key, "inner"
        )
        edges = union_all(
            [remaining, shortcuts.withColumn("depth", F.expr("before + depth"))]
        )

    reachable = edges.select(
        *scope, *alias_columns(node="source", leaf="target", depth="depth")
    )
    for _, outgoing in reversed(contractions):
        target_leaves = reachable.select(
            *scope, *alias_columns(target="node", leaf="leaf", below="depth")
        )
        paths = join_lookup(outgoing, target_leaves, [*scope, "target"]).select(
            *key,
            F.when(F.col("is_leaf"), F.col("target"))
            .otherwise(F.col("leaf"))
            .alias("leaf"),
            (F.col("depth") + fill_null("below", 0)).alias("depth"),
        )
        shortest_paths = (
            paths.dropna(subset="leaf").groupBy(*key, "leaf").agg(min_depth)
        )
        reachable = reachable.unionByName(materialize(shortest_paths))
    return reachable, _find_cycle_nodes(union_all(self_loops), contractions, scope)


def resolve_roots(edges: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Resolve each ``node``'s ``ancestor`` to its root, summing ``weights`` along the path.

    ``edges`` must be acyclic, with one row per non-root node. Each iteration replaces a node's
    ancestor with that ancestor's ancestor (pointer jumping); resolved nodes are not rewritten.
    """
    pending = materialize(edges.select("node", "ancestor", *weights))
    resolved = pending.limit(0)
    while not pending.isEmpty():
        ancestors = pending.unionByName(resolved).select(
            *alias_columns(ancestor="node", next_ancestor="ancestor"),
            *[F.col(name).alias(f"next_{name}") for name in weights],
        )
        updated = materialize(
            pending.join(ancestors, "ancestor", "left").select(
                "node",
                F.coalesce("next_ancestor", "ancestor").alias("ancestor"),
                *[
                    (F.col(name) + fill_null(f"next_{name}", 0)).alias(name)
                    for name in weights
                ],
                F.col("next_ancestor").isNull().alias("at_root"),
            )
        )
        resolved = resolved.unionByName(
            updated.filter(F.col("at_root")).drop("at_root")
        )
        pending = updated.filter(~F.col("at_root")).drop("at_root")
    return resolved


def _split_edges_for_contraction(
    edges: DataFrame, scope: Sequence[str], seed: int
) -> list[DataFrame]:
    """Select nodes to contract and split the edges into incoming, outgoing and remaining.

    A node is selected if it needs fewer shortcut edges than any neighbour; ties are broken by hash.
    """
    internal_edges = edges.filter(~F.col("is_leaf"))
    endpoints = F.array(
        named_struct(node="source", other="target", is_out=F.lit(True)),
        named_struct(node="target", other="source", is_out=F.lit(False)),
    )
    adjacency = internal_edges.select(*scope, F.inline(endpoints))
    shortcut_count = F.count_if("is_out") * F.count_if(~F.col("is_out"))
    cost = named_struct(
        shortcuts=shortcut_count, tie=F.xxhash64(F.lit(seed), "node"), name="node"
    )
    costs = (
        adjacency.groupBy(*scope, "node")
        .agg(cost.alias("cost"))
        .withColumnRenamed("node", "other")
    )
    selected = (
        join_lookup(adjacency, costs, [*scope, "other"], "inner")
        .groupBy(*scope, "node")
        .agg((cost < F.min("cost")).alias("goes"))
    )
    selected = materialize(selected.filter("goes"))
    for endpoint in ("source", "target"):
        edges = join_lookup(
            edges,
            selected.toDF(*scope, endpoint, f"{endpoint}_goes"),
            [*scope, endpoint],
        )
    edges = materialize(edges)
    return [
        edges.filter("target_goes").select(
            *scope, *alias_columns(node="target"), "source", "depth"
        ),
        edges.filter("source_goes").select(
            *scope, *alias_columns(node="source"), "target", "is_leaf", "depth"
        ),
        edges.filter(F.coalesce("source_goes", "target_goes").isNull()),
    ]


def _find_cycle_nodes(
    self_loops: DataFrame,
    contractions: Sequence[tuple[DataFrame, DataFrame]],
    scope: Sequence[str],
) -> DataFrame:
    """Find all nodes on cycles by replaying the contractions in reverse.

    Contraction reduces a cycle to one node with a self-loop, which identifies the cycle. A node
    contracted earlier is on that cycle if it had both a predecessor and a successor on it.
    """
    cycle_nodes = self_loops.withColumn("loop", F.col("node")).distinct()
    for incoming, outgoing in [] if self_loops.isEmpty() else reversed(contractions):
        candidates = [
            edges.join(
                cycle_nodes.withColumnRenamed("node", endpoint), [*scope, endpoint]
            ).select(cycle_nodes.columns)
            for edges, endpoint in ((incoming, "source"), (outgoing, "target"))
        ]
        cycle_nodes = cycle_nodes.unionByName(
            materialize(candidates[0].intersect(candidates[1]))
        )
    return cycle_nodes.drop("loop")
