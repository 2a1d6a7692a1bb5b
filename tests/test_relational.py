"""Test relational and graph operators against brute-force results and under data skew."""

import random
from collections import deque

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from perilworks.operators import graphs, relational
from perilworks.sources.scratch import materialize
from tests.support import (
    SMALL_PARTITION_SETTINGS,
    assert_same_rows,
    get_final_plan,
    collect_sorted_tuples,
)


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame where a third of the rows have key 0 and some keys and ranks are null."""
    configure(SMALL_PARTITION_SETTINGS)
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, 0, nullif(id % 997, 5)) AS key",
        "nullif(hash(id) % 50, 7) AS rank",
    )


@pytest.mark.parametrize("within", [[], ["key"]])
def test_distributed_row_number_matches_window_function(skewed, within):
    order_by = [F.desc_nulls_last("rank"), "id"]
    window = Window.partitionBy(within).orderBy(order_by)
    expected_df = skewed.withColumn("n", F.row_number().over(window))
    assert_same_rows(
        relational.with_row_number(skewed, "n", order_by, within), expected_df
    )


def test_join_lookup_uses_skew_join_for_hot_key(skewed):
    counts_df = skewed.groupBy("key").count()
    joined_df = relational.join_lookup(skewed, counts_df, ["key"])
    checksum_df = joined_df.agg(F.sum(F.col("id") * F.col("count")), F.count("count"))
    assert "skew=true" in get_final_plan(checksum_df)
    assert checksum_df.first()[1] == 60_000


def test_first_n_per_key_applies_partial_limit_before_shuffle(skewed):
    first_n_df = relational.get_first_n_per_key(skewed, ["key"], "id", 2)
    assert "Partial" in get_final_plan(first_n_df)
    assert collect_sorted_tuples(first_n_df.filter("key = 0"), "id") == [(0,), (3,)]


def test_first_n_distinct_values_keeps_ties_for_large_n(spark):
    df = spark.range(9_000).selectExpr("0 AS key", "id div 2 AS value")
    first_n_df = relational.get_first_n_per_key(
        df, ["key"], "value", 2_000, distinct=True
    )
    assert collect_sorted_tuples(first_n_df, "value") == [
        (i // 2,) for i in range(4_000)
    ]


def test_optimizer_barrier_prevents_inlining_expression_into_filter(spark):
    df = relational.with_optimizer_barrier(
        spark.range(9), digest=F.sha1(F.col("id").cast("string"))
    )
    assert (
        get_final_plan(df.filter("digest > '5' AND digest < 'c'")).count("sha1(") == 1
    )


def test_null_join_keys_never_match(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    flagged_df = relational.with_match_flag(df, lookup_df, ["key"], "found")
    assert collect_sorted_tuples(flagged_df) == [
        (None, False),
        ("a", True),
        ("b", False),
    ]


EDGE_SCHEMA = "scope int, source int, target int, is_leaf boolean"


def test_reachable_leaves_and_cycles_match_breadth_first_search(spark):
    rng = random.Random(3)
    edges = [(1, rng.randrange(25), rng.randrange(-8, 25)) for _ in range(50)]
    edges += [(2, node, (node + 1) % 20) for node in range(20)] + [
        (2, 7, -1),
        (2, 30, 0),
    ]
    leaves, cyclic_nodes = [], []
    for scope, source in {edge[:2] for edge in edges}:
        depths, queue = {}, deque([(source, 0)])
        while queue:
            node, depth = queue.popleft()
            for target in (
                t for s, n, t in edges if (s, n) == (scope, node) and t not in depths
            ):
                depths[target] = depth + 1
                queue.append((target, depth + 1))
        leaves += [
            (scope, source, leaf, depth) for leaf, depth in depths.items() if leaf < 0
        ]
        cyclic_nodes += [(scope, source)] * (source in depths)
    edges_df = spark.createDataFrame(
        [(*edge, edge[2] < 0) for edge in edges], EDGE_SCHEMA
    )
    leaves_df, cyclic_df = graphs.find_reachable_leaves(edges_df, ["scope"])
    assert (
        collect_sorted_tuples(leaves_df),
        collect_sorted_tuples(cyclic_df.distinct()),
    ) == (sorted(leaves), sorted(cyclic_nodes))


def test_long_single_leaf_chain_does_not_materialize_transitive_closure(
    spark, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    chain_df = spark.createDataFrame(
        [(1, n, n - 1, n == 0) for n in range(5_000)], EDGE_SCHEMA
    )
    leaves_df, cyclic_df = graphs.find_reachable_leaves(chain_df, ["scope"])
    assert (
        collect_sorted_tuples(leaves_df) == [(1, n, -1, n + 1) for n in range(5_000)]
        and cyclic_df.isEmpty()
    )
    paths = [path for df in materialized_dfs for path in df.inputFiles()]
    assert sum(pq.read_metadata(path).num_rows for path in paths) < 10 * 5_000


def test_resolve_roots_handles_long_chains_and_wide_trees(spark):
    parents = {node: node - 1 for node in range(1, 1500)}
    parents |= {node: 700 for node in range(2000, 2500)} | {5001: 5000}

    def find_root(node: int) -> tuple[int, int]:
        depth = 0
        while node in parents:
            node, depth = parents[node], depth + 1
        return node, depth

    edges_df = spark.createDataFrame(list(parents.items()), "node long, ancestor long")
    roots_df = graphs.resolve_roots(edges_df.withColumn("depth", F.lit(1)), ["depth"])
    assert collect_sorted_tuples(roots_df) == [
        (node, *find_root(node)) for node in sorted(parents)
    ]
