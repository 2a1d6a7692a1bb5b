"""Distributed suffix sorting with the DC3 difference cover algorithm (Kärkkäinen and Sanders, 2003).

Uses the difference cover {1, 2} modulo 3. Every step is a range-partitioned sort or a group-by on
the string id, so each task holds only its own partition of the suffixes. Each recursion level
costs two thirds of the previous one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import (
    ColumnOrName,
    alias_columns,
    named_struct,
    collect_sorted_list,
)
from perilworks.llm.ordering import add_dense_rank, add_prefix_sums
from perilworks.llm.workspace import Workspace

# Recursion base case: suffixes are sorted directly when no string has more symbols than this.
_DIRECT_SORT_MAX_LENGTH = 10


def compute_suffix_ranks(
    strings: DataFrame, max_length: int, workspace: Workspace
) -> DataFrame:
    """Return the zero-based global suffix ``ranks`` for each ``string``.

    ``string`` is a unique non-negative id, and ``symbols`` is an array of at most ``max_length``
    non-negative integers. Each string has a unique terminator, so equal suffixes sort by id.
    """
    if max_length <= _DIRECT_SORT_MAX_LENGTH:
        return _sort_directly(strings, max_length, workspace)
    with Workspace(strings.sparkSession) as level_workspace:
        reduced = _rank_sampled_triples(strings, level_workspace)
        with Workspace(strings.sparkSession) as child_workspace:
            sample_ranks = _group_by_original_string(
                compute_suffix_ranks(reduced, (max_length + 1) // 3, child_workspace)
            )
            ranked = level_workspace.write(strings.join(sample_ranks, "string", "left"))
        return _merge_suffix_ranks(ranked, workspace)


def _explode_suffixes(strings: DataFrame) -> DataFrame:
    return strings.select("*", F.posexplode("symbols").alias("place", "symbol"))


def _or_terminator(value: Column) -> Column:
    return F.coalesce(value, F.col("string") + F.lit(-(1 << 63)))


def _symbol_at(offset: int) -> Column:
    return _or_terminator(F.get("symbols", F.col("place") + offset))


def _collect_by_position(
    df: DataFrame, value: ColumnOrName, output_col: str
) -> DataFrame:
    """Collect each string's values into an array ordered by ``place``.

    Repartitions first because map-side aggregation would not reduce the shuffle size.
    """
    by_string = df.select("string", "place", *alias_columns(value=value)).repartition(
        "string"
    )
    return by_string.groupBy("string").agg(
        collect_sorted_list("value", "place").alias(output_col)
    )


def _sort_directly(
    strings: DataFrame, max_length: int, workspace: Workspace
) -> DataFrame:
    keys = {f"symbol_{offset}": _symbol_at(offset) for offset in range(max_length + 1)}
    suffixes = _explode_suffixes(strings).select(
        "string", "place", *alias_columns(one=F.lit(1), **keys)
    )
    return _collect_by_position(
        add_prefix_sums(suffixes, list(keys), workspace, list(keys), rank="one"),
        "rank",
        "ranks",
    )


def _rank_sampled_triples(strings: DataFrame, workspace: Workspace) -> DataFrame:
    """Build two reduced strings per input: the triple ranks at positions 1, 4, 7... and 2, 5, 8..."""
    position = F.col("place")
    triple = {f"symbol_{offset}": _symbol_at(offset) for offset in range(3)}
    sampled = _explode_suffixes(strings).filter(position % 3 > 0)
    reduced_cols = alias_columns(
        string=2 * F.col("string") + position % 3 - 1, place=position
    )
    with Workspace(strings.sparkSession) as sort_workspace:
        triples = sampled.select(*reduced_cols, *alias_columns(**triple))
        ranked_triples = add_dense_rank(
            triples, list(triple), ["string", "place"], "name", sort_workspace
        )
        return workspace.write(_collect_by_position(ranked_triples, "name", "symbols"))


def _group_by_original_string(reduced_ranks: DataFrame) -> DataFrame:
    rank_cols = [
        F.first(F.when(F.col("string") % 2 == parity, F.col("ranks")), True).alias(name)
        for parity, name in enumerate(["ranks_1", "ranks_2"])
    ]
    return reduced_ranks.groupBy(F.expr("string div 2").alias("string")).agg(*rank_cols)


def _sample_rank_at(offset: int) -> Column:
    position = F.col("place") + offset
    ranks = F.when(position % 3 == 1, F.col("ranks_1")).otherwise(F.col("ranks_2"))
    return _or_terminator(F.get(ranks, F.expr(f"int((place + {offset}) div 3)")))


def _merge_suffix_ranks(ranked: DataFrame, workspace: Workspace) -> DataFrame:
    """Rank all suffixes given the relative ranks of the sampled suffixes.

    Comparing an unsampled suffix with a residue-1 suffix takes one symbol and a sample rank, while
    a residue-2 suffix takes two symbols and a sample rank. No single sort key covers both cases, so
    each unsampled suffix is sorted into two lists, one per residue. The final rank is the sum of
    the counts of smaller suffixes.
    """
    position, side = F.col("place"), F.col("side")
    sort_entries = F.array(
        named_struct(
            side=F.lit(1), second=_sample_rank_at(1), third=F.lit(0).cast("bigint")
        ),
        named_struct(side=F.lit(2), second=_symbol_at(1), third=_sample_rank_at(2)),
    )
    is_sampled = position % 3 > 0
    suffix_classes = {
        "rest_1": (side == 1) & ~is_sampled,
        "rest_2": (side == 2) & ~is_sampled,
        "sampled_1": (side == 1) & is_sampled,
        "sampled_2": (side == 2) & is_sampled,
    }
    keys = ["symbol", "second", "third"]
    suffixes = (
        _explode_suffixes(ranked)
        .select(
            "*",
            F.when(is_sampled, _sample_rank_at(0)).alias("own"),
            F.inline(sort_entries),
        )
        .filter(~is_sampled | (position % 3 == side))
        .select("string", "place", "own", "side", *keys)
        .withColumns(
            {
                f"is_{name}": condition.cast("tinyint")
                for name, condition in suffix_classes.items()
            }
        )
    )
    weights = {name: f"is_{name}" for name in suffix_classes}
    # The two lists are counted separately and may interleave, so the most selective key goes first.
    counted = add_prefix_sums(
        suffixes, ["symbol", "side", "second", "third"], workspace, keys, **weights
    )
    smaller_count = F.when(
        side == 1, F.col("rest_1") + F.coalesce("own", "sampled_1")
    ).otherwise(F.coalesce(F.col("own") + F.col("rest_2"), "sampled_2"))

    def count_to_rank(count: Column, index: Column) -> Column:
        """Sum the first two of every four counts, which belong to the same unsampled suffix."""
        return F.when(index % 4 == 0, count + F.col("counts")[index + 1]).when(
            index % 4 > 1, count
        )

    ranks = F.array_compact(F.transform("counts", count_to_rank)).alias("ranks")
    return _collect_by_position(counted, smaller_count, "counts").select(
        "string", ranks
    )
