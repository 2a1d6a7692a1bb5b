"""Generate candidate pairs from LSH buckets, pruning by odd sketch before exact verification."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import alias_columns
from perilworks.llm.batches import Columns, batch_to_columns, list_offsets, map_batches
from perilworks.llm.near_dedup.sketches import SKETCH_BITS, Similarity
from perilworks.operators.relational import join_lookup

TILE_SIDE = 512

_SIGNATURE_COLUMNS = ("n_shingles", "sketch", "bands")


def join_pair_attributes(
    pairs: DataFrame, nodes: DataFrame, *columns: str
) -> DataFrame:
    """Join node ``columns`` to pairs as ``left_*`` and ``right_*``; either key may be skewed."""
    for side in ("right", "left"):
        prefixed_cols = [F.col(name).alias(f"{side}_{name}") for name in columns]
        pairs = join_lookup(
            pairs, nodes.select(F.col("node").alias(side), *prefixed_cols), [side]
        )
    return pairs


def generate_pivot_candidates(
    members: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Pair each bucket's pivot with its other members, producing at most one pair per member."""

    def filter_by_sketch(batch: pa.RecordBatch) -> Columns:
        sizes = (
            batch["left_n_shingles"].to_numpy(),
            batch["right_n_shingles"].to_numpy(),
        )
        sketches = _sketches_to_bitmaps(batch["left_sketch"]), _sketches_to_bitmaps(
            batch["right_sketch"]
        )
        return batch_to_columns(batch.filter(similarity.slack(sizes, sketches) >= 0))

    pairs = members.select(*alias_columns(left="pivot", right="node")).distinct()
    pairs_with_sketches = join_pair_attributes(pairs, nodes, "n_shingles", "sketch")
    return map_batches(
        pairs_with_sketches, filter_by_sketch, "left bigint, right bigint"
    )


def generate_bridge_candidates(
    members: DataFrame, nodes: DataFrame, similarity: Similarity, fanout: int
) -> DataFrame:
    """Generate cross-component pairs in each bucket, keeping the top ``fanout`` per node and tile.

    ``has_more`` flags nodes with additional candidates, which a later call with a larger fanout
    returns unless their components have since merged. Members of a bucket's largest component are
    never compared with each other, so the cost of a large near-duplicate cluster scales with the
    number of nodes outside it. Nodes that share several buckets are paired only in the bucket with
    the smallest key.
    """

    def compare_tiles(batch: pa.RecordBatch) -> Columns:
        flat_members = batch["members"].flatten()
        node, component, size, is_probe, in_largest = (
            flat_members.field(name).to_numpy(zero_copy_only=False)
            for name in ("node", "component", "n_shingles", "is_probe", "is_inside")
        )
        sketch = _sketches_to_bitmaps(flat_members.field("sketch"))
        candidates = []
        bands = (
            flat_members.field("bands")
            .flatten()
            .to_numpy()
            .reshape(len(flat_members), -1)
        )
        tiles = np.split(
            np.arange(len(flat_members)), list_offsets(batch["members"])[1:-1]
        )
        for bucket, tile in zip(batch["bucket"].to_numpy(), tiles):
            targets = tile[~is_probe[tile]]
            for probe in tile[is_probe[tile]]:
                eligible = targets[
                    in_largest[targets] | (component[targets] > component[probe])
                ]
                shares_earlier_bucket = (bands[eligible] == bands[probe]) & (
                    bands[probe] < bucket
                )
                eligible = eligible[~shares_earlier_bucket.any(axis=1)]
                sizes = (size[probe], size[eligible])
                sketches = (sketch[probe], sketch[eligible])
                slack = similarity.slack(sizes, sketches)
                n_matches = np.count_nonzero(slack >= 0)
                top_matches = node[
                    eligible[
                        np.lexsort((node[eligible], -slack))[: min(n_matches, fanout)]
                    ]
                ]
                candidates += [
                    (*sorted((node[probe], other)), n_matches > fanout)
                    for other in top_matches
                ]
        left, right, has_more = np.array(candidates, np.int64).reshape(-1, 3).T
        return {"left": left, "right": right, "has_more": has_more > 0}

    tiled_members = _build_comparison_tiles(
        members, nodes.select("node", *_SIGNATURE_COLUMNS)
    )
    pairs = map_batches(
        tiled_members, compare_tiles, "left bigint, right bigint, has_more boolean"
    )
    return pairs.groupBy("left", "right").agg(F.max("has_more").alias("has_more"))


def _build_comparison_tiles(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Split the comparisons in each multi-component bucket into tiles of bounded size.

    The tiles pair nodes outside the bucket's largest component with all members of the bucket.
    """

    def count_blocks(n_members: Column) -> Column:
        return F.ceil(n_members / TILE_SIDE).cast("int")

    component_sizes = members.groupBy("bucket", "component").count()
    bucket_grids = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        count_blocks(F.sum("count") - F.max("count")).alias("rows"),
        count_blocks(F.sum("count")).alias("columns"),
    )
    df = join_lookup(
        members, bucket_grids.filter(F.col("rows") > 0), ["bucket"], "inner"
    )
    df = df.join(sketches, "node").withColumn(
        "is_inside", F.expr("component = largest")
    )
    probe_flags = F.when(F.col("is_inside"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    n_blocks = F.expr("if(is_probe, rows, columns)")
    n_replicas = F.expr("if(is_probe, columns, rows)")
    replicated = (
        df.withColumn("is_probe", F.explode(probe_flags))
        .withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
    )
    tile_id = F.expr(
        "if(is_probe, block * columns + other, other * bigint(columns) + block)"
    )
    member = F.struct("node", "component", *_SIGNATURE_COLUMNS, "is_probe", "is_inside")
    tiles = replicated.groupBy("bucket", tile_id).agg(
        F.collect_list(member).alias("members")
    )
    return tiles.select("bucket", "members")


def _sketches_to_bitmaps(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(
        -1, SKETCH_BITS // 64
    )
