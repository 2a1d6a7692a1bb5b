"""Near-duplicate detection and deduplication with MinHash LSH.

Texts with identical shingle sets collapse into one node. Nodes that share a MinHash band become
candidate pairs. Odd sketches filter out most false positives, and the remaining pairs are verified
with exact Jaccard similarity. Each bucket's members are first compared with a single pivot, which
resolves most buckets in linear time. If a bucket still has several components, further rounds check
the pairs between them until no unchecked pair remains.

Texts are split into words on ASCII whitespace, with A-Z lowercased. A text with fewer words than
the shingle size has one shingle. A null or blank text has no shingles and never matches. Long texts
are not truncated.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import alias_columns
from perilworks.llm.batches import (
    Columns,
    batch_to_columns,
    hash_words,
    list_offsets,
    map_batches,
    split_words,
)
from perilworks.llm.bloom import build_bloom_filter
from perilworks.llm.corpus import text_or_empty, row_as_struct
from perilworks.llm.near_dedup.candidates import (
    generate_bridge_candidates,
    generate_pivot_candidates,
    join_pair_attributes,
)
from perilworks.llm.near_dedup.components import merge_components, with_root
from perilworks.llm.near_dedup.sketches import (
    Similarity,
    band_keys,
    odd_sketch,
    set_digest,
)
from perilworks.llm.workspace import Workspace
from perilworks.operators.relational import join_lookup

FANOUT = 32

_ROW_KEY = ["doc_id", "text_hash"]


def find_near_copies(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all of
    those ids are null. Duplicate rows get the same result. Other columns are ignored, and empty
    input produces empty output.
    """
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return _find_connected_components(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_copies(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per near-duplicate group, preserving all columns.

    Rows without words are always kept. A Bloom filter lets most other unique rows skip the shuffle.
    """
    duplicates = (
        _find_connected_components(docs, similarity)
        .dropna(subset="group")
        .drop("n_shingles")
        .distinct()
    )
    duplicates = Workspace(docs.sparkSession).write(duplicates)
    keyed_df = docs.select(
        row_as_struct(), "doc_id", F.xxhash64("text").alias("text_hash")
    )
    is_candidate = build_bloom_filter(duplicates, F.col("text_hash")).may_contain(
        F.col("text_hash")
    )
    candidates = join_lookup(keyed_df.filter(is_candidate), duplicates, _ROW_KEY)
    candidates = Workspace(docs.sparkSession).write(
        candidates.filter(
            F.isnull("group") | F.col("doc_id").eqNullSafe(F.col("component_id"))
        )
    )
    representatives = (
        candidates.dropna(subset="group").dropDuplicates(["group"]).select("row")
    )
    singletons = keyed_df.filter(~is_candidate).unionByName(
        candidates.filter(F.isnull("group")), True
    )
    return singletons.select("row").union(representatives).select("row.*")


def _find_connected_components(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``component_id`` and ``group`` (null for singletons)."""
    texts = docs.select(
        "doc_id", *alias_columns(text_hash=F.xxhash64("text"), text=text_or_empty())
    )
    output_workspace = Workspace(docs.sparkSession)
    with Workspace(docs.sparkSession) as workspace:
        signatures = workspace.write(_compute_signatures(texts, similarity))
        distinct_signatures = signatures.filter(F.col("n_shingles") > 0).dropDuplicates(
            ["set_id"]
        )
        node_signatures = workspace.write(
            distinct_signatures.withColumn("node", F.monotonically_increasing_id())
        )
        members = _get_bucket_members(node_signatures, workspace)
        nodes = _join_candidate_texts(node_signatures, members, texts, workspace)
        roots = _connect_similar_nodes(members, nodes, similarity, workspace)
        groups = with_root(
            node_signatures.select("set_id", "node"), roots, "node", "group"
        ).drop("node")
        labelled_df = join_lookup(
            signatures.select(*_ROW_KEY, "n_shingles", "set_id"), groups, ["set_id"]
        )
        labelled_df = output_workspace.write(labelled_df.drop("set_id"))
    by_group = labelled_df.dropna(subset="group").groupBy("group")
    duplicate_groups = by_group.agg(
        *alias_columns(smallest=F.min("doc_id"), size=F.count("*"))
    ).filter("size > 1")
    in_group = F.col("size").isNotNull()
    return join_lookup(labelled_df, duplicate_groups, ["group"]).select(
        *_ROW_KEY,
        "n_shingles",
        F.when(in_group, F.col("smallest"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(in_group, F.col("group")).alias("group"),
    )


def _compute_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    rows_per_band = similarity.band_rows

    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        words = split_words(pc.ascii_lower(batch["text"]))
        hashes_by_text = np.split(
            hash_words(words.flatten()), list_offsets(words)[1:-1]
        )
        shingle_sets = [similarity.shingle_hashes(hashes) for hashes in hashes_by_text]
        return batch_to_columns(batch) | {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "set_id": [set_digest(shingles) for shingles in shingle_sets],
            "bands": [band_keys(shingles, rows_per_band) for shingles in shingle_sets],
            "sketch": [odd_sketch(shingles) for shingles in shingle_sets],
        }

    schema = "n_shingles bigint, set_id binary, bands array<bigint>, sketch binary"
    return map_batches(
        texts, compute_batch_signatures, f"doc_id bigint, text_hash bigint, {schema}"
    )


def _get_bucket_members(node_signatures: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``bucket``, ``pivot`` (its smallest node) and ``node`` for each non-pivot member."""
    banded = node_signatures.select("node", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        *alias_columns(pivot=F.min("node"), size=F.count("*"))
    )
    shared_buckets = workspace.write(buckets.filter("size > 1").drop("size"))
    return workspace.write(
        join_lookup(banded, shared_buckets, ["bucket"], "inner").filter("node != pivot")
    )


def _join_candidate_texts(
    node_signatures: DataFrame,
    members: DataFrame,
    texts: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Join one text to each candidate node. A Bloom filter avoids shuffling most other texts."""
    candidate_ids = members.select(
        F.explode(F.array("pivot", "node")).alias("node")
    ).distinct()
    nodes = workspace.write(node_signatures.drop("set_id").join(candidate_ids, "node"))
    may_be_candidate = build_bloom_filter(nodes, F.col("text_hash")).may_contain(
        F.col("text_hash")
    )
    candidate_texts = texts.filter(may_be_candidate).dropDuplicates(_ROW_KEY)
    utf8_texts = candidate_texts.withColumn("text", F.col("text").cast("binary"))
    return workspace.write(
        join_lookup(utf8_texts, nodes, _ROW_KEY, "inner").drop(*_ROW_KEY)
    )


def _connect_similar_nodes(
    members: DataFrame, nodes: DataFrame, similarity: Similarity, workspace: Workspace
) -> DataFrame:
    """Merge similar nodes into components and return the ``node`` to ``root`` mapping.

    Iterates until every pair in a bucket is either connected or ruled out.
    """

    def verify_pairs(batch: pa.RecordBatch) -> Columns:
        texts = batch["left_text"].to_pylist(), batch["right_text"].to_pylist()
        return batch_to_columns(batch.filter(list(map(similarity.holds, *texts))))

    def add_verified_edges(roots: DataFrame, pairs: DataFrame) -> DataFrame:
        with_texts = join_pair_attributes(pairs.select("left", "right"), nodes, "text")
        edges = workspace.write(
            map_batches(with_texts, verify_pairs, "left bigint, right bigint")
        )
        return merge_components(roots, edges, workspace)

    checked_pairs = workspace.write(
        generate_pivot_candidates(members, nodes, similarity)
    )
    roots, fanout = (
        add_verified_edges(checked_pairs.toDF("node", "root").limit(0), checked_pairs),
        FANOUT,
    )
    while True:
        labelled = workspace.write(
            with_root(members.drop("pivot"), roots, "node", "component")
        )
        pairs = workspace.write(
            generate_bridge_candidates(labelled, nodes, similarity, fanout)
        )
        has_more = pairs.agg(F.max("has_more")).first()[0]
        if has_more is not None:
            roots = add_verified_edges(
                roots, pairs.join(checked_pairs, ["left", "right"], "anti")
            )
        if not has_more:
            return roots
        checked_pairs = checked_pairs.union(pairs.drop("has_more"))
        fanout = fanout * FANOUT
