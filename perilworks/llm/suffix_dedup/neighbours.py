"""Find repeated windows using the longest common prefix (LCP) of adjacent sorted suffixes.

A window equals its neighbour's if their ``leads`` hashes match and it ends within the common
phrases. A window that shares only its core with a neighbour lies on the edge of a match, and is
compared byte by byte with the other edge windows. No duplicates are missed: suffixes with the same
core are contiguous, so between two equal windows either all neighbours are equal or both sides
reach such an edge.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perilworks.functions.columns import is_true, alias_columns, collect_sorted_list
from perilworks.llm.batches import (
    Batches,
    Columns,
    batch_to_columns,
    list_offsets,
    map_partitions,
    positions_within_runs,
)
from perilworks.llm.suffix_dedup.phrases import PhraseParser
from perilworks.llm.workspace import Workspace
from perilworks.operators.relational import join_lookup, semi_join, union_all

ROW_KEY = ["doc_id", "text_hash"]
# Skew threshold: edges with the same first phrase go to one task unless their count exceeds this.
MAX_EDGES_PER_PHRASE = 4096

_SPAN_SCHEMA = "doc_id bigint, text_hash int, start bigint, end bigint"
_SPAN_COLUMNS = [*ROW_KEY, "start", "end"]
_BLOCK_SIZE = 1024


def compute_repeated_spans(
    matched_segments: DataFrame,
    periodic_parts: DataFrame,
    parser: PhraseParser,
    workspace: Workspace,
) -> DataFrame:
    """Return possibly overlapping spans that together cover exactly the repeated windows."""
    classified = workspace.write(_classify_windows(matched_segments, parser))
    candidates = [
        classified.filter(F.isnotnull("phrase")),
        periodic_parts.withColumnRenamed("offset", "start"),
    ]
    edges = union_all(
        df.select("phrase", *ROW_KEY, "start", "data") for df in candidates
    )
    counts = edges.groupBy("phrase").count()
    skewed_phrases = workspace.write(
        counts.filter(F.col("count") > MAX_EDGES_PER_PHRASE).select("phrase")
    )
    return union_all(
        [
            classified.filter(F.isnull("phrase")).select(_SPAN_COLUMNS),
            _compare_by_phrase(
                join_lookup(edges, skewed_phrases, ["phrase"], "anti"), parser.window
            ),
            _compare_by_window(
                semi_join(edges, skewed_phrases, "phrase"), parser.window
            ),
        ]
    )


def compare_adjacent_suffixes(segments: DataFrame, ranks: DataFrame) -> DataFrame:
    """Compare each suffix with its two neighbours and return a ``matches`` array per ``string``.

    For each anchor the segment owns and each neighbour, ``matches`` holds the LCP length in phrases
    and whether the leads are equal. The sorted suffixes are partitioned into blocks, each of which
    also includes the adjacent suffix on either side.
    """
    position = F.col("place")
    block_ids = F.expr(
        f"sequence((rank - 1) div {_BLOCK_SIZE}, (rank + 1) div {_BLOCK_SIZE})"
    )
    prefix = F.slice("symbols", position + 1, F.col("depths")[position].cast("int"))
    suffixes = (
        segments.join(ranks, "string")
        .select("*", F.posexplode("ranks").alias("place", "rank"))
        .select(
            "string",
            "place",
            "rank",
            *alias_columns(lead=F.get("leads", position), prefix=prefix),
        )
        .withColumn("block", F.explode(block_ids))
    )
    window_spec = Window.partitionBy("block").orderBy("rank")
    sides = {"before": F.lag, "after": F.lead}
    with_neighbours = suffixes.withColumns(
        {
            f"{name}_{side}": shift(name).over(window_spec)
            for side, shift in sides.items()
            for name in ("lead", "prefix")
        }
    )
    match = F.array(*chain.from_iterable(map(_compare_with_neighbour, sides))).alias(
        "match"
    )
    owned_suffixes = with_neighbours.filter(
        F.expr(f"block = rank div {_BLOCK_SIZE} AND lead IS NOT NULL")
    )
    by_string = (
        owned_suffixes.select("string", "place", match)
        .repartition("string")
        .groupBy("string")
    )
    return by_string.agg(
        F.flatten(collect_sorted_list("match", "place")).alias("matches")
    )


def _compare_with_neighbour(side: str) -> tuple[Column, Column]:
    is_equal = F.zip_with(
        "prefix", f"prefix_{side}", lambda left, right: left.eqNullSafe(right)
    )
    lcp_length = F.coalesce(
        F.array_position(F.array_append(is_equal, False), False) - 1, F.lit(0)
    )
    return lcp_length.cast("int"), is_true(F.col("lead") == F.col(f"lead_{side}")).cast(
        "int"
    )


def _classify_windows(segments: DataFrame, parser: PhraseParser) -> DataFrame:
    """Return spans of confirmed repeats and edge windows. Only edges have ``phrase`` and ``data``."""
    tail_length = parser.window - 1

    def classify_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            segment, phrase, (repeat_start, repeat_end), (edge_start, edge_end) = (
                _window_ranges(batch, parser)
            )
            is_repeat = repeat_start < repeat_end
            is_edge = edge_start < edge_end
            # Merge consecutive anchors into one span when their confirmed repeats are contiguous.
            continues_span = (
                (np.diff(segment) == 0)
                & (repeat_end[:-1] == repeat_start[1:])
                & is_repeat[1:]
            )
            is_first = is_repeat & np.append(True, ~continues_span)
            is_last = is_repeat & np.append(~continues_span, True)
            null_cols = dict.fromkeys(["phrase", "data"], [None] * is_first.sum())
            yield _build_span_columns(
                batch,
                segment[is_first],
                repeat_start[is_first],
                repeat_end[is_last] + tail_length,
            ) | null_cols

            edges = (
                segment[is_edge],
                edge_start[is_edge],
                edge_end[is_edge] + tail_length,
            )
            texts = batch["data"].to_pylist()
            data = [
                texts[row][start:end]
                for row, start, end in np.transpose(edges).tolist()
            ]
            yield _build_span_columns(batch, *edges) | {
                "phrase": phrase[is_edge],
                "data": data,
            }

    projected = segments.drop("string", "phrase", "leads", "depths")
    return map_partitions(
        projected, classify_partition, f"{_SPAN_SCHEMA}, phrase bigint, data binary"
    )


def _window_ranges(segments: pa.RecordBatch, parser: PhraseParser) -> tuple:
    """Return each owned anchor's segment, phrase, and start ranges of repeated and edge windows."""
    lcp_length, same_lead = segments["matches"].flatten().to_numpy().reshape(-1, 2, 2).T
    anchor_counts = np.diff(list_offsets(segments["matches"])) // 4
    segment = np.repeat(np.arange(len(anchor_counts)), anchor_counts)
    anchor = positions_within_runs(anchor_counts)

    def get_at_offset(name: str, offset: np.ndarray | int) -> np.ndarray:
        lists = segments[name]
        return lists.flatten().to_numpy()[
            list_offsets(lists)[segment] + anchor + offset
        ]

    start = get_at_offset("since", 0)
    end = get_at_offset("since", 1)
    shared_core_end = np.minimum(
        end, get_at_offset("since", lcp_length + 1) - parser.reach
    )
    match_end = np.minimum(
        end, get_at_offset("ends", lcp_length - 1) - parser.window + 1
    )
    repeat_end = np.maximum(start, match_end * (same_lead * lcp_length > 0))
    is_edge = repeat_end < shared_core_end
    edge_start = np.where(is_edge, repeat_end, end).min(axis=0)
    edge_end = np.where(is_edge, shared_core_end, start).max(axis=0)
    return (
        segment,
        get_at_offset("symbols", 0),
        (start, repeat_end.max(axis=0)),
        (edge_start, edge_end),
    )


def _build_span_columns(
    batch: pa.RecordBatch, rows: np.ndarray, start: np.ndarray, end: np.ndarray
) -> Columns:
    offset = batch["offset"].to_numpy()[rows]
    keys = batch.select(ROW_KEY).take(rows)
    return batch_to_columns(keys) | {"start": offset + start, "end": offset + end}


def _compare_by_phrase(edges: DataFrame, window: int) -> DataFrame:
    def extract_windows(data: bytes) -> list[bytes]:
        return [data[i : i + window] for i in range(len(data) - window + 1)]

    def find_repeats(group: list[tuple]) -> Iterator[tuple]:
        """Yield the span from each edge's first to last repeated window, as its windows all overlap."""
        counts = Counter(
            chain.from_iterable(extract_windows(data) for *_, data in group)
        )
        for _, *key, start, data in group:
            positions = range(len(data) - window + 1)
            first = next(
                (i for i in positions if counts[data[i : i + window]] > 1), None
            )
            if first is not None:
                last = next(
                    i for i in reversed(positions) if counts[data[i : i + window]] > 1
                )
                yield (*key, start + first, start + last + window)

    def compare_partition(batches: Batches) -> Iterator[Columns]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        spans = (
            span
            for _, group in groupby(rows, itemgetter(0))
            for span in find_repeats(list(group))
        )
        while span_batch := list(islice(spans, 10_000)):
            yield _rows_to_columns(_SPAN_COLUMNS, span_batch)

    partitioned = edges.repartition("phrase").sortWithinPartitions("phrase")
    return map_partitions(partitioned, compare_partition, _SPAN_SCHEMA)


def _compare_by_window(edges: DataFrame, window: int) -> DataFrame:
    """Find repeats in the edges of skewed phrases, partitioning by window digest to balance load."""
    step = F.col("step")
    steps = F.explode(F.sequence(F.lit(0), F.octet_length("data") - window)).alias(
        "step"
    )
    content = F.substring("data", step + 1, window)
    digest_cols = {
        "digest": F.xxhash64("phrase", content),
        "second_digest": F.hash(content),
    }
    start = F.col("start") + step
    windows = edges.select("*", steps).select(
        *ROW_KEY, *alias_columns(start=start, **digest_cols)
    )
    duplicate_digests = windows.groupBy(*digest_cols).count().filter(F.col("count") > 1)
    repeated_windows = join_lookup(
        windows, duplicate_digests, list(digest_cols), "left_semi"
    )
    return repeated_windows.select(
        *ROW_KEY, "start", (F.col("start") + window).alias("end")
    )


def _rows_to_columns(names: list[str], rows: list[tuple]) -> Columns:
    return {name: [row[i] for row in rows] for i, name in enumerate(names)}
