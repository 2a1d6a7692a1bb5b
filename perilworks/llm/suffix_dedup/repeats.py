"""Exact substring deduplication: remove every byte that is part of a long repeated substring.

A byte-level suffix array would shuffle the corpus dozens of times. Instead, texts are split into
phrases of about a fifth of a window, and unique phrases are dropped because no match can span them.
The remaining suffixes are sorted with the difference cover algorithm, and repeats are derived from
the common prefixes of adjacent suffixes. Windows at match edges and in periodic runs are compared
as bytes, which makes the result exact.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perilworks.functions.columns import alias_columns, array_or_empty
from perilworks.llm.batches import (
    Columns,
    batch_to_columns,
    map_batches,
    positions_within_runs,
    unpack_lists,
)
from perilworks.llm.corpus import text_or_empty
from perilworks.llm.suffix_dedup.difference_cover import compute_suffix_ranks
from perilworks.llm.suffix_dedup.neighbours import (
    ROW_KEY,
    compare_adjacent_suffixes,
    compute_repeated_spans,
)
from perilworks.llm.suffix_dedup.phrases import PhraseParser
from perilworks.llm.workspace import Workspace
from perilworks.operators.relational import join_lookup

_SEGMENT_SCHEMA = (
    "doc_id bigint, text_hash int, offset bigint, data binary, phrase bigint, "
    "symbols array<bigint>, leads array<bigint>, depths array<bigint>, since array<bigint>, "
    "ends array<bigint>"
)


def remove_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal ``removed`` spans and the ``kept`` bytes per row.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs at
    another position, in the same text or any other. All occurrences are removed, including
    overlapping ones, and matches never cross document boundaries. ``kept`` is binary because a span
    may end inside a multi-byte character.

    Null text is treated as empty, and long texts are searched in full. Duplicate rows count as
    repeats, null ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    if min_bytes < 2:
        raise ValueError("a repeat needs two bytes at least")
    parser = PhraseParser(min_bytes)
    spark = docs.sparkSession
    data = text_or_empty().cast("binary")
    texts = docs.select("doc_id", *alias_columns(text_hash=F.hash(data), data=data))
    with Workspace(spark) as workspace:
        parts = workspace.write(
            _segment_texts(
                texts, _find_unique_phrases(texts, parser, workspace), parser
            )
        )
        segments = parts.filter(F.isnull("phrase"))
        periodic_parts = parts.filter(F.isnotnull("phrase"))
        max_length = segments.agg(F.max(F.size("symbols"))).first()[0] or 0
        with Workspace(spark) as sort_workspace:
            ranks = compute_suffix_ranks(
                segments.select("string", "symbols"), max_length, sort_workspace
            )
            matches = workspace.write(compare_adjacent_suffixes(segments, ranks))
        spans = compute_repeated_spans(
            segments.join(matches, "string"), periodic_parts, parser, workspace
        )
        sorted_spans = F.flatten(F.sort_array(F.collect_set(F.array("start", "end"))))
        spans_by_text = Workspace(spark).write(
            spans.groupBy(ROW_KEY).agg(sorted_spans.alias("spans"))
        )
    with_spans = join_lookup(texts, spans_by_text, ROW_KEY).withColumn(
        "spans", array_or_empty("spans")
    )
    schema = (
        "n_bytes bigint, removed array<struct<start bigint, end bigint>>, kept binary"
    )
    return map_batches(with_spans, _remove_spans, f"doc_id bigint, {schema}")


def _find_unique_phrases(
    texts: DataFrame, parser: PhraseParser, workspace: Workspace
) -> DataFrame:
    """Return the indices of globally unique phrases for each text that has any.

    The aggregation carries each unique phrase's location, so the counts need not be joined back.
    Map-side aggregation reduces a skewed phrase to one row per task.
    """

    def parse_batch(batch: pa.RecordBatch) -> Columns:
        parsed = [
            [p.symbols for p in parser.parse(text)]
            for text in batch["data"].to_pylist()
        ]
        counts = np.array([sum(map(len, chunks)) for chunks in parsed])
        row_indices = np.repeat(np.arange(len(counts)), counts)
        symbols = [
            np.zeros(0, np.int64),
            *(chunk for chunks in parsed for chunk in chunks),
        ]
        return batch_to_columns(batch.select(ROW_KEY).take(row_indices)) | {
            "symbol": np.concatenate(symbols),
            "number": positions_within_runs(counts),
            "n_phrases": counts[row_indices],
        }

    schema = "doc_id bigint, text_hash int, symbol bigint, number int, n_phrases int"
    location_cols = [
        F.first(name).alias(name) for name in (*ROW_KEY, "number", "n_phrases")
    ]
    by_symbol = map_batches(texts, parse_batch, schema).groupBy("symbol")
    unique_phrases = by_symbol.agg(F.count("*").alias("count"), *location_cols).filter(
        F.col("count") == 1
    )
    by_text = (
        unique_phrases.drop("symbol", "count")
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY, "n_phrases")
    )
    return workspace.write(by_text.agg(F.collect_list("number").alias("unique")))


def _segment_texts(
    texts: DataFrame, unique_phrases: DataFrame, parser: PhraseParser
) -> DataFrame:
    """Split texts into segments and periodic parts, each with a unique id in ``string``."""
    schema = StructType.fromDDL(_SEGMENT_SCHEMA)

    def segment_batch(batch: pa.RecordBatch) -> Columns:
        rows, texts = [], batch["data"].to_pylist()
        keys = batch.select(ROW_KEY).to_pylist()
        for key, text, unique_indices in zip(
            keys, texts, unpack_lists(batch["unique"])
        ):
            for phrases in parser.parse(text):
                count = len(phrases.symbols)
                is_unique = (
                    np.bincount(unique_indices[unique_indices < count], minlength=count)
                    > 0
                )
                unique_indices = unique_indices[unique_indices >= count] - count
                rows += [
                    key | segment for segment in parser.segments(phrases, is_unique)
                ]
                rows += [key | part for part in parser.periodic_parts(phrases)]
        return {name: [row.get(name) for row in rows] for name in schema.names}

    joined = join_lookup(texts, unique_phrases, ROW_KEY).withColumn(
        "unique", array_or_empty("unique")
    )
    has_repeats = ~F.size("unique").eqNullSafe(F.col("n_phrases"))
    parts = map_batches(joined.filter(has_repeats), segment_batch, schema)
    return parts.withColumn("string", F.monotonically_increasing_id())


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    texts = batch["data"].to_pylist()
    removed_spans = [
        _merge_spans(*spans.reshape(-1, 2).T) if len(spans) else []
        for spans in unpack_lists(batch["spans"])
    ]
    deduplicated = [
        b"".join(
            text[start:end]
            for (_, start), (end, _) in pairwise([(0, 0), *spans, (len(text), 0)])
        )
        for text, spans in zip(texts, removed_spans)
    ]
    sizes = [len(text) for text in texts]
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": sizes,
        "removed": removed_spans,
        "kept": deduplicated,
    }


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    running_max_end = np.maximum.accumulate(ends)
    is_break = np.ones(len(starts) + 1, bool)
    is_break[1:-1] = starts[1:] > running_max_end[:-1]
    return list(
        zip(starts[is_break[:-1]].tolist(), running_max_end[is_break[1:]].tolist())
    )
