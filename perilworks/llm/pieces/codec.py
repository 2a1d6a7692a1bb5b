"""Distributed, chunked encoding of texts to token ids, and decoding back to text."""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from perilworks.functions.columns import collect_sorted_list
from perilworks.llm.batches import Columns, batch_to_columns, list_offsets, map_batches
from perilworks.llm.corpus import text_or_empty
from perilworks.llm.pieces.lattice import encode_strings
from perilworks.llm.pieces.scan import (
    Chunk,
    find_best_states,
    compute_transfer_matrices,
)
from perilworks.llm.pieces.vocabulary import SPACE, Vocabulary, load_vocabulary
from perilworks.llm.word_cache import WordCache
from perilworks.llm.workspace import Workspace

CHUNK_CHARS = 1 << 15

_CHUNK_KEY = ["row", "chunk"]
_MATRIX_BATCH_BYTES = 1 << 18


def encode_texts(
    docs: DataFrame, model: Path, *, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Encode each row's full text with a SentencePiece model, returning ``doc_id`` and ``ids``.

    Texts longer than ``chunk_chars`` characters are split into chunks and distributed across the
    cluster. Each chunk yields a transfer matrix, and their product determines a piece boundary near
    every split, so the chunks can be backtracked independently. Shorter texts are encoded as a
    single chunk without a shuffle. For BPE models the ids match SentencePiece exactly. For unigram
    models they form a best path, but ties may be broken differently.

    A null or empty text produces no ids. Rows are encoded independently, even if ``doc_id`` is null
    or duplicated. Other columns are ignored.
    """
    model_bytes = Path(model).read_bytes()
    vocabulary = load_vocabulary(model_bytes)
    if chunk_chars < 4 * vocabulary.longest:
        raise ValueError(f"a chunk needs {4 * vocabulary.longest} characters at least")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model_bytes)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        normalize = load_vocabulary(broadcast_model.value).processor.normalize
        texts = [normalize(text) for text in batch["text"].to_pylist()]
        return {
            "doc_id": batch["doc_id"],
            "ids": _backtrack_best_paths(broadcast_model.value, texts),
        }

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    is_long = F.length("text") > chunk_chars
    encoded_short = map_batches(
        texts.filter(~is_long), encode_batch, "doc_id bigint, ids array<int>"
    )
    chunks = _split_into_chunks(texts.filter(is_long), broadcast_model, chunk_chars)
    repartitioned_chunks = (
        Workspace(docs.sparkSession).write(chunks).repartition(*_CHUNK_KEY)
    )
    encoded = encoded_short.unionByName(
        _encode_chunks(repartitioned_chunks, broadcast_model)
    )
    return (
        encoded
        if len(vocabulary.byte_ids)
        else _collapse_unknown_runs(encoded, vocabulary.unknown)
    )


def decode_texts(encoded: DataFrame, model: Path) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing it if it exists.

    The result is null if the array is null or contains a null or out-of-range id. Decoding reverses
    encoding, except that the model's normalisation is not undone and U+2581 becomes a space.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        Path(model).read_bytes()
    )

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        texts = list(_decode(load_vocabulary(broadcast_model.value), batch["ids"]))
        return batch_to_columns(batch) | {"text": texts}

    df = encoded.drop("text")
    return map_batches(
        df, decode_batch, StructType([*df.schema, StructField("text", StringType())])
    )


def _decode(vocabulary: Vocabulary, id_lists: pa.ListArray) -> Iterator[str | None]:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = list_offsets(id_lists)
    valid_mask = id_lists.is_valid().to_numpy(zero_copy_only=False)
    invalid_positions = np.flatnonzero((ids < 0) | (ids >= len(vocabulary.pieces)))
    valid_mask[np.searchsorted(offsets, invalid_positions, "right") - 1] = False
    for is_valid, (start, end) in zip(valid_mask, pairwise(offsets)):
        yield vocabulary.decode(ids[start:end]) if is_valid else None


@lru_cache(maxsize=1)
def _get_word_cache(model: bytes) -> WordCache:
    return WordCache(partial(encode_strings, load_vocabulary(model)))


def _backtrack_best_paths(model: bytes, texts: list[str]) -> pa.ListArray:
    """Return the best-path ids of normalised texts, encoding word by word if no piece spans words."""
    if load_vocabulary(model).splits_at_words:
        delimited_texts = [
            text.replace(SPACE, f" {SPACE}").replace(f"{SPACE} ", SPACE)
            for text in texts
        ]
        words = pc.split_pattern(pa.array(delimited_texts, pa.string()), " ")
    else:
        words = pa.array([[text] for text in texts], pa.list_(pa.string()))
    return _get_word_cache(model).encode(words)


def _split_into_chunks(
    texts: DataFrame, model: Broadcast, chunk_chars: int
) -> DataFrame:
    """Normalise and split each text evenly, with the maximum piece length of context on each side."""
    schema = StructType.fromDDL(
        "row bigint, doc_id bigint, chunk int, text string, start int, end int"
    )

    def split_batch(batch: pa.RecordBatch) -> Columns:
        vocabulary = load_vocabulary(model.value)
        rows = []
        for doc in batch.to_pylist():
            text, max_piece_length = (
                vocabulary.processor.normalize(doc["text"]),
                vocabulary.longest,
            )
            num_chunks = max(1, -(-len(text) // chunk_chars))
            boundaries = [
                len(text) * chunk_index // num_chunks
                for chunk_index in range(num_chunks + 1)
            ]
            for chunk_index, (start, end) in enumerate(pairwise(boundaries)):
                context_start = max(0, start - max_piece_length)
                chunk_text = text[context_start : end + max_piece_length]
                rows.append(
                    (
                        doc["row"],
                        doc["doc_id"],
                        chunk_index,
                        chunk_text,
                        start - context_start,
                        end - context_start,
                    )
                )
        return dict(zip(schema.names, zip(*rows)))

    return map_batches(
        texts.withColumn("row", F.monotonically_increasing_id()), split_batch, schema
    )


def _resolve_chunk_boundaries(chunks: DataFrame, model: Broadcast) -> DataFrame:
    """Compute how far the best path overshoots each chunk's start (``skip``) and end (``extend``)."""

    def compute_batch_matrices(batch: pa.RecordBatch) -> Columns:
        batch_chunks = [
            Chunk(**row) for row in batch.select(["text", "start", "end"]).to_pylist()
        ]
        results = compute_transfer_matrices(load_vocabulary(model.value), batch_chunks)
        return batch_to_columns(batch.select(_CHUNK_KEY)) | {
            "matrix": [matrix.ravel() for matrix, _ in results],
            "ends": [states.ends.tolist() for _, states in results],
        }

    def compute_overshoots(batch: pa.RecordBatch) -> Columns:
        overshoots = []
        for parts in batch["parts"].to_pylist():
            matrices = [
                np.reshape(part["matrix"], (-1, len(part["ends"]))) for part in parts
            ]
            overshoots.append(
                [
                    part["ends"][state]
                    for part, state in zip(parts, find_best_states(matrices))
                ]
            )
        return {"row": batch["row"], "overshoots": overshoots}

    schema = "row bigint, chunk int, matrix array<double>, ends array<int>"
    matrices = map_batches(
        chunks.filter(F.col("end") > 0),
        compute_batch_matrices,
        schema,
        _MATRIX_BATCH_BYTES,
    )
    sorted_parts = collect_sorted_list(F.struct("matrix", "ends"), "chunk").alias(
        "parts"
    )
    matrices_by_text = matrices.groupBy("row").agg(sorted_parts)
    overshoots_df = map_batches(
        matrices_by_text, compute_overshoots, "row bigint, overshoots array<int>"
    )
    exploded_df = overshoots_df.select(
        "*", F.posexplode("overshoots").alias("chunk", "extend")
    )
    return exploded_df.select(
        *_CHUNK_KEY, "extend", F.get("overshoots", F.col("chunk") - 1).alias("skip")
    )


def _encode_chunks(chunks: DataFrame, model: Broadcast) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> Columns:
        rows = batch.to_pylist()
        texts = [
            r["text"][r["start"] + r["skip"] : r["end"] + r["extend"]] for r in rows
        ]
        return batch_to_columns(batch) | {
            "ids": _backtrack_best_paths(model.value, texts)
        }

    with_boundaries = chunks.join(
        _resolve_chunk_boundaries(chunks, model), _CHUNK_KEY, "left"
    )
    schema = "row bigint, doc_id bigint, chunk int, ids array<int>"
    encoded_chunks = map_batches(
        with_boundaries.fillna(0, ["skip", "extend"]), encode_batch, schema
    )
    ids = F.flatten(collect_sorted_list("ids", "chunk")).alias("ids")
    return encoded_chunks.groupBy("row", "doc_id").agg(ids).drop("row")


def _collapse_unknown_runs(encoded: DataFrame, unknown_id: int) -> DataFrame:
    """Collapse consecutive unknown ids into one, as SentencePiece does without byte fallback."""
    ids = F.col("ids")
    collapsed = F.filter(
        ids,
        lambda id_, index: (id_ != unknown_id) | ~F.get(ids, index - 1).eqNullSafe(id_),
    )
    return encoded.withColumn("ids", collapsed)
