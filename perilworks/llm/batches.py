"""Helpers for processing size-bounded Arrow batches with NumPy inside Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, object]

BATCH_BYTES = 2 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_workers(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH and default to a small Arrow batch size.

    Spark's default 64 MB batch is buffered off-heap several times during transfer.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(filter(None, dict.fromkeys(paths)))


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's batches and convert its output columns to ``schema``.

    Input batches are never empty and exceed ``batch_bytes`` by at most one row.
    """
    configure_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        bounded_batches = (
            chunk for batch in batches for chunk in _split_batch(batch, batch_bytes)
        )
        for columns in func(bounded_batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply a stateless function to each batch using ``map_partitions``."""
    return map_partitions(df, lambda batches: map(func, batches), schema, batch_bytes)


def batch_to_columns(batch: pa.RecordBatch) -> Columns:
    return dict(zip(batch.schema.names, batch.columns))


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose size exceeds ``limit`` by at most their last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def unpack_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Convert numeric Arrow lists to NumPy views of a single flat array."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return [values[start:end] for start, end in pairwise(list_offsets(lists).tolist())]


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    if is_word.all():
        return tokens
    offsets = lengths_to_offsets(is_word)[list_offsets(tokens)]
    return pa.ListArray.from_arrays(offsets, tokens.flatten().filter(is_word))


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[encoded.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _split_batch(batch: pa.RecordBatch, limit: int) -> Batches:
    sizes = np.full(batch.num_rows, 8 * batch.num_columns)
    for values in batch.columns:
        if values.type in (pa.string(), pa.binary()):
            sizes += pc.binary_length(values).fill_null(0).to_numpy()
    return (
        batch.slice(start, end - start)
        for start, end in split_ranges_by_size(sizes, limit)
    )
