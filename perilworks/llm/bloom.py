"""Size-bounded Bloom filters over 64-bit hashes, built on the executors and then broadcast.

Each hash sets a few bits in a single 64-bit word, so filters can be merged word by word. Each word
has two layers: bits set at least once and bits set at least twice. A duplicate hash has all its
bits set in the second layer, regardless of which tasks processed its occurrences.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.llm.batches import Batches, Columns, map_batches, map_partitions, mix64

MAX_FILTER_BYTES = 256 << 20

_BITS_PER_ROW = 12
_BITS_PER_HASH = 5
_SLICE_WORDS = 64


@dataclass(frozen=True)
class BloomFilter:
    words: Broadcast

    def may_contain(self, hashes: Column) -> Column:
        """Test membership, with no false negatives and a false positive rate of about 1%."""
        words = self.words

        @F.arrow_udf("boolean")
        def probe(values: pa.Array) -> pa.Array:
            indices, masks = _get_word_indices_and_masks(values, len(words.value))
            return pa.array(words.value[indices] & masks == masks)

        return probe(hashes)


def build_bloom_filter(
    df: DataFrame,
    hashes: Column,
    *,
    repeated: bool = False,
    max_bytes: int = MAX_FILTER_BYTES,
) -> BloomFilter:
    """Build a Bloom filter of all hashes, or only of duplicate hashes if ``repeated`` is set.

    The filter size scales with the row count up to ``max_bytes``. Beyond that, the false positive
    rate increases, but there are never false negatives.
    """
    n_bytes = min(df.count() * _BITS_PER_ROW // 8, max_bytes)
    words = np.zeros((max(1, n_bytes // (8 * _SLICE_WORDS)), _SLICE_WORDS), np.uint64)
    n_words = words.size
    layer = "twice" if repeated else "once"
    partial_filters = map_batches(
        df.select(hashes.alias("hash")),
        lambda batch: _build_partial_filter(batch["hash"], n_words),
        "place bigint, once bigint, twice bigint",
    )
    by_slice = partial_filters.repartition(F.expr(f"place div {_SLICE_WORDS}"))
    merged = map_partitions(
        by_slice, _merge_slices, "slice bigint, once binary, twice binary"
    )
    for batch in merged.select("slice", layer).toArrow().to_batches():
        bits = np.frombuffer(b"".join(batch[layer].to_pylist()), np.uint64)
        words[batch["slice"].to_numpy()] = bits.reshape(-1, _SLICE_WORDS)
    return BloomFilter(df.sparkSession.sparkContext.broadcast(words.ravel()))


def _get_word_indices_and_masks(
    hashes: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask for each hash."""
    mixed_hashes = mix64(hashes.to_numpy().view(np.uint64))
    bit_selectors = mix64(mixed_hashes)
    masks = np.zeros(len(hashes), np.uint64)
    for i in range(_BITS_PER_HASH):
        masks |= np.uint64(1) << ((bit_selectors >> (6 * i)) & 63)
    return (mixed_hashes % n_words).astype(np.int64), masks


def _merge_word_masks(
    indices: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge masks that share a word index using a pairwise tree reduction."""
    order = np.argsort(indices)
    indices = indices[order]
    once = once[order]
    twice = twice[order]
    while (
        is_right := (np.arange(len(indices)) - np.searchsorted(indices, indices)) % 2
        == 1
    ).any():
        right = np.flatnonzero(is_right)
        twice[right - 1] |= twice[right] | (once[right - 1] & once[right])
        once[right - 1] |= once[right]
        indices = indices[~is_right]
        once = once[~is_right]
        twice = twice[~is_right]
    return indices, once, twice


def _build_partial_filter(hashes: pa.Array, n_words: int) -> Columns:
    """Return the non-zero filter words for one batch; duplicate hashes merge into a single word."""
    indices, masks = _get_word_indices_and_masks(hashes, n_words)
    merged = _merge_word_masks(indices, masks.view(np.int64), np.zeros_like(indices))
    return dict(zip(("place", "once", "twice"), merged))


def _merge_slices(batches: Batches) -> Iterator[Columns]:
    slices: dict[int, np.ndarray] = {}
    for batch in batches:
        indices, once, twice = _merge_word_masks(
            *[values.to_numpy() for values in batch.columns]
        )
        slice_ids, starts = np.unique(indices // _SLICE_WORDS, return_index=True)
        for slice_id, start, end in zip(
            slice_ids.tolist(), starts, [*starts[1:], len(indices)]
        ):
            seen_once, seen_twice = slices.setdefault(
                slice_id, np.zeros((2, _SLICE_WORDS), np.int64)
            )
            offsets = indices[start:end] % _SLICE_WORDS
            seen_twice[offsets] |= twice[start:end] | (
                seen_once[offsets] & once[start:end]
            )
            seen_once[offsets] |= once[start:end]
    yield {
        "slice": list(slices),
        "once": [layers[0].tobytes() for layers in slices.values()],
        "twice": [layers[1].tobytes() for layers in slices.values()],
    }
