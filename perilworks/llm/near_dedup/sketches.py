"""Shingle sets, MinHash bands and odd sketches for text similarity.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each MinHash sample. Samples
that two texts share cancel in the XOR of their sketches, so the Hamming distance reflects only
their differences. This makes it most precise at the high similarities used for deduplication, and
lets thousands of samples fit into a few hundred bytes.
"""

from dataclasses import dataclass

import numpy as np
import xxhash

from perilworks.llm.batches import mix64

NUM_PERMUTATIONS = 256
SKETCH_BITS = 2048

# One-permutation hashing: the top bits select a bin, and the sketch samples each bin's minimum.
_SAMPLE_BITS = 12
_SAMPLES = 1 << _SAMPLE_BITS
# Tolerance, in standard deviations, before a pair at the threshold is falsely rejected.
_MARGIN = 5
_MULTIPLIERS = (mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)) | 1).astype(
    np.uint32
)
_SHINGLE_BATCH_SIZE = 512
_WORD_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Match criterion: Jaccard similarity of at least ``percent`` over ``shingle_words``-grams.

    The LSH band size is the largest for which a pair at the threshold has a false negative
    probability (no shared band) of at most ``max_miss``.
    """

    percent: int = 80
    shingle_words: int = 5
    max_miss: float = 1e-5

    def __post_init__(self) -> None:
        if not 10 <= self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "the percentage must be 10 to 100, and a shingle needs a word"
            )

    @property
    def band_rows(self) -> int:
        band_sizes = np.arange(1, 17)
        miss_probabilities = (1 - (self.percent / 100) ** band_sizes) ** (
            NUM_PERMUTATIONS // band_sizes
        )
        return int(band_sizes[miss_probabilities <= self.max_miss].max(initial=1))

    def shingle_hashes(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return sorted, distinct shingle hashes. A text below the shingle size is one shingle."""
        width = min(self.shingle_words, len(word_hashes))
        count = len(word_hashes) - width + 1
        hashes = word_hashes[:count]
        for offset in range(1, width):
            hashes = hashes * _WORD_STEP + word_hashes[offset : offset + count]
        return _run_starts(np.sort(mix64(hashes)), 0)

    def holds(self, left: bytes, right: bytes) -> bool:
        """Check whether the exact Jaccard similarity of two UTF-8 texts meets the threshold."""
        left_shingles = self._shingles(left)
        right_shingles = self._shingles(right)
        num_shared = len(left_shingles & right_shingles)
        return 100 * num_shared >= self.percent * (
            len(left_shingles) + len(right_shingles) - num_shared
        )

    def slack(
        self,
        sizes: tuple[np.ndarray, np.ndarray],
        sketches: tuple[np.ndarray, np.ndarray],
    ) -> np.ndarray:
        """Return the allowed minus the actual Hamming distance. A negative value rejects the pair."""
        hamming_distance = np.bitwise_count(sketches[0] ^ sketches[1]).sum(axis=-1)
        sizes_compatible = 100 * np.minimum(*sizes) >= self.percent * np.maximum(*sizes)
        return np.where(
            sizes_compatible, self._most_bits(np.add(*sizes)) - hamming_distance, -1
        )

    def _most_bits(self, total_sizes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the sketch Hamming distance for sets at the threshold."""
        threshold = self.percent / 100
        union_occupancy = 1 - np.exp(-total_sizes / (1 + threshold) / _SAMPLES)
        set_occupancy = 1 - np.exp(-total_sizes / 2 / _SAMPLES)
        expected_unshared = np.maximum(
            0, 2 * _SAMPLES * (set_occupancy - threshold * union_occupancy)
        )
        max_unshared = (
            expected_unshared
            + _MARGIN * np.sqrt(2 * expected_unshared * union_occupancy)
            + 2
        )
        parity_bias = np.exp(-2 * max_unshared / SKETCH_BITS)
        variance = np.maximum(
            0, SKETCH_BITS / 4 * (1 - parity_bias**2) - max_unshared * parity_bias**2
        )
        return np.minimum(
            max_unshared,
            SKETCH_BITS / 2 * (1 - parity_bias) + _MARGIN * np.sqrt(variance),
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *[
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ]
            )
        )


def band_keys(shingles: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return one LSH bucket key for each band of ``rows_per_band`` MinHash values."""
    signature = np.full(NUM_PERMUTATIONS, np.iinfo(np.uint32).max, np.uint32)
    values = shingles.astype(np.uint32)[:, None]
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        permuted = values[start : start + _SHINGLE_BATCH_SIZE] * _MULTIPLIERS
        np.minimum(signature, permuted.min(axis=0), out=signature)
    salted = mix64(_MULTIPLIERS.astype(np.uint64) << 32 | signature)
    return (
        salted[: NUM_PERMUTATIONS // rows_per_band * rows_per_band]
        .reshape(-1, rows_per_band)
        .sum(axis=1)
        .view(np.int64)
    )


def odd_sketch(shingles: np.ndarray) -> bytes:
    samples = _run_starts(shingles, 64 - _SAMPLE_BITS)
    flip_counts = np.bincount(
        (samples % SKETCH_BITS).astype(np.int64), minlength=SKETCH_BITS
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def set_digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _run_starts(sorted_hashes: np.ndarray, ignored_bits: int) -> np.ndarray:
    """Return the first of each run of sorted hashes that differ only in the low ``ignored_bits``."""
    is_first = np.ones(len(sorted_hashes), bool)
    is_first[1:] = (sorted_hashes[1:] ^ sorted_hashes[:-1]) >> ignored_bits
    return sorted_hashes[is_first]
