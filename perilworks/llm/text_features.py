"""Convert documents to fixed-length term vectors."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from perilworks.llm.batches import hash_words, list_offsets, mix64, split_words

# Non-ASCII bytes fall into the same class as lowercase letters.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:",
    "!?",
    "#*$%&|<>@=_/",
)
_WORD_TERMS = 480
_OUTLINE_TERMS = 512
_LENGTH_TERMS = 16
_DISTANCE_TERMS = 16
NUM_TERMS = _WORD_TERMS + _OUTLINE_TERMS + _LENGTH_TERMS + _DISTANCE_TERMS

_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)


def compute_term_vectors(texts: pa.Array) -> np.ndarray:
    """Return one term vector per text. Empty texts produce zero vectors.

    The four feature groups are hashed words, character class trigrams, word lengths and distances
    between repeated word bigrams. Each group holds the square roots of relative frequencies, so it
    has unit L2 norm regardless of text length.
    """
    words = split_words(pc.ascii_lower(texts))
    row_indices = np.repeat(np.arange(len(texts)), np.diff(list_offsets(words)))
    hashes = hash_words(words.flatten())
    lengths = pc.utf8_length(words.flatten()).to_numpy()

    def count_terms(terms: np.ndarray, n_bins: int) -> np.ndarray:
        flat_indices = row_indices * n_bins + np.minimum(terms, n_bins - 1).astype(
            np.int64
        )
        return np.bincount(flat_indices, minlength=len(texts) * n_bins).reshape(
            -1, n_bins
        )

    feature_groups = [
        count_terms(hashes % _WORD_TERMS, _WORD_TERMS),
        np.array(
            [
                _count_char_class_trigrams(text)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ),
        count_terms(lengths - 1, _LENGTH_TERMS),
        count_terms(_bigram_repeat_distances(hashes, row_indices), _DISTANCE_TERMS),
    ]
    frequencies = [
        group / np.maximum(1, group.sum(axis=1, keepdims=True))
        for group in feature_groups
    ]
    return np.sqrt(np.hstack(frequencies), dtype=np.float32)


def _count_char_class_trigrams(text: bytes) -> np.ndarray:
    classes = np.frombuffer(text.translate(_CLASS_OF_BYTE), np.uint8).astype(np.uint16)
    trigrams = classes[:-2] << 6 | classes[1:-1] << 3 | classes[2:]
    return np.bincount(trigrams, minlength=_OUTLINE_TERMS)


def _bigram_repeat_distances(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance to each bigram's previous occurrence in its text, or 0."""
    previous_hashes = np.where(
        np.diff(row_indices, prepend=-1) == 0, np.roll(hashes, 1), 0
    )
    bigrams = mix64(previous_hashes + row_indices.astype(np.uint64)) ^ hashes
    # Pack the position into the low bits so that a single sort orders by bigram, then position.
    position_bits = len(bigrams).bit_length()
    keys = np.sort(bigrams << position_bits | np.arange(len(bigrams), dtype=np.uint64))
    positions = (keys & ((1 << position_bits) - 1)).astype(np.int64)
    distances = np.zeros(len(bigrams))
    distances[positions[1:]] = np.where(
        np.diff(keys >> position_bits) == 0, np.diff(positions), 0
    )
    return np.frexp(distances)[1]
