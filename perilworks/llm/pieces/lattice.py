"""Vectorised Viterbi search over the piece lattices of a batch of strings."""

from itertools import pairwise

import numpy as np

from perilworks.llm.batches import (
    lengths_to_offsets,
    positions_within_runs,
    split_ranges_by_size,
)
from perilworks.llm.pieces.vocabulary import NO_PIECE, Vocabulary

_BATCH_CHARS = 1 << 17


class Lattice:
    """The piece matches in a batch of concatenated strings, each followed by a separator.

    After ``forward``, position ``offsets[i] + n`` describes the best path over the first n
    characters of string i: its weight ``best``, and the id ``last`` and length ``last_length`` of
    its last piece. One path per position is enough: unigram weights do not depend on the previous
    piece, and with BPE weights only one valid path reaches each position.
    """

    def __init__(self, vocabulary: Vocabulary, strings: list[str]):
        sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
        self.vocabulary = vocabulary
        self.offsets = lengths_to_offsets(sizes)
        self.codes = np.frombuffer("\0".join([*strings, ""]).encode("utf-32-le"), "<u4")
        self._columns = positions_within_runs(sizes).astype(
            np.min_scalar_type(sizes.max())
        )
        remaining_chars = np.repeat(sizes - 1, sizes) - self._columns.astype(np.int64)
        self.starts, self.lengths, self.pieces = vocabulary.matches(
            self.codes, remaining_chars
        )

    def forward(self, preceding: np.ndarray | int = NO_PIECE) -> "Lattice":
        """Run the Viterbi forward pass from each string's ``preceding`` piece.

        Ties are broken in favour of the path with the longer last piece.
        """
        self.best = np.where(self._columns == 0, 0.0, -np.inf)
        self.last = np.full(len(self.codes), NO_PIECE, np.int32)
        self.last[self.offsets[:-1]] = preceding
        self.last_length = np.zeros(len(self.codes), np.int16)
        end_columns = self._columns[self.starts + self.lengths]
        order = np.argsort(end_columns, kind="stable")
        for group_start, group_end in pairwise(
            lengths_to_offsets(np.bincount(end_columns)).tolist()
        ):
            edges = order[group_start:group_end]
            starts = self.starts[edges]
            lengths = self.lengths[edges]
            pieces = self.pieces[edges]
            weights = self.best[starts] + self.vocabulary.step_weights(
                self.last[starts], pieces
            )
            ends = starts + lengths
            np.maximum.at(self.best, ends, weights)
            best_edges = np.flatnonzero(weights == self.best[ends])
            self.last[ends[best_edges]], self.last_length[ends[best_edges]] = (
                pieces[best_edges],
                lengths[best_edges],
            )
        return self

    def backtrace(self) -> np.ndarray:
        """Return the sorted end positions of the pieces on each string's best path."""
        on_path = np.zeros(len(self.codes), bool)
        positions = self.offsets[1:] - 1
        while len(positions := positions[self._columns[positions] > 0]):
            on_path[positions] = True
            positions = positions - self.last_length[positions]
        return np.flatnonzero(on_path)


def encode_strings(vocabulary: Vocabulary, strings: list[str]) -> list[bytes]:
    """Encode each normalised string to token ids, packed as 32-bit integers."""
    encoded = []
    for batch_start, batch_end in split_ranges_by_size(
        np.array([len(text) + 1 for text in strings]), _BATCH_CHARS
    ):
        lattice = Lattice(vocabulary, strings[batch_start:batch_end]).forward()
        ends = lattice.backtrace()
        ids, counts = _apply_byte_fallback(
            vocabulary, lattice.last[ends], lattice.codes[ends - 1]
        )
        byte_offsets = (
            4 * lengths_to_offsets(counts)[np.searchsorted(ends, lattice.offsets)]
        )
        packed = ids.tobytes()
        encoded += [packed[start:end] for start, end in pairwise(byte_offsets.tolist())]
    return encoded


def _apply_byte_fallback(
    vocabulary: Vocabulary, ids: np.ndarray, code_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace unknown characters with UTF-8 byte pieces, if the model has them.

    Return the resulting ids and the number of ids produced by each input piece.
    """
    counts = np.ones(len(ids), np.int64)
    is_unknown = ids == vocabulary.unknown
    if len(vocabulary.byte_ids):
        unknown_code_points = code_points[is_unknown]
        counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_code_points, "right"
        )
        utf8_bytes = np.frombuffer(
            unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(ids, counts)
        ids[np.repeat(is_unknown, counts)] = vocabulary.byte_ids[utf8_bytes]
    return ids, counts
