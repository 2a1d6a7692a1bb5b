"""Max-plus scan that finds where a text's best path crosses its chunk boundaries.

A path's state at a boundary is the piece covering the character just before it. A chunk's transfer
matrix holds the best weight from each entry state to each exit state. The max-plus matrix product
is associative, so the matrices are combined in a tree reduction, and a down-sweep then determines
the state at every boundary.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from perilworks.llm.batches import lengths_to_offsets
from perilworks.llm.pieces.lattice import Lattice
from perilworks.llm.pieces.vocabulary import NO_PIECE, SPACE, Vocabulary

_BETWEEN_WORD_STARTS = re.compile(
    f"(?<=[^{SPACE}]){SPACE}.*[^{SPACE}](?={SPACE})", re.DOTALL
)


@dataclass(frozen=True)
class Chunk:
    """The span ``text[start:end]``, with enough context on each side for the longest piece."""

    text: str
    start: int
    end: int


class BoundaryStates(NamedTuple):
    """The pieces that can cover the character before a boundary, with boundary-relative offsets."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray


def compute_transfer_matrices(
    vocabulary: Vocabulary, chunks: Sequence[Chunk]
) -> list[tuple[np.ndarray, BoundaryStates]]:
    """Return each chunk's transfer matrix and the exit states that index its columns."""
    entry_states = _get_boundary_states(
        vocabulary, [(chunk.text, chunk.start) for chunk in chunks]
    )
    exit_states = _get_boundary_states(
        vocabulary, [(chunk.text, chunk.end) for chunk in chunks]
    )
    texts = [
        _drop_interior_words(vocabulary, chunk.text[chunk.start : chunk.end])
        for chunk in chunks
    ]
    suffixes = [
        text[end:] for text, entry in zip(texts, entry_states) for end in entry.ends
    ]
    lattice = Lattice(vocabulary, suffixes).forward(
        np.concatenate([e.pieces for e in entry_states])
    )
    suffix_ends = np.split(
        lattice.offsets[1:] - 1,
        lengths_to_offsets([len(e.ends) for e in entry_states])[1:],
    )
    results = []
    for ends, states in zip(suffix_ends, exit_states):
        positions = np.add.outer(ends, states.starts).ravel()
        exit_weights = vocabulary.step_weights(
            lattice.last[positions], np.tile(states.pieces, len(ends))
        )
        results.append(
            ((lattice.best[positions] + exit_weights).reshape(len(ends), -1), states)
        )
    return results


def find_best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the index of each chunk's exit state on the best path through all chunks."""
    if len(matrices) == 1:
        return [int(matrices[0][0].argmax())]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    products = [(left[:, :, None] + right).max(axis=1) for left, right in pairs]
    parent_states = find_best_states([*products, *matrices[2 * len(pairs) :]])
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, [0, *parent_states], parent_states
    ):
        states += [int((left[entry_state] + right[:, exit_state]).argmax()), exit_state]
    return states + parent_states[len(pairs) :]


def _get_boundary_states(
    vocabulary: Vocabulary, boundaries: Sequence[tuple[str, int]]
) -> list[BoundaryStates]:
    """Return the states at each boundary, in the same order for both adjacent chunks."""
    max_piece_length = vocabulary.longest
    lattice = Lattice(
        vocabulary,
        [
            text[max(0, pos - max_piece_length) : pos + max_piece_length]
            for text, pos in boundaries
        ],
    )
    ends = lattice.starts + lattice.lengths
    results = []
    for offset, (_, pos) in zip(lattice.offsets, boundaries):
        boundary = offset + min(pos, max_piece_length)
        edges = np.flatnonzero((lattice.starts < boundary) & (ends >= boundary))
        states = BoundaryStates(
            lattice.starts[edges] - boundary,
            ends[edges] - boundary,
            lattice.pieces[edges],
        )
        results.append(
            states if pos else BoundaryStates(*np.array([[0], [0], [NO_PIECE]]))
        )
    return results


def _drop_interior_words(vocabulary: Vocabulary, text: str) -> str:
    """Drop interior words if no piece spans words, since they add the same weight to every path."""
    max_piece_length = vocabulary.longest
    interior = _BETWEEN_WORD_STARTS.search(
        text, max_piece_length, len(text) - max_piece_length
    )
    if interior and vocabulary.splits_at_words:
        return text[: interior.start()] + text[interior.end() :]
    return text
