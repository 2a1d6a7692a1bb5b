"""A SentencePiece model expressed as lattice weights, where the best path is a text's encoding.

For a unigram model, a path's weight is the sum of its piece scores. A BPE model has no additive
scores, but a piece sequence is its encoding if and only if every adjacent pair is unchanged when
re-encoded in isolation. A transition therefore has weight 0 if that holds and negative infinity
otherwise, so the only finite path is the one that the BPE merges would produce.
"""

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
NO_PIECE = -1

_NEG_INF = float("-inf")
_PAIR_SLOTS = 2_097_143
_CODE_POINT_BITS = 21


class Vocabulary:
    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        all_ids = list(range(processor.get_piece_size()))
        self.pieces = processor.id_to_piece(all_ids)
        self.unknown = processor.unk_id()
        self.byte_ids = np.flatnonzero(processor.is_byte(all_ids))
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self.normal_ids = np.flatnonzero(
            ~np.any([check(all_ids) for check in special_checks], axis=0)
        )

        scores = np.array(processor.get_score(all_ids))
        self._scores = {
            self.pieces[piece_id]: float(scores[piece_id])
            for piece_id in self.normal_ids
        }
        self.longest = max(map(len, self._scores))
        # BPE scores are integer ranks, whereas unigram scores are log-probabilities.
        self.is_merged = bool((scores == scores.round()).all())
        scores[self.unknown] = scores.min() - 10
        self.weights = np.zeros_like(scores) if self.is_merged else scores
        self.splits_at_words = " " not in processor.normalize("a b") and not any(
            SPACE in piece.lstrip(SPACE) for piece in self._scores
        )
        self._build_trie()
        self._build_spellings()
        self._known_pairs = np.full(_PAIR_SLOTS, -1, np.int64)

    def matches(
        self, code_points: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, length and id of every matching piece, in ascending order of length.

        ``max_lengths`` limits the piece length at each position. An out-of-vocabulary character
        matches the unknown piece.
        """
        starts = np.flatnonzero(max_lengths)
        nodes = np.int64(-1)
        results = []
        for length in range(1, self.longest + 1):
            nodes = self._steps.get_indexer(
                nodes << _CODE_POINT_BITS | code_points[starts + length - 1]
            )
            piece_ids = self._piece_at[nodes]
            if length == 1:
                piece_ids[piece_ids == NO_PIECE] = self.unknown
            hits = np.flatnonzero(piece_ids != NO_PIECE)
            results.append(
                (starts[hits], np.full(len(hits), length, np.int16), piece_ids[hits])
            )
            extendable = np.flatnonzero((nodes >= 0) & (max_lengths[starts] > length))
            starts = starts[extendable]
            nodes = nodes[extendable]
        return tuple(map(np.concatenate, zip(*results)))

    def step_weights(
        self, previous_ids: np.ndarray, piece_ids: np.ndarray
    ) -> np.ndarray:
        """Return the transition weights from ``previous_ids`` (possibly NO_PIECE) to ``piece_ids``."""
        if not self.is_merged:
            return self.weights[piece_ids]
        pair_keys = (previous_ids.astype(np.int64) + 1) * len(self.pieces) + piece_ids
        # Direct-mapped cache: each slot holds its latest pair key, with the result in the lowest bit.
        entries = self._known_pairs[pair_keys % _PAIR_SLOTS]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            new_entries = new_keys << 1 | np.array(
                [self._may_follow(pair_key) for pair_key in new_keys.tolist()]
            )
            self._known_pairs[new_keys % _PAIR_SLOTS], entries[cache_misses] = (
                new_entries,
                new_entries[inverse],
            )
        return np.where(entries & 1, 0.0, -np.inf)

    def decode(self, ids: np.ndarray) -> str:
        """Decode ids to text. Pieces after the first visible one can be concatenated directly."""
        is_visible = self._is_visible[ids]
        prefix_length = int(is_visible.argmax()) + 1 if is_visible.any() else len(ids)
        suffix_bytes = (
            self._spellings.take(ids[prefix_length:]).flatten().to_numpy().tobytes()
        )
        try:
            return (
                self.processor.decode(ids[:prefix_length].tolist())
                + suffix_bytes.decode()
            )
        except UnicodeDecodeError:
            return self.processor.decode(ids.tolist())

    def _may_follow(self, pair_key: int) -> bool:
        """Check whether applying BPE merges to two pieces' characters reproduces those pieces."""
        previous_id = pair_key // len(self.pieces) - 1
        piece_id = pair_key % len(self.pieces)
        expected = [
            self.pieces[index]
            for index in (previous_id, piece_id)
            if index not in (NO_PIECE, self.unknown)
        ]
        symbols = list("".join(expected))
        get_score = self._scores.get
        scores = [
            get_score(left + right, _NEG_INF) for left, right in pairwise(symbols)
        ]
        while (best_score := max(scores, default=_NEG_INF)) > _NEG_INF:
            index = scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
            del scores[index]
            if index:
                scores[index - 1] = get_score(
                    symbols[index - 1] + symbols[index], _NEG_INF
                )
            if index < len(scores):
                scores[index] = get_score(symbols[index] + symbols[index + 1], _NEG_INF)
        return symbols == expected

    def _build_trie(self) -> None:
        """Build the piece trie. A node id is the index of its (parent, character) edge; root is -1."""
        edges, piece_by_node = {}, {}
        for piece_id in self.normal_ids:
            node = -1
            for char in self.pieces[piece_id]:
                node = edges.setdefault(
                    node << _CODE_POINT_BITS | ord(char), len(edges)
                )
            piece_by_node[node] = piece_id
        self._steps = pd.Index(list(edges))
        self._piece_at = np.full(len(edges) + 1, NO_PIECE, np.int32)
        self._piece_at[list(piece_by_node)] = list(piece_by_node.values())

    def _build_spellings(self) -> None:
        piece_bytes = [b""] * len(self.pieces)
        self._is_visible = np.zeros(len(self.pieces), bool)
        for piece_id in self.normal_ids:
            piece_bytes[piece_id] = self.pieces[piece_id].replace(SPACE, " ").encode()
            self._is_visible[piece_id] = bool(piece_bytes[piece_id].strip(b" "))
        for byte, piece_id in enumerate(self.byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        piece_bytes[self.unknown] = self.processor.decode([self.unknown]).encode()
        self._spellings = pa.array(map(list, piece_bytes), pa.list_(pa.uint8()))


@lru_cache(maxsize=1)
def load_vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)
