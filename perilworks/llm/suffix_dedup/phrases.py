"""Content-defined chunking of bytes into phrases using minimizers.

In every ``choice`` consecutive n-grams, the one with the smallest hash (the minimizer) is an
anchor. A phrase runs from one anchor to the end of the next anchor's n-gram. A window is long
enough for two minimizer ranges, so its first and last anchors depend only on its own bytes. The
phrases between them form the window's core. Equal windows have equal cores, so only suffixes that
start at an anchor need sorting.

A phrase is periodic if it starts and ends with the same n-gram. A run of one repeated letter or
word produces up to one such phrase per byte, so these runs are compared as bytes instead of sorted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import xxhash

from perilworks.llm.batches import mix64

WINDOW_BATCH_SIZE = 1 << 18
SEGMENT_ANCHORS = 80

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_FACTORS = _BYTE_HASHES[:32] | 1


class Phrases(NamedTuple):
    """A chunk of a text's bytes and the phrase starting at each of its anchors.

    ``since`` holds the first position at which each anchor is the minimizer, followed by two end
    sentinels. Windows starting in ``[since[i], since[i + 1])`` have ``i`` as their first anchor.
    """

    offset: int
    data: bytes
    since: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    symbols: np.ndarray
    is_periodic: np.ndarray


@dataclass(frozen=True)
class PhraseParser:
    window: int

    @property
    def gram(self) -> int:
        """N-gram size: a power of two near ``window / 6``, long enough to make chance matches rare."""
        return 1 << max(0, (self.window // 6).bit_length() - 1)

    @property
    def choice(self) -> int:
        return (self.window - self.gram + 1) // 2

    @property
    def reach(self) -> int:
        """Offset of the last minimizer range within a window."""
        return self.window - self.gram - self.choice + 1

    def parse(self, text: bytes) -> Iterator[Phrases]:
        """Parse the text in overlapping chunks so that each window lies in exactly one chunk."""
        for offset in range(0, len(text) - self.window + 1, WINDOW_BATCH_SIZE):
            data = text[offset : offset + WINDOW_BATCH_SIZE + self.window - 1]
            minimizers = self._choices(data)
            change_points = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
            since = np.concatenate([[0], change_points, [len(minimizers)] * 2])
            gram_hashes, starts = np.divmod(minimizers[since[:-2]], 1 << 32)
            ends = np.append(starts[1:] + self.gram, len(data))
            symbols = _hash_ranges(data, starts, ends)
            is_periodic = gram_hashes[1:] == gram_hashes[:-1]
            yield Phrases(
                offset,
                data,
                since,
                starts,
                ends,
                symbols,
                np.append(is_periodic, False),
            )

    def segments(
        self, phrases: Phrases, is_unique: np.ndarray
    ) -> Iterator[dict[str, object]]:
        """Yield runs of anchors that have a window with no unique or periodic phrase in its core.

        A segment extends one window past the last anchor it owns, or up to the next unique or
        periodic phrase. Only owned anchors have ``leads``, the hashes of the bytes from ``since``
        to the anchor. ``depths`` is the number of phrases to compare starting at each anchor.
        """
        offset, data, since, starts, ends, symbols, is_periodic = phrases
        indices = np.arange(len(symbols))
        breaks = np.where(is_unique | is_periodic, indices, len(symbols))
        next_break = np.minimum.accumulate(breaks[::-1])[::-1]
        may_repeat = since[indices] + self.reach < since[next_break + 1]
        stops = np.minimum(np.searchsorted(ends, starts + self.window) + 1, next_break)
        for run_start, run_end in _find_true_runs(may_repeat).tolist():
            for first in range(run_start, run_end, SEGMENT_ANCHORS):
                owned = slice(first, min(first + SEGMENT_ANCHORS, run_end))
                stop = stops[owned.stop - 1]
                segment_start = since[first]
                yield {
                    "offset": offset + segment_start,
                    "data": data[segment_start : since[owned.stop] + self.window - 1],
                    "symbols": symbols[first:stop],
                    "leads": _hash_ranges(data, since[owned], starts[owned]),
                    "depths": stops[first:stop] - indices[first:stop],
                    "since": since[first : stop + 2] - segment_start,
                    "ends": ends[first:stop] - segment_start,
                }

    def periodic_parts(self, phrases: Phrases) -> Iterator[dict[str, object]]:
        """Yield the windows with a periodic phrase in their core, keyed by the first such ``phrase``.

        Each part is small enough that all of its windows overlap.
        """
        offset, data, since, _, _, symbols, is_periodic = phrases
        periodic_indices = np.flatnonzero(is_periodic)
        run_end = 0
        n_windows = len(data) - self.window + 1
        run_keys = zip(
            symbols[periodic_indices].tolist(),
            (periodic_indices - np.arange(len(periodic_indices))).tolist(),
        )
        for (phrase, _), run in groupby(
            zip(run_keys, periodic_indices.tolist()), itemgetter(0)
        ):
            indices = [index for _, index in run]
            run_start = max(run_end, since[indices[0] + 1] - self.reach)
            run_end = min(since[indices[-1] + 1], n_windows)
            for start in range(run_start, run_end, self.window):
                end = min(start + self.window, run_end) + self.window - 1
                yield {
                    "offset": offset + start,
                    "data": data[start:end],
                    "phrase": phrase,
                }

    def _choices(self, data: bytes) -> np.ndarray:
        """Return the leftmost minimum hash per ``choice`` n-grams, with its position in the low bits."""
        hashes = _BYTE_HASHES.take(np.frombuffer(data, np.uint8))
        for level in range(self.gram.bit_length() - 1):
            hashes = hashes[: -(1 << level)] * _FACTORS[level] + hashes[1 << level :]
        keys = hashes.astype(np.int64) << 32 | np.arange(len(hashes))
        width = 1
        while step := min(width, self.choice - width):
            keys = np.minimum(keys[:-step], keys[step:])
            width += step
        return keys


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end of each run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    hashes = [
        digest(data[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return (np.array(hashes, np.uint64) >> 1).view(np.int64)
