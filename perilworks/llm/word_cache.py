"""Per-word token ID cache for tokenizers whose tokens never cross word boundaries."""

from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa

from perilworks.llm.batches import list_offsets, lengths_to_offsets

MAX_CACHED_WORDS = 400_000
_MAX_WORD_CHARS = 64


class WordCache:
    """Cache of ``encode_words`` results: each word's token IDs as packed 32-bit integers."""

    def __init__(self, encode_words: Callable[[list[str]], Iterable[bytes]]):
        self._encode_words = encode_words
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token IDs for each text, given as a list of words."""
        dict_encoded = texts.flatten().dictionary_encode()
        packed = self._look_up(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        offsets = (
            lengths_to_offsets(np.fromiter(map(len, packed), np.int64, len(packed)))
            // 4
        )
        ids_by_word = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )
        ids = ids_by_word.take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            list_offsets(ids)[list_offsets(texts)], ids.flatten()
        )

    def _look_up(self, words: list[str]) -> list[bytes]:
        if len(self._known) > MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be seen first.
            self._known = dict(islice(self._known.items(), MAX_CACHED_WORDS * 2 // 3))
        packed = list(map(self._known.get, words))
        miss_indices = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            miss_indices, self._encode_words([words[i] for i in miss_indices])
        ):
            packed[i] = ids
            if len(words[i]) <= _MAX_WORD_CHARS:
                self._known[words[i]] = ids
        return packed
