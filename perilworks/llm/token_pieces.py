"""Tokenize documents and split them into pieces that fit a training sequence."""

from array import array
from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from perilworks.llm.batches import (
    Columns,
    list_offsets,
    map_batches,
    positions_within_runs,
    split_words,
)
from perilworks.llm.corpus import text_or_empty
from perilworks.llm.word_cache import WordCache

_LATIN_LETTERS = [chr(code) for code in range(0x180) if chr(code).isalpha()]
_PUNCTUATION = '.,;:!?)"#$%&*'


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: Path,
    max_length: int,
    *,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Return one row per piece, with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded with the ``tokenizers`` file at ``tokenizer_path``, and ``end_id`` is
    appended. Only documents longer than ``max_length`` tokens are split, into full pieces and a
    remainder. ``ids`` holds little-endian unsigned 32-bit integers. If the tokenizer discards
    whitespace, ``by_word`` produces the same ids much faster.

    Null or empty text produces only ``end_id``. Rows are processed independently, even if their ids
    are null or duplicated. Other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        encoded = _build_encoder(definition.value, by_word)(batch["text"])
        doc_ends = list_offsets(encoded)[1:]
        token_ids = np.insert(encoded.flatten().to_numpy(), doc_ends, end_id).astype(
            "<u4"
        )
        doc_lengths = np.diff(doc_ends, prepend=0) + 1
        piece_counts = -(-doc_lengths // max_length)
        row_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_indices = positions_within_runs(piece_counts)
        piece_lengths = np.minimum(
            max_length, doc_lengths[row_indices] - piece_indices * max_length
        )
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * max_length,
            "length": piece_lengths,
            "ids": [
                piece.tobytes()
                for piece in np.split(token_ids, np.cumsum(piece_lengths)[:-1])
            ],
        }

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(texts, tokenize_batch, schema)


@lru_cache(maxsize=1)
def _build_encoder(
    definition: str, by_word: bool
) -> Callable[[pa.Array], pa.ListArray]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    if not by_word:
        return encode_texts
    cache = WordCache(partial(map, _build_word_encoder(tokenizer)))
    return lambda texts: cache.encode(split_words(texts))


def _build_word_encoder(tokenizer: Tokenizer) -> Callable[[str], bytes]:
    """Build a word encoder that skips normalization and pre-tokenization where possible.

    These steps cost several times as much as a word's merges, so the normalized form of each Latin
    letter and the punctuation marks that get split off are precomputed. Words made of those letters
    and trailing punctuation are passed directly to the tokenizer's model.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    normalized_forms = {
        letter: "".join(pre_tokenize(letter)) for letter in _LATIN_LETTERS
    }
    normalized_forms = {
        c: form
        for c, form in normalized_forms.items()
        if pre_tokenize(f"{c}a{c}") == [f"{form}a{form}"]
    }
    punctuation = "".join(
        c for c in _PUNCTUATION if pre_tokenize(f"a{c}.{c}") == ["a", f"{c}.{c}"]
    )
    letters = frozenset(normalized_forms)
    table = str.maketrans(normalized_forms)
    tokenize = tokenizer.model.tokenize
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    can_use_fast_path = not any(
        letters.issuperset(token.rstrip(punctuation)) for token in added_tokens
    )

    def encode(word: str) -> bytes:
        stem = word.rstrip(punctuation)
        if not (can_use_fast_path and letters.issuperset(stem)):
            return array(
                "i", tokenizer.encode(word, add_special_tokens=False).ids
            ).tobytes()
        parts = filter(None, (stem.translate(table), word[len(stem) :]))
        return array(
            "i", [token.id for part in parts for token in tokenize(part)]
        ).tobytes()

    return encode
