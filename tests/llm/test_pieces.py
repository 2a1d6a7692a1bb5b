import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from perilworks.llm.corpus import get_tokenizer_path
from perilworks.llm.pieces import decode_texts, encode_texts
from tests.support import collect_sorted_tuples


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a SentencePiece unigram model with ``<unk>`` followed by the given pieces."""

    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        encoded = piece.encode()
        fields = (
            bytes([10, len(encoded)])
            + encoded
            + struct.pack("<BfBB", 21, score, 24, piece_type)
        )
        return bytes([10, len(fields)]) + fields

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(*item, 1) for item in scores.items()
    )


def test_chunked_bpe_matches_sentencepiece_and_round_trips(documents, prose):
    model = get_tokenizer_path("piece_bpe_32k.model")
    rng = random.Random(1)
    reference = SentencePieceProcessor(model_file=str(model))
    parts = [
        reference.id_to_piece(rng.randrange(259, 32_000)).strip("▁")
        for _ in range(3_000)
    ]
    parts += [" ", "  ", "\n", "\r\n", "\0", "𐀀", "Ａ", "<s>", "é", "====", "1"] * 60
    texts = [None, "", " ", "a" * 1_001, " " * 777, "-" * 500 + " x", prose(1, 6_000)]
    texts += ["".join(rng.choices(parts, k=rng.randrange(120))) for _ in range(100)]
    rows = [
        (None, "no id"),
        (0, "twice " * 30),
        (0, "twice " * 30),
        *enumerate(texts, 1),
    ]
    decoded = decode_texts(encode_texts(documents(rows), model, chunk_chars=64), model)
    assert collect_sorted_tuples(decoded) == [
        (n, reference.encode(text or ""), text or "") for n, text in rows
    ]


def test_unigram_path_scores_match_sentencepiece_viterbi(documents, tmp_path):
    rng = random.Random(2)
    pieces = {
        *"ab▁",
        *["".join(rng.choices("ab▁", k=rng.randint(2, 6))) for _ in range(60)],
    }
    scores = {piece: -rng.randrange(100, 900) / 64 for piece in sorted(pieces)}
    (model := tmp_path / "unigram.model").write_bytes(build_unigram_model(scores))
    reference = SentencePieceProcessor(model_file=str(model))
    texts = ["".join(rng.choices("aaabbb ", k=rng.randrange(400))) for _ in range(40)]
    texts += ["ab??ba" * 20, " " * 100]
    encoded = encode_texts(documents(list(enumerate(texts))), model, chunk_chars=24)
    for (_, ids, decoded), text in zip(
        collect_sorted_tuples(decode_texts(encoded, model)), texts, strict=True
    ):
        reference_ids = reference.encode(text)
        assert sum(map(reference.get_score, ids)) == sum(
            map(reference.get_score, reference_ids)
        )
        assert decoded == reference.decode(reference_ids)


def test_decoding_matches_sentencepiece_and_returns_null_for_invalid_ids(table):
    model = get_tokenizer_path("piece_bpe_32k.model")
    rng = random.Random(3)
    reference = SentencePieceProcessor(model_file=str(model))
    valid_ids = [
        rng.choices([0, 1, 2, 35, 198, 172, 259, 272, 28705], k=5) for _ in range(300)
    ]
    invalid_ids = [None, [5, None], [-1], [32_000]]
    df = table(
        list(enumerate(valid_ids + invalid_ids)), "n int, ids array<int>, text int"
    )
    decoded = [
        text for _, text in collect_sorted_tuples(decode_texts(df, model), "n", "text")
    ]
    assert decoded == reference.decode(valid_ids) + [None] * 4


def test_empty_input_and_invalid_chunk_size(documents):
    model = get_tokenizer_path("piece_bpe_32k.model")
    assert encode_texts(documents([]), model).isEmpty()
    with pytest.raises(ValueError, match="64 characters"):
        encode_texts(documents([]), model, chunk_chars=63)
