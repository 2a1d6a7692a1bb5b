import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from perilworks.llm.corpus import get_tokenizer_path
from perilworks.llm.packing import assemble_sequences, pack_best_fit
from perilworks.llm.token_pieces import tokenize_into_pieces
from tests.llm.brute_force import best_fit_decreasing
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(documents, prose, name, by_word):
    edge_case_text = "It's ΟΔΟΣ İx é ́ a b\x1c\x85c\0 😀 a<|endoftext|>b 12345\v\f"
    texts = [
        None,
        "",
        " \n",
        edge_case_text,
        "a " * 63,
        "a " * 64,
        "x" * 5_000,
        prose(1, 20_000),
    ]
    latin_chars = [*map(chr, range(0x180)), *"   aa.,!'s" * 20]
    texts.append("".join(random.Random(1).choices(latin_chars, k=20_000)))
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    expected = []
    rows = [*enumerate(texts), (3, edge_case_text), (None, edge_case_text)]
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        parts = [ids[start : start + 64] for start in range(0, len(ids), 64)]
        expected += [
            (doc_id, n, 64 * n, len(part), part.tobytes())
            for n, part in enumerate(parts)
        ]
    pieces = tokenize_into_pieces(
        documents(rows), get_tokenizer_path(name), 64, end_id=1, by_word=by_word
    )
    assert Counter(map(tuple, pieces.collect())) == Counter(expected)


def test_packing_is_complete_contiguous_and_close_to_sequential_best_fit(table):
    rng = random.Random(1)
    lengths = [min(256, 1 + int(rng.lognormvariate(3.8, 0.9))) for _ in range(1_000)]
    lengths += [40] * 500
    rows = [(length, "kept", "replaced") for length in [*lengths, None, 0, 257]]
    packed = pack_best_fit(table(rows, "length int, id string, offset string"), 256)
    placements = collect_sorted_tuples(packed, "sequence_id", "offset", "length", "id")
    sizes = Counter()
    assert placements[:3] == [(None, None, length, "kept") for length in (None, 0, 257)]
    for sequence_id, offset, length, _ in placements[3:]:
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    assert (
        sorted(row[2] for row in placements[3:]) == sorted(lengths)
        and max(sizes.values()) <= 256
    )
    assert len(sizes) <= 1.02 * best_fit_decreasing(lengths, 256)


def test_assigns_each_piece_to_best_fitting_sequence(table):
    pieces = [(length, length, bytes([length])) for length in (6, 7, 8, 2, 3, 4)]
    packed = pack_best_fit(table(pieces, "doc_id bigint, length int, ids binary"), 10)
    assert collect_sorted_tuples(
        assemble_sequences(packed), "doc_ids", "offsets", "ids"
    ) == [
        ([length, 10 - length], [0, length], bytes([length, 10 - length]))
        for length in (6, 7, 8)
    ]


def test_single_token_pieces_and_empty_input(table):
    packed = pack_best_fit(table([(1,)] * 1_000, "length int"), 100)
    assert (
        collect_sorted_tuples(packed.groupBy("sequence_id").count(), "count")
        == [(100,)] * 10
    )
    assert pack_best_fit(table([], "length int"), 100).isEmpty()
