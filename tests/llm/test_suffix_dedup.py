import random

import pytest

from perilworks.llm.suffix_dedup import neighbours, remove_repeats
from perilworks.llm.suffix_dedup.difference_cover import compute_suffix_ranks
from perilworks.llm.suffix_dedup.phrases import WINDOW_BATCH_SIZE
from perilworks.llm.workspace import Workspace
from tests.llm.brute_force import remove_duplicate_spans


def assert_matches_brute_force(documents, rows: list[tuple], window: int) -> None:
    result_rows = remove_repeats(documents(rows), window).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept))
        for r in result_rows
    ]
    reference = remove_duplicate_spans([text for _, text in rows], window)
    expected = [
        (i, len((text or "").encode()), *rest)
        for (i, text), rest in zip(rows, reference)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_suffix_ranks_match_naive_sort(spark, table):
    rng = random.Random(1)
    strings = [rng.choices([0, 1], k=rng.randint(1, 60)) for _ in range(40)]
    strings += [[7] * 60, [7] * 60, [7], [0, 1] * 29]
    df = table(list(enumerate(strings)), "string bigint, symbols array<bigint>")
    suffixes = sorted(
        (s[pos:], n, pos) for n, s in enumerate(strings) for pos in range(len(s))
    )
    ranks = dict(compute_suffix_ranks(df, 60, Workspace(spark)).collect())
    assert [ranks[string_id][pos] for _, string_id, pos in suffixes] == list(
        range(len(suffixes))
    )


def test_duplicate_spans_match_brute_force_with_200_byte_window(documents, prose):
    rng = random.Random(2)
    source = prose(0, 400)
    long_text = prose(1, 60_000)
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 200,
        "b" * 201,
        "xyz " * 300,
        "é" * 99 + "ß",
    ]
    for seed in range(2, 120):
        start = rng.randrange(1_500)
        length = rng.choice([185, 195, 200, 205, 240, 700])
        texts.append(
            prose(seed, 20) + source[start : start + length] + prose(-seed - 500, 20)
        )
    cross_batch_text = long_text.encode()[WINDOW_BATCH_SIZE - 150 :][:330].decode(
        errors="ignore"
    )
    texts += [
        long_text,
        cross_batch_text,
        prose(200, 60) * 2,
        prose(201, 2_000),
        prose(201, 2_000),
    ]
    rows = [*enumerate(texts), *[(999, prose(202, 80))] * 2, (None, prose(203, 80))]
    assert_matches_brute_force(documents, rows, 200)


def test_short_window_with_small_alphabet_and_hot_phrases(documents, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_EDGES_PER_PHRASE", 40)
    rng = random.Random(3)
    texts = ["".join(rng.choices("aab", k=rng.randrange(120))) for _ in range(80)]
    assert_matches_brute_force(documents, list(enumerate(texts)), 17)


def test_empty_input_and_invalid_window_size(documents):
    assert remove_repeats(documents([])).isEmpty()
    with pytest.raises(ValueError, match="two bytes"):
        remove_repeats(documents([]), 1)
