import random

import numpy as np
import pytest

from perilworks.llm.near_dedup import (
    Similarity,
    candidates,
    drop_near_copies,
    find_near_copies,
    search,
)
from perilworks.llm.near_dedup.components import merge_components
from perilworks.llm.near_dedup.sketches import band_keys, odd_sketch
from perilworks.llm.workspace import Workspace
from tests.llm.brute_force import find_near_duplicate_components, shingles
from tests.llm.conftest import CONFLICTING_COLUMNS
from tests.support import collect_sorted_tuples


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"w{rng.random()}"
    return " ".join(words)


def test_components_match_brute_force_pairwise_comparison(
    documents, prose, monkeypatch
):
    monkeypatch.setattr(candidates, "TILE_SIDE", 16)
    monkeypatch.setattr(search, "FANOUT", 4)
    rng, variants = random.Random(1), [prose(0, 150)]
    for _ in range(120):
        variants.append(
            apply_random_edits(rng.choice(variants[:12]), rng, rng.randint(1, 3))
        )
    long_text = prose(1, 40_000)
    texts = [*variants, None, "", " \n", "One two", "one\tTWO", "two one", "É a", "é a"]
    texts += [
        long_text,
        apply_random_edits(long_text, rng, 500),
        long_text[: len(long_text) // 2] + prose(2, 20_000),
    ]
    expected = find_near_duplicate_components(dict(enumerate(texts)), 85)
    assert 20 < len(set(expected.values())) < 100
    result = find_near_copies(documents(list(enumerate(texts))), Similarity(percent=85))
    assert collect_sorted_tuples(result) == [
        (n, len(shingles(text)), expected[n], expected[n] == n)
        for n, text in enumerate(texts)
    ]


def test_keeps_one_full_row_per_group_with_inclusive_threshold(documents, prose):
    words = [f"w{n}" for n in range(104)]
    rows = [(None, prose(1, 30)), (1, " ".join(words)), (2, " ".join(words[21:]))]
    rows += [(3, None), (3, None), (4, prose(2, 30)), (4, prose(3, 30))]
    duplicates = [(5, " ".join(words[:84])), (4, prose(2, 30)), (None, prose(3, 30))]
    actual = drop_near_copies(documents(rows + duplicates)).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        ((*r, *CONFLICTING_COLUMNS) for r in rows), key=repr
    )


@pytest.mark.parametrize("union", [20, 200, 2_000, 60_000])
def test_bands_and_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs(
    union,
):
    rng = np.random.default_rng(union)
    similarity = Similarity(percent=85)

    def check_random_pair(jaccard: float) -> tuple[bool, bool]:
        hashes = rng.integers(1 << 64, size=union, dtype=np.uint64)
        diff_size = round(union * (1 - jaccard))
        sets = np.sort(hashes[diff_size // 2 :]), np.sort(
            hashes[: union - (diff_size + 1) // 2]
        )
        bands = [band_keys(hash_set, similarity.band_rows) for hash_set in sets]
        sketches = [np.frombuffer(odd_sketch(hash_set), np.uint64) for hash_set in sets]
        return (bands[0] == bands[1]).any(), similarity.slack(
            [*map(len, sets)], sketches
        ) >= 0

    assert all(all(check_random_pair(0.85)) for _ in range(50))
    assert not any(check_random_pair(0.6)[1] for _ in range(10))


def test_long_chain_merges_into_one_component(spark, table):
    nodes = random.Random(2).sample(range(600), 600)
    edges = table(list(zip(nodes, nodes[1:])), "left bigint, right bigint")
    roots = merge_components(
        table([], "node bigint, root bigint"), edges, Workspace(spark)
    )
    assert collect_sorted_tuples(roots) == [(node, 0) for node in range(1, 600)]


def test_empty_input(documents):
    assert find_near_copies(documents([])).isEmpty()
