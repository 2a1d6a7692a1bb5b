import random
from collections import Counter

import numpy as np
import pytest

from perilworks.llm.sharding import (
    assign_shards,
    compute_file_stats,
    hilbert_index,
    write_shards,
)
from tests.support import collect_sorted_tuples

SCHEMA = (
    "doc_id bigint, text string, source string, score double, slot string, row string"
)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.indices([1 << bits] * dimensions).reshape(dimensions, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_shards_are_balanced_and_allow_file_pruning_on_either_dimension(
    table, tmp_path
):
    rng = random.Random(1)
    rows = [
        (n, "x" * 9, f"s{rng.randrange(100):02}", rng.random(), "replaced", "kept")
        for n in range(3_001)
    ]
    rows += [
        (None, None, None, None, None, "kept"),
        (-1, "", "", float("nan"), None, "kept"),
    ]
    sharded = assign_shards(
        table(rows, SCHEMA), ["source", "score"], 16, file_bytes=700
    )
    written = write_shards(sharded, str(tmp_path / "shards"))
    assignments = collect_sorted_tuples(written, "shard", "slot", "row")
    sizes = Counter(shard for shard, *_ in assignments)
    assert set(sizes.values()) == {187, 188} and len(assignments) == len(rows)
    assert assignments == [
        (shard, slot, "kept") for shard in range(16) for slot in range(sizes[shard])
    ]

    file_stats = compute_file_stats(written, ["source", "score"]).collect()
    assert len(file_stats) == len(written.inputFiles()) > 50
    assert (
        sum(row.min_source <= "s30" <= row.max_source for row in file_stats)
        < len(file_stats) / 4
    )
    assert (
        sum(row.min_score <= 0.7 <= row.max_score for row in file_stats)
        < len(file_stats) / 4
    )


def test_balances_bytes_despite_hot_key_long_text_and_duplicate_rows(table):
    rows = [(n, "é" * (n % 50), "hot" if n % 2 else f"s{n}") for n in range(2_000)]
    rows += [(7_000, "x" * 3_000, "hot"), rows[0]]
    sharded = assign_shards(
        table(rows, SCHEMA), ["source"], 4, balance="bytes"
    ).collect()
    assert len({(row.shard, row.slot) for row in sharded}) == len(rows)
    sizes = np.bincount(
        [r.shard for r in sharded], [len(r.text.encode()) + 1 for r in sharded]
    )
    assert np.abs(sizes - sizes.sum() / 4).max() <= 3_001


def test_empty_input_and_too_many_dimensions(table):
    assert assign_shards(table([], SCHEMA), ["source"], 4).isEmpty()
    with pytest.raises(ValueError, match="63 bits"):
        assign_shards(table([], SCHEMA), ["source"] * 8, 4)
