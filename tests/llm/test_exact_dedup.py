import hashlib

import pytest
from pyspark.sql import functions as F

from perilworks.llm.bloom import build_bloom_filter
from perilworks.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.conftest import CONFLICTING_COLUMNS
from tests.support import collect_sorted_tuples

LONG_TEXT = "long text " * 200_000
ROWS = [
    *[(5, "a b"), (3, "a \t\r\n\v\fb"), (None, "a\nb"), (4, " a b"), (6, "a\N{NBSP}b")],
    *[
        (7, None),
        (8, ""),
        (9, LONG_TEXT),
        (9, LONG_TEXT),
        (10, LONG_TEXT + "."),
        (None, "alone"),
    ],
]


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 0])
def test_duplicate_groups_are_exact_even_with_saturated_bloom_filter(
    documents, max_filter_bytes
):
    filler = [
        (doc_id, "hot" if doc_id % 3 else str(doc_id)) for doc_id in range(100, 20_000)
    ]
    result = find_exact_duplicates(
        documents(ROWS + filler), max_filter_bytes=max_filter_bytes
    )
    rows = collect_sorted_tuples(result)
    assert [row[:4] for row in rows[: len(ROWS) + 3]] == [
        *[(None, None, 1, True), (None, 3, 3, False), (3, 3, 3, True), (4, 4, 1, True)],
        *[(5, 3, 3, False), (6, 6, 1, True), (7, 7, 2, True), (8, 7, 2, False)],
        *[(9, 9, 2, True), (9, 9, 2, True), (10, 10, 1, True)],
        *[(100, 100, 13_267, True), (101, 100, 13_267, False), (102, 102, 1, True)],
    ]
    assert (
        len(rows) == len(ROWS + filler)
        and rows[2][4] == hashlib.sha256(b"a b").hexdigest()
    )


def test_keeps_one_full_row_per_duplicate_group(documents):
    expected = [
        (None, "alone"),
        ROWS[1],
        *ROWS[3:6],
        (9, LONG_TEXT),
        (10, LONG_TEXT + "."),
    ]
    assert collect_sorted_tuples(drop_exact_duplicates(documents(ROWS))) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]


def test_bloom_filter_matches_all_duplicates_with_few_false_positives(spark):
    df = spark.range(50_000, numPartitions=3).union(spark.range(100, numPartitions=1))
    key = F.xxhash64("id")
    matches = collect_sorted_tuples(
        df.filter(
            build_bloom_filter(df, key, repeated=True).may_contain(key)
        ).distinct()
    )
    assert matches[:100] == [(n,) for n in range(100)] and len(matches) < 1_000


def test_empty_input(documents):
    assert (
        find_exact_duplicates(documents([])).isEmpty()
        and drop_exact_duplicates(documents([])).isEmpty()
    )
