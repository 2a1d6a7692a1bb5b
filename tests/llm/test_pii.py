"""All names, numbers, addresses and keys in these tests are synthetic."""

import random

import pytest

from perilworks.llm.pii import find_personal_data, redact_personal_data
from perilworks.llm.pii.classifier import train_span_classifier
from tests.llm.brute_force import reference_spans
from tests.llm.conftest import CONFLICTING_COLUMNS
from tests.support import get_final_plan, collect_sorted_tuples

REDACTION_CASES = {
    "Write to 😀 a.b@mail.example.com﻿ now": "Write to 😀 [EMAIL]﻿ now",
    "+1 (202) 555-0143 or 10.0.0.255": "[PHONE] or [IP]",
    "4111 1111 1111 1111@example.org": "[CARD][EMAIL]",
    "Ask Maria Garcia at 12 Elm Street.": "Ask [NAME] at [ADDRESS].",
    "SSN 123-45-6789, born on 1990-02-03": "SSN [SSN], born on [BIRTHDATE]",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
    "jo [at] example [dot] com, 9000 1234 5678 9011": "[SPELLEDEMAIL], [ACCOUNT]",
    "signed by comrade Zork Blip": "signed by comrade [NAME]",
}
NON_PII_TEXTS = [
    None,
    "",
    "Released on 2020-02-03 in New Haven as version 1.2.3.400.",
    "See commit 0123456789abcdef0123456789abcdef and order number 9000123456789011.",
]


@pytest.fixture(scope="module")
def classifier(documents, prose):
    name_texts = [
        f"Thanks to comrade {name} Smith." for name in ("Anna", "John", "Luis")
    ] * 20
    place_texts = [f"{prose(seed, 30)} It lies near Lake Town." for seed in range(200)]
    return train_span_classifier(
        documents(list(enumerate([*REDACTION_CASES, *name_texts, *place_texts])))
    )


def test_base_spans_match_reference_regexes_without_python_udfs_or_shuffles(
    documents, classifier
):
    rng = random.Random(1)
    parts = [
        "a",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "255",
        "256",
        "00",
        "(",
        "😀",
        "x@y.z",
        "1.2.",
        "\n",
    ]
    parts += ["4111111111111111", "+49 30 1234567"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    texts += ["1 " * 50_000, "a@b" + ".c" * 50_000, "é a@b.c " * 5_000, None]
    rows = [(None, "a@b.c"), (0, "1.1.1.1"), (0, "1.1.1.1"), *enumerate(texts, 1)]
    result = find_personal_data(documents(rows), classifier).select("doc_id", "spans")
    actual = sorted(
        result.collect(), key=lambda row: (row.doc_id is not None, row.doc_id)
    )
    spans = [[(s.kind, s.start, s.end) for s in row.spans if s.base] for row in actual]
    assert spans == [reference_spans(text) for _, text in rows]
    assert not any(
        keyword in get_final_plan(result.limit(1)) for keyword in ("Python", "Exchange")
    )


def test_redacts_voted_and_learned_spans_and_preserves_non_pii_text(
    documents, classifier
):
    redacted = redact_personal_data(
        documents(list(enumerate([*REDACTION_CASES, *NON_PII_TEXTS]))), classifier
    )
    expected = enumerate([*REDACTION_CASES.values(), *NON_PII_TEXTS])
    assert collect_sorted_tuples(redacted) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]


def test_scans_very_long_word_in_linear_time(documents, classifier):
    rows = [(1, "a" * 500_000 + "@ [at] 1"), (2, "7" * 500_000)]
    assert collect_sorted_tuples(
        find_personal_data(documents(rows), classifier), "spans"
    ) == [([],), ([],)]


def test_empty_input(documents):
    assert find_personal_data(documents([])).isEmpty()
