import random

import pytest
from pyspark.sql import functions as F

from perilworks.llm.label_model import fit_label_model
from perilworks.llm.quality_rules import drop_low_quality, evaluate_quality
from tests.llm.brute_force import reference_signals
from tests.llm.conftest import CONFLICTING_COLUMNS
from tests.support import executed_plans, collect_sorted_tuples

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_signals_match_brute_force_without_python_udfs(spark, documents, prose):
    rng, parts = random.Random(1), ["a ", "b ", "\n", "\r\n", "\v", "😀#", " ", " "]
    texts = [None, "", "a " * 5, "a " * 6, prose(1, 30_000) + " " + prose(1, 600)]
    texts += ["".join(rng.choices(parts, [9, 9, *[1] * 6], k=n)) for n in range(150)]
    rows = [(None, "x"), (0, "twice"), (0, "twice"), *enumerate(texts, 1)]
    with executed_plans(spark) as plans:
        actual = collect_sorted_tuples(
            evaluate_quality(documents(rows)), "doc_id", *SIGNALS, "base_failed"
        )
    signals = [(doc_id, *reference_signals(text)) for doc_id, text in rows]
    assert actual == [(*row, row[1] < 10 or 5 * row[5] > row[1]) for row in signals]
    assert not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow", "Pandas")
    )


def test_tolerates_one_negative_vote_and_drops_low_quality_documents(documents, prose):
    high_quality = [prose(seed, 90) for seed in range(100)] + [
        prose(100, 120) + "\nRead on." * 8
    ]
    # Synthetic low-quality documents.
    low_quality = [
        prose(seed, 90).replace(" ", noise)
        for seed in range(10)
        for noise in ("### ", "!!!! ")
    ]
    filtered = drop_low_quality(
        documents(list(enumerate([*high_quality, *low_quality, None, "Too short."])))
    )
    assert collect_sorted_tuples(filtered) == [
        (*row, *CONFLICTING_COLUMNS) for row in enumerate(high_quality)
    ]


def test_label_model_recovers_accuracies_without_labels(table):
    rng = random.Random(2)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.7, "d": 0.55}

    def sample_vote(label: int, accuracy: float) -> int:
        return (rng.random() < 0.7) * (label if rng.random() < accuracy else -label)

    labels = rng.choices([1, -1], k=20_000)
    df = table(
        [([sample_vote(label, a) for a in accuracies.values()],) for label in labels],
        "v array<int>",
    )
    assert fit_label_model(df, F.col("v"), list(accuracies)).accuracy == pytest.approx(
        accuracies, abs=0.03
    )


def test_empty_input(documents):
    assert evaluate_quality(documents([])).isEmpty()
