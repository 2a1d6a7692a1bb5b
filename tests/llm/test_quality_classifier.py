import numpy as np
import pyarrow as pa
import pytest

from perilworks.llm.quality_classifier import score_quality, train_neighbour_classifier
from perilworks.llm.text_features import compute_term_vectors
from tests.support import collect_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, label int"


def test_scores_match_weighted_nearest_neighbour_votes(documents, table, prose):
    texts = [prose(seed, 40 + seed) for seed in range(300)] + [prose(1, 50_000)]
    docs = documents(
        [(None, texts[0]), *enumerate(texts), (300, texts[300]), (400, None)]
    )
    labels = [(n, n % 2) for n in range(200)] + [
        (250, None),
        (None, 1),
        (9_999, 1),
        (0, 0),
    ]
    model = train_neighbour_classifier(
        docs, table(labels, LABEL_SCHEMA), max_references=50
    )
    assert model.references.shape == (50, 48)

    vectors = compute_term_vectors(pa.array(texts)) @ model.projection.astype(float)
    similarities = (
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ model.references.T
    )
    nearest = np.argsort(-similarities, axis=1)[:, :5]
    votes = np.average(
        model.labels[nearest], 1, np.take_along_axis(similarities, nearest, 1)
    )
    scores = [
        score
        for _, score in collect_sorted_tuples(score_quality(docs, model, neighbours=5))
    ]
    assert scores == pytest.approx(
        [votes[0], *votes, votes[-1], model.labels.mean()], abs=1e-4
    )


def test_term_vectors_are_independent_of_batching(prose):
    texts = ["", "a b a b", prose(1, 200), "a b", prose(1, 200)]
    unbatched = np.vstack([compute_term_vectors(pa.array([text])) for text in texts])
    assert (compute_term_vectors(pa.array(texts)) == unbatched).all()


def test_score_defaults_to_half_without_training_data(documents, table):
    model = train_neighbour_classifier(documents([]), table([], LABEL_SCHEMA))
    assert collect_sorted_tuples(score_quality(documents([(1, "text")]), model)) == [
        (1, 0.5)
    ]
    assert score_quality(documents([]), model).isEmpty()
