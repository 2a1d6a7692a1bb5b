"""Document quality scoring with a k-nearest neighbours classifier.

Texts are embedded with latent semantic analysis (LSA) fitted on the whole corpus. A bounded set of
labeled embeddings is broadcast and searched exactly using blocked matrix multiplication. Each
document's nearest neighbours then vote, weighted by cosine similarity.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilworks.llm.batches import Batches, Columns, map_batches, map_partitions
from perilworks.llm.corpus import text_or_empty
from perilworks.llm.text_features import NUM_TERMS, compute_term_vectors

_BLOCK_ROWS = 128


@dataclass(frozen=True)
class NeighbourClassifier:
    """A k-NN model holding an LSA projection and labeled, unit-length reference embeddings."""

    projection: np.ndarray
    references: np.ndarray
    labels: np.ndarray

    def scores(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        vectors = _embed(texts, self.projection)
        blocks = np.split(vectors, range(_BLOCK_ROWS, len(vectors), _BLOCK_ROWS))
        return np.concatenate([self._vote(block, neighbours) for block in blocks])

    def _vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        similarities = vectors @ self.references.T
        kth = max(0, len(self.labels) - neighbours)
        cutoff = np.maximum(np.partition(similarities, kth, axis=1)[:, [kth]], 1e-6)
        row_idx, neighbour_idx = np.divmod(
            np.flatnonzero(similarities >= cutoff), len(self.labels)
        )
        weights = similarities[row_idx, neighbour_idx].astype(float)
        total_weight = np.bincount(row_idx, weights, len(vectors))
        positive_weight = np.bincount(
            row_idx, weights * self.labels[neighbour_idx], len(vectors)
        )
        fallback = np.full(len(vectors), self.labels.mean())
        return np.divide(
            positive_weight, total_weight, out=fallback, where=total_weight > 0
        )


def train_neighbour_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    dimensions: int = 48,
    max_references: int = 16_384,
) -> NeighbourClassifier:
    """Fit the LSA projection on all ``docs`` and embed the labeled ones as references.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1). Null labels and ids are ignored, and multiple
    labels per document are averaged. At most ``max_references`` labeled documents are sampled by
    id hash, which bounds the reference matrix at ``max_references * dimensions`` floats.
    """
    projection = _fit_latent_space(docs, dimensions)
    valid_labels = labels.dropna(subset=["doc_id", "label"]).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    sampled_labels = F.broadcast(
        mean_labels.orderBy(F.xxhash64("doc_id")).limit(max_references)
    )
    labeled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )

    def embed_batch(batch: pa.RecordBatch) -> Columns:
        vectors = [vector.tobytes() for vector in _embed(batch["text"], projection)]
        return {"doc_id": batch["doc_id"], "label": batch["label"], "vector": vectors}

    embeddings = map_batches(
        labeled_docs, embed_batch, "doc_id bigint, label double, vector binary"
    ).distinct()
    reference_table = (
        embeddings.orderBy(F.xxhash64("doc_id", "vector"))
        .limit(max_references)
        .toArrow()
    )
    references = np.frombuffer(
        b"".join(reference_table["vector"].to_pylist()), np.float32
    )
    return NeighbourClassifier(
        projection,
        references.reshape(-1, dimensions),
        reference_table["label"].to_numpy(),
    )


def score_quality(
    docs: DataFrame, classifier: NeighbourClassifier, *, neighbours: int = 7
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the weighted mean label of its neighbours.

    Scores depend only on the full text; other columns, null ids and duplicate rows have no effect.
    References tied with the k-th neighbour are included. A text with no similar reference, such as
    a null or empty one, gets the mean label. If there are no references, every score is 0.5.
    """
    classifier_bc = docs.sparkSession.sparkContext.broadcast(classifier)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "score": classifier_bc.value.scores(batch["text"], neighbours),
        }

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return map_batches(texts, score_batch, "doc_id bigint, score double")


def _embed(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    vectors = compute_term_vectors(texts) @ projection
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _fit_latent_space(docs: DataFrame, dimensions: int) -> np.ndarray:
    """Build a projection from the top right singular vectors of the IDF-weighted term matrix.

    The vectors are computed from the fixed-size Gram matrix. Per-partition Gram matrices are summed
    by row, with one extra row holding each term's document frequency.
    """
    schema = "term int, sums binary"
    partial_sums = map_partitions(
        docs.select(text_or_empty().alias("text")), _compute_partial_gram_matrix, schema
    )
    totals = np.zeros((NUM_TERMS + 1, NUM_TERMS))
    for term, sums in map_partitions(
        partial_sums.repartition("term"), _sum_gram_rows, schema
    ).collect():
        totals[term] = np.frombuffer(sums)
    gram, doc_freq = totals[:-1], totals[-1]
    idf = 1 + np.log((1 + doc_freq.max()) / (1 + doc_freq))
    _, eigenvectors = np.linalg.eigh(gram * np.outer(idf, idf))
    return (idf[:, None] * eigenvectors[:, -dimensions:]).astype(np.float32)


def _compute_partial_gram_matrix(batches: Batches) -> Iterator[Columns]:
    totals = np.zeros((NUM_TERMS + 1, NUM_TERMS), np.float32)
    for batch in batches:
        vectors = compute_term_vectors(batch["text"])
        totals[:-1] += vectors.T @ vectors
        totals[-1] += np.count_nonzero(vectors, axis=0)
    terms = np.flatnonzero(totals.any(axis=1))
    yield {"term": terms, "sums": [totals[term].tobytes() for term in terms]}


def _sum_gram_rows(batches: Batches) -> Iterator[Columns]:
    totals = defaultdict(lambda: np.zeros(NUM_TERMS))
    for batch in batches:
        for term, sums in zip(batch["term"].to_pylist(), batch["sums"].to_pylist()):
            totals[term] += np.frombuffer(sums, np.float32)
    yield {"term": list(totals), "sums": [sums.tobytes() for sums in totals.values()]}
