"""PII span classifier trained on label model posteriors, without manually labeled data."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import typed_literal
from perilworks.llm.corpus import text_or_empty
from perilworks.llm.label_model import LabelModel, fit_label_model, logit
from perilworks.llm.pii.candidates import (
    FEATURE_BUCKETS,
    LABELERS,
    find_candidate_spans,
)
from perilworks.llm.pii.kinds import PII_TYPES
from perilworks.llm.workspace import Workspace

MIN_PROBABILITY = 2 / 3

# Pseudo-count: a feature's weight stays near zero until it has about this many observations.
_SMOOTHING = 10


@dataclass(frozen=True)
class SpanClassifier:
    """Naive Bayes classifier over a span's votes and hashed features.

    The features let it generalize beyond the labeling functions: a word that usually precedes
    accepted names becomes evidence for names that are missing from the gazetteers.
    """

    label_model: LabelModel
    feature_weights: list[list[float]]

    def accepts(self, candidate: Column) -> Column:
        weights = typed_literal(self.feature_weights, "array<array<double>>")[
            candidate["kind"]
        ]
        vote_log_odds = self.label_model.log_odds(candidate["votes"])
        log_odds = F.aggregate(
            candidate["features"],
            vote_log_odds,
            lambda acc, bucket: acc + weights[bucket],
        )
        return log_odds >= float(logit(MIN_PROBABILITY))


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit labeling function accuracies and feature weights on all candidate spans."""
    with Workspace(docs.sparkSession) as workspace:
        spans = docs.select(
            F.inline_outer(find_candidate_spans(text_or_empty()))
        ).dropna(subset="kind")
        candidates = workspace.write(spans.select("kind", "votes", "features"))
        model = fit_label_model(candidates, F.col("votes"), LABELERS)
        bucket_stats = (
            candidates.withColumn("bucket", F.explode("features"))
            .groupBy("kind", "bucket")
            .agg(F.count("*"), F.sum(model.probability(F.col("votes"))))
            .collect()
        )
    total_counts, pii_counts = np.zeros((2, len(PII_TYPES), FEATURE_BUCKETS))
    for type_index, bucket, count, posterior_sum in bucket_stats:
        total_counts[type_index, bucket], pii_counts[type_index, bucket] = (
            count,
            posterior_sum,
        )
    return SpanClassifier(
        model, _compute_feature_weights(total_counts, pii_counts).round(3).tolist()
    )


def _compute_feature_weights(
    total_counts: np.ndarray, pii_counts: np.ndarray
) -> np.ndarray:
    """Return each feature's smoothed log odds ratio relative to its PII type's base rate."""
    base_rate = (pii_counts.sum(axis=1, keepdims=True) + 1) / (
        total_counts.sum(axis=1, keepdims=True) + 2
    )
    smoothed_rate = (pii_counts + _SMOOTHING * base_rate) / (total_counts + _SMOOTHING)
    return logit(smoothed_rate) - logit(base_rate)
