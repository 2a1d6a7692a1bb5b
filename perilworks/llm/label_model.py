"""Weak supervision label model that estimates labeling function accuracies from agreement alone.

Each labeling function (LF) votes positive (1), negative (-1) or abstains (0). The model assumes
that votes are conditionally independent given the true label and that abstentions are
uninformative. Expectation-maximization needs only the row count for each vote pattern, so a single
aggregation is enough, and it returns at most 3 ** (number of LFs) rows regardless of table size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELING_FUNCTIONS = 12

# The prior for each labeling function is 80% accuracy over 20 pseudo-observations.
_PRIOR_ACCURACY = 0.8
_PRIOR_PSEUDOCOUNT = 20
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Accuracy of each LF when it does not abstain. If all LFs abstain, the probability is 0.5."""

    accuracy: Mapping[str, float]

    def log_odds(self, votes: Column) -> Column:
        """Return the posterior log-odds of the positive class, given a vote array in LF order."""
        weights = logit(np.array(list(self.accuracy.values()))).tolist()
        terms = (votes[index] * weight for index, weight in enumerate(weights))
        return sum(terms, F.lit(0.0))

    def probability(self, votes: Column) -> Column:
        return 1 / (1 + F.exp(-self.log_odds(votes)))


def vote(yes: Column | None = None, no: Column | None = None) -> Column:
    """Build a vote from two conditions; ``no`` takes precedence, and null conditions abstain."""
    yes, no = (
        F.lit(False) if condition is None else condition for condition in (yes, no)
    )
    return F.when(no, -1).when(yes, 1).otherwise(0).cast("tinyint")


def fit_label_model(
    df: DataFrame, votes: Column, lf_names: Sequence[str]
) -> LabelModel:
    """Estimate each LF's accuracy over all rows; empty input yields the prior accuracy.

    Accuracies are clipped to at least 0.5 to prevent label switching.
    """
    if len(lf_names) > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"at most {MAX_LABELING_FUNCTIONS} voters are supported, not {len(lf_names)}"
        )
    pattern_counts = sorted(df.groupBy(votes).count().collect())
    patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        len(pattern_counts), len(lf_names)
    )
    counts = np.array([count for _, count in pattern_counts], float)
    vote_totals = counts @ (patterns != 0) + _PRIOR_PSEUDOCOUNT

    accuracy = np.full(len(lf_names), _PRIOR_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        n_positive = counts / (1 + np.exp(-patterns @ logit(accuracy)))
        n_correct = n_positive @ (patterns > 0) + (counts - n_positive) @ (patterns < 0)
        previous_accuracy = accuracy
        accuracy = np.maximum(
            0.5, (n_correct + _PRIOR_ACCURACY * _PRIOR_PSEUDOCOUNT) / vote_totals
        )
        if np.abs(accuracy - previous_accuracy).max() < _TOLERANCE:
            break
    return LabelModel(dict(zip(lf_names, accuracy.tolist())))


def logit(probability: float | np.ndarray) -> float | np.ndarray:
    return np.log(probability / (1 - probability))
