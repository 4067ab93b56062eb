"""Estimate the reliability of labeling functions without ground-truth labels.

Implements the Dawid-Skene (1979) model with two classes, good and poor. Labeling functions are
conditionally independent given the class, and each has its own probabilities of voting
``APPROVE``, ``ABSTAIN`` or ``OBJECT``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OBJECT, ABSTAIN, APPROVE = -1, 0, 1

# Prior probabilities and their strength, expressed as a pseudo-count of rows.
_PRIOR_IF_GOOD = {OBJECT: 0.02, ABSTAIN: 0.28, APPROVE: 0.70}
_PRIOR_IF_POOR = {OBJECT: 0.30, ABSTAIN: 0.20, APPROVE: 0.50}
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ROWS = 10

_TOLERANCE = 1e-7

VotePattern = tuple[int, ...]
VoteProbabilities = tuple[dict[int, float], ...]


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good rows and each labeling function's vote probabilities per class."""

    good_share: float
    if_good: VoteProbabilities
    if_poor: VoteProbabilities

    def accuracies(self) -> list[float]:
        """Return each labeling function's estimated accuracy, excluding abstentions."""
        p_good, accuracies = self.good_share, []
        for good, poor in zip(self.if_good, self.if_poor, strict=True):
            p_correct = p_good * good[APPROVE] + (1 - p_good) * poor[OBJECT]
            p_incorrect = p_good * good[OBJECT] + (1 - p_good) * poor[APPROVE]
            accuracies.append(p_correct / (p_correct + p_incorrect))
        return accuracies

    def probability(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a row with these votes is good."""
        log_odds = F.lit(self._prior_log_odds())
        for vote, weight in zip(votes, self._weights(), strict=True):
            log_odds += F.lit([weight[OBJECT], weight[ABSTAIN], weight[APPROVE]])[
                vote - OBJECT
            ]
        return (1 + F.tanh(log_odds / 2)) / 2

    def probabilities(
        self, patterns: Sequence[VotePattern]
    ) -> dict[VotePattern, float]:
        """Return the posterior probability of the good class for each vote pattern."""
        prior = self._prior_log_odds()
        weights = self._weights()
        log_odds = {p: prior + sum(map(dict.get, weights, p)) for p in patterns}
        return {
            pattern: (1 + math.tanh(logit / 2)) / 2
            for pattern, logit in log_odds.items()
        }

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _weights(self) -> list[dict[int, float]]:
        return [
            {vote: math.log(good[vote] / poor[vote]) for vote in good}
            for good, poor in zip(self.if_good, self.if_poor, strict=True)
        ]


def fit_label_model(df: DataFrame, votes: Sequence[Column]) -> LabelModel:
    """Fit the model to all rows by running expectation-maximisation until convergence.

    A single aggregation counts the vote patterns. Regardless of the row count, n labeling
    functions produce at most 3^n patterns, and the iterations need only their counts.

    Rows with no ``OBJECT`` vote are fixed as good. This makes the classes identifiable and stops
    the model from splitting a clean corpus on an irrelevant feature.
    """
    count_rows = df.groupBy(F.array(*votes)).count().collect()
    counts = dict(sorted((tuple(pattern), n) for pattern, n in count_rows))
    flagged = [pattern for pattern in counts if OBJECT in pattern]
    posteriors = {pattern: 0.5 ** pattern.count(OBJECT) ** 2 for pattern in counts}
    while True:
        model = _maximisation_step(counts, posteriors, len(votes))
        updated = model.probabilities(flagged)
        if all(
            abs(updated[pattern] - posteriors[pattern]) < _TOLERANCE
            for pattern in flagged
        ):
            return model
        posteriors |= updated


def _maximisation_step(
    counts: Mapping[VotePattern, int],
    posteriors: Mapping[VotePattern, float],
    n_functions: int,
) -> LabelModel:
    good_counts = {pattern: n * posteriors[pattern] for pattern, n in counts.items()}
    poor_counts = {pattern: n - good_counts[pattern] for pattern, n in counts.items()}
    n_good = sum(good_counts.values()) + _PRIOR_ROWS * _PRIOR_GOOD_SHARE
    return LabelModel(
        n_good / (sum(counts.values()) + _PRIOR_ROWS),
        _estimate_vote_probabilities(good_counts, _PRIOR_IF_GOOD, n_functions),
        _estimate_vote_probabilities(poor_counts, _PRIOR_IF_POOR, n_functions),
    )


def _estimate_vote_probabilities(
    weights: Mapping[VotePattern, float], prior: Mapping[int, float], n_functions: int
) -> VoteProbabilities:
    total = sum(weights.values()) + _PRIOR_ROWS
    prior_mass = {vote: _PRIOR_ROWS * prob / total for vote, prob in prior.items()}
    probabilities = tuple(dict(prior_mass) for _ in range(n_functions))
    for pattern, weight in weights.items():
        for vote_probs, vote in zip(probabilities, pattern, strict=True):
            vote_probs[vote] += weight / total
    return probabilities
