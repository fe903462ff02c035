"""Combine noisy binary votes into a probability, estimating each labeling function's accuracy without ground truth.

Labeling functions (LFs) are assumed to make independent errors. Expectation-maximisation then needs only the frequency
of each vote pattern, which Spark computes over the full dataset in one aggregation with at most 3 ** n rows for n LFs.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

YES, ABSTAIN, NO = 1, 0, -1

# The prior accuracy is weighted as this fraction of an LF's votes, plus a small pseudo-count. Using a fraction keeps
# the balance between prior and evidence the same at every corpus size.
PRIOR_WEIGHT_FRACTION = 0.25
PRIOR_PSEUDO_COUNT = 4
TOLERANCE = 1e-9


def vote(yes: Column | bool = False, no: Column | bool = False) -> Column:
    """Build a vote from two conditions. `no` takes precedence, and the result is ABSTAIN if neither is true."""
    return when(lit(no), NO).when(lit(yes), YES).otherwise(ABSTAIN)


def logistic(score: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-score))


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior and the accuracy of each labeling function, in vote order."""

    prior: float
    accuracies: Mapping[str, float]

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability of the positive class given these votes."""
        score = _log_odds(self.prior) + sum(
            value * weight for value, weight in zip(votes, self._weights())
        )
        return 1 / (1 + math.exp(-score))

    def probability(self, votes: Column) -> Column:
        """Compute `posterior` for a column of vote arrays."""
        terms = (votes[index] * weight for index, weight in enumerate(self._weights()))
        return logistic(sum(terms, lit(_log_odds(self.prior))))

    def _weights(self) -> list[float]:
        return [_log_odds(accuracy) for accuracy in self.accuracies.values()]


def count_patterns(df: DataFrame) -> dict[tuple[int, ...], int]:
    """Count the rows for each distinct value of the array column `votes`."""
    return {
        tuple(votes): count for votes, count in df.groupBy("votes").count().collect()
    }


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    prior_accuracies: Mapping[str, float],
    prior: float | None = None,
) -> LabelModel:
    """Run expectation-maximisation to convergence, starting from the prior accuracies.

    The class prior is also estimated unless `prior` is given. Accuracies are floored at 0.5, so a poor labeling
    function is ignored rather than inverted. If there are no patterns, the prior accuracies are returned.
    """
    sorted_counts = sorted(pattern_counts.items())
    model = LabelModel(prior or 0.5, dict(prior_accuracies))
    while True:
        posteriors = [
            (votes, count, model.posterior(votes)) for votes, count in sorted_counts
        ]
        accuracies = {
            name: _estimate_accuracy(posteriors, i, accuracy)
            for i, (name, accuracy) in enumerate(prior_accuracies.items())
        }
        positive_rate = _smooth_with_prior(
            sum(count * prob for _, count, prob in posteriors),
            sum(pattern_counts.values()),
            0.5,
        )
        previous, model = model, LabelModel(prior or positive_rate, accuracies)
        deltas = [
            abs(accuracies[name] - previous.accuracies[name])
            for name in prior_accuracies
        ]
        if max(abs(model.prior - previous.prior), *deltas) < TOLERANCE:
            return model


def _estimate_accuracy(
    posteriors: Sequence[tuple[Sequence[int], int, float]],
    lf_index: int,
    prior_accuracy: float,
) -> float:
    outcomes = [
        (count, prob if votes[lf_index] == YES else 1 - prob)
        for votes, count, prob in posteriors
        if votes[lf_index]
    ]
    return max(
        0.5,
        _smooth_with_prior(
            sum(count * p_correct for count, p_correct in outcomes),
            sum(count for count, _ in outcomes),
            prior_accuracy,
        ),
    )


def _smooth_with_prior(successes: float, trials: int, prior_mean: float) -> float:
    weight = PRIOR_WEIGHT_FRACTION * trials + PRIOR_PSEUDO_COUNT
    return (successes + weight * prior_mean) / (trials + weight)


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
