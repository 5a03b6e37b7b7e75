"""Estimate the accuracy of labelling functions from their agreement, without ground-truth labels.

Each function either abstains or votes correctly with its own probability, independently of the others. This is the
model of Ratner et al., "Data Programming" (2016), fitted by expectation-maximisation as in Dawid and Skene (1979).
"""

from dataclasses import dataclass

import numpy as np

# Prior accuracy of a labelling function, and the prior's weight as a pseudo-count of votes.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 5
# Assume no labelling function is worse than chance, which rules out the label-flipped solution.
MIN_ACCURACY = 0.5
MAX_STEPS = 200


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def logit(probability):
    return np.log(probability / (1 - probability))


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good given its row of votes (1 = good, -1 = bad, 0 = abstain)."""
        return sigmoid(logit(self.good_share) + votes @ logit(self.accuracies))

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model to the distinct vote patterns and the number of texts with each pattern.

        Accuracies are estimated under a uniform class prior. A function that only votes 'bad' covers texts with a
        different class balance than the corpus, so the corpus prior would override its votes. The class prior is
        estimated last, from texts with at least one vote.
        """
        counts = counts * patterns.any(axis=1)
        accuracies = np.full(patterns.shape[1], PRIOR_ACCURACY)
        for _ in range(MAX_STEPS):
            expected_good = counts * cls(0.5, accuracies).posterior(patterns)
            expected_correct = expected_good @ (patterns > 0) + (
                counts - expected_good
            ) @ (patterns < 0)
            estimates = (expected_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
                counts @ (patterns != 0) + PRIOR_VOTES
            )
            previous = accuracies
            accuracies = np.maximum(estimates, MIN_ACCURACY)
            if np.allclose(previous, accuracies, rtol=0, atol=1e-9):
                break
        return cls((expected_good.sum() + 1) / (counts.sum() + 2), accuracies)
