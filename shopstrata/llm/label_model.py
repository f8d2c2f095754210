"""Weak supervision: train a classifier from noisy labeling functions, without manual labels.

Expectation-maximisation estimates each labeling function's accuracy (Dawid and Skene, 1979). The
resulting soft labels train a logistic regression that also uses features no labeling function votes
on (Ratner et al., "Data Programming", 2016). Both steps need only the count of each distinct pattern
of votes and features, and the number of patterns is independent of the corpus size.
"""

import numpy as np

PRIOR_POSITIVE_RATE = 0.3
PRIOR_RELIABILITY = 0.8
# Prior strength as a pseudo-count of votes. The prior dominates when a corpus has too few candidates.
PRIOR_VOTES = 20
_MAX_ITERATIONS = 500


def _logit(probability):
    return np.log(probability / (1 - probability))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability that each row is positive, assuming labeling function errors are independent."""
    return _sigmoid(_logit(PRIOR_POSITIVE_RATE) + votes @ _logit(reliabilities))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, true_labels: np.ndarray
) -> np.ndarray:
    """Estimate each labeling function's accuracy when it does not abstain, with a lower bound of 0.5.

    ``votes`` has one row per pattern, with values 1, 0 (abstain) and -1. ``true_labels`` holds each
    pattern's label, or NaN if unknown. Unlabeled patterns with a single vote are excluded, because
    that vote could be evaluated only against the class prior.
    """
    counts = counts * ((np.abs(votes).sum(axis=1) > 1) | ~np.isnan(true_labels))
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        positive_probs = np.where(
            np.isnan(true_labels), soft_labels(votes, reliabilities), true_labels
        )[:, None]
        expected_correct = counts @ (
            positive_probs * (votes > 0) + (1 - positive_probs) * (votes < 0)
        )
        updated = (expected_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            counts @ np.abs(votes) + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.maximum(updated, 0.5)
        if np.allclose(previous, reliabilities, rtol=0, atol=1e-7):
            break
    return reliabilities


def fit_classifier(
    votes: np.ndarray,
    features: np.ndarray,
    counts: np.ndarray,
    reliabilities: np.ndarray,
) -> np.ndarray:
    """Fit the intercept, vote weights and feature weights, regularised towards the label model's weights.

    With all votes visible, the classifier would just reproduce the label model. Each pattern is
    therefore augmented with copies that mask one labeling function at a time, so the feature
    weights learn to compensate when it abstains.
    """
    vote_variants = [votes, *(votes * mask for mask in 1 - np.eye(votes.shape[1]))]
    inputs = np.vstack(
        [
            np.column_stack([np.ones(len(votes)), variant, features])
            for variant in vote_variants
        ]
    )
    targets = np.tile(soft_labels(votes, reliabilities), len(vote_variants))
    counts = np.tile(counts, len(vote_variants)) / len(vote_variants)
    weights = prior_weights = np.r_[
        _logit(PRIOR_POSITIVE_RATE), _logit(reliabilities), np.zeros(features.shape[1])
    ]
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (counts * (predicted - targets)) + PRIOR_VOTES * (
            weights - prior_weights
        )
        hessian = inputs.T * (counts * predicted * (1 - predicted)) @ inputs
        step = np.linalg.solve(hessian + PRIOR_VOTES * np.eye(len(weights)), gradient)
        weights = weights - step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-7:
            break
    return weights
