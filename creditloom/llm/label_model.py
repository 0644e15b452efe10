"""Train a classifier by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

The label model and the classifier are both fitted on distinct combinations of votes and features,
weighted by count. There are at most a few hundred combinations, regardless of corpus size.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np

from creditloom.llm.boosted_trees import sigmoid

# Priors: the fraction of positive candidates, and the probabilities of the votes -1, 0 and 1 given
# a negative candidate (first row) or a positive one (second row).
PRIOR_POSITIVE_RATE = 0.2
PRIOR_VOTE_PROBS = np.array([[0.30, 0.68, 0.02], [0.03, 0.42, 0.55]])

# Prior strength is this pseudo-count plus a fraction of the candidates with fewer than two votes.
# Those carry no information about agreement, and in large numbers could cause label switching.
_PRIOR_PSEUDO_COUNT = 20
_PRIOR_WEIGHT = 0.1
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-8
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class LabelModel:
    """The positive rate, and vote probabilities indexed by labeler, true class and vote + 1."""

    share: float
    reliability: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        log_ratios = np.log(self.reliability[:, 1] / self.reliability[:, 0])
        prior_logit = np.log(self.share / (1 - self.share))
        return sigmoid(
            prior_logit + log_ratios[np.arange(len(log_ratios)), votes + 1].sum(axis=1)
        )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Estimate each labeler's reliability by expectation-maximisation."""
    one_hot = votes[:, :, None] == np.array([-1, 0, 1])
    has_few_votes = np.count_nonzero(votes, axis=1) < 2
    model = LabelModel(
        PRIOR_POSITIVE_RATE, np.tile(PRIOR_VOTE_PROBS, (votes.shape[1], 1, 1))
    )
    for _ in range(_MAX_ITERATIONS):
        posterior = model.posterior(votes)
        soft_counts = counts[:, None] * np.column_stack([1 - posterior, posterior])
        pseudo_counts = _PRIOR_PSEUDO_COUNT + _PRIOR_WEIGHT * soft_counts[
            has_few_votes
        ].sum(axis=0)
        vote_counts = (
            np.einsum("pt,plv->ltv", soft_counts, one_hot)
            + pseudo_counts[:, None] * PRIOR_VOTE_PROBS
        )
        n_positive = soft_counts[:, 1].sum() + _PRIOR_PSEUDO_COUNT * PRIOR_POSITIVE_RATE
        positive_rate = n_positive / (counts.sum() + _PRIOR_PSEUDO_COUNT)
        model = LabelModel(
            positive_rate, vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
        if np.abs(model.posterior(votes) - posterior).max(initial=0) < _TOLERANCE:
            break
    return model


def fit_span_classifier(
    votes: np.ndarray, features: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on the label model's soft labels.

    Returns weights for the intercept, each labeler's positive vote, each labeler's negative vote,
    and the features. Every possible vote pattern is added with a pseudo-count of 0.5, so patterns
    missing from the corpus are still scored sensibly.
    """
    label_model = fit_label_model(votes, counts)
    all_patterns = np.array(list(product((-1, 0, 1), repeat=votes.shape[1])))
    votes = np.vstack([votes, all_patterns])
    features = np.vstack([features, np.zeros((len(all_patterns), features.shape[1]))])
    counts = np.append(counts, np.full(len(all_patterns), 0.5))
    design_matrix = np.column_stack(
        [np.ones(len(votes)), votes > 0, votes < 0, features]
    )
    targets = label_model.posterior(votes)

    def loss(weights: np.ndarray) -> float:
        margins = design_matrix @ weights
        log_loss = counts @ (np.logaddexp(0, margins) - targets * margins)
        return log_loss + _L2_PENALTY * weights @ weights / 2

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(design_matrix @ weights)
        gradient = (
            design_matrix.T @ (counts * (probs - targets)) + _L2_PENALTY * weights
        )
        hessian = (design_matrix.T * counts * probs * (1 - probs)) @ design_matrix
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
