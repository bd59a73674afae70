"""Train a classifier from noisy votes without ground truth, following Ratner et al. (2016).

Both models are fitted on aggregated data: one row per distinct pattern, with its span count.
"""

from dataclasses import dataclass

import numpy as np

from salescurve.llm.logistic import logit, sigmoid

# Priors for labeler accuracy and positive rate, and their weight as a pseudo-count. They stabilize
# the estimates on a small corpus and break the symmetry between the positive and negative classes.
_PRIOR_ACCURACY = 0.85
_PRIOR_SHARE = 0.3
_PRIOR_WEIGHT = 20

# Clip each entity type's class prior to this range, so that a type that is almost always negative
# in the corpus cannot override the labelers on a rare positive span.
_CLASS_PRIOR_RANGE = (0.2, 0.8)


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's accuracy when it does not abstain, and each entity type's class prior."""

    accuracies: np.ndarray
    shares: np.ndarray

    def posterior(self, entity_types: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability, assuming independent labeler errors."""
        return sigmoid(
            logit(self.shares)[entity_types] + votes @ logit(self.accuracies)
        )


def fit_label_model(
    entity_types: np.ndarray, votes: np.ndarray, counts: np.ndarray, n_entity_types: int
) -> LabelModel:
    """Estimate labeler accuracies from agreement among votes (-1, 0, 1), running EM to convergence."""
    model = LabelModel(
        np.full(votes.shape[1], _PRIOR_ACCURACY), np.full(n_entity_types, _PRIOR_SHARE)
    )
    while True:
        positives = counts * model.posterior(entity_types, votes)
        correct_votes = positives @ (votes > 0) + (counts - positives) @ (votes < 0)
        accuracies = _smoothed_rate(
            correct_votes, counts @ (votes != 0), _PRIOR_ACCURACY
        )
        counts_by_type = (
            np.bincount(entity_types, weights, n_entity_types)
            for weights in (positives, counts)
        )
        class_priors = _smoothed_rate(*counts_by_type, _PRIOR_SHARE)
        updated = LabelModel(
            accuracies.clip(0.5, 0.99), class_priors.clip(*_CLASS_PRIOR_RANGE)
        )
        delta = np.append(
            updated.accuracies - model.accuracies, updated.shares - model.shares
        )
        if abs(delta).max() < 1e-5:
            return updated
        model = updated


def fit_soft_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    n_features: int,
    n_iter: int = 60,
) -> np.ndarray:
    """Fit a ridge logistic regression on probabilistic labels and return its weights.

    Each row of `features` holds its active feature indices, one per column. Uses block coordinate
    descent with one clipped Newton step per column.
    """
    weights = np.zeros(n_features)
    log_odds = np.zeros(len(targets))
    for _ in range(n_iter):
        for column in features.T:
            predicted = sigmoid(log_odds)
            gradient = np.bincount(column, counts * (targets - predicted), n_features)
            hessian_diag = np.bincount(
                column, counts * predicted * (1 - predicted), n_features
            )
            step = np.where(
                hessian_diag > 0, (gradient - 0.1 * weights) / (hessian_diag + 0.1), 0
            )
            weights += step.clip(-1, 1)
            log_odds = weights[features].sum(axis=1)
    return weights


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)
