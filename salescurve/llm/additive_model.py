"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

Follows Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013). Each tree
splits on one feature or one feature pair, so all trees for a term sum to a single lookup table.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

from salescurve.llm.logistic import logit, sigmoid


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Each cycle adds one shallow tree to every term in turn."""

    bins: int = 48
    pair_bins: int = 12
    pairs: int = 8
    cycles: int = 80
    learning_rate: float = 0.08
    smoothing: float = 4.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis per entry in `features`, binned by `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            edges.searchsorted(values[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """Models log odds as the sum of an intercept and one table entry per term."""

    intercept: float
    terms: list[Term]

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(values)]
        return sigmoid(log_odds)


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> AdditiveModel:
    """Fit main effects by boosting, then the pairwise interactions that best explain the residuals.

    With no training examples, the model always predicts 0.5.
    """
    intercept = float(logit((labels.sum() + 1) / (len(labels) + 2)))
    if not len(labels):
        return AdditiveModel(intercept, [])
    values, log_odds = np.asfortranarray(values), np.full(len(labels), intercept)
    main_effects = _init_terms(values, 1, config.bins)
    _boost(main_effects, values, labels, log_odds, config)

    derivatives = _compute_residuals_and_hessians(labels, log_odds)

    def score_interaction(term: Term) -> float:
        return _fit_quadrant_tree(
            _histogram(term, term.cells(values), derivatives), config.smoothing
        )[0]

    interactions = sorted(
        _init_terms(values, 2, config.pair_bins), key=score_interaction, reverse=True
    )[: config.pairs]
    _boost(interactions, values, labels, log_odds, config)
    return AdditiveModel(intercept, main_effects + interactions)


def _init_terms(values: np.ndarray, arity: int, num_bins: int) -> list[Term]:
    edges = [_compute_bin_edges(column, num_bins) for column in values.T]
    nonconstant_features = [
        i for i, feature_edges in enumerate(edges) if len(feature_edges)
    ]
    return [
        Term(
            features,
            tuple(edges[i] for i in features),
            np.zeros([len(edges[i]) + 1 for i in features]),
        )
        for features in combinations(nonconstant_features, arity)
    ]


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return midpoints between quantiles, so edges fall inside gaps instead of at their ends."""
    quantiles = np.unique(
        np.quantile(column, np.linspace(0, 1, num_bins), method="nearest")
    )
    return (quantiles[:-1] + quantiles[1:]) / 2


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    config: BoostingConfig,
) -> None:
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(config.cycles):
        for term, cells in zip(terms, cells_by_term):
            fit_tree = (
                _fit_three_leaf_tree if len(term.features) == 1 else _fit_quadrant_tree
            )
            _, leaf_values = fit_tree(
                _histogram(
                    term, cells, _compute_residuals_and_hessians(labels, log_odds)
                ),
                config.smoothing,
            )
            term.table[...] += config.learning_rate * leaf_values
            log_odds += config.learning_rate * leaf_values.ravel()[cells]


def _compute_residuals_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's residual (negative gradient) and Hessian of the log loss."""
    predicted = sigmoid(log_odds)
    return labels - predicted, predicted * (1 - predicted)


def _histogram(
    term: Term, cells: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    sums = [np.bincount(cells, weights, term.table.size) for weights in derivatives]
    return np.reshape(sums, (2, *term.table.shape))


def _gain(sums: np.ndarray, smoothing: float) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + smoothing)


def _leaf_value(sums: np.ndarray, smoothing: float) -> float:
    return sums[0].sum() / (sums[1].sum() + smoothing)


def _fit_three_leaf_tree(
    sums: np.ndarray, smoothing: float
) -> tuple[float, np.ndarray]:
    """Fit the best tree with two splits on one feature; return its gain and per-bin values."""
    prefix_sums = np.cumulative_sum(sums, axis=1, include_initial=True)
    low, high = np.triu_indices(prefix_sums.shape[1])
    leaf_sums = (
        prefix_sums[:, low],
        prefix_sums[:, high] - prefix_sums[:, low],
        prefix_sums[:, -1:] - prefix_sums[:, high],
    )
    gains = sum(_gain(leaf_sum, smoothing) for leaf_sum in leaf_sums)
    best = gains.argmax()
    leaf_values = np.zeros(sums.shape[1])
    for start, end in pairwise([0, low[best], high[best], None]):
        leaf_values[start:end] = _leaf_value(sums[:, start:end], smoothing)
    return gains[best], leaf_values


def _fit_quadrant_tree(sums: np.ndarray, smoothing: float) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits two features once each; return its gain and per-cell values."""
    prefix_sums = sums.cumsum(axis=1).cumsum(axis=2)
    row_sums = prefix_sums[:, :, -1:]
    column_sums = prefix_sums[:, -1:, :]
    total = prefix_sums[:, -1:, -1:]
    leaf_sums = (
        prefix_sums,
        row_sums - prefix_sums,
        column_sums - prefix_sums,
        total - row_sums - column_sums + prefix_sums,
    )
    gains = sum(_gain(leaf_sum, smoothing) for leaf_sum in leaf_sums)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    leaf_values = np.zeros(gains.shape)
    for row_slice in (slice(row + 1), slice(row + 1, None)):
        for column_slice in (slice(column + 1), slice(column + 1, None)):
            leaf_values[row_slice, column_slice] = _leaf_value(
                sums[:, row_slice, column_slice], smoothing
            )
    return gains[row, column], leaf_values
