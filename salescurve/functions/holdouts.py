"""Score all polynomial degrees on many holdout splits, in two passes that are additive over blocks.

The first pass sums Chebyshev moments. The second uses them to build polynomials that are
orthogonal over each split's training rows, with the modified Chebyshev algorithm (Gautschi, 1982).
Each degree adds one orthogonal polynomial to the previous degree's fit, so fitting all degrees
costs less than one ordinary solve.

Throughout, x is in [-1, 1], and `test_mask` has one row per point and one column per split.
"""

from collections.abc import Iterator

import numpy as np
from numpy.polynomial.chebyshev import chebvander

from salescurve.functions.least_squares import ILL_CONDITIONED_THRESHOLD, has_variance

# A linear fit is treated as singular, not just ill-conditioned, only above this condition number.
_SINGULAR_CONDITION = 1e7

# Maximum error at which a prediction of constant labels is considered exact.
_EXACT_FIT_TOLERANCE = 1e-9


def compute_split_moments(
    x: np.ndarray, y: np.ndarray, test_mask: np.ndarray, degree: int
) -> np.ndarray:
    """Return each split's test count and sum of y, then its training sums of y * T_k and T_k."""
    basis = chebvander(x, 2 * degree).T
    label_products = basis[: degree + 1] * y
    test_moments = np.stack([basis[0], y]) @ test_mask
    return np.concatenate(
        [test_moments, np.concatenate([label_products, basis]) @ ~test_mask]
    )


def compute_split_errors(
    x: np.ndarray, y: np.ndarray, test_mask: np.ndarray, moments: np.ndarray
) -> np.ndarray:
    """Return each split's test count, raw and centred sums of squares of y, and SSE per degree.

    `moments` must cover the full training set. Degrees start at 0. The error is NaN if the fit is
    not unique, or if it is above degree 1 and provably ill-conditioned.
    """
    # Sort each split's test points to the top of its column and mask the rest to 0.
    test_indices = np.argsort(~test_mask, axis=0, kind="stable")[
        : test_mask.sum(axis=0).max()
    ]
    valid_mask = np.take_along_axis(test_mask, test_indices, axis=0).astype(float)
    residuals = y[test_indices] * valid_mask
    centred = residuals - valid_mask * moments[1] / moments[0]
    stats = [
        valid_mask.sum(axis=0),
        _columnwise_dot(residuals, residuals),
        _columnwise_dot(centred, centred),
    ]

    label_moments, basis_moments = np.split(moments[2:], [(len(moments) - 1) // 3])
    condition_bound = 0
    with np.errstate(all="ignore"):
        for degree, (coeffs, sq_norm, values) in enumerate(
            _iter_orthogonal_polynomials(basis_moments, x[test_indices], valid_mask)
        ):
            residuals -= values * (
                _columnwise_dot(coeffs, label_moments[: degree + 1]) / sq_norm
            )
            # A lower bound on the condition number, so well-conditioned fits are never rejected.
            condition_bound = np.maximum(
                condition_bound,
                np.sqrt(basis_moments[0] * _columnwise_dot(coeffs, coeffs) / sq_norm),
            )
            threshold = ILL_CONDITIONED_THRESHOLD if degree > 1 else _SINGULAR_CONDITION
            stats.append(
                np.where(
                    condition_bound <= threshold,
                    _columnwise_dot(residuals, residuals),
                    np.nan,
                )
            )
    return np.stack(stats)


def r_squared(errors: np.ndarray) -> np.ndarray:
    """Compute R-squared per split and degree (from 1) from the output of `compute_split_errors`.

    The score is 1 or 0 for constant labels, and NaN for a single test row.
    """
    (num_rows, sum_squares, total_ss), sse = errors[:3], errors[4:]
    constant_scores = np.where(sse <= _EXACT_FIT_TOLERANCE**2 * num_rows, 1, 0 * sse)
    with np.errstate(all="ignore"):
        scores = np.where(
            has_variance(total_ss, sum_squares), 1 - sse / total_ss, constant_scores
        )
    return np.where(num_rows > 1, scores, np.nan).T


def _iter_orthogonal_polynomials(
    basis_moments: np.ndarray, x: np.ndarray, valid_mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each orthogonal polynomial's Chebyshev coefficients, squared norm and values at `x`.

    Uses the three-term recurrence p[k+1] = (2x - `alpha`) * p[k] - `beta` * p[k-1]. `moments`
    holds the training sums of p[k] times each Chebyshev term of degree k or higher.
    """
    coeffs = np.ones_like(basis_moments[:1])
    moments = basis_moments
    values = valid_mask
    two_x = 2 * x
    yield coeffs, moments[0], values
    alpha = 2 * moments[1] / moments[0]
    prev_coeffs = coeffs
    coeffs = np.stack([-alpha, 2 * coeffs[0]])
    prev_moments = moments
    moments = moments[2:] + moments[:-2] - alpha * moments[1:-1]
    prev_values = values
    values = (two_x - alpha) * values
    prev_sq_norm = prev_moments[0]
    while True:
        sq_norm = 2 * moments[0]
        yield coeffs, sq_norm, values
        if len(moments) == 1:
            return
        beta = sq_norm / prev_sq_norm
        alpha = (moments[1] - beta * prev_moments[1]) / moments[0]
        next_coeffs = np.concatenate(
            [np.zeros_like(coeffs[:1]), 2 * coeffs[:1], coeffs[1:]]
        )
        next_coeffs[:-1] -= alpha * coeffs
        next_coeffs[:-2] += coeffs[1:] - beta * prev_coeffs
        prev_coeffs = coeffs
        coeffs = next_coeffs
        prev_sq_norm = sq_norm
        prev_moments, moments = (
            moments,
            moments[2:]
            + moments[:-2]
            - alpha * moments[1:-1]
            - beta * prev_moments[2:-2],
        )
        prev_values, values = values, (two_x - alpha) * values - beta * prev_values


def _columnwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("is,is->s", left, right)
