"""Polynomial least squares on one block of training rows.

A *design matrix* holds the Chebyshev terms of x, from degree 0 up, followed by y. This basis spans
the same polynomials as the monomials but stays well-conditioned at high degrees. Least squares
depends only on the inner products of the columns, so the square triangular *R factor* of the QR
decomposition can replace any number of rows, and factors are merged by stacking and factorising
them again (Demmel et al., 2012). The leading columns of a factor are the factor for each lower
degree, so one factorisation covers all degrees.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from numpy.polynomial.chebyshev import chebvander

# A fit is ill-conditioned if the ratio of its largest to smallest singular value exceeds this.
ILL_CONDITIONED_THRESHOLD = 1e4

# Labels whose relative standard deviation is at most this are constant up to rounding error.
_ZERO_VARIANCE_TOLERANCE = 1e-13


def design_matrix(x: np.ndarray, y: np.ndarray, degree: int) -> np.ndarray:
    """Build the design matrix for points with x in [-1, 1]."""
    return np.column_stack([chebvander(x, degree), y])


def factor_of(*designs: np.ndarray) -> np.ndarray:
    """Return the R factor of stacked design matrices or factors. Leading axes are batch axes."""
    *batch_shape, num_cols_axis, num_cols = designs[0].shape
    padding = np.zeros(
        (*batch_shape, max(0, num_cols - sum(d.shape[-2] for d in designs)), num_cols)
    )
    return np.linalg.qr(np.concatenate([*designs, padding], axis=-2), mode="r")


def leave_one_out_factors(
    factors: Sequence[np.ndarray], shared: np.ndarray
) -> list[np.ndarray]:
    """For each input matrix, return the R factor of `shared` and all the others, in linear time."""
    prefixes = accumulate(factors[:-1], factor_of, initial=shared)
    suffixes = list(accumulate(factors[:0:-1], factor_of, initial=shared[:0]))
    return [
        factor_of(prefix, suffix)
        for prefix, suffix in zip(prefixes, reversed(suffixes))
    ]


def solve_coefficients(factor: np.ndarray) -> np.ndarray:
    """Solve for the least-squares Chebyshev coefficients (minimum-norm if not unique)."""
    return np.linalg.lstsq(factor[:-1, :-1], factor[:-1, -1], rcond=1e-13)[0]


def squared_errors(factor: np.ndarray) -> np.ndarray:
    """Return the residual sum of squares on the training rows for each degree, starting at 0."""
    return np.cumsum(factor[:0:-1, -1] ** 2)[::-1]


def prediction_errors(factor: np.ndarray, unseen: np.ndarray) -> np.ndarray:
    """Return the SSE on a test design matrix for each degree from 0, or NaN if ill-conditioned."""
    num_terms = first_ill_conditioned_degree(factor)
    coeffs = np.cumsum(
        np.linalg.inv(factor[:num_terms, :num_terms]) * factor[:num_terms, -1], axis=1
    )
    errors = np.full(len(factor) - 1, np.nan)
    errors[:num_terms] = ((unseen[:, :num_terms] @ coeffs - unseen[:, -1:]) ** 2).sum(
        axis=0
    )
    return errors


def first_ill_conditioned_degree(factor: np.ndarray) -> int:
    """Return the degree from which all fits are ill-conditioned, or max degree + 1 if none is."""

    def is_ill_conditioned(degree: int) -> bool:
        singular_values = np.linalg.svd(
            factor[: degree + 1, : degree + 1], compute_uv=False
        )
        return bool(
            singular_values[0] > ILL_CONDITIONED_THRESHOLD * singular_values[-1]
            or singular_values[0] == 0
        )

    max_degree = len(factor) - 2
    # Most fits are well-conditioned at every degree, so check the highest first to skip the search.
    return (
        bisect_left(range(max_degree), True, key=is_ill_conditioned)
        if is_ill_conditioned(max_degree)
        else max_degree + 1
    )


def has_variance(total_ss: np.ndarray, sum_squares: np.ndarray) -> np.ndarray:
    """Check for non-zero label variance, given the centred and raw sums of squares."""
    return total_ss > _ZERO_VARIANCE_TOLERANCE**2 * sum_squares
