"""Newton's method for small concave problems whose derivatives are Spark aggregates."""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

_MAX_EVALUATIONS = 200

# Convergence is quadratic, so the error after the final step is roughly this value squared.
_STEP_TOLERANCE = 1e-6

# Floating-point sums vary slightly with task completion order.
_NOISE_TOLERANCE = 1e-10


class LikelihoodEvaluation(NamedTuple):
    """A log-likelihood, its gradient and its negative Hessian, evaluated at one point."""

    value: float
    gradient: np.ndarray
    information: np.ndarray


def maximize(
    log_likelihood: Callable[[np.ndarray], LikelihoodEvaluation], ridge: np.ndarray
) -> np.ndarray:
    """Return the coefficients that maximize ``log_likelihood`` with an L2 penalty.

    The penalty is half the sum of the squared coefficients, weighted by ``ridge``.
    """
    best_coefs = np.zeros(len(ridge))
    best_value = -np.inf
    step = np.zeros(len(ridge))
    for _ in range(_MAX_EVALUATIONS):
        trial_coefs = best_coefs + step
        value, gradient, information = log_likelihood(trial_coefs)
        value -= ridge @ trial_coefs**2 / 2
        if not value >= best_value - _NOISE_TOLERANCE * abs(best_value):
            step /= 2
            continue
        best_coefs, best_value = trial_coefs, value
        step = np.linalg.solve(
            information + np.diag(ridge), gradient - ridge * best_coefs
        )
        if np.abs(step).max() < _STEP_TOLERANCE:
            return best_coefs + step
    raise ArithmeticError(f"the fit did not converge in {_MAX_EVALUATIONS} evaluations")


def first_moments(weight: str, terms: Sequence[str]) -> Column:
    """Return an aggregate expression for an array of the weighted sum of each term."""
    return expr(f"array({', '.join(f'sum(({weight}) * {term})' for term in terms)})")


def second_moments(weight: str, terms: Sequence[str]) -> Column:
    """Return an aggregate expression for the weighted sums of all pairwise products of terms.

    The result is a flattened upper triangle; expand it with ``to_symmetric_matrix``.
    """
    products = [
        f"{left} * {right}" for left, right in combinations_with_replacement(terms, 2)
    ]
    return first_moments(weight, products)


def to_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    """Expand the flattened upper triangle from ``second_moments`` into a symmetric matrix."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T
