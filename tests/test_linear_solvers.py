"""Property-based tests for the linear solvers on small, badly scaled and rank-deficient problems."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tabulark.models.linear import least_squares
from tabulark.models.moments import Moments, compute_triangular_factor
from tests import brute_force

GIVEN_RANDOM_PROBLEMS = given(seed=st.integers(0, 2**32), n=st.integers(1, 60))
DETERMINISTIC_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def make_regression_problem(
    seed: int, n: int
) -> tuple[np.ndarray, np.ndarray, Moments]:
    """Generate features, ratings and their moments for reviewers sampled with replacement.

    Each row has three unscaled numeric features plus one-hot encoded categoricals with no level dropped.
    """
    rng = np.random.default_rng(seed)
    numeric_features = rng.integers([1940, 90, 55], [2005, 300, 80], size=(n, 3))
    profiles = np.hstack(
        [
            numeric_features,
            *(
                np.eye(levels)[rng.integers(levels, size=n)]
                for levels in (4, 2, 3, 1, 2)
            ),
        ]
    )
    x = profiles[rng.integers(n, size=n)]
    y = rng.integers(1, 6, size=n).astype(float)
    blocks = np.array_split(np.column_stack([np.ones(n), x, y]), min(n, 3))
    return (
        x,
        y,
        Moments.total(
            Moments(len(block), compute_triangular_factor(block)) for block in blocks
        ),
    )


@DETERMINISTIC_SETTINGS
@GIVEN_RANDOM_PROBLEMS
def test_least_squares_returns_minimum_norm_coefficients(seed, n):
    x, y, moments = make_regression_problem(seed, n)
    np.testing.assert_allclose(
        least_squares(moments),
        brute_force.fit_least_squares(x, y),
        rtol=1e-6,
        atol=1e-7,
    )
