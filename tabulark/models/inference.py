"""Classical significance tests and information criteria for a least squares fit, computed from its `Moments`."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabulark.models.linear import INTERCEPT
from tabulark.models.moments import Moments
from tabulark.runtime import create_local_df

NEGLIGIBLE_P_VALUE = 1e-9
FIT_SCHEMA = "n_rows bigint, r_squared double, aic double, bic double"

_SUMMARY_SCHEMA = f"term string, coefficient double, std_error double, t_value double, p_value double, {FIT_SCHEMA}"
# A term is collinear if projecting out the earlier terms leaves less than this fraction of its norm.
_COLLINEARITY_TOLERANCE = 1e-9
_QUADRATURE_NODES, _QUADRATURE_WEIGHTS = np.polynomial.legendre.leggauss(64)


def regression_summary(
    spark: SparkSession, moments: Moments | None, feature_names: Sequence[str]
) -> DataFrame:
    """Return one row per term that is not collinear with earlier ones. Empty unless observations outnumber terms."""
    feature_indices = _independent_features(moments) if moments else []
    if not moments or moments.n <= len(feature_indices) + 1:
        return create_local_df(spark, [], _SUMMARY_SCHEMA)
    reduced = moments.select(feature_indices)
    dof = moments.n - len(feature_indices) - 1
    inverse = np.linalg.inv(reduced.factor[:-1, :-1])
    coefficients = inverse @ reduced.factor[:-1, -1]
    std_errors = math.sqrt(_residual_sum_of_squares(reduced) / dof) * np.linalg.norm(
        inverse, axis=1
    )
    rows, fit_stats = [], fit_statistics(reduced)
    for name, coefficient, std_error in zip(
        [INTERCEPT, *(feature_names[i] for i in feature_indices)],
        coefficients,
        std_errors,
    ):
        t_test = (
            (coefficient / std_error, two_sided_p_value(coefficient / std_error, dof))
            if std_error
            else (None, None)
        )
        rows.append((name, coefficient, std_error, *t_test, *fit_stats))
    return create_local_df(spark, rows, _SUMMARY_SCHEMA)


def fit_statistics(
    moments: Moments,
) -> tuple[int, float | None, float | None, float | None]:
    """Return the `FIT_SCHEMA` values. R squared is None for a constant target; AIC/BIC are None for a perfect fit."""
    feature_indices = _independent_features(moments)
    n = moments.n
    n_terms = len(feature_indices) + 1
    squared_error = _residual_sum_of_squares(moments.select(feature_indices))
    r_squared = (
        1 - squared_error / moments.target_variation
        if moments.target_variation
        else None
    )
    if not squared_error or n <= n_terms:
        return n, r_squared, None, None
    deviance = n * math.log(2 * math.pi * squared_error / n) + n
    return n, r_squared, deviance + 2 * n_terms, deviance + n_terms * math.log(n)


def two_sided_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value of Student's t with `dof` degrees of freedom, or 0 if it is negligible.

    With t = sqrt(dof) * tan(a), the density of the angle a is proportional to cos(a)^(dof - 1). This is smooth on a
    bounded interval, so Gauss-Legendre quadrature is accurate to about twelve digits.
    """
    end = min(math.pi / 2, 12 / math.sqrt(dof))

    def integrate_tail(start: float) -> float:
        angles = start + (end - start) * (_QUADRATURE_NODES + 1) / 2
        return (
            (end - start)
            * _QUADRATURE_WEIGHTS
            @ np.exp((dof - 1) * np.log1p(-2 * np.sin(angles / 2) ** 2))
        )

    angle = math.atan(abs(t) / math.sqrt(dof))
    p_value = float(integrate_tail(angle) / integrate_tail(0.0)) if angle < end else 0.0
    return p_value if p_value >= NEGLIGIBLE_P_VALUE else 0.0


def _residual_sum_of_squares(moments: Moments) -> float:
    """Return the residual sum of squares of the least squares fit. The features must be linearly independent."""
    return float(moments.centred[1][-1] ** 2)


def _independent_features(moments: Moments) -> list[int]:
    """Return the indices of the features that are linearly independent of the intercept and all earlier features."""
    columns = moments.factor[:, :-1].T
    basis = columns[:1] / np.linalg.norm(columns[0])
    feature_indices = []
    for i, column in enumerate(columns[1:]):
        residual = column - basis.T @ (basis @ column)
        residual -= basis.T @ (basis @ residual)
        if np.linalg.norm(residual) > _COLLINEARITY_TOLERANCE * np.linalg.norm(column):
            basis = np.vstack([basis, residual / np.linalg.norm(residual)])
            feature_indices.append(i)
    return feature_indices
