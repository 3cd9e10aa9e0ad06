"""Least squares and ridge regression from `Moments`, and linear models scored with native Spark SQL expressions."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.arrow import to_lists, to_matrix
from tabulark.functions.columns import sql_double, sql_sum
from tabulark.models.moments import (
    NOISE_TOLERANCE,
    Moments,
    factors_by_part,
    fold_splits,
)
from tabulark.operators.encoding import MAX_FEATURES, Encoding
from tabulark.runtime import collect_bounded, create_local_df

INTERCEPT = "const"
NEGLIGIBLE_COEFFICIENT = 1e-9

_MAX_IN_MEMORY_FACTORS = 4_096
_MODEL_SCHEMA = (
    "position int, term string, column_name string, level string, coefficient double"
)


@dataclass(frozen=True)
class LinearModel:
    """A linear model whose coefficients are the intercept followed by one slope per encoded feature."""

    encoding: Encoding
    coefficients: np.ndarray

    @classmethod
    def from_table(cls, df: DataFrame) -> "LinearModel":
        """Load a model from a DataFrame produced by `to_table`."""
        rows = sorted(
            collect_bounded(df, 2 * MAX_FEATURES, "model terms"),
            key=lambda row: row.position,
        )
        numeric_columns, levels = [], {}
        for row in rows[1:]:
            if row.level is None:
                numeric_columns.append(row.column_name)
            else:
                levels.setdefault(row.column_name, []).append(row.level)
        return cls(
            Encoding(numeric_columns, levels),
            np.array([row.coefficient for row in rows]),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row per term, including its source column and categorical level."""
        terms = zip(
            [INTERCEPT, *self.encoding.names],
            [(None, None), *self.encoding.terms],
            self.coefficients,
        )
        rows = (
            (position, name, *source, value)
            for position, (name, source, value) in enumerate(terms)
        )
        return create_local_df(spark, rows, _MODEL_SCHEMA)

    def prediction(self) -> Column:
        """Return the prediction expression for any DataFrame with the model's columns. Unseen levels contribute 0."""
        intercept, *slopes = map(sql_double, self.coefficients)
        return F.expr(
            sql_sum(
                [
                    intercept,
                    *(
                        f"{b} * {x}"
                        for b, x in zip(slopes, self.encoding.expressions())
                    ),
                ]
            )
        )


def least_squares(moments: Moments) -> np.ndarray:
    """Fit ordinary least squares with an intercept, choosing the minimum-norm slopes if the solution is not unique.

    Columns are normalized before the rank is determined, so a feature's scale cannot make it appear collinear.
    """
    design, target = moments.centred
    has_variance = design.any(axis=0)
    slopes = np.zeros(design.shape[1])
    norms = np.linalg.norm(moments.factor[:, 1:-1], axis=0)[has_variance]
    u, singular_values, vt = np.linalg.svd(
        design[:, has_variance] / norms, full_matrices=False
    )
    rank = int(np.sum(singular_values > NOISE_TOLERANCE))
    solution = vt[:rank].T @ (u[:, :rank].T @ target / singular_values[:rank]) / norms
    null_space = np.linalg.qr((vt[rank:] / norms).T)[0]
    slopes[has_variance] = solution - null_space @ (null_space.T @ solution)
    return moments.with_intercept(slopes)


def ridge(moments: Moments, alpha: float) -> np.ndarray:
    """Fit ridge regression: minimize the sum of squared errors plus `alpha` times the sum of squared slopes."""
    design, target = moments.centred
    n_features = design.shape[1]
    q, r = np.linalg.qr(np.vstack([design, np.sqrt(alpha) * np.eye(n_features)]))
    return moments.with_intercept(
        np.linalg.solve(r, q.T @ np.r_[target, np.zeros(n_features)])
    )


def ridge_r_squared(folds: dict[int, Moments], alphas: Sequence[float]) -> list[float]:
    """Return the mean held-out R squared per alpha, skipping constant-target folds. Empty if fewer than two remain."""
    splits = [
        (train, test) for train, test in fold_splits(folds) if test.target_variation
    ]
    if len(splits) < 2:
        return []
    return [
        float(
            np.mean(
                [
                    1 - test.squared_error(ridge(train, alpha)) / test.target_variation
                    for train, test in splits
                ]
            )
        )
        for alpha in alphas
    ]


def zero_negligible_coefficients(coefficients: np.ndarray) -> np.ndarray:
    """Set coefficients that are only floating-point noise to exactly 0."""
    return np.where(np.abs(coefficients) < NEGLIGIBLE_COEFFICIENT, 0.0, coefficients)


def least_squares_per_group(
    df: DataFrame, group_col: str, encoding: Encoding, target_col: str
) -> DataFrame:
    """Fit one model per value of the string column `group_col` and return rows of `term`, `coefficient` and `n_rows`.

    Rows are reduced to factors map-side, so only a few small matrices per group and partition are shuffled.
    Categorical levels that do not occur in a group are omitted from its terms.
    """
    factor_size = len(encoding.names) + 2
    terms = np.array([INTERCEPT, *encoding.names], object)
    is_indicator = np.arange(factor_size - 1) > len(encoding.numbers)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            item for batch in batches if len(batch) for item in factors_by_part(batch)
        )
        while chunk := sorted(
            islice(partials, _MAX_IN_MEMORY_FACTORS), key=itemgetter(0)
        ):
            for key, group_partials in groupby(chunk, key=itemgetter(0)):
                moments = Moments.total(
                    Moments(*partial) for _, partial in group_partials
                )
                yield pa.record_batch(
                    {
                        "part": [key],
                        "n": [moments.n],
                        "factor": to_lists(moments.factor[None]),
                    }
                )

    def fit_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = Moments(0, np.zeros((factor_size, factor_size)))
        key = None
        for batch in batches:
            batch_moments = Moments(
                int(batch["n"].to_numpy().sum()),
                to_matrix(batch["factor"]).reshape(-1, factor_size),
            )
            moments = Moments.total([moments, batch_moments])
            key = batch["part"][0]
        is_present = ~is_indicator | moments.factor[:, :-1].any(axis=0)
        coefficients = zero_negligible_coefficients(least_squares(moments))[is_present]
        yield pa.record_batch(
            {
                "part": pa.repeat(key, len(coefficients)),
                "term": terms[is_present],
                "coefficient": coefficients,
                "n_rows": pa.repeat(moments.n, len(coefficients)),
            }
        )

    encoded_df = df.select(
        F.col(group_col).alias("part"),
        encoding.vector().alias("features"),
        F.col(target_col).alias("y"),
    )
    factors_df = encoded_df.mapInArrow(
        aggregate_partition, "part string, n bigint, factor array<double>"
    )
    coefficients_df = factors_df.groupBy("part").applyInArrow(
        fit_group, "part string, term string, coefficient double, n_rows bigint"
    )
    return coefficients_df.withColumnRenamed("part", group_col)
