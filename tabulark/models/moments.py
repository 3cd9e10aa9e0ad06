"""Single-pass computation of sufficient statistics for linear models.

Each task reduces its [1, features, target] rows to the triangular factor R of their QR decomposition, and factors are
merged by stacking (TSQR; Demmel et al., "Communication-optimal parallel and sequential QR", 2012). R is the same size
as a covariance matrix but does not square the condition number, which matters for unscaled features. Models can then
be fitted with any penalty, and evaluated on any union of parts, without rescanning the data.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.functions.arrow import to_matrix
from tabulark.operators.partials import merge_by_key, reduce_partitions

# Components below this fraction of a column's norm are treated as round-off error from the factorisation.
NOISE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """Row count and square R factor of [1, features, target]. Coefficient vectors start with the intercept."""

    n: int
    factor: np.ndarray

    @staticmethod
    def total(parts: Iterable["Moments"]) -> "Moments | None":
        """Merge the moments in `parts`, or return None if it is empty."""
        parts = list(parts)
        return (
            Moments(
                sum(part.n for part in parts),
                compute_triangular_factor(*(part.factor for part in parts)),
            )
            if parts
            else None
        )

    @property
    def means(self) -> np.ndarray:
        """The feature means, followed by the target mean."""
        return self.factor[0, 1:] / self.factor[0, 0]

    @property
    def centred(self) -> tuple[np.ndarray, np.ndarray]:
        """A reduced (X, y) with the same inner products as the centred data. Constant columns are zeroed."""
        centred = self.factor[1:, 1:]
        centred = centred * (
            np.linalg.norm(centred, axis=0)
            > NOISE_TOLERANCE * np.linalg.norm(self.factor[:, 1:], axis=0)
        )
        return centred[:, :-1], centred[:, -1]

    @property
    def target_variation(self) -> float:
        """The total sum of squares of the target about its mean."""
        return float(np.sum(self.centred[1] ** 2))

    def with_intercept(self, slopes: np.ndarray) -> np.ndarray:
        """Prepend the intercept that gives zero-mean residuals for `slopes`."""
        return np.r_[self.means[-1] - self.means[:-1] @ slopes, slopes]

    def select(self, feature_indices: Sequence[int]) -> "Moments":
        """Return the moments restricted to the given features."""
        return Moments(
            self.n,
            compute_triangular_factor(
                self.factor[:, [0, *(index + 1 for index in feature_indices), -1]]
            ),
        )

    def squared_error(self, coefficients: np.ndarray) -> float:
        """Return the residual sum of squares of a linear model on these rows."""
        return float(np.sum((self.factor @ np.append(coefficients, -1)) ** 2))

    def mse(self, coefficients: np.ndarray) -> float:
        """Return the mean squared error of a linear model on these rows."""
        return self.squared_error(coefficients) / self.n


def moments_by_part(
    df: DataFrame, features: Column, target: str, part: Column
) -> dict[int, Moments]:
    """Compute moments per non-empty part. `part` is a boolean or low-cardinality integer key, such as a fold ID."""
    input_df = df.select(part.cast("int"), features, F.col(target).cast("double")).toDF(
        "part", "features", "y"
    )
    merge = merge_by_key(
        lambda left, right: (
            left[0] + right[0],
            compute_triangular_factor(left[1], right[1]),
        )
    )
    stats_by_part = reduce_partitions(
        input_df, lambda batch: dict(factors_by_part(batch)), merge, {}
    )
    return {key: Moments(*stats_by_part[key]) for key in sorted(stats_by_part)}


def factors_by_part(
    batch: pa.RecordBatch,
) -> Iterator[tuple[object, tuple[int, np.ndarray]]]:
    """Group a batch of `features` and `y` by `part`, and yield each key with its row count and R factor."""
    matrix = np.column_stack(
        [np.ones(len(batch)), to_matrix(batch["features"]), batch["y"].to_numpy()]
    )
    encoded_parts = batch["part"].dictionary_encode()
    codes = encoded_parts.indices.to_numpy()
    blocks = np.split(
        matrix[np.argsort(codes, kind="stable")], np.cumsum(np.bincount(codes))[:-1]
    )
    for key, block in zip(encoded_parts.dictionary.to_pylist(), blocks):
        yield key, (len(block), compute_triangular_factor(block))


def compute_triangular_factor(*blocks: np.ndarray) -> np.ndarray:
    """Return the upper-triangular QR factor of the stacked blocks, zero-padded to a square matrix."""
    factor = np.linalg.qr(np.vstack(blocks), mode="r")
    return np.pad(factor, ((0, factor.shape[1] - len(factor)), (0, 0)))


def fold_splits(folds: dict[int, Moments]) -> list[tuple[Moments, Moments]]:
    """Return (training, validation) moments for each fold, or an empty list if there are fewer than two folds."""
    if len(folds) < 2:
        return []
    return [
        (Moments.total(m for other, m in folds.items() if other != fold), folds[fold])
        for fold in folds
    ]
