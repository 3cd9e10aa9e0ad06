"""LIME-style local explanations for rows with an integer `id` and numeric `features`.

Each feature is binned at its training quartiles. A row is explained by a surrogate model that regresses the predictions
for random samples on which bins they share with the row. The sampling distribution is the same for all rows, so one
sample set is reused: the model scores each row and each sample once, instead of thousands of samples per row. The fit
is linear in the row's own prediction, so it is computed once per distinct bin pattern.
"""

import itertools
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.functions.arrow import in_slices, to_lists, to_matrix
from tabulark.functions.columns import sql_double, sql_sum
from tabulark.models.explanations.surrogate import surrogate_weights
from tabulark.operators.joins import skewed_join
from tabulark.operators.quantiles import numeric_series, summarize_exactly
from tabulark.runtime import checkpoint, repartition_if_needed

N_SAMPLES = 5_000
KERNEL_WIDTH_PER_ROOT_FEATURE = 0.75

Predictor = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _FeatureBins:
    """A feature's bin edges (`limits`) and the per-bin fraction, mean and standard deviation of its training values."""

    limits: np.ndarray
    share: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray

    def at(self, quantiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bin indices and values at `quantiles`, modelling each bin as a truncated normal distribution."""
        cdf = np.cumsum(self.share)
        bins = np.searchsorted(cdf, quantiles * cdf[-1], side="right")
        bin_quantiles = (quantiles - cdf[bins]) / self.share[bins] + 1
        values = self.mean[bins]
        for bin_no in np.flatnonzero(self.deviation):
            normal = NormalDist(self.mean[bin_no], self.deviation[bin_no])
            low, high = map(normal.cdf, self.limits[bin_no : bin_no + 2])
            probabilities = (low + bin_quantiles[bins == bin_no] * (high - low)).clip(
                1e-15, 1 - 1e-15
            )
            values[bins == bin_no] = [
                normal.inv_cdf(probability) for probability in probabilities
            ]
        return bins, values


def explain_rows(
    df: DataFrame,
    train_df: DataFrame,
    predict: Predictor,
    n_features: int,
    n_samples: int = N_SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return the `bin_no` and its surrogate model `weight` for each `id` and `feature_no`.

    `predict` maps a DataFrame of (`id`, `features`) to one of (`id`, `prediction`). `train_df` must not be empty.
    """
    bins, bins_sql = _fit_bins(train_df, n_features)
    quantiles = _scrambled_halton_samples(n_samples - 1, n_features, seed)
    sample_bins, values = map(
        np.column_stack, zip(*map(_FeatureBins.at, bins, quantiles))
    )
    samples = df.sparkSession.createDataFrame(
        pa.table({"id": np.arange(len(values)), "features": to_lists(values)})
    )
    scored_rows, scored_samples = _predict_together(predict, df, samples)
    sample_predictions = scored_samples.toArrow().sort_by("id")["prediction"].to_numpy()

    def fit_batch(column: pa.Array) -> pa.Array:
        return to_lists(
            _fit_patterns(to_matrix(column), sample_bins, sample_predictions)
        )

    binned = df.selectExpr("id", f"{bins_sql} AS bins")
    patterns = repartition_if_needed(checkpoint(binned.select("bins").distinct()))
    patterns = patterns.withColumn(
        "fit", in_slices(fit_batch, "array<double>", "bins", rows=16)
    )
    weight_sql = "fit[2 * feature_no] + prediction * fit[2 * feature_no + 1]"
    # Force sort-merge joins: predictions and patterns grow with the input, and Spark badly underestimates their size.
    return (
        skewed_join(
            binned.join(scored_rows.hint("merge"), "id"), patterns.hint("merge"), "bins"
        )
        .selectExpr("*", "posexplode(bins) AS (feature_no, bin_no)")
        .selectExpr("id", "feature_no", "bin_no", f"{weight_sql} AS weight")
    )


def _fit_patterns(
    patterns: np.ndarray, sample_bins: np.ndarray, sample_predictions: np.ndarray
) -> np.ndarray:
    """Return, per bin pattern and feature, the weight's intercept and slope as a function of the row's prediction."""
    n_features = patterns.shape[1]
    is_same_bin = np.ones((len(patterns), n_features, len(sample_bins) + 1))
    is_same_bin[:, :, 1:] = patterns[:, :, None] == np.ascontiguousarray(sample_bins.T)
    kernel_weights = np.exp(
        (is_same_bin.sum(axis=1) - n_features)
        / (2 * KERNEL_WIDTH_PER_ROOT_FEATURE**2 * n_features)
    )
    targets = np.column_stack(
        [np.append(0, sample_predictions), np.arange(len(sample_bins) + 1) == 0]
    )
    return surrogate_weights(is_same_bin.mT, targets, kernel_weights)


def _predict_together(predict: Predictor, *dfs: DataFrame) -> list[DataFrame]:
    """Score all DataFrames with a single `predict` call and return the predictions for each."""
    tagged = (
        df.selectExpr(f"struct({i} AS part, id) AS id", "features")
        for i, df in enumerate(dfs)
    )
    predictions = checkpoint(predict(reduce(DataFrame.union, tagged)))
    return [
        predictions.where(F.col("id.part") == i).select("id.id", "prediction")
        for i in range(len(dfs))
    ]


def _scrambled_halton_samples(
    n_samples: int, n_dimensions: int, seed: int
) -> list[np.ndarray]:
    """Generate a scrambled Halton sequence, which covers the unit cube more evenly than independent uniform draws.

    All rows share the samples, so the sampling error does not average out across rows and must be kept small.
    """
    rng, samples = np.random.default_rng(seed), []
    primes = (
        n for n in itertools.count(2) if all(n % divisor for divisor in range(2, n))
    )
    for base in itertools.islice(primes, n_dimensions):
        quotient = np.arange(n_samples)
        position = np.zeros(n_samples)
        width = 1.0
        while quotient.any():
            (quotient, digit), width = np.divmod(quotient, base), width / base
            position += width * rng.permutation(base)[digit]
        samples.append(position + width * rng.random(n_samples))
    return samples


def _fit_bins(train_df: DataFrame, n_features: int) -> tuple[list[_FeatureBins], str]:
    """Return the quartile bins of each feature and a SQL expression for a row's bin indices.

    A value's bin index is the number of distinct quartiles below it.
    """
    summaries = summarize_exactly(
        numeric_series(
            train_df, {str(i): F.col("features")[i] for i in range(n_features)}
        )
    )
    bin_edges = [
        np.r_[s.low, np.unique(s.quantiles), s.high]
        for s in (summaries[str(i)] for i in range(n_features))
    ]
    indicators = [
        [f"int(features[{i}] > {sql_double(edge)})" for edge in edges[1:-1]]
        for i, edges in enumerate(bin_edges)
    ]
    bins_sql = f"array({', '.join(map(sql_sum, indicators))})"
    stats = [np.zeros((3, len(edges) - 1)) for edges in bin_edges]
    bin_stats_df = (
        train_df.selectExpr(
            "features", f"posexplode({bins_sql}) AS (feature_no, bin_no)"
        )
        .withColumn("value", F.expr("features[feature_no]"))
        .groupBy("feature_no", "bin_no")
        .agg(F.count("value"), F.avg("value"), F.stddev_pop("value"))
    )
    for feature_no, bin_no, *bin_stats in bin_stats_df.collect():
        stats[feature_no][:, bin_no] = bin_stats
    bins = [
        _FeatureBins(edges, n / n.sum(), mean, stddev)
        for edges, (n, mean, stddev) in zip(bin_edges, stats)
    ]
    return bins, bins_sql
