"""k-means over deduplicated points with a `vector`, a `weight` (occurrence count) and a unique `first_id`.

MLlib's k-means depends on the partitioning and uses a single initialization. Jobs that share clusters need them to be
reproducible, so this module picks the best of several initializations on a sample determined by the ids. Lloyd's
iterations then run over all points, for any number of k values at once.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.functions.arrow import to_matrix, to_struct_lists
from tabulark.functions.geometry import (
    group_sums,
    nearest_centroid,
    update_centroids,
    squared_distances,
    squared_norms,
)
from tabulark.functions.splits import uniform_draw
from tabulark.operators.partials import merge_by_key, reduce_partitions

SEEDING_POINTS = 2_048
SEEDING_STARTS = 10
MAX_PASSES = 100
CONVERGENCE_TOLERANCE = 0.005

_SEEDING_STEPS = 30
_DRAWS_PER_CENTRE = 4
# Floating-point sums depend on the order of addition. Round the sample and centroids to keep clusters deterministic.
_STABLE_DECIMALS = 8


@dataclass(frozen=True)
class Clustering:
    """A k-means model. Points belong to their nearest centroid; clusters are numbered from 0 by lowest `first_id`."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    within_sum: float


@dataclass(frozen=True)
class _IterationState:
    """Centroids for the next iteration, plus the previous centroids if the new ones are their cluster means."""

    centres: np.ndarray
    previous: np.ndarray | None = None

    def tally(
        self, vectors: np.ndarray, weights: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each cluster's weighted sums of [1, reassigned flag, squared offset, offset] and its minimum id."""
        labels = nearest_centroid(vectors, self.centres)
        is_reassigned = labels != (
            -1 if self.previous is None else nearest_centroid(vectors, self.previous)
        )
        offsets = vectors - self.centres[labels]
        point_stats = np.column_stack(
            [np.ones(len(labels)), is_reassigned, squared_norms(offsets), offsets]
        )
        first_ids = np.full(len(self.centres), np.iinfo(np.int64).max)
        np.minimum.at(first_ids, labels, ids)
        return (
            group_sums(point_stats * weights[:, None], labels, len(self.centres)),
            first_ids,
        )


class _IterationResult:
    """Per-cluster statistics of one iteration, aggregated over all points."""

    def __init__(self, state: _IterationState, sums: np.ndarray, first_ids: np.ndarray):
        self.centres = state.centres
        self.first_ids = first_ids
        self.sizes = sums[:, 0]
        self.moved = sums[:, 1]
        self.squares = sums[:, 2]
        self.offsets = sums[:, 3:]

    def confirms_previous(self) -> bool:
        return self.moved.sum() <= CONVERGENCE_TOLERANCE * self.sizes.sum()

    def clustering(self) -> Clustering:
        shifts = self.offsets / self.sizes[:, None]
        inertia = max(
            float(self.squares.sum() - self.sizes @ squared_norms(shifts)), 0.0
        )
        order = np.argsort(self.first_ids)
        return Clustering(
            self.centres[order],
            (self.centres + shifts)[order],
            self.sizes[order],
            inertia,
        )

    def with_empty_cluster_revived(self, sample: np.ndarray) -> np.ndarray:
        """Return the centroids with one empty cluster reseeded at the sample point farthest from any non-empty one."""
        farthest_index = (
            squared_distances(sample, self.centres[self.sizes > 0]).min(axis=1).argmax()
        )
        centroids = self.centres.copy()
        centroids[self.sizes.argmin()] = sample[farthest_index]
        return centroids


def fit_kmeans(
    points_df: DataFrame, k_values: Iterable[int], seed: int = 0
) -> dict[int, Clustering]:
    """Fit a clustering for each k. It has fewer than k clusters only if there are fewer than k points.

    A clustering has converged once updating its centroids would reassign at most `CONVERGENCE_TOLERANCE` of the total
    weight. Raises RuntimeError if any has not converged after `MAX_PASSES`. Returns an empty dict for empty input.
    """
    sample, weights = weighted_sample(points_df, SEEDING_POINTS, seed)
    sample = sample.round(_STABLE_DECIMALS)
    states = {
        k: _IterationState(_choose_initial_centres(sample, weights, k, seed))
        for k in k_values
        if len(sample)
    }
    fitted = {}
    remaining_passes = MAX_PASSES
    while states:
        if (remaining_passes := remaining_passes - 1) < 0:
            raise RuntimeError(
                f"k-means has not settled after {MAX_PASSES} passes for k = {sorted(states)}"
            )
        results = _run_iteration(points_df, states)
        states = {}
        for k, result in results.items():
            if result.confirms_previous():
                continue
            if result.sizes.all():
                fitted[k] = result.clustering()
                states[k] = _IterationState(
                    fitted[k].means.round(_STABLE_DECIMALS), fitted[k].centres
                )
            else:
                states[k] = _IterationState(result.with_empty_cluster_revived(sample))
    return fitted


def assignments(
    clusterings: Mapping[int, Clustering], vector: str = "vector"
) -> Column:
    """Return an array with one struct per clustering: `k`, `cluster_id` and `squared_distance` to the cluster mean."""

    @F.arrow_udf("array<struct<k: int, cluster_id: int, squared_distance: double>>")
    def assign(column: pa.Array) -> pa.Array:
        vectors = to_matrix(column)
        k_values = np.tile(np.array(list(clusterings), np.int32), (len(vectors), 1))
        labels = np.zeros_like(k_values)
        sq_distances = np.zeros(k_values.shape)
        for i, clustering in enumerate(clusterings.values()):
            labels[:, i] = nearest_centroid(vectors, clustering.centres)
            sq_distances[:, i] = squared_norms(vectors - clustering.means[labels[:, i]])
        return to_struct_lists(
            len(vectors),
            k=k_values.ravel(),
            cluster_id=labels.ravel(),
            squared_distance=sq_distances.ravel(),
        )

    return assign(vector)


def weighted_sample(
    points_df: DataFrame, size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample at most `size` points, reweighted to give unbiased sums (Duffield et al., "Priority sampling", 2007)."""
    priority_df = points_df.withColumn(
        "priority", F.col("weight") / uniform_draw("first_id", seed=seed)
    )
    # Filter before sorting. Weights are at least 1, so about twice as many points as needed pass the filter.
    candidates_df = priority_df.where(
        F.col("priority") >= points_df.count() / (2 * size)
    )
    sample = (
        candidates_df.orderBy(F.desc("priority"), "first_id").limit(size + 1).toArrow()
    )
    threshold = sample["priority"][size].as_py() if len(sample) > size else 0.0
    return to_matrix(sample["vector"])[:size], np.maximum(
        sample["weight"].to_numpy()[:size], threshold
    )


def _choose_initial_centres(
    sample: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    if len(sample) <= k:
        return sample
    rng = np.random.default_rng([seed, k])
    initializations = (
        _init_kmeans_plus_plus(sample, weights, k, rng) for _ in range(SEEDING_STARTS)
    )
    candidates = (
        update_centroids(sample, weights, centroids, _SEEDING_STEPS)
        for centroids in initializations
    )
    return min(
        candidates,
        key=lambda centroids: weights
        @ squared_distances(sample, centroids).min(axis=1),
    )


def _init_kmeans_plus_plus(
    sample: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: each centroid is the best of a few draws weighted by squared distance to earlier ones."""
    selected = []
    min_sq_distances = np.full(len(sample), np.inf)
    for _ in range(k):
        draw_weights = weights * min_sq_distances if selected else weights
        candidates = rng.choice(
            len(sample),
            size=_DRAWS_PER_CENTRE if selected else 1,
            p=draw_weights / draw_weights.sum(),
        )
        candidate_sq_distances = np.minimum(
            min_sq_distances, squared_distances(sample[candidates], sample)
        )
        best = (candidate_sq_distances @ weights).argmin()
        selected.append(candidates[best])
        min_sq_distances = candidate_sq_distances[best]
    return sample[selected]


def _run_iteration(
    points_df: DataFrame, states: Mapping[int, _IterationState]
) -> dict[int, _IterationResult]:
    """Run one iteration for every k in a single pass over the points."""

    def aggregate_batch(batch: pa.RecordBatch) -> dict[int, tuple]:
        columns = (
            to_matrix(batch["vector"]),
            batch["weight"].to_numpy(),
            batch["first_id"].to_numpy(),
        )
        return {k: state.tally(*columns) for k, state in states.items()}

    merge = merge_by_key(
        lambda left, right: (left[0] + right[0], np.minimum(left[1], right[1]))
    )
    totals = reduce_partitions(
        points_df.select("vector", "weight", "first_id"), aggregate_batch, merge, {}
    )
    return {k: _IterationResult(state, *totals[k]) for k, state in states.items()}
