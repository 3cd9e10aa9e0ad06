"""Mean Euclidean silhouette score for clusterings of weighted points. MLlib only offers the squared variant.

The exact score requires all pairwise distances. Instead, points are aggregated into small cells and each point is
compared with the cell summaries. The mean distance from x to the points of a cell with centroid m and variance v lies
between |x - m| and sqrt(|x - m|^2 + v). This bounds every silhouette, and the cells are refined until the bounds on
the mean are within tolerance.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.functions.arrow import to_matrix
from tabulark.functions.geometry import (
    block_slices,
    nearest_centroid,
    squared_distances,
    squared_norms,
)
from tabulark.models.kmeans import Clustering, assignments, weighted_sample
from tabulark.operators.partials import reduce_partitions
from tabulark.runtime import checkpoint, collect_if_small, repartition_if_needed

MAX_ERROR = 0.01
INITIAL_CELLS = 2_048


def mean_silhouettes(
    points_df: DataFrame,
    clusterings: Mapping[int, Clustering],
    max_error: float = MAX_ERROR,
    n_cells: int = INITIAL_CELLS,
) -> dict[int, tuple[float, float]]:
    """Return each clustering's mean silhouette over all points, with a guaranteed error bound of at most `max_error`.

    Raises ValueError if this accuracy requires too many cells to broadcast.
    """
    while clusterings:
        pivots, _ = weighted_sample(points_df, n_cells, seed=1)
        lower, upper = _compute_silhouette_bounds(
            points_df, clusterings, _summarize_cells(points_df, clusterings, pivots)
        )
        if len(pivots) < n_cells or np.all(upper - lower <= 2 * max_error):
            return {
                k: (float(lo + hi) / 2, float(hi - lo) / 2)
                for k, lo, hi in zip(clusterings, lower, upper)
            }
        n_cells *= 3
    return {}


def _summarize_cells(
    points_df: DataFrame, clusterings: Mapping[int, Clustering], pivots: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group points by nearest pivot and cluster labels; return each cell's labels, weight, centroid and variance."""
    broadcast_pivots = points_df.sparkSession.sparkContext.broadcast(pivots)

    @F.arrow_udf("bigint")
    def nearest_pivot(column: pa.Array) -> pa.Array:
        return pa.array(nearest_centroid(to_matrix(column), broadcast_pivots.value))

    def build_moment_sql(power: int) -> str:
        axis_exprs = (
            f"sum(weight * pow(vector[{i}], {power})) / sum(weight)"
            for i in range(pivots.shape[1])
        )
        return f"array({', '.join(axis_exprs)})"

    assigned_df = points_df.withColumns(
        {
            "pivot": nearest_pivot("vector"),
            "labels": assignments(clusterings)["cluster_id"],
        }
    )
    summary_df = assigned_df.groupBy("pivot", "labels").agg(
        F.sum("weight"), F.expr(build_moment_sql(1)), F.expr(build_moment_sql(2))
    )
    if (cells := collect_if_small(checkpoint(summary_df))) is None:
        raise ValueError(
            "the silhouette needs too many cells for this accuracy; allow a larger error"
        )
    centroids = to_matrix(cells[3])
    variances = np.maximum(
        to_matrix(cells[4]).sum(axis=1) - squared_norms(centroids), 0
    )
    return to_matrix(cells["labels"]), cells[2].to_numpy(), centroids, variances


def _compute_silhouette_bounds(
    points_df: DataFrame,
    clusterings: Mapping[int, Clustering],
    cells: tuple[np.ndarray, ...],
) -> np.ndarray:
    """Return lower (row 0) and upper (row 1) bounds on each clustering's mean silhouette."""
    broadcast_cells = points_df.sparkSession.sparkContext.broadcast(cells)

    def compute_weighted_bounds(batch: pa.RecordBatch) -> np.ndarray:
        labels, cell_weights, centroids, variances = broadcast_cells.value
        vectors = to_matrix(batch["vector"])
        weights = batch["weight"].to_numpy()
        bounds = np.zeros((2, len(clusterings)))
        for rows in block_slices(len(vectors), len(centroids)):
            sq_distances = squared_distances(vectors[rows], centroids)
            lower_distances = np.sqrt(sq_distances)
            upper_distances = np.sqrt(sq_distances + variances)
            for i, clustering in enumerate(clusterings.values()):
                cluster_ids = np.arange(len(clustering.centres))
                membership_weights = (labels[:, [i]] == cluster_ids) * cell_weights[
                    :, None
                ].astype(float)
                is_assigned = (
                    nearest_centroid(vectors[rows], clustering.centres)[:, None]
                    == cluster_ids
                )
                lower_sums, upper_sums = (
                    lower_distances @ membership_weights,
                    upper_distances @ membership_weights,
                )
                point_bounds = [
                    _compute_silhouettes(is_assigned, *sums, clustering.sizes)
                    for sums in ((upper_sums, lower_sums), (lower_sums, upper_sums))
                ]
                bounds[:, i] += point_bounds @ weights[rows] / clustering.sizes.sum()
        return bounds

    return reduce_partitions(
        repartition_if_needed(points_df.select("vector", "weight")),
        compute_weighted_bounds,
        np.add,
        0.0,
    )


def _compute_silhouettes(
    is_assigned: np.ndarray,
    intra_sums: np.ndarray,
    inter_sums: np.ndarray,
    cluster_sizes: np.ndarray,
) -> np.ndarray:
    """Compute each point's silhouette from its summed distances to every cluster. Singleton clusters score 0."""
    n_other_members = is_assigned @ cluster_sizes - 1
    intra_distance = intra_sums[is_assigned] / np.maximum(n_other_members, 1)
    inter_distance = np.where(is_assigned, np.inf, inter_sums / cluster_sizes).min(
        axis=1
    )
    return np.where(
        n_other_members > 0,
        (inter_distance - intra_distance) / np.maximum(intra_distance, inter_distance),
        0.0,
    )
