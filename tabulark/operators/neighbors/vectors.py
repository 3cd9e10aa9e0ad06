"""Nearest neighbour search over dense vectors, given as `id` and `vector` columns.

Candidates are bucketed into cells by their nearest pivot. Each query first probes its own cell, which bounds the
distance to its k-th neighbour, and then only the cells that the triangle inequality cannot prune (Lu et al.,
"Efficient processing of k nearest neighbor joins using MapReduce", 2012).

A query is shuffled once per probed cell, so the exact search uses the largest cells that fit in a task and relies on
`vector_balls` to prune within them. The approximate search uses small cells and probes only the nearest few. The number
of probes is calibrated by running exact searches on a sample.
"""

import math
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.functions.arrow import to_matrix
from tabulark.functions.geometry import (
    block_slices,
    nearest_centroid,
    update_centroids,
    squared_distances,
    squared_norms,
)
from tabulark.operators.neighbors import common
from tabulark.operators.neighbors.common import Candidates
from tabulark.operators.neighbors.postings import Work
from tabulark.operators.neighbors.scoring import TIE_TOLERANCE, nearest_pairs
from tabulark.operators.neighbors.shards import SHARD, shard_size
from tabulark.operators.neighbors.vector_balls import PRODUCT_ERROR, nearest_in_shard
from tabulark.operators.ranking import repeatable_sample
from tabulark.operators.tiles import (
    TileScorer,
    TileSize,
    score_against_single_tile,
    score_in_tiles,
)
from tabulark.runtime import MAX_BROADCAST_BYTES, checkpoint

CALIBRATION_QUERIES = 500

_CELLS_PER_SHARD = 2
_CELLS_PER_TILE = 8
_SAMPLE_ROWS_PER_PIVOT = 16
_PIVOT_STEPS = 5
_MAX_PIVOT_COMPARISONS = 1_000_000_000


def nearest_vectors(
    points: DataFrame,
    k: int,
    metric: str = "euclidean",
    query_ids: DataFrame | None = None,
    tile: TileSize = SHARD,
    work: Work | None = None,
) -> DataFrame:
    """Return the exact k nearest neighbours of every point, or of those in `query_ids`.

    `points` is read more than once. Cosine distance is 1 minus the cosine similarity, or 1 if either vector is zero.
    """
    common.check_metrics([metric])
    points = (
        _normalize_vectors(points)
        if metric == "cosine"
        else points.select("id", "vector")
    )
    candidates = Candidates.among(points, ["vector"], k)
    queries = common.filter_by_ids(points, query_ids)
    scorer = partial(
        nearest_in_shard,
        k=k,
        metric=metric,
        work=work or Work.counter(points.sparkSession),
    )
    shard = _get_shard_size(candidates, tile)
    schema = f"{common.neighbor_schema(points)}, rank_no int"
    index = _CellIndex(candidates, k, metric, scorer, schema, shard)
    if candidates.size > shard.candidates:
        index.place_in_cells(
            math.ceil(candidates.size * _CELLS_PER_SHARD / shard.candidates)
        )

    def search_and_rank(query_df: DataFrame) -> DataFrame:
        pairs = index.search(query_df)
        return (
            pairs
            if index.cells is None
            else common.rank_neighbors(common.deduplicate_pairs(pairs), k)
        )

    if metric == "euclidean":
        return search_and_rank(queries)
    is_zero = F.element_at("vector", -1) == 1
    ties = common.lowest_ids_as_neighbors(
        queries.where(is_zero), candidates.rows, k, 1.0
    )
    return search_and_rank(queries.where(~is_zero)).unionByName(
        common.rank_neighbors(ties, k)
    )


def approximate_nearest_vectors(
    points: DataFrame, k: int, recall: float = 0.96, tile: TileSize = TileSize()
) -> DataFrame:
    """Return k approximate nearest neighbours per point, targeting `recall`. The Euclidean distances are exact."""
    points = points.select("id", "vector")
    scoring_args = (
        partial(score_tile, k=k, metric="euclidean"),
        common.neighbor_schema(points),
        tile,
    )
    index = _CellIndex(
        Candidates.among(points, ["vector"], k), k, "euclidean", *scoring_args
    )
    if (size := index.size) > 1:
        index.place_in_cells(
            max(
                math.ceil(size * _CELLS_PER_TILE / tile.candidates),
                math.isqrt(size) // 2,
            )
        )
    return common.rank_neighbors(
        index.search(points, index.cells_needed_for(recall)), k
    )


class Cells(NamedTuple):
    """The bucket, pivot and radius (maximum distance from the pivot to a point) of each non-empty cell."""

    buckets: np.ndarray
    pivots: np.ndarray
    radii: np.ndarray

    def within_reach(
        self, vectors: np.ndarray, search_radii: np.ndarray, max_cells: int | None
    ) -> np.ndarray:
        """Return a vector-by-cell mask of the cells that may contain a point within each vector's search radius.

        A cell is pruned if its bounding sphere, or the hyperplane between its pivot and the nearest pivot, lies outside
        the radius. If `max_cells` is set, vectors with a finite radius are limited to that many nearest cells.
        """
        sq_dists = squared_distances(vectors, self.pivots)
        distances = np.sqrt(sq_dists)
        margin = PRODUCT_ERROR * (
            distances.max(axis=1, keepdims=True) + self.radii.max()
        )
        search_radii = search_radii[:, None] + margin
        pivot_dists = (
            np.sqrt(
                squared_distances(self.pivots[sq_dists.argmin(axis=1)], self.pivots)
            )
            + margin
        )
        should_probe = (
            sq_dists - sq_dists.min(axis=1, keepdims=True)
            <= 2 * pivot_dists * search_radii
        )
        should_probe &= distances - self.radii <= search_radii
        if max_cells:
            cutoff = np.partition(sq_dists, max_cells - 1, axis=1)[:, [max_cells - 1]]
            should_probe &= (sq_dists <= cutoff) | np.isinf(search_radii)
        return should_probe


class _CellIndex:
    """An index of candidates partitioned into cells. Only the cell metadata is broadcast."""

    def __init__(
        self,
        candidates: Candidates,
        k: int,
        metric: str,
        score: TileScorer,
        schema: str,
        tile: TileSize,
    ):
        self.k = k
        self.metric = metric
        self.scoring = score, schema, tile
        self.candidates, self.size, self.n_points = candidates
        self.cells = self.home = None

    def search(self, queries: DataFrame, max_cells: int | None = None) -> DataFrame:
        """Return pairs that include each query's k nearest neighbours, limited to `max_cells` cells if set."""
        if self.cells is None:
            return score_against_single_tile(
                queries, self.candidates, self.n_points, *self.scoring
            )
        queries = checkpoint(queries.withColumn("bucket", self.home["bucket"]))
        same_cell_pairs = checkpoint(
            score_in_tiles(queries, self.candidates, *self.scoring)
        )
        bounded = common.with_radius(
            queries, same_cell_pairs.drop("rank_no"), self.k, math.inf
        )
        radius = F.col("radius") + TIE_TOLERANCE
        search_radius = F.sqrt(2 * radius) if self.metric == "cosine" else radius
        other_cells = F.array_remove(
            find_buckets_to_probe(self.cells, search_radius, max_cells), F.col("bucket")
        )
        probes = checkpoint(bounded.withColumn("bucket", other_cells)).withColumn(
            "bucket", F.explode("bucket")
        )
        return same_cell_pairs.unionByName(
            score_in_tiles(probes, self.candidates, *self.scoring)
        )

    def cells_needed_for(self, recall: float) -> int | None:
        """Estimate from a sample of candidates how many nearest cells a query must probe to achieve `recall`."""
        if self.cells is None:
            return None
        sample = checkpoint(
            repeatable_sample(
                self.candidates, self.size, CALIBRATION_QUERIES, seed=1
            ).drop("bucket")
        )
        ground_truth = common.rank_neighbors(self.search(sample), self.k).join(
            sample, "id"
        )
        neighbor_buckets = self.candidates.select(
            F.col("id").alias("neighbor"), "bucket"
        )
        pairs = neighbor_buckets.join(F.broadcast(ground_truth), "neighbor").toArrow()
        cells = Cells(*self.cells.value)
        vectors = to_matrix(pairs["vector"])
        buckets = pairs["bucket"].to_numpy()
        cell_ranks = []
        for rows in block_slices(len(vectors), len(cells.pivots)):
            sq_dists = squared_distances(vectors[rows], cells.pivots)
            neighbor_cell_sq_dists = sq_dists[cells.buckets == buckets[rows, None]]
            cell_ranks.extend((sq_dists <= neighbor_cell_sq_dists[:, None]).sum(axis=1))
        return int(np.quantile(cell_ranks, recall, method="higher"))

    def place_in_cells(self, n_cells: int) -> None:
        """Assign each candidate to the `bucket` of its nearest pivot.

        Until this is called, every query is searched against all candidates.
        """
        pivots = choose_pivots(
            self.candidates, self.size, min(n_cells, 4 * math.isqrt(self.size))
        )
        sc = self.candidates.sparkSession.sparkContext
        self.home = assign_nearest_cell(sc.broadcast(pivots))
        bucketed = checkpoint(
            self.candidates.withColumn("home", self.home).select(
                "id", "vector", "home.*"
            )
        )
        cell_radii = (
            bucketed.groupBy("bucket").agg(F.max("offset")).toArrow().sort_by("bucket")
        )
        buckets, radii = (column.to_numpy() for column in cell_radii.columns)
        self.candidates = bucketed.drop("offset")
        self.cells = sc.broadcast((buckets, pivots[buckets], radii))


def _get_shard_size(candidates: Candidates, tile: TileSize) -> TileSize:
    """Return the tile size, with fewer candidates for high-dimensional vectors.

    Each task takes as many queries as candidates, which minimises shuffle volume.
    """
    first_row = candidates.rows.select(F.size("vector")).first()
    shard = shard_size(tile, 1, first_row[0] if first_row else 0)
    return replace(shard, tiles_per_chunk=math.ceil(shard.candidates / shard.queries))


def _normalize_vectors(points: DataFrame) -> DataFrame:
    """L2-normalise the vectors, so that cosine distance equals half the squared Euclidean distance.

    Zero vectors are mapped to a unit vector along an extra dimension.
    """
    with_norm = points.withColumn(
        "length", F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))")
    )
    unit_expr = "if(length = 0, concat(vector, array(1D)), concat(transform(vector, x -> x / length), array(0D)))"
    return checkpoint(with_norm.select("id", F.expr(unit_expr).alias("vector")))


def choose_pivots(
    candidates: DataFrame, n_candidates: int, n_pivots: int
) -> np.ndarray:
    """Return up to `n_pivots` centroids of a sample, capped by the broadcast size limit."""
    max_rows = MAX_BROADCAST_BYTES // (8 * len(candidates.first().vector))
    n_pivots = min(n_pivots, max_rows)
    sample_df = repeatable_sample(
        candidates, n_candidates, min(n_pivots * _SAMPLE_ROWS_PER_PIVOT, max_rows)
    )
    sample = to_matrix(sample_df.toArrow()["vector"])
    n_iterations = min(_PIVOT_STEPS, _MAX_PIVOT_COMPARISONS // (len(sample) * n_pivots))
    return update_centroids(
        sample, np.ones(len(sample)), np.unique(sample[:n_pivots], axis=0), n_iterations
    )


def assign_nearest_cell(pivots: Broadcast) -> Column:
    """Return a struct column with the nearest pivot's `bucket` and the distance to that pivot as `offset`."""

    @F.arrow_udf("bucket bigint, offset double")
    def find_nearest_pivot(vector_array: pa.Array) -> pa.Array:
        vectors = to_matrix(vector_array)
        nearest = nearest_centroid(vectors, pivots.value)
        distances = np.sqrt(squared_norms(vectors - pivots.value[nearest]))
        return pa.StructArray.from_arrays([nearest, distances], ["bucket", "offset"])

    return find_nearest_pivot("vector")


def find_buckets_to_probe(
    broadcast_cells: Broadcast, search_radius: Column, max_cells: int | None
) -> Column:
    """Return an array column of the buckets that each query must probe."""

    @F.arrow_udf("array<bigint>")
    def select_buckets(vector_array: pa.Array, radius_array: pa.Array) -> pa.Array:
        cells = Cells(*broadcast_cells.value)
        vectors = to_matrix(vector_array)
        search_radii = radius_array.to_numpy()
        chunks = []
        for rows in block_slices(len(vectors), len(cells.pivots)):
            should_probe = cells.within_reach(
                vectors[rows], search_radii[rows], max_cells
            )
            offsets = np.r_[0, np.cumsum(should_probe.sum(axis=1))].astype(np.int32)
            chunks.append(
                pa.ListArray.from_arrays(
                    offsets, cells.buckets[np.nonzero(should_probe)[1]]
                )
            )
        return pa.concat_arrays(chunks)

    return select_buckets("vector", search_radius)


def score_tile(
    queries: pa.Table, candidates: pa.Table, *, k: int, metric: str
) -> pa.Table:
    """Return each query's k nearest candidates within a tile. Cosine requires unit vectors."""
    left = to_matrix(queries["vector"])
    right = to_matrix(candidates["vector"])

    def to_distances(sq_dists: np.ndarray) -> np.ndarray:
        return np.sqrt(sq_dists) if metric == "euclidean" else sq_dists / 2

    def rescore(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        blocks = block_slices(len(rows), left.shape[1])
        return to_distances(
            np.concatenate(
                [squared_norms(left[rows[b]] - right[columns[b]]) for b in blocks]
            )
        )

    spread = np.sqrt(squared_norms(np.vstack([left, right]) - right.mean(axis=0)).max())
    max_error = to_distances((PRODUCT_ERROR * spread) ** 2)
    return nearest_pairs(
        queries,
        candidates,
        to_distances(squared_distances(left, right)),
        k,
        max_error,
        rescore,
    )
