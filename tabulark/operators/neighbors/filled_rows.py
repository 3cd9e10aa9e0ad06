"""Exact Euclidean and cosine nearest-neighbour search over the rows of a `FilledMatrix`, without materialising it.

Using the notation of `deviations`, a pair is found in the bucket of the rarest item in which both rows deviate, or in a
fallback bucket if there is none. The squared deviations before that item are part of |d_u - d_v|^2. This gives a lower
bound on the squared distance with one term per row: the candidate's is its `floor`, and the query's is subtracted from
its search bound, `reach`.

The first pass compares queries with the candidates in their own group that have the smallest lower bounds. The second
pass scores the pairs that the bound cannot prune. An item rated by nearly every member sorts last, so its bucket has
the tightest bound. Pairs involving a row with very many cells are handled by `long_rows`.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.functions.arrow import explode_lists
from tabulark.operators.filled_matrix import FilledMatrix
from tabulark.operators.neighbors import common
from tabulark.operators.neighbors.common import METRICS, Candidates
from tabulark.operators.neighbors.deviations import (
    BOUND_MARGIN,
    LONG_ROW_CELLS,
    Deviations,
    nearest_by_products,
    squared_limit,
)
from tabulark.operators.neighbors.long_rows import pairs_with_long_rows
from tabulark.operators.neighbors.scoring import SparseRows, sparse_products
from tabulark.operators.ranking import top_per_group
from tabulark.operators.tiles import TileSize, score_against_single_tile, score_in_tiles
from tabulark.runtime import checkpoint, create_local_df


def nearest_filled_rows(
    matrix: FilledMatrix,
    k: int,
    metrics: Sequence[str] = METRICS,
    tile: TileSize = TileSize(),
    long_row_cells: int = LONG_ROW_CELLS,
    query_ids: DataFrame | None = None,
) -> DataFrame:
    """Return the k nearest neighbours per `metric` for every member, or only for those in `query_ids`.

    The cosine distance to or from a zero vector is 1.
    """
    common.check_metrics(metrics)
    deviations = Deviations.of(matrix, long_row_cells)
    schema = f"{common.neighbor_schema(deviations.rows)}, metric string"
    pairs = _pairs_of_short_rows(deviations, query_ids, k, metrics, schema, tile)
    if deviations.n_long:
        pairs = checkpoint(common.rank_neighbors(pairs, k, ["metric"]).drop("rank_no"))
        queries = common.filter_by_ids(deviations.rows, query_ids)
        pairs = pairs_with_long_rows(
            deviations, queries, pairs, k, metrics, schema, tile
        )
    return common.rank_neighbors(pairs, k, ["metric"])


def _pairs_of_short_rows(
    deviations: Deviations,
    query_ids: DataFrame | None,
    k: int,
    metrics: Sequence[str],
    schema: str,
    tile: TileSize,
) -> DataFrame:
    """Return distinct pairs that include each short query's k nearest short rows."""
    rows = deviations.rows.where("NOT is_long")
    query_rows = common.filter_by_ids(rows, query_ids)
    candidates = Candidates.among(rows, ["group", "codes", "deltas"], k)
    scoring_args = (
        partial(_score_tile, gaps=deviations.gaps, k=k, metrics=metrics),
        schema,
        tile,
    )
    if candidates.size <= tile.candidates:
        return score_against_single_tile(
            query_rows, candidates.rows, candidates.n_points, *scoring_args
        )

    def search(queries: DataFrame, candidate_rows: DataFrame) -> DataFrame:
        return score_in_tiles(
            *(df.join(rows.drop("running"), "id") for df in (queries, candidate_rows)),
            *scoring_args,
        )

    n_seeds = max(tile.queries, k + 1)
    seeds = checkpoint(
        top_per_group(
            _bucket_within_group(candidates.rows), ["bucket"], ["floor", "id"], n_seeds
        )
    )
    seed_pairs = common.deduplicate_pairs(
        search(_bucket_within_group(query_rows), seeds), ["metric"]
    )
    initial_pairs = checkpoint(
        common.rank_neighbors(seed_pairs, k, ["metric"]).drop("rank_no")
    )

    group_pairs = _group_pairs(deviations)
    queries = _with_search_bounds(query_rows, initial_pairs, group_pairs, k, metrics)
    queries, candidate_rows = common.within_reach(
        queries, _with_lower_bounds(candidates.rows, group_pairs)
    )
    unscored = checkpoint(
        _split_buckets_by_item(candidate_rows, "floor", 1).join(
            seeds, ["bucket", "id"], "left_anti"
        )
    )
    additional_pairs = search(
        *common.within_reach(_split_buckets_by_item(queries, "reach", -1), unscored)
    )
    return common.deduplicate_pairs(
        initial_pairs.unionByName(additional_pairs), ["metric"]
    )


def _group_pairs(deviations: Deviations) -> DataFrame:
    """Return all (`group`, `other`) pairs with their squared base distance and the min and max row norm of `other`."""
    norm_ranges = (
        deviations.rows.groupBy("group").agg(F.min("length"), F.max("length")).collect()
    )
    pairs = [
        (
            row.group,
            other_group,
            deviations.gaps[row.group, other_group],
            min_norm,
            max_norm,
        )
        for row in norm_ranges
        for other_group, min_norm, max_norm in norm_ranges
    ]
    schema = "group int, other int, gap double, shortest double, longest double"
    return F.broadcast(create_local_df(deviations.rows.sparkSession, pairs, schema))


def _bucket_within_group(df: DataFrame) -> DataFrame:
    return _split_buckets_by_item(
        df.withColumns({"bucket": F.xxhash64("group", "group"), "floor": F.lit(0.0)}),
        "floor",
        1,
    )


def _with_lower_bounds(candidates: DataFrame, group_pairs: DataFrame) -> DataFrame:
    """Replicate each candidate per query group and add its lower bound (`floor`), excluding per-item terms."""
    replicated = candidates.join(group_pairs, "group")
    return replicated.selectExpr(
        "*",
        "xxhash64(other, group) AS bucket",
        "2 * (pulls[group] - pulls[other]) AS floor",
    )


def _with_search_bounds(
    queries: DataFrame,
    pairs: DataFrame,
    group_pairs: DataFrame,
    k: int,
    metrics: Sequence[str],
) -> DataFrame:
    """Replicate each query per candidate group and add a search bound (`reach`) that covers all metrics."""
    for metric in metrics:
        queries = common.with_radius(
            queries, pairs.where(F.col("metric") == metric), k, math.inf, metric
        )
    max_sq_dist = squared_limit(metrics)
    margin = BOUND_MARGIN * (1 + max_sq_dist + F.col("gap"))
    search_bound = (
        max_sq_dist + margin - F.expr("gap + 2 * (pulls[group] - pulls[other])")
    )
    replicated = checkpoint(queries).join(group_pairs, "group")
    return replicated.withColumns(
        {"bucket": F.xxhash64("group", "other"), "reach": search_bound}
    )


def _split_buckets_by_item(df: DataFrame, bound_col: str, sign: int) -> DataFrame:
    """Split each bucket by first shared item, and adjust `bound_col` by the squared deviations before that item."""
    prefix_sum = "coalesce(get(running, position - 1), 0D)"
    postings = df.selectExpr(
        "*", "posexplode(concat(codes, array(-1L))) AS (position, code)"
    )
    return postings.selectExpr(
        "id",
        "xxhash64(bucket, code) AS bucket",
        f"{bound_col} + {sign} * {prefix_sum} AS {bound_col}",
    )


def _score_tile(
    queries: pa.Table,
    candidates: pa.Table,
    *,
    gaps: np.ndarray,
    k: int,
    metrics: Sequence[str],
) -> pa.Table:
    def to_sparse_rows(table: pa.Table) -> SparseRows:
        return SparseRows(
            len(table),
            *explode_lists(table["codes"]),
            explode_lists(table["deltas"])[1],
        )

    dot_products = sparse_products(to_sparse_rows(queries), to_sparse_rows(candidates))
    return nearest_by_products(queries, candidates, dot_products, gaps, k, metrics)
