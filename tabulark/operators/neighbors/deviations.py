"""Decomposition of `FilledMatrix` rows into a base vector m per group plus a sparse deviation d per member.

For rows u and v of groups g and h,

    |u - v|^2 = |m_g - m_h|^2 + 2 d_u . (m_g - m_h) + 2 d_v . (m_h - m_g) + |d_u - d_v|^2,

so a distance needs only the two deviations, their dot products with the few base vectors, and the squared distances
between those base vectors.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulark.functions.arrow import to_matrix
from tabulark.operators.filled_matrix import FilledMatrix
from tabulark.operators.joins import skewed_join
from tabulark.operators.neighbors.scoring import TIE_TOLERANCE, nearest_pairs
from tabulark.operators.partials import reduce_partitions
from tabulark.runtime import checkpoint

MAX_GROUPS = 100
LONG_ROW_CELLS = 256

# Each distance needs several temporary values, so a tile is processed in batches of about this many pairs.
_PAIRS_PER_BATCH = 1 << 17
# Floating-point cancellation error that is treated as 0, relative to the terms of a squared distance.
_CANCELLATION_TOLERANCE = 1e-13
# Safety margin for pruning bounds, relative to the terms of a squared distance.
BOUND_MARGIN = 1e-9
# The maximum squared distance within each metric's radius. A cosine distance c between rows with norms a and b is a
# squared distance of 2abc + (a - b)^2, which is largest at the other group's minimum or maximum norm.
_SQUARED_LIMITS = {
    "euclidean": [f"pow(euclidean + {TIE_TOLERANCE}, 2)"],
    "cosine": [
        f"2 * length * {norm_col} * least(cosine + {TIE_TOLERANCE}, 2) + pow(length - {norm_col}, 2)"
        for norm_col in ("shortest", "longest")
    ],
}


@dataclass(frozen=True)
class Deviations:
    """Each member's deviation from its group's base vector.

    `gaps` holds the pairwise squared distances between base vectors.

    `rows` has each member's `id` and `group`, the deviation's squared norm (`square`), its dot product d . m with every
    base vector (`pulls`), and the full row's norm (`length`). Unless `is_long` is set, it also stores the deviation as
    arrays in ascending item frequency: item `codes`, `deltas` and the `running` sum of their squares. The `n_long` long
    rows have empty arrays instead, to keep array sizes bounded. `cells` has all deviations as `id`, `code` and `delta`.
    """

    rows: DataFrame
    cells: DataFrame
    gaps: np.ndarray
    n_long: int

    @classmethod
    def of(
        cls, matrix: FilledMatrix, long_row_cells: int = LONG_ROW_CELLS
    ) -> "Deviations":
        """Decompose `matrix`, flagging rows with more than `long_row_cells` observed cells as long."""
        long_ids = (
            matrix.own_cells.groupBy("id")
            .count()
            .where(F.col("count") > long_row_cells)
        )
        flagged = matrix.members.join(long_ids, "id", "left").selectExpr(
            "id", "group", "count IS NOT NULL AS is_long"
        )
        members = checkpoint(flagged)
        n_groups, n_long = members.selectExpr(
            "coalesce(max(group), 0) + 1", "count_if(is_long)"
        ).first()
        if n_groups > MAX_GROUPS:
            raise ValueError(f"more than {MAX_GROUPS} groups")
        items = checkpoint(_build_item_table(matrix, n_groups))
        base_sq_norms, gaps = _compute_base_distances(items, n_groups)
        joined = skewed_join(
            skewed_join(matrix.own_cells, members, "id"), items, "item"
        )
        cells = joined.withColumn("delta", F.expr("value - base[group]")).where(
            "delta != 0"
        )
        return cls(
            checkpoint(_build_deviation_rows(members, cells, base_sq_norms, n_long)),
            cells,
            gaps,
            n_long,
        )


def squared_limit(metrics: Sequence[str]) -> Column:
    """Return the maximum squared distance within any metric's radius, read from the column named after the metric."""
    return F.array_max(
        F.array(
            *(
                F.expr(limit_sql)
                for metric in metrics
                for limit_sql in _SQUARED_LIMITS[metric]
            )
        )
    )


def nearest_by_products(
    queries: pa.Table,
    candidates: pa.Table,
    dot_products: np.ndarray,
    gaps: np.ndarray,
    k: int,
    metrics: Sequence[str],
) -> pa.Table:
    """Return each query's k nearest candidates in a tile per `metric`, given the dot products of their deviations."""
    right = _TileSide(candidates)
    batch_size = math.ceil(_PAIRS_PER_BATCH / len(candidates))
    batches = [
        (slice(i, i + batch_size), _TileSide(queries[i : i + batch_size]))
        for i in range(0, len(queries), batch_size)
    ]
    distances = np.empty(dot_products.shape)
    results = []
    for metric in metrics:
        for row_slice, left in batches:
            distances[row_slice] = _distances(
                left, right, dot_products[row_slice], gaps, metric
            )
        pairs = nearest_pairs(queries, candidates, distances, k)
        results.append(pairs.append_column("metric", pa.repeat(metric, len(pairs))))
    return pa.concat_tables(results)


class _TileSide:
    """One side of a tile as NumPy arrays. `leads` holds the cross term 2 d . (own base - base) for every base vector."""

    def __init__(self, rows: pa.Table):
        self.groups = rows["group"].to_numpy()
        self.squares = rows["square"].to_numpy()
        self.lengths = rows["length"].to_numpy()
        base_products = to_matrix(rows["pulls"])
        self.leads = 2 * (
            base_products[np.arange(len(rows)), self.groups, None] - base_products
        )


def _distances(
    left: _TileSide,
    right: _TileSide,
    dot_products: np.ndarray,
    gaps: np.ndarray,
    metric: str,
) -> np.ndarray:
    scale = gaps[left.groups][:, right.groups] + left.squares[:, None] + right.squares
    sq_dists = scale + left.leads[:, right.groups] + right.leads.T[left.groups]
    sq_dists -= 2 * dot_products
    sq_dists[sq_dists <= _CANCELLATION_TOLERANCE * scale] = 0
    return (
        np.sqrt(sq_dists)
        if metric == "euclidean"
        else _cosine_distances(sq_dists, left.lengths, right.lengths)
    )


def _cosine_distances(
    sq_dists: np.ndarray, left_norms: np.ndarray, right_norms: np.ndarray
) -> np.ndarray:
    angular_term = np.maximum(sq_dists - (left_norms[:, None] - right_norms) ** 2, 0)
    divisor = 2 * left_norms[:, None] * right_norms
    return np.divide(
        angular_term, divisor, out=np.ones_like(sq_dists), where=divisor > 0
    )


def _build_item_table(matrix: FilledMatrix, n_groups: int) -> DataFrame:
    """Return one row per item with an integer `code`, its observed cell count, and its value in every `base` vector."""
    base_sql = ", ".join(
        f"coalesce(max(if(group = {group}, value, NULL)), 0D)"
        for group in range(n_groups)
    )
    return (
        matrix.own_cells.selectExpr("item", "true AS is_own")
        .unionByName(matrix.group_cells, allowMissingColumns=True)
        .groupBy("item")
        .agg(F.count("is_own").alias("n_cells"), F.expr(f"array({base_sql}) AS base"))
        .withColumn("code", F.monotonically_increasing_id())
    )


def _compute_base_distances(
    items: DataFrame, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared norms of the base vectors and their pairwise squared distances."""

    def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        base = to_matrix(batch["base"])
        sq_dists = [((base - column[:, None]) ** 2).sum(axis=0) for column in base.T]
        return np.stack([(base**2).sum(axis=0), *sq_dists])

    sums = reduce_partitions(
        items.select("base"),
        compute_partial_sums,
        np.add,
        np.zeros((n_groups + 1, n_groups)),
    )
    return sums[0], sums[1:]


def _build_deviation_rows(
    members: DataFrame, cells: DataFrame, base_sq_norms: np.ndarray, n_long: int
) -> DataFrame:
    """Aggregate cells per member. Long rows bypass the window and arrays, so they are pre-aggregated before the shuffle."""
    frequency_window = Window.partitionBy("id").orderBy("n_cells", "code")
    entry = F.struct(
        "n_cells",
        "code",
        "delta",
        F.sum(F.col("delta") ** 2).over(frequency_window).alias("running"),
    )
    combined = (
        cells.where("NOT is_long")
        .withColumn("entry", entry)
        .unionByName(members, allowMissingColumns=True)
    )
    if n_long:
        combined = combined.unionByName(
            cells.where("is_long"), allowMissingColumns=True
        )
    base_products_sql = ", ".join(
        f"coalesce(sum(delta * base[{group}]), 0D)"
        for group in range(len(base_sq_norms))
    )
    array_exprs = [
        "entries.code AS codes",
        "entries.delta AS deltas",
        "entries.running",
    ]
    return (
        combined.groupBy("id", "group", "is_long")
        .agg(
            F.expr("sort_array(collect_list(entry)) AS entries"),
            F.expr("coalesce(sum(delta * delta), 0D) AS square"),
            F.expr(f"array({base_products_sql}) AS pulls"),
        )
        .withColumn("base_square", F.lit(base_sq_norms)[F.col("group")])
        .withColumn(
            "length",
            F.expr("sqrt(greatest(base_square + 2 * pulls[group] + square, 0D))"),
        )
        .selectExpr("id", "group", "is_long", *array_exprs, "square", "pulls", "length")
    )
