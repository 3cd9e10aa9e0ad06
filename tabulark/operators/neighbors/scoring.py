"""Executor-side tile scoring: compute pairwise dot products and select each query's nearest candidates."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabulark.functions.arrow import to_contiguous_array
from tabulark.functions.columns import RANKING_DECIMALS
from tabulark.functions.geometry import MAX_SCRATCH_VALUES, block_slices

# Distances that differ by more than this cannot tie after rounding to RANKING_DECIMALS.
TIE_TOLERANCE = 2 * 10.0**-RANKING_DECIMALS

# Approximate speedup per multiplication of a dense matrix product over traversing a posting list.
_DENSE_SPEEDUP = 200


class SparseRows(NamedTuple):
    """The non-zero entries of `n_rows` sparse vectors, in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    keys: np.ndarray
    values: np.ndarray

    def where(self, indexer: np.ndarray) -> "SparseRows":
        return SparseRows(
            self.n_rows, self.rows[indexer], self.keys[indexer], self.values[indexer]
        )


def sparse_products(left: SparseRows, right: SparseRows) -> np.ndarray:
    """Compute the dot product of every left row with every right row."""
    unique_keys, codes = np.unique(
        np.concatenate([left.keys, right.keys]), return_inverse=True
    )
    left, right = left._replace(keys=codes[: len(left.keys)]), right._replace(
        keys=codes[len(left.keys) :]
    )
    n_pairs = np.bincount(left.keys, minlength=len(unique_keys)) * np.bincount(
        right.keys, minlength=len(unique_keys)
    )
    is_frequent = n_pairs * _DENSE_SPEEDUP > left.n_rows * right.n_rows
    products = _products_by_postings(left.where(~is_frequent[left.keys]), right)
    frequent_keys = np.flatnonzero(is_frequent)
    for block in block_slices(len(frequent_keys), left.n_rows + right.n_rows):
        products += (
            _dense_columns(left, frequent_keys[block])
            @ _dense_columns(right, frequent_keys[block]).T
        )
    return products


def id_order(queries: pa.Table, candidates: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return dense ranks for the query and candidate ids, consistent with Spark's sort order."""
    ids = [to_contiguous_array(side["id"]) for side in (queries, candidates)]
    fields = zip(
        *(side.flatten() if pa.types.is_struct(side.type) else [side] for side in ids)
    )
    order = np.zeros(len(queries) + len(candidates), np.int64)
    for field in fields:
        ranks = (
            pc.rank(pa.concat_arrays(field), tiebreaker="dense")
            .to_numpy()
            .astype(np.int64)
        )
        order = np.unique(order * (len(order) + 1) + ranks, return_inverse=True)[1]
    return order[: len(queries)], order[len(queries) :]


def same_bucket(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
    """Return a mask of the query-candidate pairs in the same bucket. A packed tile contains several buckets."""
    return queries["bucket"].to_numpy()[:, None] == candidates["bucket"].to_numpy()


def nearest_pairs(
    queries: pa.Table,
    candidates: pa.Table,
    distances: np.ndarray,
    k: int,
    max_error: float = 0.0,
    refine: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> pa.Table:
    """Return each query's k nearest neighbors in its bucket, limited to its `radius` if that column is present.

    Self-matches are excluded. Queries from outside the dataset give the id to exclude in `besides`.
    `distances` is modified in place. If it is only accurate to `max_error`, `refine(rows, columns)` computes the exact
    distances of the shortlisted pairs.
    """
    buckets = np.concatenate(
        [queries["bucket"].to_numpy(), candidates["bucket"].to_numpy()]
    )
    if np.any(buckets != buckets[0]):
        distances[~same_bucket(queries, candidates)] = np.inf
    radius = (
        queries["radius"].to_numpy()
        if "radius" in queries.column_names
        else np.full(len(queries), np.inf)
    )
    rows, columns = _shortlist(distances, radius, k + 1, 2 * max_error + TIE_TOLERANCE)
    excluded_ids = queries["besides" if "besides" in queries.column_names else "id"]
    query_order, candidate_order = id_order(pa.table({"id": excluded_ids}), candidates)
    eligible = query_order[rows] != candidate_order[columns]
    rows, columns = rows[eligible], columns[eligible]
    exact_distances = refine(rows, columns) if refine else distances[rows, columns]
    exact_distances = (
        np.floor(exact_distances * 10**RANKING_DECIMALS + 0.5) / 10**RANKING_DECIMALS
    )
    ranked = np.lexsort((candidate_order[columns], exact_distances, rows))
    top_k = ranked[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return pa.table(
        {
            "id": queries["id"].take(rows[top_k]),
            "neighbor": candidates["id"].take(columns[top_k]),
            "distance": exact_distances[top_k],
        }
    )


def _shortlist(
    distances: np.ndarray, radius: np.ndarray, count: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of finite entries within their row's radius and `count` smallest values, up to `tolerance`."""
    mask = distances < (radius + tolerance)[:, None]
    rows_to_prune = np.flatnonzero(np.count_nonzero(mask, axis=1) > 2 * count)
    if len(rows_to_prune):
        submatrix = distances[rows_to_prune]
        mask[rows_to_prune] &= (
            submatrix
            < np.partition(submatrix, count - 1, axis=1)[:, [count - 1]] + tolerance
        )
    return np.divmod(np.flatnonzero(mask), distances.shape[1])


def _dense_columns(matrix: SparseRows, keys: np.ndarray) -> np.ndarray:
    selected = matrix.where(np.isin(matrix.keys, keys))
    dense = np.zeros((matrix.n_rows, len(keys)))
    dense[selected.rows, np.searchsorted(keys, selected.keys)] = selected.values
    return dense


def _products_by_postings(left: SparseRows, right: SparseRows) -> np.ndarray:
    right = right.where(np.argsort(right.keys))
    starts = np.searchsorted(right.keys, left.keys)
    n_matches = np.searchsorted(right.keys, left.keys, side="right") - starts
    products = np.zeros(left.n_rows * right.n_rows)
    for batch in np.array_split(
        np.arange(len(starts)), max(math.ceil(n_matches.sum() / MAX_SCRATCH_VALUES), 1)
    ):
        left_idx = np.repeat(batch, n_matches[batch])
        offsets = np.repeat(
            np.cumsum(n_matches[batch]) - n_matches[batch], n_matches[batch]
        )
        right_idx = starts[left_idx] + np.arange(len(left_idx)) - offsets
        flat_idx = left.rows[left_idx] * right.n_rows + right.rows[right_idx]
        np.add.at(products, flat_idx, left.values[left_idx] * right.values[right_idx])
    return products.reshape(left.n_rows, right.n_rows)
