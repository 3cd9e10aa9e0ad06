"""Shared executor-side utilities for sparse searches: sorted sparse rows, a running top-k, and pruning metrics."""

from collections.abc import Iterator
from copy import copy
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import SparkSession

from tabulark.functions.arrow import to_contiguous_array
from tabulark.functions.columns import RANKING_DECIMALS
from tabulark.operators.neighbors.scoring import TIE_TOLERANCE, id_order

ENTRIES_PER_BATCH = 1 << 17
# An index uses ten times the memory of its input rows, so a top-k search indexes this many entries at a time.
ENTRIES_PER_PART = 1 << 19


class Work(NamedTuple):
    """Pruning metrics: the number of pairs `touched` (even as a single bitmap bit) and the number fully `scored`."""

    touched: Accumulator
    scored: Accumulator

    @classmethod
    def counter(cls, spark: SparkSession) -> "Work":
        return cls(spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0))


class Entries:
    """A table's flattened `items` and optional `weights` list columns, sorted by row and item code."""

    def __init__(self, table: pa.Table, item_codes: np.ndarray, n_items: int):
        self.sizes = pc.list_value_length(table["items"]).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.n_items = n_items
        self.rows = np.repeat(np.arange(len(table)), self.sizes)
        self.keys = self.rows * n_items + item_codes
        if "weights" in table.column_names:
            self.weights = (
                to_contiguous_array(table["weights"])
                .flatten()
                .to_numpy()[np.argsort(self.keys)]
            )
        self.keys.sort()
        self.items = self.keys - self.rows * n_items

    def positions(self) -> np.ndarray:
        """Return the position of each entry within its row."""
        return np.arange(len(self.rows)) - self.starts[self.rows]

    def find(
        self, rows: np.ndarray, items: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up (row, item) pairs and return the indices of the pairs found and of their matching entries."""
        lookup_keys = rows * self.n_items + items
        entries = np.searchsorted(self.keys, lookup_keys)
        matches = np.flatnonzero(entries < len(self.keys))
        matches = matches[self.keys[entries[matches]] == lookup_keys[matches]]
        return matches, entries[matches]


def encode_items(
    queries: pa.Table, candidates: pa.Table, by_value: bool = False
) -> tuple[Entries, Entries, pa.Array]:
    """Dictionary-encode the items of both sides and return their entries and the shared dictionary.

    Codes are assigned by ascending frequency among the candidates, or by item value if `by_value` is set.
    """
    flat_items = [
        to_contiguous_array(side["items"]).flatten() for side in (queries, candidates)
    ]
    encoded = pc.dictionary_encode(pa.concat_arrays(flat_items), null_encoding="encode")
    codes = np.split(encoded.indices.to_numpy(), [len(flat_items[0])])
    items = encoded.dictionary
    order = np.argsort(
        items.to_numpy() if by_value else np.bincount(codes[1], minlength=len(items))
    )
    ranks = np.argsort(order)
    left, right = (
        Entries(side, ranks[indices], len(items))
        for side, indices in zip((queries, candidates), codes)
    )
    return left, right, items.take(order)


def spans(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two flat arrays: the range id and the index of every element they cover."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return range_ids, np.arange(len(range_ids)) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def batch_by_cost(
    costs: np.ndarray, budget: int = ENTRIES_PER_BATCH
) -> Iterator[slice]:
    """Yield consecutive slices whose total cost is within `budget`. An element over budget gets its own slice."""
    cum_costs, start = np.cumsum(costs), 0
    while start < len(costs):
        stop = max(
            np.searchsorted(
                cum_costs, cum_costs[start] - costs[start] + budget, side="right"
            ),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


class Leaders:
    """The running top-k neighbors of each query, excluding self-matches.

    `candidates` is sorted by id, so ties are broken by the lower row index.
    """

    def __init__(self, queries: pa.Table, candidates: pa.Table, k: int):
        self.query_order, order = id_order(queries, candidates)
        self.queries = queries
        self.candidates = candidates.take(np.argsort(order))
        self.candidate_order = np.sort(order)
        has_radius = "radius" in queries.column_names
        self.given_radius = (
            queries["radius"].to_numpy()
            if has_radius
            else np.full(len(queries), np.inf)
        )
        # Complex numbers sort by real part (the distance), then by imaginary part (the candidate index).
        self.best = np.full((len(queries), k), complex(np.inf))
        self.first_column = 0

    def parts(self) -> Iterator["Leaders"]:
        """Yield views over consecutive candidate batches with a bounded number of `items`, sharing one top-k state."""
        for batch in batch_by_cost(
            pc.list_value_length(self.candidates["items"]).to_numpy(), ENTRIES_PER_PART
        ):
            part = copy(self)
            part.candidates, part.candidate_order = (
                self.candidates[batch],
                self.candidate_order[batch],
            )
            part.first_column += batch.start
            yield part

    def radius(self, rows: np.ndarray | slice, with_ties: bool = True) -> np.ndarray:
        """Return the maximum distance at which a candidate can still enter each query's top k.

        Use `with_ties=False` for candidates with a higher id than all seen so far, since they lose every tie-break.
        """
        kth_distance = self.best[rows, -1].real + (
            TIE_TOLERANCE if with_ties else -TIE_TOLERANCE / 8
        )
        return np.minimum(kth_distance, self.given_radius[rows] + TIE_TOLERANCE)

    def offer(
        self, rows: np.ndarray, columns: np.ndarray, distances: np.ndarray
    ) -> None:
        """Merge scored pairs into the top k. Pairs must be sorted by row and may be offered more than once."""
        eligible = (distances <= self.radius(rows)) & (
            self.query_order[rows] != self.candidate_order[columns]
        )
        rounded = (
            np.floor(distances[eligible] * 10**RANKING_DECIMALS + 0.5)
            / 10**RANKING_DECIMALS
        )
        (updated_rows, counts), k = (
            np.unique(rows[eligible], return_counts=True),
            self.best.shape[1],
        )
        merged = np.full(
            (len(updated_rows), k + counts.max(initial=0)), complex(np.inf)
        )
        merged[:, :k] = self.best[updated_rows]
        merged[spans(np.full(len(updated_rows), k), counts)] = rounded + 1j * (
            self.first_column + columns[eligible]
        )
        merged = np.sort(merged, kind="stable")[:, : 2 * k]
        merged[:, 1:][merged[:, 1:] == merged[:, :-1]] = np.inf
        self.best[updated_rows] = np.sort(merged, kind="stable")[:, :k]

    def pairs(self) -> pa.Table:
        rows, ranks = np.nonzero(np.isfinite(self.best))
        top_k = self.best[rows, ranks]
        neighbors = self.candidates["id"].take(top_k.imag.astype(np.int64))
        columns = [self.queries["id"].take(rows), neighbors, top_k.real, ranks + 1]
        return pa.table(columns, ["id", "neighbor", "distance", "rank_no"])
