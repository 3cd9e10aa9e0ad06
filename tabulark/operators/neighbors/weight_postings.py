"""k-NN search over one shard of sparse vectors, using block-max posting lists and a running threshold per query.

Items are processed rarest first. Before the first item that two vectors share, all weights are unmatched, so the
squared distance is at least the sum of the squared prefix norms plus the squared difference of the suffix norms
(Anastasiu and Karypis, "L2Knng", 2015). Each posting list is sorted by squared prefix norm and split into blocks with
min/max statistics, so a query scans only the blocks that can improve on its current k-th neighbour (Ding and Suel,
"Block-max indexes", 2011).
"""

import numpy as np
import pyarrow as pa

from tabulark.operators.neighbors.postings import (
    Entries,
    Leaders,
    Work,
    batch_by_cost,
    encode_items,
    spans,
)

BLOCK_ROWS = 512
SKETCH_COLUMNS = 127

_QUERIES_PER_BATCH = 1_024
# Error tolerance for bounds computed in float32 or from cumulative sums, relative to the squared norms.
_MARGIN = 2e-5


def nearest_in_shard(
    queries: pa.Table, candidates: pa.Table, *, k: int, metric: str, work: Work
) -> pa.Table:
    """Return each query's k nearest vectors, excluding itself and limited to its `radius` if it has one.

    Cosine requires every vector to have a norm of 1 or 0.
    """
    top_k = Leaders(queries, candidates, k)
    for part in top_k.parts():
        _PostingSearch(part, k, metric, work).run()
    return top_k.pairs()


class _SketchedVectors:
    """Sparse vectors with their `sketches` and posting lists.

    A sketch holds the norms of a few item groups, so the dot product of two sketches bounds that of their vectors.
    `list_ids` maps items to posting lists. A row appears once in each list that covers any of its items, with its
    squared prefix norm in `before`, from which the suffix norm is derived.
    """

    def __init__(self, entries: Entries, list_ids: np.ndarray, n_lists: int):
        self.entries = entries
        n_rows = len(entries.sizes)
        sq_weights = entries.weights**2
        self.squares = np.bincount(entries.rows, sq_weights, n_rows).astype(float)
        width = min(entries.n_items, SKETCH_COLUMNS) + 1
        self.sketches = np.zeros((n_rows, width), np.float32)
        flat_idx = entries.rows * width + entries.items % SKETCH_COLUMNS
        np.add.at(self.sketches.reshape(-1), flat_idx, sq_weights.astype(np.float32))
        np.sqrt(self.sketches, out=self.sketches)

        # Normalise per row so that vectors with small norms do not lose precision in the global cumulative sum.
        fractions = (
            sq_weights / np.maximum(self.squares, np.finfo(float).tiny)[entries.rows]
        )
        prefix = np.cumsum(fractions) - fractions
        starts = np.flatnonzero(
            np.diff(entries.rows * n_lists + list_ids[entries.items], prepend=-1)
        )
        starts = starts[
            np.argsort(
                list_ids[entries.items[starts]].astype(np.min_scalar_type(n_lists)),
                kind="stable",
            )
        ]
        self.rows = entries.rows[starts]
        self.before = (
            np.minimum(prefix[starts] - prefix[entries.starts[self.rows]], 1)
            * self.squares[self.rows]
        )
        self.cuts = np.searchsorted(
            list_ids[entries.items[starts]], np.arange(n_lists + 1)
        )

    def posting(self, list_id: int) -> tuple[np.ndarray, np.ndarray]:
        list_slice = slice(*self.cuts[list_id : list_id + 2])
        return self.rows[list_slice], self.before[list_slice]


class _PostingSearch:
    def __init__(self, top_k: Leaders, k: int, metric: str, work: Work):
        self.leaders = top_k
        self.k = k
        self.metric = metric
        self.work = work
        left, right, _ = encode_items(top_k.queries, top_k.candidates)
        if min(left.weights.min(initial=0), right.weights.min(initial=0)) < 0:
            raise ValueError("weights must not be negative")
        # Items too rare to fill a block share a posting list with the following items.
        counts = np.bincount(right.items, minlength=right.n_items)
        distinct, list_ids = np.unique(
            (np.cumsum(counts) - counts) // (BLOCK_ROWS // 4), return_inverse=True
        )
        self.n_lists = len(distinct)
        self.left, self.right = (
            _SketchedVectors(side, list_ids, self.n_lists) for side in (left, right)
        )
        self.left.sketches[:, -1], self.right.sketches[:, -1] = (
            1,
            -self.right.squares * (1 - _MARGIN) / 2,
        )

    def run(self) -> None:
        for list_id in range(self.n_lists):
            self._read(*self.left.posting(list_id), *self.right.posting(list_id))
        # Pairs with no shared item are ranked by norm alone for Euclidean distance, or by id for cosine.
        rows, columns = (
            np.arange(len(side.squares)) for side in (self.left, self.right)
        )
        if self.metric == "euclidean":
            self._read(rows, self.left.squares, columns, self.right.squares)
        else:
            rows = rows[self.leaders.radius(rows) >= 1]
            lowest_id_columns = columns[: self.k + 1]
            self._score(
                rows.repeat(len(lowest_id_columns)),
                np.tile(lowest_id_columns, len(rows)),
            )

    def _limits(self, rows: np.ndarray) -> np.ndarray:
        """Return the maximum squared distance at which a candidate can still enter each query's top k."""
        radius = self.leaders.radius(rows)
        return (
            radius**2 if self.metric == "euclidean" else 2 * radius
        ) + _MARGIN * self.left.squares[rows]

    def _read(
        self,
        rows: np.ndarray,
        before: np.ndarray,
        columns: np.ndarray,
        lower_bounds: np.ndarray,
    ) -> None:
        order = np.argsort(lower_bounds)
        query_suffix = np.sqrt(self.left.squares[rows] - before)
        for start in range(0, len(order), BLOCK_ROWS):
            block = order[start : start + BLOCK_ROWS]
            slack = self._limits(rows) * (1 + _MARGIN) - before - lower_bounds[block[0]]
            if not (slack >= 0).any():
                return
            block_suffix = np.sqrt(
                self.right.squares[columns[block]] - lower_bounds[block]
            )
            active_rows = rows[
                (
                    query_suffix
                    - query_suffix.clip(block_suffix.min(), block_suffix.max())
                )
                ** 2
                <= slack
            ]
            for offset in range(0, len(active_rows), _QUERIES_PER_BATCH):
                self._compare(
                    active_rows[offset : offset + _QUERIES_PER_BATCH], columns[block]
                )

    def _compare(self, rows: np.ndarray, columns: np.ndarray) -> None:
        """Score the pairs that pass the sketch filter. Queries with many matches score the most promising first."""
        self.work.touched.add(len(rows) * len(columns))
        sketch_scores = self.left.sketches[rows] @ self.right.sketches[columns].T

        def get_thresholds(q_idx: np.ndarray) -> np.ndarray:
            return ((self.left.squares[q_idx] - self._limits(q_idx)) / 2).astype(
                np.float32
            )[:, None]

        is_close = sketch_scores >= get_thresholds(rows)
        if len(
            over_limit := np.flatnonzero(
                is_close.view(np.uint8).sum(axis=1, dtype=np.uint16) > 2 * self.k
            )
        ):
            top_idx = np.argpartition(-sketch_scores[over_limit], self.k, axis=1)[
                :, : self.k + 1
            ]
            self._score(rows[over_limit].repeat(self.k + 1), columns[top_idx.ravel()])
            is_close[over_limit] = sketch_scores[over_limit] >= get_thresholds(
                rows[over_limit]
            )
            is_close[over_limit[:, None], top_idx] = False
        row_idx, col_idx = np.divmod(np.flatnonzero(is_close), len(columns))
        self._score(rows[row_idx], columns[col_idx])

    def _score(self, rows: np.ndarray, columns: np.ndarray) -> None:
        """Compute exact distances for the pairs and update the top k. Identical vectors have distance exactly 0."""
        self.work.scored.add(len(rows))
        left = self.left.entries
        right = self.right.entries
        for batch in batch_by_cost(right.sizes[columns]):
            q_idx, c_idx = rows[batch], columns[batch]
            pair_idx, entries = spans(right.starts[c_idx], right.sizes[c_idx])
            found, query_entries = left.find(q_idx[pair_idx], right.items[entries])
            matched = np.zeros(len(entries))
            matched[found] = left.weights[query_entries]
            if self.metric == "cosine":
                dists = np.maximum(
                    1
                    - np.bincount(
                        pair_idx, matched * right.weights[entries], len(q_idx)
                    ),
                    0,
                )
            else:
                unmatched = np.maximum(
                    self.left.squares[q_idx]
                    - np.bincount(pair_idx, matched**2, len(q_idx)),
                    0,
                )
                dists = np.sqrt(
                    unmatched
                    + np.bincount(
                        pair_idx, (matched - right.weights[entries]) ** 2, len(q_idx)
                    )
                )
            self.leaders.offer(q_idx, c_idx, dists)
