"""Exact k-NN search over one shard of dense vectors, with a running upper bound on each query's k-th distance.

The shard is partitioned into small balls. Each query searches its nearest ball first, then only the balls within its
current bound. Within a ball, a float32 matrix product prunes nearly all candidates, allowing for rounding error. The
remaining candidates are scored exactly, which tightens the bound.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabulark.functions.arrow import to_matrix
from tabulark.functions.geometry import block_slices, squared_distances, squared_norms
from tabulark.operators.neighbors.postings import Leaders, Work
from tabulark.operators.neighbors.scoring import TIE_TOLERANCE

BALL_ROWS = 1024
# Small enough that the product of a query batch and a ball fits in the CPU cache.
QUERIES_AT_ONCE = 256
# Maximum error of a distance computed from a float64 matrix product, relative to the spread of the vectors.
PRODUCT_ERROR = 1e-6

_EPSILON = float(np.finfo(np.float32).eps)
_TINY = float(np.finfo(np.float32).tiny)


class Ball(NamedTuple):
    """A subset of matrix `rows` with its bounding sphere (`centre`, `radius`) and bounding box (`low`, `high`)."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    low: np.ndarray
    high: np.ndarray

    def squared_gaps(self, vectors: np.ndarray) -> np.ndarray:
        """Return a lower bound on each vector's squared distance to the bounding box.

        In low dimensions, the box gives a tighter bound than the sphere.
        """
        return (1 - PRODUCT_ERROR) * squared_norms(
            vectors - vectors.clip(self.low, self.high)
        )


def nearest_in_shard(
    queries: pa.Table, candidates: pa.Table, *, k: int, metric: str, work: Work
) -> pa.Table:
    """Return each query's k nearest candidates, ranked and excluding itself. Cosine requires unit vectors."""
    search = _BallSearch(Leaders(queries, candidates, k), metric, work)
    balls = list(partition_into_balls(search.candidates))
    centres = np.array([ball.centre for ball in balls])
    radii = np.array([[ball.radius] for ball in balls])
    for block in block_slices(len(queries), len(balls) + k):
        centre_dists = np.sqrt(squared_distances(search.queries[block], centres))
        nearest_ball = centre_dists.argmin(axis=1)
        margin = PRODUCT_ERROR * (centre_dists.max(axis=1) + radii.max())
        lower_bounds = np.square(
            np.maximum(centre_dists.T - radii - margin, 0), order="C"
        )
        for i, ball in enumerate(balls):
            search.enter(ball, block.start + np.flatnonzero(nearest_ball == i))
        for i, ball in enumerate(balls):
            rows = block.start + np.flatnonzero(
                (lower_bounds[i] <= search.squared_reach(block)) & (nearest_ball != i)
            )
            search.enter(
                ball,
                rows[
                    ball.squared_gaps(search.queries[rows])
                    <= search.squared_reach(rows)
                ],
            )
    return search.leaders.pairs()


def partition_into_balls(vectors: np.ndarray) -> Iterator[Ball]:
    """Recursively split the vectors into balls of at most `BALL_ROWS` rows.

    Each split is at the mean along the direction of greatest spread, clamped to the interquartile range.
    """
    stack = [np.arange(len(vectors))]
    while stack:
        rows = stack.pop()
        offsets = vectors[rows] - (centre := vectors[rows].mean(axis=0))
        sq_dists = squared_norms(offsets)
        if len(rows) <= BALL_ROWS:
            yield Ball(
                rows,
                centre,
                np.sqrt(sq_dists.max()),
                vectors[rows].min(axis=0),
                vectors[rows].max(axis=0),
            )
            continue
        projected = offsets @ offsets[sq_dists.argmax()]
        for _ in range(2):
            projected = offsets @ (np.sign(projected) @ offsets)
        min_rows = max(len(rows) // 4, 1)
        stack += np.split(
            rows[np.argsort(projected)],
            [np.clip((projected < 0).sum(), min_rows, len(rows) - min_rows)],
        )


class _BallSearch:
    def __init__(self, top_k: Leaders, metric: str, work: Work):
        self.leaders = top_k
        self.is_cosine = metric == "cosine"
        self.work = work
        self.queries = to_matrix(top_k.queries["vector"])
        self.candidates = to_matrix(top_k.candidates["vector"])
        # Keep one extra candidate, since a query may match itself.
        self.count = top_k.best.shape[1] + 1

    def squared_reach(self, rows: np.ndarray | slice) -> np.ndarray:
        """Return each query's squared Euclidean search radius, beyond which no candidate can enter its top k."""
        radius = self.leaders.radius(rows)
        return 2 * radius if self.is_cosine else radius**2

    def enter(self, ball: Ball, rows: np.ndarray) -> None:
        """Search the ball for the queries in `rows` and update their top k."""
        for batch in filter(
            len, (rows[block] for block in block_slices(len(rows), len(ball.rows)))
        ):
            q_idx, c_idx = np.divmod(
                np.concatenate(list(self._sift(ball, batch))), len(ball.rows)
            )
            q_idx, c_idx = batch[q_idx], ball.rows[c_idx]
            blocks = block_slices(len(q_idx), self.queries.shape[1])
            sq_dists = np.hstack(
                [
                    squared_norms(self.queries[q_idx[b]] - self.candidates[c_idx[b]])
                    for b in blocks
                ]
            )
            self.leaders.offer(
                q_idx, c_idx, sq_dists / 2 if self.is_cosine else np.sqrt(sq_dists)
            )
            self.work.touched.add(len(batch) * len(ball.rows))
            self.work.scored.add(len(q_idx))

    def _sift(self, ball: Ball, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the pairs that may enter the top k, as flat indices into the `rows` by `ball.rows` matrix."""
        left = self.queries[rows] - ball.centre
        right = self.candidates[ball.rows] - ball.centre
        query_sq_norms = squared_norms(left)
        max_dists = np.sqrt(query_sq_norms) + ball.radius
        # Rescale to avoid overflow. Each product is the squared distance minus the query's squared norm.
        scale = max_dists.max() or 1.0
        left = np.column_stack([left / scale, np.ones(len(left))]).astype(np.float32)
        right = np.vstack([-2 * right.T / scale, squared_norms(right / scale)]).astype(
            np.float32
        )
        errors = (len(right) + 4) * (_EPSILON * (max_dists / scale) ** 2 + _TINY)
        sq_radii = np.minimum(self.squared_reach(rows), max_dists**2)
        thresholds = ((sq_radii - query_sq_norms) / scale**2 + errors).astype(
            np.float32
        )
        for start in range(0, len(rows), QUERIES_AT_ONCE):
            batch = slice(start, start + QUERIES_AT_ONCE)
            products = left[batch] @ right
            mask = products <= thresholds[batch, None]
            selected = np.flatnonzero(mask)
            if len(
                over_limit := np.flatnonzero(
                    np.bincount(selected // len(ball.rows)) > 2 * self.count
                )
            ):
                cutoff = np.partition(products[over_limit], self.count - 1, axis=1)[
                    :, self.count - 1
                ]
                # Upper bound on the difference between the squares of two tied distances, for either metric.
                tie_tol = (
                    TIE_TOLERANCE * (2 + 2 * max_dists[batch][over_limit]) / scale**2
                )
                mask[over_limit] &= (
                    products[over_limit]
                    <= (cutoff + 2 * errors[batch][over_limit] + tie_tol)[:, None]
                )
                selected = np.flatnonzero(mask)
            yield start * len(ball.rows) + selected
