"""Exact Hamming-distance self-joins of 64-bit fingerprints using vantage-point trees.

Each node computes the distance from its fingerprints to one of them, the vantage point. By the triangle inequality,
two fingerprints at most `reach` apart differ by at most `reach` in that distance. Sending distances above a radius to
the outer branch and distances up to radius + reach to the inner branch guarantees that every close pair shares a
branch, so no cross-branch comparisons are needed. The top of each tree is built from a sample, and its leaves define
overlapping shards. The subtree for each shard is then built locally within a task.

Distances between random fingerprints are so concentrated that a reach of 3 replicates 30% of a node's points to both
branches. However, a close pair is within half the maximum distance in at least one half of its bits, so two trees are
built, one per half, with half the reach and half the overlap. A node uses all 64 bits when that gives a better split.

In a dense cluster, such as the variants of one template, even that overlap covers nearly all points. The varying bits
are then partitioned into `max_distance + 1` blocks, so by the pigeonhole principle a close pair matches exactly on at
least one block. The node gets one subtree per block, each with disjoint branches.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.functions.splits import uniform_draw
from tabulark.llm.components import merge_locally
from tabulark.llm.storage import task_count
from tabulark.runtime import get_parallelism

BITS = 64
HALF_MASKS = (0xFFFFFFFF00000000, 0x00000000FFFFFFFF)
ALL_BITS = HALF_MASKS[0] | HALF_MASKS[1]

SHARD_ROWS = 1_000_000
SAMPLE_PER_SHARD = 64
MAX_SAMPLE_ROWS = 4_000_000
MAX_SAMPLE_SHARE = 0.25
LEAF_ROWS = 256
VANTAGE_TRIALS = 4
PROBE_ROWS = 1024
MAX_PAIR_SHARE = 0.95
PAIRS_PER_BATCH = 1 << 20

Pairs = tuple[np.ndarray, np.ndarray]

_NODE_DTYPE = [
    ("mask", "u8"),
    ("reach", "u1"),
    ("vantage", "u8"),
    ("radius", "u1"),
    ("inner", "i8"),
    ("twin", "i8"),
]


class HammingConstraint(NamedTuple):
    """Requires a tree to find all pairs that differ in at most `reach` of the bits in `mask`."""

    mask: int
    reach: int


class Split(NamedTuple):
    """An internal node of a vantage-point tree."""

    ruler: HammingConstraint
    vantage: int
    radius: int

    def branches(self, points: np.ndarray, rows: np.ndarray) -> Pairs:
        """Split `rows` into the inner and outer branches. Rows near the boundary go to both."""
        distances = np.bitwise_count(
            (points[rows] ^ np.uint64(self.vantage)) & np.uint64(self.ruler.mask)
        )
        return (
            rows[distances <= self.radius + self.ruler.reach],
            rows[distances > self.radius],
        )

    def rulers_below(
        self, constraints: Sequence[HammingConstraint]
    ) -> Sequence[HammingConstraint]:
        """Return the constraints available to child nodes. The last of this node's `constraints` covers all bits."""
        return (
            constraints if self.ruler in constraints else (self.ruler, constraints[-1])
        )


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return all pairs `a` < `b` of distinct `fingerprint` values that differ in at most `max_distance` bits."""

    def concat_pairs(n_points: int, pair_batches: Iterator[Pairs]) -> Pairs:
        a, b = zip(*pair_batches)
        return np.concatenate(a), np.concatenate(b)

    pairs = _search(fingerprints, max_distance, shard_rows, concat_pairs)
    return pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as `find_close_pairs`.

    Emits at most one edge per fingerprint per shard.
    """

    def build_star_edges(n_points: int, pair_batches: Iterator[Pairs]) -> Pairs:
        roots = np.arange(n_points)
        for a, b in pair_batches:
            merge_locally(roots, a, b)
        non_roots = np.flatnonzero(roots != np.arange(n_points))
        return non_roots, roots[non_roots]

    return _search(fingerprints, max_distance, shard_rows, build_star_edges)


def assign_overlapping_shards(
    fingerprints: DataFrame, max_distance: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return (`tree`, `shard`, `fingerprint`) assignments such that every close pair shares a shard.

    Shards hold up to roughly `shard_rows` rows. The sample, capped at about `MAX_SAMPLE_ROWS` rows, only affects shard
    balance; any sample yields the same pairs.
    """
    n_rows = max(fingerprints.count(), 1)
    n_shards = max(n_rows / shard_rows, 2 * get_parallelism(fingerprints))
    fraction = min(
        min(n_shards * SAMPLE_PER_SHARD, MAX_SAMPLE_ROWS) / n_rows, MAX_SAMPLE_SHARE
    )
    sample = np.sort(
        _to_points(fingerprints.where(uniform_draw("fingerprint") < fraction).toArrow())
    )
    top_trees = [
        _build_top_tree(sample, _tree_constraints(tree, max_distance))
        for tree in range(len(HALF_MASKS))
    ]
    broadcast_trees = fingerprints.sparkSession.sparkContext.broadcast(top_trees)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in map(_to_points, batches):
            for tree, top_tree in enumerate(broadcast_trees.value):
                rows, shards = _route_to_leaves(top_tree, points)
                routed = {"shard": shards, "fingerprint": points[rows].view(np.int64)}
                yield pa.record_batch(
                    {"tree": np.full(len(rows), tree, np.int8), **routed}
                )

    return fingerprints.mapInArrow(
        route_to_shards, "tree tinyint, shard bigint, fingerprint bigint"
    )


def _search(
    fingerprints: DataFrame,
    max_distance: int,
    shard_rows: int,
    reduce_pairs: Callable[[int, Iterator[Pairs]], Pairs],
) -> DataFrame:
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")

    def search_shard(shard: pa.Table) -> pa.Table:
        points = np.sort(_to_points(shard))
        a, b = reduce_pairs(
            len(points),
            _iter_local_pairs(
                points, _tree_constraints(shard["tree"][0].as_py(), max_distance)
            ),
        )
        return pa.table({"a": points[a].view(np.int64), "b": points[b].view(np.int64)})

    shards = assign_overlapping_shards(
        fingerprints.select("fingerprint"), max_distance, shard_rows
    )
    by_shard = shards.repartition(task_count(shards), "tree", "shard").groupBy(
        "tree", "shard"
    )
    return by_shard.applyInArrow(search_shard, "a bigint, b bigint")


def _to_points(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _tree_constraints(
    tree: int, max_distance: int
) -> tuple[HammingConstraint, HammingConstraint]:
    return HammingConstraint(HALF_MASKS[tree], max_distance // 2), HammingConstraint(
        ALL_BITS, max_distance
    )


def _sample_probes(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    return points if len(points) <= PROBE_ROWS else rng.choice(points, PROBE_ROWS)


def _best_split(
    points: np.ndarray,
    constraints: Sequence[HammingConstraint],
    rng: np.random.Generator,
) -> Split | None:
    """Return the split that leaves the fewest candidate pairs, or None if it prunes too few.

    Evaluates every radius for a few randomly chosen vantage points.
    """
    probes = _sample_probes(points, rng)
    vantage_points = probes[rng.integers(len(probes), size=(VANTAGE_TRIALS, 1))]
    best, best_cost = None, MAX_PAIR_SHARE
    for constraint in constraints:
        distances = np.bitwise_count(
            (probes ^ vantage_points) & np.uint64(constraint.mask)
        )
        cdf = np.cumsum(
            [np.bincount(row, minlength=BITS + 1) for row in distances], axis=1
        ) / len(probes)
        costs = (
            cdf[:, constraint.reach :] ** 2
            + (1 - cdf[:, : BITS + 1 - constraint.reach]) ** 2
        )
        trial, radius = divmod(int(costs.argmin()), costs.shape[1])
        if costs[trial, radius] < best_cost:
            best = Split(constraint, int(vantage_points[trial, 0]), radius)
            best_cost = costs[trial, radius]
    return best


def _exact_match_constraints(
    points: np.ndarray, max_distance: int, rng: np.random.Generator
) -> list[HammingConstraint]:
    """Return zero-distance constraints such that every close pair satisfies at least one.

    Returns an empty list if too many other pairs would also match.
    """
    probes = _sample_probes(points, rng)
    bits = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
    bits_by_variance = bits[
        np.argsort(
            np.abs((probes[:, None] & bits > 0).mean(axis=0) - 0.5), kind="stable"
        )
    ]
    masks = [
        bits_by_variance[offset :: max_distance + 1].sum()
        for offset in range(max_distance + 1)
    ]
    collision_rate = sum(
        np.square(np.unique_counts(probes & mask).counts / len(probes)).sum()
        for mask in masks
    )
    return (
        [HammingConstraint(int(mask), 0) for mask in masks]
        if collision_rate < MAX_PAIR_SHARE
        else []
    )


def _choose_splits(
    points: np.ndarray,
    constraints: Sequence[HammingConstraint],
    leaf_rows: int,
    rng: np.random.Generator,
) -> list[Split]:
    """Return no splits for a leaf, one for a regular node, or one per exact-match constraint for a large dense cluster.

    Each split covers all of the node's points.
    """
    if len(points) <= leaf_rows:
        return []
    if split := _best_split(points, constraints, rng):
        return [split]
    if len(points) <= (constraints[-1].reach + 1) * leaf_rows:
        return []
    splits = [
        _best_split(points, [constraint], rng)
        for constraint in _exact_match_constraints(points, constraints[-1].reach, rng)
    ]
    return splits if all(splits) else []


def _build_top_tree(
    sample: np.ndarray, constraints: Sequence[HammingConstraint]
) -> np.ndarray:
    """Build the top of a tree as an array with one record per split or leaf.

    `inner` is the index of the inner child, or 0 for a leaf. The outer child is at `inner + 1`. `twin` is the index of
    the next split of the same dense cluster, or 0 if there is none.
    """
    rng = np.random.default_rng(0)
    nodes = []
    queue = deque([(np.arange(len(sample)), constraints, [])])
    while queue:
        rows, node_constraints, splits = queue.popleft()
        if not (
            splits := splits
            or _choose_splits(sample[rows], node_constraints, SAMPLE_PER_SHARD, rng)
        ):
            nodes.append((0,) * len(_NODE_DTYPE))
            continue
        (split, *remaining_splits), inner = splits, len(nodes) + len(queue) + 1
        nodes.append(
            (
                *split.ruler,
                split.vantage,
                split.radius,
                inner,
                inner + 2 if remaining_splits else 0,
            )
        )
        queue.extend(
            (branch, split.rulers_below(node_constraints), [])
            for branch in split.branches(sample, rows)
        )
        if remaining_splits:
            queue.append((rows, node_constraints, remaining_splits))
    return np.array(nodes, _NODE_DTYPE)


def _route_to_leaves(top_tree: np.ndarray, points: np.ndarray) -> Pairs:
    """Return parallel arrays of row and leaf indices, with one entry for every leaf that a point reaches."""
    rows = np.arange(len(points))
    node_ids = np.zeros(len(points), np.int64)
    while (node := top_tree[node_ids])["inner"].any():
        distances = np.bitwise_count((points[rows] ^ node["vantage"]) & node["mask"])
        is_leaf = node["inner"] == 0
        has_next_split = node["twin"] != 0
        is_inner = ~is_leaf & (distances <= node["radius"] + node["reach"])
        is_outer = ~is_leaf & (distances > node["radius"])
        rows = np.concatenate(
            [rows[is_leaf], rows[is_inner], rows[is_outer], rows[has_next_split]]
        )
        node_ids = np.concatenate(
            [
                node_ids[is_leaf],
                node["inner"][is_inner],
                node["inner"][is_outer] + 1,
                node["twin"][has_next_split],
            ]
        )
    return rows, node_ids


def _iter_leaves(
    points: np.ndarray, constraints: Sequence[HammingConstraint]
) -> Iterator[np.ndarray]:
    rng = np.random.default_rng(0)
    stack = [(np.arange(len(points)), constraints)]
    while stack:
        rows, node_constraints = stack.pop()
        splits = _choose_splits(points[rows], node_constraints, LEAF_ROWS, rng)
        for split in splits:
            stack.extend(
                (branch, split.rulers_below(node_constraints))
                for branch in split.branches(points, rows)
            )
        if not splits and len(rows) > 1:
            yield rows


def _iter_local_pairs(
    points: np.ndarray, constraints: Sequence[HammingConstraint]
) -> Iterator[Pairs]:
    """Yield the close pairs of all leaves as row indices, in one or more bounded batches. May yield duplicates."""
    buffer = [np.empty((2, 0), np.int64)]
    n_buffered = 0
    for rows in _iter_leaves(points, constraints):
        leaf = points[rows]
        step = max(PAIRS_PER_BATCH // len(rows), 1)
        for start in range(0, len(rows), step):
            is_close = (
                np.bitwise_count(leaf[start : start + step, None] ^ leaf[start:])
                <= constraints[-1].reach
            )
            pairs = np.stack(np.divmod(np.flatnonzero(is_close), len(rows) - start))
            buffer.append(rows[start + pairs[:, pairs[0] < pairs[1]]])
            n_buffered += buffer[-1].shape[1]
            if n_buffered >= PAIRS_PER_BATCH:
                yield tuple(np.hstack(buffer))
                buffer, n_buffered = buffer[:1], 0
    yield tuple(np.hstack(buffer))
