"""Task-local tree training on binned features. Splits minimise squared error, equivalent to Gini for a 0/1 target.

All randomness comes from hashing the seed, the tree ID and the row ID or node path, so a node produces the same
subtree in any task.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tabulark.models.binning import BINS

LEAF = -1

# Poisson(1) CDF: the probability that a large bootstrap sample contains a given row at most 0, 1, 2, ... times.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
# The increment and the two multipliers of the SplitMix64 generator.
_SPLIT_MIX = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB
# A node's targets are quantised to this many steps of their range, so sums are exact regardless of order.
_TARGET_STEPS = 2.0**30


def _splitmix_hash(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.uint64)
    for factor in _SPLIT_MIX:
        values *= np.uint64(factor)
        values ^= values >> 31
    return values.view(np.int64)


def root_keys(tree_ids: np.ndarray, seed: int) -> np.ndarray:
    """Return the root node key of each tree."""
    return _splitmix_hash(~tree_ids - (seed + 1 << 32))


def child_keys(keys: np.ndarray) -> np.ndarray:
    """Return the left and right child keys of each node, interleaved."""
    return _splitmix_hash(keys[:, None] + [1, 2]).ravel()


def feature_orders(keys: np.ndarray, n_features: int) -> np.ndarray:
    """Return the random order in which each node evaluates the features."""
    return np.argsort(_splitmix_hash(keys[:, None] - np.arange(n_features)), axis=1)


def bootstrap_weights(
    tree_ids: np.ndarray, row_ids: np.ndarray, seed: int
) -> np.ndarray:
    """Return the Poisson bootstrap count for each (tree, row) pair."""
    hashes = _splitmix_hash(
        _splitmix_hash(tree_ids + (seed + 1 << 32))[:, None] + row_ids
    )
    return np.searchsorted(_POISSON_CDF, hashes.view(np.uint64) / 2.0**64)


def split_scores(
    left_residual: np.ndarray, left_weight: np.ndarray, node_weight: np.ndarray | float
) -> np.ndarray:
    """Return the squared error reduction per unit of node weight, as float32 so that equally good splits tie."""
    return (
        left_residual**2 / np.maximum(left_weight * (node_weight - left_weight), 1)
    ).astype(np.float32)


@dataclass(frozen=True)
class TreeRules:
    """Tree hyperparameters. Row limits count distinct bootstrap rows. None means all features or unlimited depth."""

    features_per_split: int | None = None
    min_leaf_rows: int = 1
    min_split_rows: int = 2
    max_depth: int | None = None

    def may_split(self, row_counts: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        """Return a mask of the nodes whose row count and depth allow a split."""
        has_enough_rows = row_counts >= max(self.min_split_rows, 2 * self.min_leaf_rows)
        return (
            has_enough_rows
            if self.max_depth is None
            else has_enough_rows & (depth < self.max_depth)
        )


class Roots(NamedTuple):
    """Keys, depths and row counts of the nodes to grow trees from."""

    keys: np.ndarray
    depths: np.ndarray
    sizes: np.ndarray


class Trees(NamedTuple):
    """Node arrays for several trees, in level order. A right child is at `left + 1` and takes the higher bins."""

    root: np.ndarray
    depth: np.ndarray
    rows: np.ndarray
    value: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    left: np.ndarray

    @classmethod
    def leaf(cls, value: float) -> "Trees":
        """Create a single-leaf tree that predicts `value`."""
        return cls(*np.zeros((len(cls._fields), 1), int))._replace(
            value=np.array([value]), left=np.array([LEAF])
        )

    def one_after_another(self) -> tuple[np.ndarray, "Trees"]:
        """Return the n_trees + 1 boundary offsets and the nodes grouped by tree, with tree-local child indices."""
        order = np.argsort(self.root, kind="stable")
        offsets = np.r_[0, np.cumsum(np.bincount(self.root))]
        left = np.where(
            self.left == LEAF, LEAF, np.argsort(order)[self.left] - offsets[self.root]
        )
        return offsets.astype(np.int32), Trees(
            *(column[order] for column in self._replace(left=left))
        )

    def leaves(self, codes: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches from its root."""
        nodes = roots.copy()
        active_rows = np.arange(len(roots))
        while len(active_rows := active_rows[self.left[nodes[active_rows]] != LEAF]):
            current = nodes[active_rows]
            nodes[active_rows] = self.left[current] + (
                codes[active_rows, self.feature[current]] > self.threshold[current]
            )
        return nodes

    def values_under(self, rules: TreeRules) -> np.ndarray:
        """Return each node's prediction as if the trees were pruned to the stricter `rules`."""
        values = self.value.copy()
        pruned = np.flatnonzero(
            (self.left != LEAF) & ~rules.may_split(self.rows, self.depth)
        )
        for level in np.split(
            pruned,
            np.flatnonzero(np.diff(self.depth[pruned] - self.depth[self.root[pruned]]))
            + 1,
        ):
            values[self.left[level]] = values[self.left[level] + 1] = values[level]
        return values

    def gains(self, n_features: int) -> np.ndarray:
        """Return the total squared error reduction for each (tree, feature) pair."""
        flat_indices = self.root * n_features + self.feature
        return np.bincount(
            flat_indices, self.gain, (self.root.max() + 1) * n_features
        ).reshape(-1, n_features)


class _Level(NamedTuple):
    """Sampled rows of the active nodes, grouped by node. `sizes` is per node; `row` and `weight` are per entry."""

    sizes: np.ndarray
    row: np.ndarray
    weight: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def only(self, node_mask: np.ndarray) -> "_Level":
        entry_mask = np.repeat(node_mask, self.sizes)
        return _Level(
            self.sizes[node_mask], self.row[entry_mask], self.weight[entry_mask]
        )


class _NodeSorter:
    """Segmented sort of all nodes' entries at once, using bit-packed (node, bin, offset within node) keys."""

    def __init__(self, level: _Level):
        offset_bits = np.frexp(level.sizes - 1)[1].astype(np.int64)
        spans = BINS << offset_bits
        dtype = np.uint32 if spans.sum() <= 1 << 32 else np.int64
        self.starts = np.repeat(level.starts, level.sizes)
        self.offsets = np.arange(len(self.starts)) - self.starts
        self.base = np.repeat((np.cumsum(spans) - spans).astype(dtype), level.sizes)
        self.frame = self.base + self.offsets.astype(dtype)
        self.shift = np.repeat(offset_bits.astype(dtype), level.sizes)
        self.mask = (1 << self.shift) - 1

    def sort(self, bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return entry indices sorted by (node, bin), and a mask of the entries followed by a different bin."""
        keys = np.sort(self.frame + (bins << self.shift)) - self.base
        return self.starts + (keys & self.mask), (keys ^ np.roll(keys, -1)) > self.mask


def _argmax_per_node(
    scores: np.ndarray, is_valid: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the index of each node's highest valid score (the last on ties), or -1 if none is valid.

    Non-negative floats sort like their bit patterns, so packing the index into the low bits gives the argmax in a
    single max reduction.
    """
    packed = np.where(
        is_valid,
        scores.view(np.int32).astype(np.int64) << 32 | np.arange(len(scores)),
        -1,
    )
    return np.maximum.reduceat(packed, starts).astype(np.int32)


class TreeGrower:
    """Grows trees level by level, vectorised across nodes. Input rows must be grouped in root order."""

    def __init__(self, codes: np.ndarray, target: np.ndarray, rules: TreeRules):
        self.codes = np.ascontiguousarray(codes)
        self.target = np.ascontiguousarray(target)
        self.rules = rules

    def grow(self, roots: Roots, weights: np.ndarray) -> Trees:
        """Grow a tree from each root. `weights` holds each row's bootstrap count in its tree."""
        level = _Level(roots.sizes, np.arange(len(weights)), weights.astype(float))
        root = np.arange(len(roots.keys))
        keys = roots.keys
        levels = []
        n_nodes = 0
        while len(root):
            target = self.target[level.row]
            starts = level.starts
            depth = roots.depths[root] + len(levels)
            target_min = np.minimum.reduceat(target, starts)
            target_max = np.maximum.reduceat(target, starts)
            mean = np.add.reduceat(level.weight * target, starts) / np.add.reduceat(
                level.weight, starts
            )
            is_splittable = (target_min < target_max) & self.rules.may_split(
                level.sizes, depth
            )
            gain, feature, threshold = self._choose_splits(
                level,
                keys,
                np.stack([target_min, target_max - target_min]),
                is_splittable,
            )
            has_split = gain >= 0
            n_nodes = n_nodes + len(root)
            left = np.where(has_split, n_nodes + 2 * (np.cumsum(has_split) - 1), LEAF)
            levels.append(
                Trees(
                    root,
                    depth,
                    level.sizes,
                    mean.clip(target_min, target_max),
                    feature,
                    threshold,
                    gain.clip(0),
                    left,
                )
            )
            level = self._children(
                level.only(has_split), feature[has_split], threshold[has_split]
            )
            root = np.repeat(root[has_split], 2)
            keys = child_keys(keys[has_split])
        return Trees(*map(np.concatenate, zip(*levels)))

    def _choose_splits(
        self,
        level: _Level,
        keys: np.ndarray,
        target_stats: np.ndarray,
        is_splittable: np.ndarray,
    ) -> tuple:
        """Return each node's gain (negative if it has no split), feature and threshold.

        Feature subsets are sampled until one yields a valid split or all features are exhausted.
        """
        n_nodes = len(keys)
        n_features = self.codes.shape[1]
        gain = np.full(n_nodes, -1.0)
        feature, threshold = np.zeros((2, n_nodes), int)
        subset_size = self.rules.features_per_split or n_features
        for start in range(0, n_features, subset_size):
            if not (needs_split := is_splittable & (gain < 0)).any():
                break
            use_histogram = level.sizes >= BINS
            for mask, find_splits in (
                (needs_split & use_histogram, self._best_by_counting),
                (needs_split & ~use_histogram, self._best_of),
            ):
                if mask.any():
                    candidates = feature_orders(keys[mask], n_features)[
                        :, start : start + subset_size
                    ]
                    gain[mask], feature[mask], threshold[mask] = find_splits(
                        level.only(mask), *target_stats[:, mask], candidates
                    )
        return gain, feature, threshold

    def _steps(
        self, level: _Level, target_min: np.ndarray, target_range: np.ndarray
    ) -> np.ndarray:
        shifted_target = self.target[level.row] - np.repeat(target_min, level.sizes)
        return np.rint(
            shifted_target / np.repeat(target_range, level.sizes) * _TARGET_STEPS
        )

    def _best_by_counting(
        self,
        level: _Level,
        target_min: np.ndarray,
        target_range: np.ndarray,
        candidates: np.ndarray,
    ) -> tuple:
        """Find the same splits as `_best_of` using histograms, which are cheaper when rows outnumber bins."""
        sizes = level.sizes
        nodes = np.arange(len(level.sizes))
        row_stats = (
            None,
            level.weight,
            level.weight * self._steps(level, target_min, target_range),
        )
        bin_offsets = np.repeat(nodes * BINS, sizes)
        row_offsets = level.row * self.codes.shape[1]
        best_score, (feature, threshold) = np.full(len(sizes), -1.0), np.zeros(
            (2, len(sizes)), int
        )
        for candidate in candidates.T:
            bins = bin_offsets + self.codes.take(
                row_offsets + np.repeat(candidate, sizes)
            )
            histograms = [
                np.bincount(bins, stat, len(sizes) * BINS).reshape(-1, BINS)
                for stat in row_stats
            ]
            cum_rows, cum_weight, cum_target = (
                histogram.cumsum(axis=1) for histogram in histograms
            )
            is_valid = (histograms[0] > 0) & (
                np.minimum(cum_rows, sizes[:, None] - cum_rows)
                >= self.rules.min_leaf_rows
            )
            mean = cum_target[:, -1:] / cum_weight[:, -1:]
            scores = np.where(
                is_valid,
                split_scores(
                    cum_target - cum_weight * mean, cum_weight, cum_weight[:, -1:]
                ),
                -1,
            )
            left_bin = BINS - 1 - scores[:, ::-1].argmax(axis=1)
            right_bin = (cum_rows > cum_rows[nodes, left_bin, None]).argmax(axis=1)
            improved = np.flatnonzero(scores[nodes, left_bin] > best_score)
            best_score[improved], feature[improved] = (
                scores[improved, left_bin[improved]],
                candidate[improved],
            )
            threshold[improved] = (left_bin + right_bin)[improved] // 2
        return (
            np.where(
                best_score < 0,
                -1,
                best_score * cum_weight[:, -1] * (target_range / _TARGET_STEPS) ** 2,
            ),
            feature,
            threshold,
        )

    def _best_of(
        self,
        level: _Level,
        target_min: np.ndarray,
        target_range: np.ndarray,
        candidates: np.ndarray,
    ) -> tuple:
        """Find each node's best split among its candidate features. Thresholds lie midway between non-empty bins."""
        sizes = level.sizes
        starts = level.starts
        sorter = _NodeSorter(level)
        quantized_target = self._steps(level, target_min, target_range)
        # Pack weights (real) and weighted targets (imaginary) so that one cumulative sum computes both.
        row_stats = level.weight * (1 + 1j * quantized_target)
        totals = np.add.reduceat(row_stats, starts)
        node_weight = np.repeat(totals.real, sizes)
        mean = np.repeat(totals.imag / totals.real, sizes)
        smaller_child_size = np.minimum(
            sorter.offsets + 1, np.repeat(sizes, sizes) - sorter.offsets - 1
        )
        has_enough_rows = smaller_child_size >= self.rules.min_leaf_rows
        row_offsets = level.row * self.codes.shape[1]
        best_score = np.full(len(sizes), -1.0)
        feature = np.zeros(len(sizes), int)
        boundary_entries = np.zeros((2, len(sizes)), int)
        for candidate in candidates.T:
            order, is_bin_boundary = sorter.sort(
                self.codes.take(row_offsets + np.repeat(candidate, sizes))
            )
            left_sums = row_stats.take(order)
            left_sums[starts[1:]] -= totals[:-1]
            np.cumsum(left_sums, out=left_sums)
            scores = split_scores(
                left_sums.imag - left_sums.real * mean, left_sums.real, node_weight
            )
            split_indices = _argmax_per_node(
                scores, is_bin_boundary & has_enough_rows, starts
            )
            improved = np.flatnonzero(
                (split_indices >= 0) & (scores[split_indices] > best_score)
            )
            best_score[improved], feature[improved] = (
                scores[split_indices[improved]],
                candidate[improved],
            )
            boundary_entries[:, improved] = order[split_indices[improved] + [[0], [1]]]
        threshold = self.codes[level.row[boundary_entries], feature].sum(axis=0) // 2
        return (
            np.where(
                best_score < 0,
                -1,
                best_score * totals.real * (target_range / _TARGET_STEPS) ** 2,
            ),
            feature,
            threshold,
        )

    def _children(
        self, level: _Level, feature: np.ndarray, threshold: np.ndarray
    ) -> _Level:
        parent = np.repeat(np.arange(len(feature)), level.sizes)
        codes = self.codes.take(level.row * self.codes.shape[1] + feature[parent])
        child = 2 * parent + (codes > threshold[parent])
        order = np.argsort(child, kind="stable")
        return _Level(
            np.bincount(child, minlength=2 * len(feature)),
            level.row[order],
            level.weight[order],
        )
