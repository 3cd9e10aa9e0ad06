"""Histogram-based split finding for tree nodes that are too large for a single task.

A histogram covers every bin of every feature, so it yields the same split as a single task holding all the node's rows.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabulark.functions.arrow import arrow_schema, to_lists, to_matrix
from tabulark.models.binning import BINS
from tabulark.models.parcels import LARGE, SMALL, NodeBlocks, unpack_node_blocks
from tabulark.models.trees import TreeRules, feature_orders, split_scores

MAX_IN_MEMORY_NODES = 512
# `feature`, `threshold` and `child_states` are null if the node cannot be split. `rows` excludes prediction-only rows.
SPLIT_SCHEMA = (
    "tree int, node bigint, n_members bigint, rows bigint, value double, gain double, feature int, threshold int, "
    "child_states array<string>"
)

# First array: total row counts, training row counts, weight sums and weighted target sums, by feature and bin.
# Second array: the target bounds, as [min, -max].
Histogram = tuple[np.ndarray, np.ndarray]


def best_splits(parcels: NodeBlocks, rules: TreeRules, task_rows: int) -> DataFrame:
    """Return one `SPLIT_SCHEMA` row per node with in-bag rows. Aggregates map-side, so only histograms are shuffled."""
    schema = arrow_schema(SPLIT_SCHEMA)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histograms: dict[tuple[int, int, int], Histogram] = {}
        for block, rows in (
            pair for batch in batches for pair in unpack_node_blocks(batch)
        ):
            key = (block["tree"], block["node"], len(block["above_rows"]))
            histogram = _build_histogram(rows)
            histograms[key] = (
                _add(histograms[key], histogram) if key in histograms else histogram
            )
            if len(histograms) > MAX_IN_MEMORY_NODES:
                yield _histogram_to_batch(*histograms.popitem())
        yield from (_histogram_to_batch(*entry) for entry in histograms.items())

    def select_split(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree, node, depth = (part.as_py() for part in key)
        partials = (
            (
                to_matrix(b["sums"]).view(float).sum(axis=0),
                to_matrix(b["lows"]).min(axis=0),
            )
            for b in batches
        )
        if split := _find_best_split(
            *reduce(_add, partials), node, depth, rules, task_rows
        ):
            yield pa.RecordBatch.from_pylist(
                [{"tree": tree, "node": node, **split}], schema
            )

    histograms_df = parcels.map(
        aggregate_partition,
        "tree bigint, node bigint, depth bigint, sums binary, lows array<double>",
    )
    return histograms_df.groupBy("tree", "node", "depth").applyInArrow(
        select_split, SPLIT_SCHEMA
    )


def _build_histogram(rows: np.ndarray) -> Histogram:
    weight = rows["weight"].astype(float)
    codes = rows["codes"].T.astype(np.intp, order="C")
    row_stats = (None, np.sign(weight), weight, weight * rows["target"])
    in_bag_targets = rows["target"][weight > 0]
    sums = np.concatenate(
        [np.bincount(column, stat, BINS) for stat in row_stats for column in codes]
    )
    return sums, np.array(
        [in_bag_targets.min(initial=np.inf), -in_bag_targets.max(initial=-np.inf)]
    )


def _add(left: Histogram, right: Histogram) -> Histogram:
    return left[0] + right[0], np.minimum(left[1], right[1])


def _histogram_to_batch(
    key: tuple[int, int, int], histogram: Histogram
) -> pa.RecordBatch:
    columns = [
        *([part] for part in key),
        [histogram[0].tobytes()],
        to_lists(histogram[1][None]),
    ]
    return pa.record_batch(columns, ["tree", "node", "depth", "sums", "lows"])


def _find_best_split(
    sums: np.ndarray,
    bounds: np.ndarray,
    node: int,
    depth: int,
    rules: TreeRules,
    task_rows: int,
) -> dict:
    cum_members, cum_rows, cum_weight, cum_target = cum_sums = sums.reshape(
        4, -1, BINS
    ).cumsum(axis=2)
    (n_members, n_rows, total_weight, total_target), y_min, y_max = (
        cum_sums[:, 0, -1],
        bounds[0],
        -bounds[1],
    )
    if not n_rows:
        return {}
    mean = (total_target / total_weight).clip(y_min, y_max)
    node_stats = {
        "n_members": int(n_members),
        "rows": int(n_rows),
        "value": mean,
        "gain": 0.0,
    }
    is_valid_split = (np.diff(cum_rows, prepend=0) > 0) & (
        np.minimum(cum_rows, n_rows - cum_rows) >= rules.min_leaf_rows
    )
    if y_min == y_max or not rules.may_split(n_rows, depth) or not is_valid_split.any():
        return node_stats

    scores = np.where(
        is_valid_split,
        split_scores(
            (cum_target - cum_weight * mean) / (y_max - y_min), cum_weight, total_weight
        ),
        -1,
    )
    (order,), subset_size = feature_orders(
        np.array([node]), len(scores)
    ), rules.features_per_split or len(scores)
    candidate_features = order[
        : (is_valid_split[order].any(axis=1).argmax() // subset_size + 1) * subset_size
    ]
    feature = candidate_features[scores[candidate_features].max(axis=1).argmax()]
    best_bin = np.flatnonzero(scores[feature] == scores[feature].max())[-1]
    threshold = (
        best_bin
        + np.searchsorted(cum_rows[feature], cum_rows[feature, best_bin], side="right")
    ) // 2
    child_sizes = (
        cum_members[feature, threshold],
        n_members - cum_members[feature, threshold],
    )
    gain = float(scores[feature, best_bin]) * total_weight * (y_max - y_min) ** 2
    child_states = [LARGE if size > task_rows else SMALL for size in child_sizes]
    return node_stats | {
        "gain": gain,
        "feature": feature,
        "threshold": threshold,
        "child_states": child_states,
    }
