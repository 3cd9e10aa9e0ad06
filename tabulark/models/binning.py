"""Quantile binning: discretize each feature once into roughly equal-frequency bins, encoded as bytes.

Bin edges come from exact counts of all values, with low-order bits dropped to bound the number of distinct values
(Epicoco et al., "UDDSketch", 2020). These counts can be merged in any order, and an outlier only adds one more key.
"""

import pickle
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabulark.functions.arrow import to_matrix
from tabulark.functions.workers import freeze_worker_gc

BINS = 256
MAX_COUNTED_VALUES = 8_192

# Part 0 of a summary holds the row count, and each subsequent part corresponds to one feature.
_PART_SCHEMA = "part bigint, content binary"

# (number of dropped bits, sorted distinct keys, count per key)
Counts = tuple[int, np.ndarray, np.ndarray]


class BinningSummary(NamedTuple):
    """The total row count and, per feature, the upper `edges` of all bins except the last.

    `edges` is empty if every row is flagged `is_guest`.
    """

    n_rows: int
    edges: list[np.ndarray]


def compute_binning_summary(df: DataFrame) -> BinningSummary:
    """Compute the row count and bin edges in one pass over `features`. `is_guest` rows do not affect the edges.

    Per-partition counts are merged in one task per feature, so the driver collects only the final summary.
    """

    def count_batch(batch: pa.RecordBatch) -> tuple[int, list[Counts]]:
        values = to_matrix(batch["features"])[
            ~batch["is_guest"].to_numpy(zero_copy_only=False)
        ]
        keys = (
            _flip_sortable_bits((values + 0.0).astype(float).view(np.int64)).T
            if len(values)
            else ()
        )
        return len(batch), [
            _coarsen_counts(0, column, np.ones(len(column), np.int64))
            for column in keys
        ]

    def merge(
        left: tuple[int, list[Counts]], right: tuple[int, list[Counts]]
    ) -> tuple[int, list[Counts]]:
        return (
            left[0] + right[0],
            list(map(_merge_counts, left[1], right[1])) or left[1] or right[1],
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        n_rows, counts = reduce(merge, map(count_batch, filter(len, batches)), (0, []))
        yield _serialize_parts(dict(enumerate([n_rows, *counts])))

    def aggregate_partials(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        part = key[0].as_py()
        contents = (
            pickle.loads(blob.as_py()) for batch in batches for blob in batch["content"]
        )
        yield _serialize_parts(
            {
                part: (
                    _compute_bin_edges(*reduce(_merge_counts, contents))
                    if part
                    else sum(contents)
                )
            }
        )

    partials = df.select("features", "is_guest").mapInArrow(
        count_partition, _PART_SCHEMA
    )
    parts = sorted(
        partials.groupBy("part")
        .applyInArrow(aggregate_partials, _PART_SCHEMA)
        .collect()
    )
    n_rows, *edges = [pickle.loads(content) for _, content in parts] or [0]
    return BinningSummary(n_rows, edges)


def bin_codes(features: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return the bin index of each feature value."""
    return np.column_stack(
        [np.searchsorted(*pair) for pair in zip(edges, features.T, strict=True)]
    ).astype(np.uint8)


def _serialize_parts(contents: dict[int, object]) -> pa.RecordBatch:
    return pa.record_batch(
        {"part": list(contents), "content": list(map(pickle.dumps, contents.values()))}
    )


def _flip_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Convert the bit patterns of doubles to order-preserving integers. The conversion is its own inverse."""
    return bits ^ (bits >> 63 & np.iinfo(np.int64).max)


def _coarsen_counts(shift: int, keys: np.ndarray, counts: np.ndarray) -> Counts:
    order = np.argsort(keys)
    keys = keys[order]
    while np.count_nonzero(is_new_key := keys[1:] != keys[:-1]) >= MAX_COUNTED_VALUES:
        keys, shift = keys >> 1, shift + 1
    group_starts = np.concatenate([[0], np.flatnonzero(is_new_key) + 1])
    return shift, keys[group_starts], np.add.reduceat(counts[order], group_starts)


def _merge_counts(*parts: Counts) -> Counts:
    max_shift = max(shift for shift, _, _ in parts)
    keys = np.concatenate([keys >> max_shift - shift for shift, keys, _ in parts])
    return _coarsen_counts(
        max_shift, keys, np.concatenate([counts for _, _, counts in parts])
    )


def _compute_bin_edges(shift: int, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute bin edges as midpoints between adjacent values. Low-cardinality features get one bin per value."""
    bins = (
        np.arange(len(keys))
        if len(keys) <= BINS
        else (np.cumsum(counts) - counts / 2) * BINS // counts.sum()
    )
    bin_ends = np.flatnonzero(np.diff(bins))
    lower, upper = _flip_sortable_bits(
        np.stack([(keys[bin_ends] + 1 << shift) - 1, keys[bin_ends + 1] << shift])
    ).view(float)
    return np.clip(lower / 2 + upper / 2, lower, np.nextafter(upper, -np.inf))
