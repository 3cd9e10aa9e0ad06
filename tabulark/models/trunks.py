"""Distributed training of a forest (Panda et al., "PLANET", 2009).

A tree's trunk consists of the large nodes, which hold too many rows for one task. All trunks are grown together, one
level per iteration. The subtree of each small node is then grown in a single task. Both phases use the same split rule,
so `task_rows` does not affect the resulting trees.

While the trunks have few nodes, their splits are sent to every task and the rows are not shuffled. Deeper levels keep
both splits and rows in DataFrames, so driver memory does not grow with the row count.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.models.parcels import (
    LARGE,
    SMALL,
    BinnedRows,
    NodeBlocks,
    route_to_children,
    unpack_node_blocks,
)
from tabulark.models.trees import Roots, TreeGrower, TreeRules, Trees
from tabulark.runtime import checkpoint, get_parallelism
from tabulark.sources.tables import JobOutput

TASK_ROWS = 100_000
MAX_SHARED_SPLITS = 50_000

_ROWS_PER_GROWTH_STEP = 70_000
_GROWTH_STEPS_PER_TASK = 32


class SubtreeBatch(NamedTuple):
    """A batch of small `nodes` with their block columns, their subtrees, and their zero-weight rows (`guests`)."""

    nodes: list[dict]
    trees: Trees
    guests: np.ndarray
    node_of_guest: np.ndarray


def collect_splits_if_small(
    splits: DataFrame, n_collected: int = 0
) -> list[dict] | None:
    """Collect `splits`, or return None if their count plus `n_collected` is too large to send to every task."""
    capacity = MAX_SHARED_SPLITS - n_collected
    head = splits.limit(capacity + 1).toArrow()
    return head.to_pylist() if len(head) <= capacity else None


def route_through_trunks(
    rows: BinnedRows, find_splits: Callable[[NodeBlocks], DataFrame]
) -> tuple[list[DataFrame], DataFrame]:
    """Route rows down from large roots until no node is large. Return the splits per level and the terminal blocks."""
    all_splits = []
    shared_splits = []
    active_trees = range(rows.n_trees)
    while active_trees:
        large_blocks = rows.large_below(shared_splits, active_trees)
        all_splits.append(checkpoint(find_splits(large_blocks)))
        if (
            level_splits := collect_splits_if_small(all_splits[-1], len(shared_splits))
        ) is None:
            deeper_splits, terminal_blocks = _route_with_joins(
                large_blocks.table(), all_splits[-1], find_splits
            )
            return all_splits + deeper_splits, reduce(
                DataFrame.union, terminal_blocks, rows.ends_below(shared_splits)
            )
        shared_splits += level_splits
        active_trees = {
            split["tree"]
            for split in level_splits
            if LARGE in (split["child_states"] or ())
        }
    return all_splits, rows.ends_below(shared_splits)


def _route_with_joins(
    large_blocks: DataFrame,
    splits: DataFrame,
    find_splits: Callable[[NodeBlocks], DataFrame],
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Route large nodes' blocks through the remaining levels. Return each level's splits and terminal blocks."""
    output = JobOutput(large_blocks.sparkSession, None, "trunks")
    deeper_splits = []
    terminal_blocks = []
    while True:
        child_blocks = checkpoint(route_to_children(large_blocks, splits))
        terminal_blocks.append(child_blocks.where(F.col("state") != LARGE))
        if (large_blocks := child_blocks.where(F.col("state") == LARGE)).isEmpty():
            return deeper_splits, terminal_blocks
        # Write a table for accurate size statistics. With a checkpoint, Spark's estimate would square at every level.
        splits = output.write(
            f"level_{len(terminal_blocks)}", find_splits(NodeBlocks(large_blocks))
        )
        deeper_splits.append(splits)


def grow_subtrees(
    blocks: DataFrame,
    n_members: int,
    rules: TreeRules,
    to_output: Callable[[SubtreeBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shuffle each small node to one task, grow its full subtree, and return the result of `to_output` per batch.

    `n_members` is an upper bound on the number of samples in `blocks`.
    """

    def grow_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for _, group in groupby(
            (pair for batch in batches for pair in unpack_node_blocks(batch)),
            lambda pair: pair[0]["node"],
        ):
            (node, *_), parts = zip(*group)
            if (samples := np.concatenate(parts))["weight"].any():
                buffer.append((node, samples))
                n_buffered += len(samples)
            if n_buffered >= _ROWS_PER_GROWTH_STEP:
                yield to_output(_grow_subtree_batch(*zip(*buffer), rules))
                buffer, n_buffered = [], 0
        if buffer:
            yield to_output(_grow_subtree_batch(*zip(*buffer), rules))

    n_steps = math.ceil(n_members / _ROWS_PER_GROWTH_STEP)
    n_tasks = max(
        min(n_steps, get_parallelism(blocks)), n_steps // _GROWTH_STEPS_PER_TASK
    )
    # Root nodes are few and equal in size, so assign them to partitions round-robin.
    partition_id = F.pmod(
        F.expr("if(size(above_rows) = 0, tree, node)"), F.lit(n_tasks)
    ).cast("int")
    small_blocks = blocks.where(F.col("state") == SMALL).repartitionById(
        n_tasks, partition_id
    )
    return small_blocks.sortWithinPartitions("node").mapInArrow(grow_partition, schema)


def _grow_subtree_batch(
    nodes: tuple[dict, ...], parts: tuple[np.ndarray, ...], rules: TreeRules
) -> SubtreeBatch:
    samples = np.concatenate(parts)
    node_indices = np.repeat(np.arange(len(nodes)), list(map(len, parts)))
    is_out_of_bag = samples["weight"] == 0
    in_bag, out_of_bag = (
        samples.take(np.flatnonzero(mask)) for mask in (~is_out_of_bag, is_out_of_bag)
    )
    keys, depths = np.array(
        [(node["node"], len(node["above_rows"])) for node in nodes]
    ).T
    grower = TreeGrower(in_bag["codes"], in_bag["target"], rules)
    trees = grower.grow(
        Roots(keys, depths, np.bincount(node_indices[~is_out_of_bag])), in_bag["weight"]
    )
    return SubtreeBatch(list(nodes), trees, out_of_bag, node_indices[is_out_of_bag])
