"""Assignment of rows to tree nodes, represented as a DataFrame of node blocks.

A node block holds a subset of the `members` of one `node`, serialised as bytes: their IDs, targets, bootstrap weights
and binned features. Prediction-only rows (`is_guest`) have weight 0, so they are routed but not trained on. Each block
also stores the row counts and values of its node's ancestors (`above_rows`, `above_values`), and a `state` that
determines how the node is processed next.
"""

import math
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.functions.arrow import arrow_schema, to_matrix
from tabulark.functions.workers import freeze_worker_gc
from tabulark.models.binning import bin_codes
from tabulark.models.trees import bootstrap_weights, child_keys, root_keys
from tabulark.operators.joins import skewed_join
from tabulark.runtime import checkpoint, repartition_if_needed

# Node states: LARGE exceeds one task and is split from histograms, SMALL fits in one, FINAL is large but unsplittable.
LARGE, SMALL, FINAL = "large", "small", "final"
ROWS_PER_GROUP = 100_000

_NODE_BLOCK_SCHEMA = (
    "tree int, node bigint, state string, above_rows array<bigint>, above_values array<double>, size bigint, "
    "members binary"
)
_MEMBER_FIELDS = [("id", "<i8"), ("target", "<f8"), ("weight", "u1")]

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def unpack_node_blocks(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each block's metadata columns as a dict and its members as a structured array."""
    for metadata, packed in zip(
        batch.drop_columns("members").to_pylist(), batch["members"]
    ):
        n_features = (
            packed.as_buffer().size // metadata["size"]
            - np.dtype(_MEMBER_FIELDS).itemsize
        )
        yield metadata, np.frombuffer(packed.as_buffer(), _member_dtype(n_features))


def build_root_blocks(
    rows: DataFrame, bin_edges: Sequence[np.ndarray], n_trees: int, seed: int
) -> DataFrame:
    """Build SMALL root blocks from each tree's bootstrap sample and all `is_guest` rows, binning features once."""
    schema = arrow_schema(_NODE_BLOCK_SCHEMA)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            members = _to_member_records(batch, bin_edges)
            is_prediction_only = np.array(batch["is_guest"])
            for tree_ids in np.array_split(
                np.arange(n_trees), math.ceil(n_trees * len(batch) / ROWS_PER_GROUP)
            ):
                node_blocks = []
                weights_by_tree = bootstrap_weights(tree_ids, members["id"], seed)
                for tree_id, node, weights in zip(
                    tree_ids, root_keys(tree_ids, seed), weights_by_tree
                ):
                    members["weight"] = weights * ~is_prediction_only
                    node_blocks.append(
                        (
                            tree_id,
                            node,
                            SMALL,
                            [],
                            [],
                            members.compress(is_prediction_only | (weights > 0)),
                        )
                    )
                yield _node_blocks_to_batch(node_blocks, schema)

    return repartition_if_needed(
        rows.select("id", "features", "target", "is_guest")
    ).mapInArrow(pack_batches, _NODE_BLOCK_SCHEMA)


@dataclass(frozen=True)
class NodeBlocks:
    """Node blocks generated lazily by applying `make` to `source`, or read directly from it if `make` is None."""

    source: DataFrame
    make: BatchTransform | None = None

    def table(self) -> DataFrame:
        """Return a DataFrame with one row per node block, suitable for shuffling."""
        return (
            self.source.mapInArrow(self.make, _NODE_BLOCK_SCHEMA)
            if self.make
            else self.source
        )

    def map(self, transform: BatchTransform, schema: str) -> DataFrame:
        """Apply `transform` to each partition's node blocks in the Python worker that generates them.

        A separate `mapInArrow` would need a second worker, and the JVM would buffer every tree's rows between the two.
        """
        build_blocks = self.make or iter
        return self.source.mapInArrow(
            lambda batches: transform(build_blocks(batches)), schema
        )


@dataclass(frozen=True)
class BinnedRows:
    """Binned input for a forest with LARGE roots, stored once as packed `blocks` shared by all trees."""

    blocks: DataFrame
    n_trees: int
    seed: int

    @classmethod
    def of(
        cls, rows: DataFrame, bin_edges: Sequence[np.ndarray], n_trees: int, seed: int
    ) -> "BinnedRows":
        """Bin and checkpoint a DataFrame with columns `id`, `features`, `target` and `is_guest`."""
        rows_per_block = ROWS_PER_GROUP

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer = []
            for batch in filter(len, batches):
                buffer.append(_to_member_records(batch, bin_edges))
                if sum(map(len, buffer)) >= rows_per_block:
                    yield _pack_members(buffer)
                    buffer = []
            if buffer:
                yield _pack_members(buffer)

        input_df = repartition_if_needed(
            rows.select("id", "features", "target", "is_guest")
        )
        return cls(
            checkpoint(
                input_df.mapInArrow(pack_batches, "size bigint, members binary")
            ),
            n_trees,
            seed,
        )

    def large_below(
        self, splits: Sequence[dict], tree_ids: Collection[int]
    ) -> NodeBlocks:
        """Return blocks for the given trees' LARGE nodes that have no entry in `splits` yet."""
        return self._parcels(splits, tree_ids, [LARGE])

    def ends_below(self, splits: Sequence[dict]) -> DataFrame:
        """Return blocks for the SMALL and FINAL nodes reached by applying `splits`."""
        return self._parcels(splits, range(self.n_trees), [SMALL, FINAL]).table()

    def _parcels(
        self, splits: Sequence[dict], tree_ids: Collection[int], states: Sequence[str]
    ) -> NodeBlocks:
        """Recompute node blocks by routing bootstrap samples from the roots, which is cheaper than storing them."""
        broadcast_splits = self.blocks.sparkSession.sparkContext.broadcast(
            {split["node"]: split for split in splits}
        )
        schema = arrow_schema(_NODE_BLOCK_SCHEMA)
        sorted_tree_ids = sorted(tree_ids)
        seed = self.seed

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            freeze_worker_gc()
            for _, block in (
                pair for batch in batches for pair in unpack_node_blocks(batch)
            ):
                for node_blocks in _route_block(
                    block,
                    np.array(sorted_tree_ids),
                    seed,
                    broadcast_splits.value,
                    states,
                ):
                    yield _node_blocks_to_batch(node_blocks, schema)

        return NodeBlocks(self.blocks, route_batches)


def route_to_children(blocks_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Return blocks for the children of the nodes in `splits_df`, which must also provide each node's `n_members`.

    Each node is salted into enough groups to bound the group size. Each group emits one block per child, so blocks
    stay large at any depth. Nodes without a split retain only their prediction-only rows.
    """
    schema = arrow_schema(_NODE_BLOCK_SCHEMA)

    def split_group(group: pa.Table) -> pa.Table:
        (split, *_), parts = zip(*unpack_node_blocks(group))
        members = np.concatenate(parts)
        children = _children(
            split, members["codes"].T, members["weight"], np.arange(len(members))
        )
        ancestor_stats = [*split["above_rows"], split["rows"]], [
            *split["above_values"],
            split["value"],
        ]
        node_blocks = [
            (split["tree"], node, state, *ancestor_stats, members.take(row_indices))
            for node, state, row_indices in children
        ]
        return pa.table(_node_blocks_to_batch(node_blocks, schema))

    salt = F.pmod(F.xxhash64("members"), F.ceil(F.col("n_members") / ROWS_PER_GROUP))
    # Hint a shuffle join: Spark underestimates all trees' blocks as the size of their input and would broadcast them.
    salted_df = skewed_join(
        blocks_df, splits_df.drop("tree").hint("shuffle_hash"), "node"
    ).withColumn("part", salt)
    return salted_df.groupBy("node", "part").applyInArrow(
        split_group, _NODE_BLOCK_SCHEMA
    )


def _route_block(
    block: np.ndarray,
    tree_ids: np.ndarray,
    seed: int,
    splits: Mapping[int, dict],
    states: Sequence[str],
) -> Iterator[list[tuple]]:
    """Route a block through `splits` and yield, per tree, the blocks of frontier nodes whose state is in `states`."""
    ids = block["id"].copy()
    is_prediction_only = block["weight"] == 0
    columns = np.ascontiguousarray(block["codes"].T)
    for tree_id, root in zip(tree_ids, root_keys(tree_ids, seed)):
        (weights,) = (
            bootstrap_weights(np.array([tree_id]), ids, seed) * ~is_prediction_only
        )
        stack = [
            (root, LARGE, np.flatnonzero(is_prediction_only | (weights > 0)), [], [])
        ]
        node_blocks = []
        while stack:
            node, state, row_indices, ancestor_counts, ancestor_values = stack.pop()
            if state == LARGE and (split := splits.get(node)):
                ancestor_stats = [*ancestor_counts, split["rows"]], [
                    *ancestor_values,
                    split["value"],
                ]
                stack += [
                    (*child, *ancestor_stats)
                    for child in _children(split, columns, weights, row_indices)
                ]
            elif state in states:
                members = block.take(row_indices)
                members["weight"] = weights.take(row_indices)
                node_blocks.append(
                    (tree_id, node, state, ancestor_counts, ancestor_values, members)
                )
        yield node_blocks


def _children(
    split: dict, columns: np.ndarray, weights: np.ndarray, row_indices: np.ndarray
) -> list[tuple]:
    """Apply a split to a node's `row_indices` and return (key, state, row indices) for each child."""
    if split["feature"] is None:
        return [(split["node"], FINAL, row_indices[weights[row_indices] == 0])]
    goes_right = columns[split["feature"]].take(row_indices) > split["threshold"]
    child_row_indices = row_indices.compress(~goes_right), row_indices.compress(
        goes_right
    )
    return list(
        zip(
            child_keys(np.array([split["node"]])),
            split["child_states"],
            child_row_indices,
        )
    )


def _to_member_records(
    batch: pa.RecordBatch, bin_edges: Sequence[np.ndarray]
) -> np.ndarray:
    """Convert a batch to binned member records, with weight 0 for prediction-only rows and 1 otherwise."""
    members = np.zeros(len(batch), _member_dtype(len(bin_edges)))
    members["id"], members["target"], members["weight"] = (
        batch["id"],
        batch["target"],
        ~np.array(batch["is_guest"]),
    )
    members["codes"] = bin_codes(to_matrix(batch["features"]), bin_edges)
    return members


def _pack_members(parts: Sequence[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "size": [sum(map(len, parts))],
            "members": [b"".join(part.tobytes() for part in parts)],
        }
    )


def _member_dtype(n_features: int) -> np.dtype:
    return np.dtype([*_MEMBER_FIELDS, ("codes", "u1", (n_features,))])


def _node_blocks_to_batch(
    node_blocks: Sequence[tuple], schema: pa.Schema
) -> pa.RecordBatch:
    """Serialise non-empty node blocks. Each tuple holds the schema's columns before `size`, then the members."""
    rows = [
        (*metadata, len(members), members.tobytes())
        for *metadata, members in node_blocks
        if len(members)
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
