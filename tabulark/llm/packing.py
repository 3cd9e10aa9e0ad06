"""Sequence packing using hierarchical residual best fit.

Pieces are sorted by length and assigned to groups round-robin, so every group has the same length distribution and
packs about as tightly as a single machine would. Each group runs best-fit decreasing and emits its nearly full
sequences. Underfull sequences are repacked as items in fewer groups, level by level, until no two can be merged.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.functions.splits import uniform_draw
from tabulark.llm.ranks import with_rank
from tabulark.llm.storage import materialize
from tabulark.runtime import collect_bounded, create_local_df

GROUP_ITEMS = 8192
MIN_GROUPS = 2
FAN_IN = 32
FILL_RATIO_THRESHOLD = 0.995


def pack(
    pieces: DataFrame,
    capacity: int,
    keys: Sequence[str] = ("doc_id", "piece"),
    group_items: int = GROUP_ITEMS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Pack pieces into sequences, adding `sequence_id` and `offset`. Pieces are laid out contiguously from offset 0.

    `length` must be between 1 and `capacity`. Every row is assigned, including duplicates and rows with null `keys`,
    which are only tie-breakers. All columns are shuffled, so drop wide ones first. Existing `sequence_id` and `offset`
    columns are replaced. The result does not depend on the cluster configuration.

    An underfull sequence is emitted only when it cannot be merged with another underfull one. Each level reduces the
    number of groups by a factor of `fan_in`, but keeps enough groups to limit a task to about `group_items` items.
    """
    if not 2 <= fan_in <= group_items:
        raise ValueError("fan_in must be from 2 to group_items")
    draw = uniform_draw(*keys).alias("draw")
    wrapped = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), "length", draw
    )
    ranked, n_short = _init_sequences_by_length(
        materialize(wrapped, "pieces"), capacity, [f"row.{key}" for key in keys]
    )
    finalized = [ranked.where(F.col("length") == capacity)]

    n_groups = max(math.ceil(n_short / group_items), MIN_GROUPS)
    items = ranked.where(F.col("length") < capacity).withColumn(
        "group", F.col("sequence_id") % n_groups
    )
    while True:
        packed = materialize(_pack_groups(items, capacity), "packed-pieces")
        max_fill, n_items = (
            _get_mergeable_stats(packed, capacity) if n_groups > 1 else (0, 0)
        )
        finalized.append(packed.where(F.col("fill") > max_fill))
        if not n_items:
            break
        n_groups = math.ceil(
            max(min(n_groups, n_items) / fan_in, n_items / group_items)
        )
        group = F.pmod(
            F.xxhash64("sequence_id", F.lit(len(finalized))), F.lit(n_groups)
        )
        items = (
            packed.where(F.col("fill") <= max_fill)
            .drop("fill")
            .withColumn("group", group)
        )
    return reduce(
        DataFrame.union,
        (df.select("row.*", "sequence_id", "offset") for df in finalized),
    )


def assemble_sequences(
    pieces: DataFrame, assignments: DataFrame, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, the concatenated `ids` and the start `offsets` of its pieces.

    `pieces` holds the `ids`, and `assignments` is the output of `pack`. Pieces are deduplicated by `keys`, so rows
    with equal keys are assumed to have the same `ids`.
    """
    join_key = F.struct(*keys).alias("key")
    piece_tokens = pieces.select(join_key, "ids").dropDuplicates(["key"])
    joined = assignments.select(join_key, "sequence_id", "offset").join(
        piece_tokens, "key"
    )
    sorted_parts = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = joined.groupBy("sequence_id").agg(sorted_parts)
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack by best-fit decreasing. Return each item's bin id (the index of the bin's first item) and offset."""
    bin_ids = np.arange(len(sizes))
    offsets = np.zeros(len(sizes), np.int64)
    residuals: list[int] = []
    bins_by_residual: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, residual = item, capacity
        if (best_index := bisect_left(residuals, size)) < len(residuals):
            residual = residuals[best_index]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_index]
        bin_ids[item], offsets[item] = bin_id, capacity - residual
        if not bins_by_residual[residual - size]:
            insort(residuals, residual - size)
        bins_by_residual[residual - size].append(bin_id)
    return bin_ids, offsets


def _init_sequences_by_length(
    df: DataFrame, capacity: int, tie_breakers: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return one sequence per piece, numbered in length order, and the number of sequences below capacity."""
    counts = dict(
        collect_bounded(df.groupBy("length").count(), capacity, "different lengths")
    )
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"every length must be from 1 to {capacity}")
    lengths = sorted(counts)
    n_rows = sum(counts.values())
    frequencies = [counts[length] for length in lengths]
    rank_ranges = zip(lengths, accumulate(frequencies, initial=0), frequencies)
    length_stats = F.broadcast(
        create_local_df(
            df.sparkSession,
            rank_ranges,
            "length bigint, n_shorter bigint, n_alike bigint",
        )
    )
    # Map each length to a range of [0, 1) proportional to its frequency, so draws stay uniform when lengths are skewed.
    rescaled = df.join(length_stats, "length").withColumn(
        "draw", F.expr(f"(n_shorter + draw * n_alike) / {n_rows or 1}")
    )
    singletons = with_rank(rescaled, [], "draw", tie_breakers, n_rows).selectExpr(
        "row", "length", "_rank sequence_id", "0L offset"
    )
    return materialize(singletons, "numbered-pieces"), n_rows - counts.get(capacity, 0)


def _get_mergeable_stats(packed: DataFrame, capacity: int) -> tuple[int, int]:
    """Return the maximum fill and count of underfull sequences that can still be merged, or (0, 0) if none can."""
    underfull = packed.where(
        (F.col("offset") == 0) & (F.col("fill") < FILL_RATIO_THRESHOLD * capacity)
    )
    counts = dict(
        collect_bounded(underfull.groupBy("fill").count(), capacity, "different fills")
    )
    min_fill = min(counts, default=0)
    mergeable_fills = [fill for fill in counts if fill + min_fill <= capacity]
    n_items = sum(counts[fill] for fill in mergeable_fills)
    return (max(mergeable_fills), n_items) if n_items > 1 else (0, 0)


def _pack_groups(items: DataFrame, capacity: int) -> DataFrame:
    """Merge sequences within each group and add `fill`, the total length of each piece's new sequence."""

    def pack_group(table: pa.Table) -> pa.Table:
        sequence_ids, inverse = np.unique(
            table["sequence_id"].to_numpy(), return_inverse=True
        )
        sizes = np.bincount(inverse, table["length"].to_numpy()).astype(np.int64)
        bin_ids, offsets = best_fit_decreasing(sizes, capacity)
        fills = np.bincount(bin_ids, sizes).astype(np.int64)
        updates = {
            "sequence_id": sequence_ids[bin_ids[inverse]],
            "offset": table["offset"].to_numpy() + offsets[inverse],
        }
        return pa.table(
            dict(zip(table.column_names, table.columns))
            | updates
            | {"fill": fills[bin_ids[inverse]]}
        )

    return items.groupBy("group").applyInArrow(
        pack_group, f"{items.schema.toDDL()}, fill bigint"
    )
