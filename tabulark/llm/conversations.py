"""Group ordered turns by conversation, splitting long conversations into segments to bound per-task memory.

The input has one row per turn: `conv_id`, `turn`, `role` and `text`. Turns are sorted by turn number (nulls first),
then by role and text. A null role or text is treated as an empty string, and a null `conv_id` is a valid grouping key.
Duplicate rows are kept as separate turns and extra columns are ignored. A turn's text is never split or truncated.
"""

import hashlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulark.llm.batches import map_rows
from tabulark.llm.storage import materialize
from tabulark.llm.text import or_empty
from tabulark.llm.wide_joins import wide_join


@dataclass(frozen=True)
class SegmentSize:
    """Thresholds for splitting a conversation that exceeds either one. They affect work distribution, not results."""

    segment_turns: int = 1024
    segment_bytes: int = 8 << 20


class Segments(NamedTuple):
    """Unsplit conversations (`whole`) and segments of long ones (`parts`, if any), as rows of `conv_id` and `turns`.

    `parts` also has a unique `segment_id`, a zero-based `segment` index, `is_last`, and the last turn of the preceding
    segment in `previous`.
    """

    whole: DataFrame
    parts: DataFrame | None

    def apply(self, func: Callable[[dict], dict], result_schema: str) -> DataFrame:
        """Apply `func` to each segment, returning `conv_id`, `segment`, `is_whole` and the `result_schema` columns."""
        schema = f"{self.whole.select('conv_id').schema.toDDL()}, segment int, {result_schema}"

        def process_rows(rows: Iterator[dict]) -> Iterator[dict]:
            return (
                {
                    "conv_id": row["conv_id"],
                    "segment": row.get("segment", 0),
                    **func(row),
                }
                for row in rows
            )

        def map_segments(segments: DataFrame, is_whole: bool) -> DataFrame:
            result_df = map_rows(segments, process_rows, schema)
            return result_df.select(
                "conv_id",
                "segment",
                F.lit(is_whole).alias("is_whole"),
                *result_df.columns[2:],
            )

        result_df = map_segments(self.whole, True)
        return (
            result_df
            if self.parts is None
            else result_df.union(map_segments(self.parts, False))
        )


def segment_conversations(df: DataFrame, size: SegmentSize = SegmentSize()) -> Segments:
    """Group each conversation's turns into segments. Scans `df` multiple times; shuffles unsplit conversations once."""
    if size.segment_turns < 1 or size.segment_bytes < 1:
        raise ValueError("a segment must have room for a turn")
    string_columns = (
        or_empty(F.col(name).cast("string")).alias(name) for name in ("role", "text")
    )
    turns = df.select("conv_id", F.col("turn").cast("bigint"), *string_columns)
    sizes = turns.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.sum(_turn_bytes()).alias("n_bytes")
    )
    is_long = (F.col("n_turns") > size.segment_turns) | (
        F.col("n_bytes") > size.segment_bytes
    )
    long_conversations = materialize(
        sizes.where(is_long).drop("n_bytes"), "long-conversations"
    )
    parts = None
    if not long_conversations.isEmpty():
        parts = _split_into_parts(
            wide_join(turns, long_conversations, "conv_id", "left").where(
                "n_turns IS NOT NULL"
            ),
            size,
        )
        turns = wide_join(turns, long_conversations, "conv_id", "anti")
    # Repartition first, since map-side aggregation of turns would not reduce the shuffle size.
    return Segments(
        turns.repartition("conv_id").groupBy("conv_id").agg(_ordered_turns()), parts
    )


def aggregate_by_conversation(
    segments: DataFrame,
    agg_columns: Sequence[str],
    hash_columns: Mapping[str, Column],
    separator: str = "",
) -> DataFrame:
    """Aggregate `Segments.apply` output by conversation, summing numeric `agg_columns` and concatenating string ones.

    Each entry in `hash_columns` yields the SHA-256 of its non-empty values across segments, joined by `separator`.
    Partial SHA-256 hashes cannot be merged, so a long conversation is streamed through one task, a segment at a time.
    """
    df = segments.withColumns(dict(hash_columns))
    unsplit_df = df.where("is_whole").select(
        "conv_id", *agg_columns, *(F.sha2(c, 256).alias(c) for c in hash_columns)
    )
    reducers = {
        name: "".join if dtype == "string" else sum
        for name, dtype in segments.select(*agg_columns).dtypes
    }
    hash_names = list(hash_columns)

    def summarize(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            buffers, hashers = {c: [] for c in reducers}, {
                c: _IncrementalHasher(separator) for c in hash_names
            }
            for row in group:
                for name, acc in (buffers | hashers).items():
                    acc.append(row[name])
            summary = {name: reducers[name](values) for name, values in buffers.items()}
            yield {"conv_id": conv_id} | summary | {
                name: hasher.state.hexdigest() for name, hasher in hashers.items()
            }

    parts = df.where("NOT is_whole").select(
        "conv_id", "segment", *agg_columns, *hash_names
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return unsplit_df.union(
        map_rows(sorted_parts, summarize, unsplit_df.schema.toDDL())
    )


class _IncrementalHasher:
    def __init__(self, separator: str):
        self.state = hashlib.sha256()
        self.separator = separator
        self.is_started = False

    def append(self, text: str) -> None:
        if text:
            self.state.update((self.separator * self.is_started + text).encode())
            self.is_started = True


def _turn_bytes() -> Column:
    return F.octet_length("role").cast("bigint") + F.octet_length("text")


def _ordered_turns() -> Column:
    return F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")


def _split_into_parts(turns: DataFrame, size: SegmentSize) -> DataFrame:
    """Range-partition long conversations into segments. A conversation of n turns has at most about sqrt(n) segments,
    unless the byte limit requires more, so the per-segment metadata collected in a single task stays small.
    """
    # Salt the sort key with the partition id so that even identical rows can span multiple range partitions.
    salted_df = turns.withColumn("origin", F.spark_partition_id()).orderBy(
        "conv_id", "turn", "role", "text", "origin"
    )
    indexed_df = materialize(
        salted_df.withColumn("place", F.monotonically_increasing_id()), "sorted-turns"
    )
    spans = indexed_df.withColumn(
        "span", F.expr(f"place div greatest({size.segment_turns}, ceil(sqrt(n_turns)))")
    )
    byte_offset = (
        F.sum(_turn_bytes()).over(
            Window.partitionBy("conv_id", "span").orderBy("place")
        )
        - _turn_bytes()
    )
    grouped = spans.withColumn(
        "load", F.floor(byte_offset / size.segment_bytes)
    ).groupBy("conv_id", "span", "load")
    parts = grouped.agg(F.min("place").alias("segment_id"), _ordered_turns()).drop(
        "span", "load"
    )

    window = Window.partitionBy("conv_id").orderBy("segment_id")
    index = F.row_number().over(window) - 1
    next_id = F.lead("segment_id").over(window)
    linked_df = parts.join(
        parts.select("segment_id", index.alias("segment"), next_id.alias("next_id")),
        "segment_id",
    )
    previous_turns = linked_df.selectExpr(
        "next_id AS segment_id", "element_at(turns, -1) AS previous"
    )
    with_context = linked_df.join(previous_turns, "segment_id", "left").withColumn(
        "is_last", F.isnull("next_id")
    )
    return materialize(
        with_context.drop("next_id"), "conversation-parts", rows_per_group=8
    )
