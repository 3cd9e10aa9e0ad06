"""Cogroup the queries and candidates of each bucket into tiles of bounded size.

Large buckets are split into a grid of tiles, and small buckets are packed together. Pairs are never materialized as
rows: a task scores a whole tile with vectorized operations and emits only what it needs, such as each query's top
candidates.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tabulark.functions.arrow import arrow_schema
from tabulark.functions.workers import freeze_worker_gc
from tabulark.operators.joins import skewed_join
from tabulark.runtime import (
    MAX_BROADCAST_ROWS,
    checkpoint,
    create_local_df,
    get_parallelism,
)

# Candidates are replicated once per query chunk, so beyond this many chunks each one grows to span multiple tiles.
MAX_SMALL_CHUNKS = 8
MAX_TILES_PER_TASK = 256
# Split a tile in two only if that prunes enough pairs to outweigh the overhead of another tile.
MIN_SAVED_PAIRS = 50_000

TileScorer = Callable[[pa.Table, pa.Table], pa.Table]

_CHUNK_KEYS = ("_grid", "_query_chunk", "_candidate_chunk")


@dataclass(frozen=True)
class TileSize:
    """Target number of query and candidate rows per tile. Only buckets smaller than both targets are packed.

    If `in_slices` is False, the scorer receives a whole query chunk (up to `tiles_per_chunk` tiles) in one call.
    """

    queries: int = 512
    candidates: int = 4096
    in_slices: bool = True
    tiles_per_chunk: int = 32


def score_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    score: TileScorer,
    schema: str,
    tile: TileSize,
) -> DataFrame:
    """Apply `score` to tiles that cover each query-candidate pair with the same `bucket` exactly once.

    Both inputs need an `id` that is unique within a bucket. They are scanned twice: once to count, once to score.
    If queries have a `reach` column and candidates a `floor` column, pairs with `floor > reach` may be pruned.
    """
    layout = checkpoint(_bucket_layout(queries, candidates, tile))
    n_buckets, n_packed_rows, n_tiles = layout.selectExpr(
        "count(*)",
        "sum(if(_is_small, _queries + _candidates, 0))",
        f"sum(if(_is_small, 0, ceil(_queries / {tile.queries}) * _candidate_chunks))",
    ).first()
    if not n_buckets:
        return create_local_df(queries.sparkSession, [], schema)
    n_packs = math.ceil(n_packed_rows / tile.queries)
    if n_buckets <= MAX_BROADCAST_ROWS:
        layout = F.broadcast(layout)

    def group_by_chunk(df: DataFrame, side: str, other_side: str) -> GroupedData:
        chunked_df = skewed_join(df, layout, "bucket").selectExpr(
            f"if(_is_small, xxhash64(pmod(hash(bucket), {n_packs or 1})), bucket) AS _grid",
            f"pmod(xxhash64(id), _{side}_chunks) AS _{side}_chunk",
            f"explode(sequence(0L, _{other_side}_chunks - 1)) AS _{other_side}_chunk",
            *_alias_columns(df),
        )
        return chunked_df.repartition(
            _choose_task_count(df, n_tiles + n_packs), *_CHUNK_KEYS
        ).groupBy(*_CHUNK_KEYS)

    sides = group_by_chunk(queries, "query", "candidate"), group_by_chunk(
        candidates, "candidate", "query"
    )
    return _score(*sides, score, schema, tile)


def score_against_single_tile(
    queries: DataFrame,
    candidates: DataFrame,
    n_queries: int,
    score: TileScorer,
    schema: str,
    tile: TileSize,
) -> DataFrame:
    """Score each query tile against all candidates. The caller must check that the candidates fit in one tile."""
    n_tiles = max(math.ceil(n_queries / tile.queries), 1)
    n_chunks = max(
        min(n_tiles, MAX_SMALL_CHUNKS), math.ceil(n_tiles / tile.tiles_per_chunk)
    )
    n_tasks = _choose_task_count(queries, n_tiles)
    if n_chunks > MAX_SMALL_CHUNKS:
        candidates = candidates.repartition(min(n_tasks, tile.candidates))

    def group_by_chunk(df: DataFrame, chunk_expr: str) -> GroupedData:
        chunked_df = df.selectExpr(
            f"{chunk_expr} AS _chunk", "0L AS bucket", *_alias_columns(df)
        )
        return chunked_df.repartitionById(n_tasks, "_chunk").groupBy("_chunk")

    left = group_by_chunk(queries, f"int(pmod(xxhash64(id), {n_chunks}))")
    return _score(
        left,
        group_by_chunk(candidates, f"explode(sequence(0, {n_chunks - 1}))"),
        score,
        schema,
        tile,
    )


def _bucket_layout(
    queries: DataFrame, candidates: DataFrame, tile: TileSize
) -> DataFrame:
    """Compute row and chunk counts for each bucket present in both inputs, and flag those small enough to pack."""
    union_df = queries.select("bucket", F.lit(True).alias("is_query")).union(
        candidates.select("bucket", F.lit(False))
    )
    n_tiles = f"_queries / {tile.queries}"
    # Sorting a chunk by `reach` only prunes candidates if the chunk spans multiple tiles.
    small_chunks = (
        1 if _is_bounded(queries.columns, candidates.columns) else MAX_SMALL_CHUNKS
    )
    return (
        union_df.groupBy("bucket")
        .agg(
            F.expr("count_if(is_query) AS _queries"),
            F.expr("count_if(NOT is_query) AS _candidates"),
        )
        .where("_queries > 0 AND _candidates > 0")
        .selectExpr(
            "*",
            f"_queries + _candidates <= {min(tile.queries // 2, tile.candidates)} AS _is_small",
            f"ceil(greatest(least({n_tiles}, {small_chunks}), {n_tiles} / {tile.tiles_per_chunk})) AS _query_chunks",
            f"ceil(_candidates / {tile.candidates}) AS _candidate_chunks",
        )
    )


def _choose_task_count(df: DataFrame, n_tiles: int) -> int:
    return max(
        min(n_tiles, 2 * get_parallelism(df)), math.ceil(n_tiles / MAX_TILES_PER_TASK)
    )


def _alias_columns(df: DataFrame) -> list[str]:
    """Alias every column to avoid ambiguous references when both sides of a tile come from the same DataFrame."""
    return [f"{name} AS {name}" for name in df.columns]


def _score(
    queries: GroupedData,
    candidates: GroupedData,
    score: TileScorer,
    schema: str,
    tile: TileSize,
) -> DataFrame:
    empty_table = arrow_schema(schema).empty_table()

    def score_chunk(left: pa.Table, right: pa.Table) -> pa.Table:
        freeze_worker_gc()
        left = left.select(
            [name for name in left.column_names if name not in _CHUNK_KEYS]
        )
        tiles = (
            _iter_tiles(left, right, tile.queries)
            if tile.in_slices
            else [(left, right)]
        )
        results = [score(*sides) for sides in tiles if all(map(len, sides))]
        return (
            pa.concat_tables(results).cast(empty_table.schema)
            if results
            else empty_table
        )

    return queries.cogroup(candidates).applyInArrow(score_chunk, schema)


def _is_bounded(query_columns: list[str], candidate_columns: list[str]) -> bool:
    return "reach" in query_columns and "floor" in candidate_columns


def _iter_tiles(
    queries: pa.Table, candidates: pa.Table, slice_size: int
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield slices of up to roughly `slice_size` queries, each with the candidates that remain after pruning."""
    n_candidates = np.full(len(queries), len(candidates))
    if _is_bounded(queries.column_names, candidates.column_names):
        queries = queries.sort_by("reach")
        candidates = candidates.sort_by("floor")
        n_candidates = np.searchsorted(
            candidates["floor"].to_numpy(), queries["reach"].to_numpy(), side="right"
        )
    pending = np.array_split(
        np.arange(len(queries)), max(round(len(queries) / slice_size), 1)
    )
    while pending and len(indices := pending.pop()):
        saved_pairs = np.arange(1, len(indices) + 1) * (
            n_candidates[indices[-1]] - n_candidates[indices]
        )
        if saved_pairs.max() >= MIN_SAVED_PAIRS:
            pending += np.split(indices, [saved_pairs.argmax() + 1])
        else:
            yield queries[indices[0] : indices[-1] + 1], candidates[
                : n_candidates[indices[-1]]
            ]
