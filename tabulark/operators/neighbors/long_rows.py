"""Nearest-neighbour search for pairs of `FilledMatrix` rows where at least one has too many cells for an array.

Dot products of the deviations are computed with a join on cells and a partial aggregation. Each task then receives a
chunk of queries, a block of candidates and their dot products, none of which grows with the number of cells per row.

A block holds rows of one group with similar deviation norms. By the reverse triangle inequality, a block's min/max
statistics give a lower bound on a query's distance to all of its rows, so most blocks are pruned.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.functions.arrow import arrow_schema
from tabulark.operators.joins import skewed_join
from tabulark.operators.neighbors import common
from tabulark.operators.neighbors.deviations import (
    BOUND_MARGIN,
    Deviations,
    nearest_by_products,
    squared_limit,
)
from tabulark.operators.neighbors.scoring import id_order
from tabulark.operators.tiles import TileSize
from tabulark.runtime import checkpoint, create_local_df

# Rows are binned into bands by the log of their squared deviation norm, so a group has at most a few hundred bands.
BANDS_PER_DOUBLING = 2

_SUMMARY_COLUMNS = ("id", "group", "square", "pulls", "length")
_BLOCK_KEYS = ("band", "block")
_TASK_KEYS = ("chunk", *_BLOCK_KEYS)


def pairs_with_long_rows(
    deviations: Deviations,
    queries: DataFrame,
    pairs: DataFrame,
    k: int,
    metrics: Sequence[str],
    schema: str,
    tile: TileSize,
) -> DataFrame:
    """Extend the short-row `pairs` so that they include each query's k nearest neighbours among all rows."""
    band = F.xxhash64(
        "group", "is_long", F.floor(BANDS_PER_DOUBLING * F.log2(F.col("square") + 1))
    )
    rows = deviations.rows.select(*_SUMMARY_COLUMNS, "is_long", band.alias("band"))
    queries = queries.select(*_SUMMARY_COLUMNS, "is_long")

    # The rows with the smallest deviations are close to every long row, so use them to seed its search radius.
    seeds = (
        rows.orderBy("square", "id")
        .limit(max(k + 1, tile.queries))
        .selectExpr(*_SUMMARY_COLUMNS, "0L band", "0L block")
    )
    visits = queries.where("is_long").selectExpr(
        *_SUMMARY_COLUMNS, "0L band", "0L block"
    )
    pairs = checkpoint(
        pairs.unionByName(
            _search(deviations, visits, checkpoint(seeds), k, metrics, schema, tile)
        )
    )

    bands = F.broadcast(_compute_band_bounds(rows, deviations.gaps, tile))
    for metric in metrics:
        queries = common.with_radius(
            queries, pairs.where(F.col("metric") == metric), k, math.inf, metric
        )
    min_norm_diff = (
        "greatest(least_deviation - sqrt(square), sqrt(square) - most_deviation, 0D)"
    )
    lower_bound = F.expr(
        f"gap + 2 * (pulls[group] - pulls[other]) + least_lead + pow({min_norm_diff}, 2)"
    )
    in_range = lower_bound <= squared_limit(metrics) * (
        1 + BOUND_MARGIN
    ) + BOUND_MARGIN * F.expr("1 + gap + square")
    query_bands = queries.join(bands, "group").where(
        F.expr("is_long OR are_long") & in_range
    )
    visits = query_bands.selectExpr(
        *_SUMMARY_COLUMNS, "band", "explode(sequence(0L, n_blocks - 1)) AS block"
    )
    blocks = rows.join(bands, ["group", "band"]).withColumn(
        "block", F.pmod(F.xxhash64("id"), "n_blocks")
    )
    additional_pairs = _search(deviations, visits, blocks, k, metrics, schema, tile)
    return common.deduplicate_pairs(pairs.unionByName(additional_pairs), ["metric"])


def _compute_band_bounds(
    rows: DataFrame, gaps: np.ndarray, tile: TileSize
) -> DataFrame:
    """Return each band's min/max statistics for every query `group`. `other` is the band's own group."""
    cross_term_exprs = (
        f"min(2 * (pulls[group] - pulls[{query_group}]))"
        for query_group in range(len(gaps))
    )
    min_max_exprs = [
        f"{agg_func}({norm})"
        for norm in ("sqrt(square)", "length")
        for agg_func in ("min", "max")
    ]
    agg_exprs = [
        f"ceil(count(*) / {tile.candidates})",
        *min_max_exprs,
        f"array({', '.join(cross_term_exprs)})",
    ]
    bounds = [
        (query_group, gaps[query_group, band_group], cross_term, band_group, *rest)
        for band_group, *rest, cross_terms in rows.groupBy("group", "band", "is_long")
        .agg(*map(F.expr, agg_exprs))
        .collect()
        for query_group, cross_term in enumerate(cross_terms)
    ]
    schema = (
        "group int, gap double, least_lead double, other int, band bigint, are_long boolean, n_blocks bigint, "
        "least_deviation double, most_deviation double, shortest double, longest double"
    )
    return create_local_df(rows.sparkSession, bounds, schema)


def _search(
    deviations: Deviations,
    visits: DataFrame,
    blocks: DataFrame,
    k: int,
    metrics: Sequence[str],
    schema: str,
    tile: TileSize,
) -> DataFrame:
    """Return the k nearest rows for each (query, block) pair in `visits`, computing dot products only for those pairs."""
    visits = checkpoint(visits)
    gaps = deviations.gaps
    empty_result = arrow_schema(schema).empty_table()
    chunk_counts = checkpoint(
        visits.groupBy(*_BLOCK_KEYS).agg(
            F.ceil(F.count("*") / tile.queries).alias("n_chunks")
        )
    )
    visits = skewed_join(visits, chunk_counts, *_BLOCK_KEYS).withColumn(
        "chunk", F.pmod(F.xxhash64("id"), "n_chunks")
    )
    blocks = skewed_join(blocks, chunk_counts, *_BLOCK_KEYS)
    replicated_blocks = blocks.withColumn(
        "chunk", F.expr("explode(sequence(0L, n_chunks - 1))")
    )
    sides = ((visits, "true"), (replicated_blocks, "false"))
    tile_rows = DataFrame.union(
        *(
            df.selectExpr(
                *_TASK_KEYS, *_SUMMARY_COLUMNS, f"{is_query} AS asks", "0L bucket"
            )
            for df, is_query in sides
        )
    )

    cells = deviations.cells.select("id", "code", "delta")
    query_cells = skewed_join(
        cells, visits.select("id", *_TASK_KEYS), "id"
    ).withColumnsRenamed({"id": "query", "delta": "own"})
    candidate_cells = skewed_join(cells, blocks.select("id", *_BLOCK_KEYS), "id")
    by_pair = skewed_join(query_cells, candidate_cells, *_BLOCK_KEYS, "code").groupBy(
        *_TASK_KEYS, "query", "id"
    )
    dot_products = by_pair.agg(F.expr("sum(own * delta) AS product"))

    def score_block(rows: pa.Table, entries: pa.Table) -> pa.Table:
        queries = rows.filter(rows["asks"])
        candidates = rows.filter(pc.invert(rows["asks"]))
        if not len(queries) or not len(candidates):
            return empty_result
        product_matrix = np.zeros((len(queries), len(candidates)))
        product_matrix[
            _positions(entries["query"], queries), _positions(entries["id"], candidates)
        ] = entries["product"]
        return nearest_by_products(
            queries, candidates, product_matrix, gaps, k, metrics
        ).cast(empty_result.schema)

    # Re-alias the columns to avoid ambiguous references, since both sides of the cogroup share the same lineage.
    dot_products = dot_products.selectExpr(
        *(f"{name} AS {name}" for name in dot_products.columns)
    )
    return (
        tile_rows.groupBy(*_TASK_KEYS)
        .cogroup(dot_products.groupBy(*_TASK_KEYS))
        .applyInArrow(score_block, schema)
    )


def _positions(ids: pa.ChunkedArray, block: pa.Table) -> np.ndarray:
    lookup_ranks, block_ranks = id_order(
        pa.table({"id": ids.cast(block["id"].type)}), block
    )
    return np.argsort(block_ranks)[lookup_ranks]
