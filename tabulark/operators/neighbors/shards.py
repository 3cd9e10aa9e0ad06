"""Top-k search over an inverted index whose rows are partitioned into shards of bounded size.

Rows are sharded by their rarest shared item, which co-locates near-duplicates. Each query searches its own shard first.
The k-th distance found there determines which of its items could be the first one shared with a closer row. A directory
of the shards' postings then identifies where those items occur early enough, and the query is routed only to those
shards.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulark.operators.joins import skewed_join
from tabulark.operators.neighbors import common
from tabulark.operators.tiles import (
    TileScorer,
    TileSize,
    score_against_single_tile,
    score_in_tiles,
)
from tabulark.runtime import broadcast_if_small, checkpoint

SHARD = TileSize(queries=512, candidates=1 << 17)
MAX_SHARD_ENTRIES = 4_000_000


def shard_size(tile: TileSize, n_rows: int, n_entries: int) -> TileSize:
    """Reduce the candidates per tile when rows are long. A task indexes its candidates once for all of its queries."""
    max_candidates = (
        math.ceil(MAX_SHARD_ENTRIES * n_rows / n_entries)
        if n_entries
        else tile.candidates
    )
    return TileSize(tile.queries, min(tile.candidates, max_candidates), in_slices=False)


def search_shards(
    rows: DataFrame,
    query_ids: DataFrame | None,
    k: int,
    scorer: TileScorer,
    max_prefix_mass: Column,
    disjoint_distance: float | None,
    tile: TileSize = SHARD,
) -> DataFrame:
    """Find the k nearest neighbors of rows with `id`, `items` and optional `weights`, running `scorer` on each shard.

    An item's mass is its squared weight, or 1 if unweighted. `max_prefix_mass` is an upper bound on a top-k neighbor's
    mass before the first shared item, in terms of the query's `radius`, its `total` mass and its mass `before` that
    item. `disjoint_distance` is the distance between any two rows with no shared item; if it is None, all rows share a
    trailing zero-mass sentinel item instead. `rows` is evaluated more than once.
    """
    queries, schema = (
        common.filter_by_ids(rows, query_ids),
        f"{common.neighbor_schema(rows)}, rank_no int",
    )
    candidates = common.limit_duplicates(rows, rows.drop("id").columns, k)
    n_rows, n_entries = rows.agg(F.count("*"), F.sum(F.size("items"))).first()
    if n_rows <= (tile := shard_size(tile, n_rows, n_entries)).candidates:
        return score_against_single_tile(
            queries, candidates, n_rows, scorer, schema, tile
        )

    # Leave headroom in each shard, since a full shard would be split in two.
    entries = checkpoint(
        _explode_entries(rows, math.ceil(1.25 * n_rows / tile.candidates))
    )
    # Spark estimates an array's size as one element, so without hints it would broadcast tables of all rows' items.
    shard_assignments = entries.where("is_last").select("id", "bucket").hint("merge")
    shards, queries = (
        checkpoint(side.join(shard_assignments, "id")) for side in (candidates, queries)
    )
    same_shard_pairs = score_in_tiles(queries, shards, scorer, schema, tile)
    neighbors = checkpoint(common.rank_neighbors(same_shard_pairs, k).drop("rank_no"))
    bounded = checkpoint(
        common.with_radius(
            queries.drop("bucket"), neighbors, k, disjoint_distance or math.inf
        )
    )
    if disjoint_distance:
        entries = entries.where("NOT is_last")
        queries_to_pad = bounded.where(F.col("radius") >= disjoint_distance)
        neighbors = neighbors.unionByName(
            common.lowest_ids_as_neighbors(queries_to_pad, shards, k, disjoint_distance)
        )

    directory = entries.groupBy("item", F.col("bucket").alias("other")).agg(
        F.min("before").alias("floor")
    )
    probes = (
        entries.hint("merge")
        .join(bounded.select("id", "radius"), "id")
        .withColumn("reach", max_prefix_mass)
    )
    shard_hits = skewed_join(
        probes.where("reach >= 0"), directory.hint("merge"), "item"
    )
    shard_hits = shard_hits.where("floor <= reach AND other != bucket")
    routed = checkpoint(shard_hits.selectExpr("id", "other AS bucket").distinct()).join(
        bounded.hint("merge"), "id"
    )
    cross_shard_pairs = score_in_tiles(routed, shards, scorer, schema, tile).drop(
        "rank_no"
    )
    return common.rank_neighbors(
        common.deduplicate_pairs(neighbors.unionByName(cross_shard_pairs)), k
    )


def _explode_entries(rows: DataFrame, n_shards: int) -> DataFrame:
    """Explode each row into one entry per hashed `item`, plus a sentinel entry flagged `is_last`.

    Each entry has the cumulative mass `before` it, and its row's `total` mass and `bucket`.
    """
    mass_expr = (
        "transform(weights, w -> w * w)"
        if "weights" in rows.columns
        else "array_repeat(1D, size(items))"
    )
    exploded = rows.selectExpr(
        "id", f"inline(arrays_zip(items, {mass_expr})) AS (item, mass)"
    )
    exploded = exploded.withColumn("item", F.xxhash64("item"))
    counts = broadcast_if_small(exploded.groupBy("item").count())
    with_counts = skewed_join(exploded.hint("merge"), counts, "item").selectExpr(
        "id", "item", "mass", "count", "false"
    )
    entries = rows.selectExpr(
        "id", "0L item", "0D mass", "2L count", "true is_last"
    ).union(with_counts)
    rarest_first = Window.partitionBy("id").orderBy("is_last", "count", "item")
    full_frame = rarest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_mass = F.sum("mass").over(
        rarest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    shard_key = F.first(
        F.expr("CASE WHEN is_last THEN xxhash64(id) WHEN count > 1 THEN item END"), True
    ).over(full_frame)
    mass_columns = {
        "before": F.coalesce(prefix_mass, F.lit(0.0)),
        "total": F.sum("mass").over(full_frame),
    }
    return entries.withColumns(
        mass_columns | {"bucket": F.pmod(shard_key, F.lit(n_shards))}
    ).drop("mass", "count")
