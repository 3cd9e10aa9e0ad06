"""Exact Jaccard similarity search over rows with an `id` and an array of `tokens`.

Spark routes queries to the shards of an inverted index, where `set_postings` merges the posting lists. A top-k search
shards the index by row, because a query with a distant k-th neighbor must probe most of its tokens. A similarity join
needs only the rarest tokens of each set, so it shards the index by token.
"""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.operators.joins import skewed_join
from tabulark.operators.neighbors.postings import Work
from tabulark.operators.neighbors.scoring import TIE_TOLERANCE
from tabulark.operators.neighbors.set_postings import nearest_in_shard, similar_in_shard
from tabulark.operators.neighbors.shards import SHARD, search_shards, shard_size
from tabulark.operators.tiles import TileSize, score_against_single_tile, score_in_tiles
from tabulark.runtime import broadcast_if_small, checkpoint

_COPIES_PER_BLOCK = 1_000


def nearest_sets(
    rows: DataFrame,
    k: int,
    query_ids: DataFrame | None = None,
    tile: TileSize = SHARD,
    work: Work | None = None,
) -> DataFrame:
    """Return the k nearest neighbors of every set, or only of those in `query_ids`. Two empty sets have distance 0."""
    # Give empty sets a sentinel token so they match each other and are disjoint from all other sets.
    sets = rows.selectExpr(
        "id",
        "if(size(tokens) > 0, sort_array(array_distinct(tokens)), array('')) AS items",
    )
    # If i query tokens and j candidate tokens precede the first shared token, the distance is at least
    # (i + j) / (size + j).
    radius = F.col("radius") + TIE_TOLERANCE
    max_prefix_mass = F.when(
        radius < 1, (radius * F.col("total") - F.col("before")) / (1 - radius)
    ).otherwise(math.inf)
    scorer = partial(
        nearest_in_shard, k=k, work=work or Work.counter(rows.sparkSession)
    )
    return search_shards(
        checkpoint(sets), query_ids, k, scorer, max_prefix_mass, 1.0, tile
    )


def similar_set_pairs(
    rows: DataFrame,
    min_similarity: float = 0.5,
    tile: TileSize = SHARD,
    work: Work | None = None,
) -> DataFrame:
    """Return each pair of non-empty sets with Jaccard similarity >= `min_similarity` exactly once.

    The output columns are `left`, `right`, `n_shared` (intersection size) and `n_either` (union size). Identical sets
    are deduplicated before the search and expanded again in the result. A set is replicated to at most one shard per
    prefix token, regardless of the total number of sets.
    """
    if not 1e-6 <= min_similarity <= 1:
        raise ValueError("min_similarity must be from a millionth to 1")
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    sets = _encode_tokens_by_frequency(rows)
    unique_sets = checkpoint(
        sets.groupBy("items").agg(
            F.min("id").alias("id"), F.count("*").alias("n_copies")
        )
    )
    probe_prefix = _prefix_filter_items(threshold)
    index_prefix = _prefix_filter_items(2 * threshold / (1 + threshold))
    n_unique, n_entries, n_indexed = unique_sets.agg(
        F.count("*"), F.sum(F.size("items")), F.sum(F.size(index_prefix))
    ).first()
    tile = shard_size(tile, n_unique, n_entries)
    n_shards = (
        1 if n_unique <= tile.candidates else math.ceil(n_indexed / tile.candidates)
    )

    def route_to_shards(tokens: Column) -> DataFrame:
        return unique_sets.withColumn(
            "bucket",
            F.explode(F.array_distinct(F.transform(tokens, lambda t: t % n_shards))),
        )

    id_type = sets.schema["id"].dataType.simpleString()
    schema = f"a {id_type}, a_copies bigint, b {id_type}, b_copies bigint, n_shared int, n_either int"
    scorer = partial(
        similar_in_shard,
        least=threshold,
        n_shards=n_shards,
        work=work or Work.counter(rows.sparkSession),
    )
    if n_shards == 1:
        pairs = score_against_single_tile(
            unique_sets, unique_sets, n_unique, scorer, schema, tile
        )
    else:
        pairs = score_in_tiles(
            route_to_shards(probe_prefix),
            route_to_shards(index_prefix),
            scorer,
            schema,
            tile,
        )
    self_pairs = unique_sets.where("n_copies > 1").selectExpr(
        *["id", "n_copies"] * 2, *["size(items)"] * 2
    )
    return _expand_duplicate_pairs(
        pairs.union(self_pairs),
        skewed_join(sets.selectExpr("id AS copy", "items"), unique_sets, "items"),
    )


def _expand_duplicate_pairs(pairs: DataFrame, group_members: DataFrame) -> DataFrame:
    """Expand pairs of duplicate groups into pairs of their members. Groups are salted into blocks to avoid hot keys."""

    def n_blocks_expr(count_col: str) -> str:
        return f"ceil({count_col} / {_COPIES_PER_BLOCK})"

    salted_members = group_members.selectExpr(
        "id", f"pmod(xxhash64(copy), {n_blocks_expr('n_copies')})", "copy"
    )
    for side in ("a", "b"):
        salted_pairs = pairs.withColumn(
            f"{side}_block",
            F.expr(f"explode(sequence(0L, {n_blocks_expr(f'{side}_copies')} - 1))"),
        )
        pairs = skewed_join(
            salted_pairs,
            salted_members.toDF(side, f"{side}_block", f"{side}_copy"),
            side,
            f"{side}_block",
        )
    id_columns = F.least("a_copy", "b_copy").alias("left"), F.greatest(
        "a_copy", "b_copy"
    ).alias("right")
    return pairs.where("a != b OR a_copy < b_copy").select(
        *id_columns, "n_shared", "n_either"
    )


def _encode_tokens_by_frequency(rows: DataFrame) -> DataFrame:
    """Encode each non-empty set as sorted integer `items` whose high bits increase with token frequency."""
    exploded = rows.select("id", F.explode(F.array_distinct("tokens")).alias("token"))
    code = F.expr(
        "shiftleft(floor(4 * log2(count)), 55) + monotonically_increasing_id()"
    ).alias("code")
    encoded = skewed_join(
        exploded,
        broadcast_if_small(exploded.groupBy("token").count().select("token", code)),
        "token",
    )
    return checkpoint(
        encoded.groupBy("id").agg(F.sort_array(F.collect_list("code")).alias("items"))
    )


def _prefix_filter_items(overlap_ratio: Fraction) -> Column:
    """Return the prefix of `items` that must contain a shared item if at least `overlap_ratio` of the set is shared."""
    min_overlap = F.ceil(
        F.size("items").cast("long")
        * overlap_ratio.numerator
        / overlap_ratio.denominator
    )
    return F.slice("items", 1, (F.size("items") - min_overlap + 1).cast("int"))
