"""Exact nearest-neighbor search over non-negative sparse vectors, such as TF-IDF weights."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.operators.neighbors import common
from tabulark.operators.neighbors.postings import Work
from tabulark.operators.neighbors.scoring import TIE_TOLERANCE
from tabulark.operators.neighbors.shards import SHARD, search_shards
from tabulark.operators.neighbors.weight_postings import nearest_in_shard
from tabulark.operators.tiles import TileSize
from tabulark.runtime import checkpoint


def nearest_sparse_vectors(
    ids: DataFrame,
    cells: DataFrame,
    k: int,
    metric: str = "euclidean",
    query_ids: DataFrame | None = None,
    tile: TileSize = SHARD,
    work: Work | None = None,
) -> DataFrame:
    """Return the k nearest neighbors of every vector in `ids`, or only of those in `query_ids`.

    `cells` holds the vector entries in long format: `id`, `item` and `value`. The cosine distance is 1 if either vector
    is zero. Each vector's entries must fit in a single task's memory.
    """
    common.check_metrics([metric])
    entry = F.struct("item", F.col("value").cast("double").alias("value")).alias(
        "entry"
    )
    entries = (
        cells.where("value != 0")
        .select("id", entry)
        .unionByName(ids.select("id"), allowMissingColumns=True)
    )
    grouped = entries.groupBy("id").agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )
    vectors = grouped.selectExpr(
        "id", "entries.item AS items", "entries.value AS weights"
    )
    radius = F.col("radius") + TIE_TOLERANCE
    if metric == "cosine":
        norm_expr = "array_repeat(sqrt(aggregate(weights, 0D, (total, w) -> total + w * w)), size(weights))"
        vectors = vectors.withColumn(
            "weights",
            F.expr(f"zip_with(weights, {norm_expr}, (w, length) -> w / length)"),
        )
        # For unit vectors, similarity is at most the product of the suffix norms starting at the first shared item.
        min_similarity = F.greatest(1 - radius, F.lit(0.0))
        max_prefix_mass = 1 - min_similarity**2 / (1 + TIE_TOLERANCE - F.col("before"))
        disjoint_distance = 1.0
    else:
        max_prefix_mass = radius**2 - F.col("before")
        disjoint_distance = None
    scorer = partial(
        nearest_in_shard,
        k=k,
        metric=metric,
        work=work or Work.counter(ids.sparkSession),
    )
    return search_shards(
        checkpoint(vectors),
        query_ids,
        k,
        scorer,
        max_prefix_mass + TIE_TOLERANCE * F.col("total"),
        disjoint_distance,
        tile,
    )
