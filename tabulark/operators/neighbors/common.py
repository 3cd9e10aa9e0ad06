"""Shared nearest-neighbour search steps. Each search buckets rows so that every relevant pair shares a bucket."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.operators.joins import skewed_join
from tabulark.operators.ranking import top_per_group
from tabulark.runtime import broadcast_if_small, checkpoint, run_concurrently

METRICS = ("euclidean", "cosine")


def check_metrics(metrics: Sequence[str]) -> None:
    """Raise ValueError if any metric is unsupported."""
    for metric in metrics:
        if metric not in METRICS:
            raise ValueError(
                f"unknown metric {metric!r}; choose from {', '.join(METRICS)}"
            )


def within_reach(
    queries: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Prune queries and candidates that have no possible match in their bucket.

    A pair can match only if the candidate's lower bound (`floor`) is at most the query's search bound (`reach`).
    """
    combined = queries.select("bucket", "reach").unionByName(
        candidates.select("bucket", "floor"), allowMissingColumns=True
    )
    stats = combined.groupBy("bucket").agg(
        F.max("reach").alias("_max_reach"), F.min("floor").alias("_min_floor")
    )
    bounds = broadcast_if_small(stats.where("_min_floor <= _max_reach"))
    return (
        skewed_join(queries, bounds, "bucket")
        .where("reach >= _min_floor")
        .select(*queries.columns),
        skewed_join(candidates, bounds, "bucket")
        .where("floor <= _max_reach")
        .select(*candidates.columns),
    )


def filter_by_ids(df: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Return the rows whose `id` is in `ids`, or all rows if `ids` is None."""
    return (
        df if ids is None else df.join(ids.select("id").distinct(), "id", "left_semi")
    )


def limit_duplicates(
    points: DataFrame, feature_cols: Sequence[str], k: int
) -> DataFrame:
    """Keep the k + 1 lowest ids among points with equal `feature_cols`; the rest cannot be in any query's top k."""
    if k < 1:
        raise ValueError("k must be at least 1")
    # The hash comes first so that sorting rarely has to compare whole arrays.
    return top_per_group(
        points, [F.xxhash64(*feature_cols), *feature_cols], ["id"], k + 1
    ).drop("rank_no")


class Candidates(NamedTuple):
    """Candidate neighbour `rows`, their count (`size`), and the input row count (`n_points`)."""

    rows: DataFrame
    size: int
    n_points: int

    @classmethod
    def among(
        cls, points: DataFrame, feature_cols: Sequence[str], k: int
    ) -> "Candidates":
        """Apply `limit_duplicates` to `points`, then checkpoint and count the result."""
        rows = checkpoint(limit_duplicates(points, feature_cols, k))
        return cls(
            rows, *run_concurrently(points.sparkSession, [rows.count, points.count])
        )


def neighbor_schema(df: DataFrame) -> str:
    """Return the output schema of `scoring.nearest_pairs` for the `id` type of `df`."""
    id_type = df.schema["id"].dataType.simpleString()
    return f"id {id_type}, neighbor {id_type}, distance double"


def deduplicate_pairs(pairs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate pairs found in multiple buckets, keeping the minimum distance. Ranking reuses this shuffle."""
    return (
        pairs.repartition("id")
        .groupBy("id", *group_cols, "neighbor")
        .agg(F.min("distance").alias("distance"))
    )


def rank_neighbors(
    pairs: DataFrame, k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the k nearest neighbours per `id` and `group_cols`. `pairs` must be deduplicated."""
    return top_per_group(pairs, ["id", *group_cols], ["distance", "neighbor"], k)


def with_radius(
    queries: DataFrame,
    pairs: DataFrame,
    k: int,
    default: float,
    output_col: str = "radius",
) -> DataFrame:
    """Add each query's search radius, an upper bound on the distance of its final neighbours.

    The radius is the k-th smallest distance in the deduplicated `pairs`, or `default` if there are fewer than k.
    """
    radii = (
        rank_neighbors(pairs, k)
        .where(F.col("rank_no") == k)
        .select("id", F.col("distance").alias(output_col))
    )
    return queries.join(radii, "id", "left").fillna(default, [output_col])


def lowest_ids_as_neighbors(
    queries: DataFrame, candidates: DataFrame, k: int, distance: float
) -> DataFrame:
    """Pair each query with the lowest candidate ids, which rank first when all remaining candidates tie at `distance`."""
    lowest_ids = (
        candidates.select("id")
        .orderBy("id")
        .limit(k + 1)
        .agg(F.collect_list("id"))
        .scalar()
    )
    pairs = queries.select("id", lowest_ids.alias("lowest")).select(
        "id", F.explode("lowest").alias("neighbor")
    )
    return pairs.where("id != neighbor").withColumn("distance", F.lit(distance))
