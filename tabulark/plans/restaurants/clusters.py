"""Demographic clustering. Each complete review is a data point, so frequent reviewers have more weight."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.columns import all_not_null
from tabulark.jobs import job
from tabulark.models.kmeans import assignments, fit_kmeans
from tabulark.models.silhouette import MAX_ERROR, mean_silhouettes
from tabulark.operators.encoding import with_standardized_vector
from tabulark.plans.restaurants.ingest import PERSON_NUMERIC_COLUMNS, load_reviews
from tabulark.runtime import checkpoint, create_local_df
from tabulark.sources.tables import JobOutput

CLUSTER_CATEGORICAL_COLUMNS = ("marital_status", "has_children")
N_CLUSTERS = 5


def load_complete_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reviews that have no nulls in the clustering features."""
    return load_reviews(spark, data_dir).where(
        all_not_null([*PERSON_NUMERIC_COLUMNS, *CLUSTER_CATEGORICAL_COLUMNS])
    )


def with_clusters(reviews: DataFrame, n_clusters: int = N_CLUSTERS) -> DataFrame:
    """Add `cluster_id` and `squared_distance` to complete reviews. Cluster assignments are deterministic."""
    vectors, points = _to_weighted_points(reviews)
    return vectors.select(
        *reviews.columns, F.inline(assignments(fit_kmeans(points, [n_clusters])))
    ).drop("k")


@job
def reviewer_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_clusters: int = N_CLUSTERS,
) -> DataFrame:
    """Cluster reviews by reviewer demographics. Writes `review_clusters`."""
    clustered_df = with_clusters(load_complete_reviews(spark, data_dir), n_clusters)
    labels_df = clustered_df.select("review_id", "cluster_id", "squared_distance")
    return JobOutput(spark, output_dir, "reviewer_clusters").write(
        "review_clusters", labels_df
    )


@job
def silhouette_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_clusters: int = 10,
    max_error: float = MAX_ERROR,
) -> DataFrame:
    """Compute the mean silhouette score for each k, to within `max_error`, to help choose the number of clusters.

    Writes `review_clusters` and the guaranteed `error_bounds` for every k.
    """
    vectors, points = _to_weighted_points(load_complete_reviews(spark, data_dir))
    models = fit_kmeans(points, range(2, max_clusters + 1))
    clusterings = {k: models[k] for k in sorted(models) if len(models[k].centres) == k}
    silhouettes = mean_silhouettes(points, clusterings, max_error)
    labels_df = vectors.select("review_id", F.inline(assignments(clusterings))).select(
        "k", "review_id", "cluster_id"
    )
    bounds = create_local_df(
        spark,
        ((k, error) for k, (_, error) in silhouettes.items()),
        "k int, error_bound double",
    )
    JobOutput(spark, output_dir, "silhouette_sweep").write_all(
        {"review_clusters": labels_df, "error_bounds": bounds}
    )
    rows = (
        (k, int(model.sizes.sum()), model.within_sum, silhouettes[k][0])
        for k, model in clusterings.items()
    )
    return create_local_df(
        spark, rows, "k int, n_points bigint, within_sum double, silhouette double"
    )


@job
def cluster_ratings(
    spark: SparkSession, data_dir: str, n_clusters: int = N_CLUSTERS
) -> DataFrame:
    """Compute the mean rating of each demographic cluster, overall and per restaurant."""
    return ratings_per_cluster(
        with_clusters(load_complete_reviews(spark, data_dir), n_clusters)
    )


def ratings_per_cluster(clustered_df: DataFrame) -> DataFrame:
    """Compute the mean rating per cluster and restaurant, along with each cluster's overall mean."""
    rating_totals = checkpoint(
        clustered_df.where("rating IS NOT NULL")
        .groupBy("cluster_id", "restaurant_name")
        .agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("total"))
    )
    cluster_means = rating_totals.groupBy("cluster_id").agg(
        F.expr("sum(total) / sum(n_ratings) AS cluster_mean_rating")
    )
    return (
        rating_totals.where("restaurant_name IS NOT NULL")
        .selectExpr(
            "cluster_id",
            "restaurant_name",
            "n_ratings",
            "total / n_ratings AS mean_rating",
        )
        .join(F.broadcast(cluster_means), "cluster_id")
    )


@job
def cluster_demographics(
    spark: SparkSession, data_dir: str, n_clusters: int = N_CLUSTERS
) -> DataFrame:
    """Profile each cluster: its size, mean rating, and the mean and standard deviation of each numeric feature."""
    clustered_df = with_clusters(load_complete_reviews(spark, data_dir), n_clusters)
    return clustered_df.groupBy("cluster_id").agg(
        F.count("*").alias("n_reviews"),
        F.avg("rating").alias("mean_rating"),
        *(F.avg(name).alias(f"mean_{name}") for name in PERSON_NUMERIC_COLUMNS),
        *(F.stddev_pop(name).alias(f"std_{name}") for name in PERSON_NUMERIC_COLUMNS),
    )


def _to_weighted_points(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the reviews with a `vector` column, and the distinct vectors weighted by review count."""
    vectors, _ = with_standardized_vector(
        reviews, PERSON_NUMERIC_COLUMNS, CLUSTER_CATEGORICAL_COLUMNS
    )
    points = vectors.groupBy("vector").agg(
        F.count("*").alias("weight"), F.min("review_id").alias("first_id")
    )
    return vectors, checkpoint(points)
