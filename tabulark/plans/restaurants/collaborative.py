"""Collaborative filtering: recommend to each person the favourite restaurants of their nearest neighbours.

A frequent reviewer is a person with at least `MIN_REVIEWS` complete reviews.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.jobs import job
from tabulark.operators.filled_matrix import FilledMatrix
from tabulark.operators.joins import skewed_join
from tabulark.operators.neighbors.filled_rows import nearest_filled_rows
from tabulark.operators.neighbors.vectors import nearest_vectors
from tabulark.operators.recommending import (
    favourites,
    hit_rates,
    get_non_favourite_items,
)
from tabulark.plans.restaurants.clusters import load_complete_reviews, with_clusters
from tabulark.plans.restaurants.ingest import load_reviews
from tabulark.plans.restaurants.people import (
    NEIGHBOR_COLUMNS,
    PERSON_KEY,
    person_struct,
    profiles,
)
from tabulark.runtime import checkpoint, run_concurrently
from tabulark.sources.tables import JobOutput

MIN_REVIEWS = 4


@job
def rating_matrix(
    spark: SparkSession, data_dir: str, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Build the sparse user-item matrix of mean ratings from frequent reviewers' complete reviews."""
    ratings = _select_ratings(load_complete_reviews(spark, data_dir))
    cells = _get_observed_cells(ratings, _get_frequent_reviewers(ratings, min_reviews))
    return cells.selectExpr(
        "user.*", "item AS restaurant_name", "n_ratings", "value AS mean_rating"
    )


def build_filled_ratings(
    spark: SparkSession, data_dir: str, min_reviews: int = MIN_REVIEWS
) -> FilledMatrix:
    """Build the rating matrix, imputing missing ratings from the cluster of each person's first complete review."""
    clustered_reviews = with_clusters(load_complete_reviews(spark, data_dir))
    clustered_ratings = clustered_reviews.select(
        "review_id", *PERSON_KEY, "restaurant_name", "rating", "cluster_id"
    )
    return fill_ratings_from_clusters(checkpoint(clustered_ratings), min_reviews)


def fill_ratings_from_clusters(
    clustered_reviews: DataFrame, min_reviews: int = MIN_REVIEWS
) -> FilledMatrix:
    """Build the imputed rating matrix from complete reviews with a `cluster_id`. The input is read more than once."""
    ratings = _select_ratings(clustered_reviews, "cluster_id")
    user_clusters = _get_frequent_reviewers(
        ratings, min_reviews, F.min_by("cluster_id", "order").alias("group")
    )
    return FilledMatrix(
        user_clusters.selectExpr("user AS id", "group"),
        _get_observed_cells(ratings, user_clusters).selectExpr(
            "user AS id", "item", "value"
        ),
        _mean_ratings(ratings, "cluster_id").selectExpr(
            "cluster_id AS group", "item", "value"
        ),
    )


@job
def rating_matrix_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute frequent reviewers' missing ratings from their demographic cluster, and summarise each matrix row.

    Writes the matrix as sparse tables; use `FilledMatrix.read(spark, output_dir).cells_of(ids)` to look up cells by ID.
    """
    tables = JobOutput(spark, output_dir, "rating_matrix_fill").write_all(
        build_filled_ratings(spark, data_dir).tables()
    )
    summaries = FilledMatrix(**tables).row_summaries()
    renames = {
        "group": "cluster_id",
        "n_own": "n_rated",
        "own_sum": "rated_sum",
        "length": "vector_length",
    }
    return summaries.select("id.*", *summaries.columns[1:]).withColumnsRenamed(renames)


@job
def collab_demographic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    metric: str = "euclidean",
    standardize: bool = True,
) -> DataFrame:
    """Recommend to each person the favourites of their `k` nearest neighbours by demographic features.

    Writes `neighbor_favourites` and each person's distinct `recommended_restaurants`. Without `standardize`, the
    features keep their original scales, so body weight dominates the distance.
    """
    reviews = load_reviews(spark, data_dir)
    neighbors = nearest_vectors(profiles(reviews, standardize)[0], k, metric)
    return _write_recommendations(
        neighbors, reviews, JobOutput(spark, output_dir, "collab_demographic")
    )


@job
def collab_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Recommend to each frequent reviewer the favourites of their `k` nearest neighbours in the imputed rating matrix.

    Writes `neighbor_favourites` and each person's distinct `recommended_restaurants`, for both distance metrics.
    """
    neighbors = nearest_filled_rows(build_filled_ratings(spark, data_dir), k)
    output = JobOutput(spark, output_dir, "collab_scores")
    return _write_recommendations(
        neighbors, load_reviews(spark, data_dir), output, "metric"
    )


@job
def hit_rate_collab(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Compare the two recommenders by hit rate on each frequent reviewer's non-favourite restaurants.

    There is no holdout set, so the target restaurants leak into the rating vectors. This favours the rating-based
    recommender, and the hit rates measure in-sample fit rather than the ability to predict future visits.
    """
    reviews = load_reviews(spark, data_dir)
    frequent_reviewers = _get_frequent_reviewers(
        _select_ratings(load_complete_reviews(spark, data_dir)), MIN_REVIEWS
    )
    searches = {
        "demographic": lambda: nearest_vectors(
            profiles(reviews)[0],
            k,
            query_ids=frequent_reviewers.selectExpr("user AS id"),
        ),
        "scores": lambda: nearest_filled_rows(
            build_filled_ratings(spark, data_dir), k, ["euclidean"]
        ),
    }
    user_favourites, *search_results = run_concurrently(
        spark, [partial(person_favourites, reviews), *searches.values()]
    )
    recommendations = (
        with_neighbor_favourite(neighbors, user_favourites).select(
            "id.*", "restaurant_name"
        )
        for neighbors in search_results
    )
    rates = frequent_reviewer_hit_rates(
        spark, data_dir, user_favourites, dict(zip(searches, recommendations))
    )
    pivot_exprs = (
        f"max(if(method = '{method}', hit_rate, NULL)) AS {method}_hit_rate"
        for method in searches
    )
    return rates.selectExpr("max(n_persons) AS n_persons", *pivot_exprs)


def person_favourites(reviews: DataFrame) -> DataFrame:
    """Return each person's favourite `item`, keyed by `user`."""
    return checkpoint(favourites(_select_ratings(reviews)))


def with_neighbor_favourite(
    neighbors: DataFrame, user_favourites: DataFrame
) -> DataFrame:
    """Add each neighbour's favourite from `person_favourites` as `restaurant_name`, or null if there is none."""
    return skewed_join(
        neighbors,
        user_favourites.selectExpr("user AS neighbor", "item AS restaurant_name"),
        "neighbor",
        how="left",
    )


def frequent_reviewer_hit_rates(
    spark: SparkSession,
    data_dir: str,
    user_favourites: DataFrame,
    recommendations: Mapping[str, DataFrame],
) -> DataFrame:
    """Compute hit rates per method: the fraction of each frequent reviewer's non-favourite restaurants it recommends."""
    frequent_reviewers = _get_frequent_reviewers(
        _select_ratings(load_complete_reviews(spark, data_dir)), MIN_REVIEWS
    )
    targets = get_non_favourite_items(
        _select_ratings(load_reviews(spark, data_dir)),
        user_favourites.join(frequent_reviewers, "user", "left_semi"),
    )
    user_item_columns = [
        person_struct().alias("user"),
        F.col("restaurant_name").alias("item"),
    ]
    recommended_items = {
        method: df.select(user_item_columns) for method, df in recommendations.items()
    }
    return hit_rates(targets, recommended_items).withColumnRenamed(
        "n_users", "n_persons"
    )


def _select_ratings(reviews: DataFrame, *extra_columns: str) -> DataFrame:
    ratings = reviews.select(
        person_struct(), "restaurant_name", "rating", "review_id", *extra_columns
    )
    return ratings.toDF("user", "item", "rating", "order", *extra_columns)


def _get_frequent_reviewers(
    ratings: DataFrame, min_reviews: int, *aggregates: Column
) -> DataFrame:
    review_counts = (
        ratings.where(F.col("user").isNotNull())
        .groupBy("user")
        .agg(F.count("*").alias("n_reviews"), *aggregates)
    )
    return checkpoint(review_counts.where(F.col("n_reviews") >= min_reviews))


def _mean_ratings(ratings: DataFrame, group_column: str) -> DataFrame:
    valid_ratings = ratings.where("item IS NOT NULL AND rating IS NOT NULL")
    return valid_ratings.groupBy(group_column, "item").agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("value")
    )


def _get_observed_cells(ratings: DataFrame, frequent_reviewers: DataFrame) -> DataFrame:
    return skewed_join(
        _mean_ratings(ratings, "user"), frequent_reviewers, "user", how="left_semi"
    )


def _write_recommendations(
    neighbors: DataFrame, reviews: DataFrame, output: JobOutput, *extra_columns: str
) -> DataFrame:
    recommendations = with_neighbor_favourite(neighbors, person_favourites(reviews))
    neighbor_favourites = output.write(
        "neighbor_favourites",
        recommendations.selectExpr(
            "id.*", *extra_columns, *NEIGHBOR_COLUMNS, "restaurant_name"
        ),
    )
    output.write(
        "recommended_restaurants",
        neighbor_favourites.select(*PERSON_KEY, *extra_columns, "restaurant_name")
        .dropna()
        .distinct(),
    )
    return neighbor_favourites
