"""Content-based filtering: recommend to each reviewer the restaurants most similar to their favourite.

Reviewers are keyed by `reviewer_name` here, so people with the same name are merged. The neighbour search runs once
per distinct favourite. Reviewers whose favourite is not described in the catalogue get no rows, and restaurants they
have already visited are not filtered out.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.jobs import job
from tabulark.operators.embeddings import TextEncoder
from tabulark.operators.joins import skewed_join
from tabulark.operators.neighbors.common import METRICS
from tabulark.operators.neighbors.sparse_vectors import nearest_sparse_vectors
from tabulark.operators.neighbors.token_sets import nearest_sets
from tabulark.operators.neighbors.vectors import nearest_vectors
from tabulark.operators.recommending import (
    favourites,
    hit_rates,
    get_non_favourite_items,
)
from tabulark.plans.restaurants.catalogue import (
    build_descriptions,
    embedding_vectors,
    place_vectors,
    resolve_text_encoder,
    tfidf_cells,
)
from tabulark.runtime import checkpoint, run_concurrently
from tabulark.sources.tables import JobOutput, load


class ContentRecommender:
    """Recommends restaurants similar to each reviewer's favourite, optionally only for those in `reviewers`."""

    def __init__(
        self, spark: SparkSession, data_dir: str, reviewers: DataFrame | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.restaurants = load(spark, data_dir, "restaurants")
        self.ratings = _load_ratings(spark, data_dir)
        user_favourites = favourites(self.ratings)
        if reviewers is not None:
            user_favourites = user_favourites.join(
                reviewers.selectExpr("reviewer_name AS user").distinct(),
                "user",
                "left_semi",
            )
        self.favourites = checkpoint(user_favourites)
        self.favourite_ids = self.favourites.selectExpr("item AS id")

    def by_vectors(
        self, vectors: DataFrame, k: int, metrics: Sequence[str]
    ) -> DataFrame:
        """Recommend the `k` restaurants whose vectors are nearest to the favourite's, for each `metric`."""
        return self._per_metric(partial(nearest_vectors, vectors, k), metrics)

    def by_shared_words(self, k: int) -> DataFrame:
        """Recommend by Jaccard distance between the descriptions' token sets."""
        return self._per_diner(
            nearest_sets(build_descriptions(self.restaurants), k, self.favourite_ids)
        )

    def by_tfidf(self, k: int, metrics: Sequence[str] = ("euclidean",)) -> DataFrame:
        """Recommend by distance between TF-IDF vectors of the most frequent terms."""
        ids = self.restaurants.selectExpr("restaurant_name AS id")
        return self._per_metric(
            partial(nearest_sparse_vectors, ids, tfidf_cells(self.restaurants), k),
            metrics,
        )

    def by_embedding(
        self, k: int, metric: str = "euclidean", encoder: TextEncoder | None = None
    ) -> DataFrame:
        """Recommend by distance between description embeddings."""
        vectors = embedding_vectors(
            self.restaurants, resolve_text_encoder(self.spark, self.data_dir, encoder)
        )
        return self.by_vectors(vectors, k, [metric]).drop("metric")

    def text_methods(
        self, k: int, encoder: TextEncoder | None = None
    ) -> dict[str, Callable[[], DataFrame]]:
        """Return the three text-based recommenders as callables, keyed by method name."""
        return {
            "jaccard": partial(self.by_shared_words, k),
            "tfidf": partial(self.by_tfidf, k),
            "embedding": partial(self.by_embedding, k, encoder=encoder),
        }

    def hit_rates(self, recommendations: Mapping[str, DataFrame]) -> DataFrame:
        """Compute hit rates per method: the fraction of each reviewer's non-favourite restaurants it recommends."""
        user_item_columns = ["reviewer_name AS user", "restaurant_name AS item"]
        recommended_items = {
            method: df.selectExpr(*user_item_columns)
            for method, df in recommendations.items()
        }
        return hit_rates(
            get_non_favourite_items(self.ratings, self.favourites), recommended_items
        ).withColumnRenamed("n_users", "n_reviewers")

    def _per_metric(
        self, search: Callable[[str, DataFrame], DataFrame], metrics: Sequence[str]
    ) -> DataFrame:
        def search_with_metric(metric: str) -> DataFrame:
            return search(metric, self.favourite_ids).withColumn(
                "metric", F.lit(metric)
            )

        search_results = run_concurrently(
            self.spark, (partial(search_with_metric, metric) for metric in metrics)
        )
        return self._per_diner(reduce(DataFrame.unionByName, search_results), "metric")

    def _per_diner(self, neighbors: DataFrame, *extra_columns: str) -> DataFrame:
        return skewed_join(
            self.favourites, neighbors.withColumnRenamed("id", "item"), "item"
        ).selectExpr(
            "user AS reviewer_name",
            *extra_columns,
            "rank_no",
            "item AS favourite",
            "neighbor AS restaurant_name",
            "distance"
        )


@job
def content_recommend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Recommend by location, cost, cuisine and late opening, for both distance metrics. Writes `recommendations`."""
    recommender = ContentRecommender(spark, data_dir)
    vectors, _ = place_vectors(recommender.restaurants)
    recommendations = recommender.by_vectors(vectors, k, METRICS)
    return JobOutput(spark, output_dir, "content_recommend").write(
        "recommendations", recommendations
    )


@job
def jaccard_recommend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Recommend by Jaccard distance between the descriptions' token sets. Writes `recommendations`."""
    recommendations = ContentRecommender(spark, data_dir).by_shared_words(k)
    return JobOutput(spark, output_dir, "jaccard_recommend").write(
        "recommendations", recommendations
    )


@job
def tfidf_recommend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Recommend by TF-IDF vectors of the most frequent terms, for both distance metrics. Writes `recommendations`."""
    recommendations = ContentRecommender(spark, data_dir).by_tfidf(k, METRICS)
    return JobOutput(spark, output_dir, "tfidf_recommend").write(
        "recommendations", recommendations
    )


@job
def embedding_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    metric: str = "euclidean",
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Recommend by distance between description embeddings. Writes `recommendations`."""
    recommendations = ContentRecommender(spark, data_dir).by_embedding(
        k, metric, encoder
    )
    return JobOutput(spark, output_dir, "embedding_recommend").write(
        "recommendations", recommendations
    )


@job
def hit_rate_content(
    spark: SparkSession, data_dir: str, k: int = 10, encoder: TextEncoder | None = None
) -> DataFrame:
    """Compare the three text-based recommenders by hit rate on each reviewer's non-favourite restaurants."""
    recommender = ContentRecommender(spark, data_dir)
    methods = recommender.text_methods(k, encoder)
    return recommender.hit_rates(
        dict(zip(methods, run_concurrently(spark, methods.values())))
    )


@job
def reviewer_favourites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the favourite of each reviewer with at least two reviews, and count the other restaurants they visited.

    Writes non-favourite restaurants, the ground truth for evaluating recommenders, as `other_restaurants`.
    """
    ratings = _load_ratings(spark, data_dir)
    user_favourites = checkpoint(favourites(ratings))
    non_favourites = get_non_favourite_items(ratings, user_favourites).toDF(
        "reviewer_name", "restaurant_name"
    )
    non_favourites = JobOutput(spark, output_dir, "reviewer_favourites").write(
        "other_restaurants", non_favourites
    )
    review_counts = (
        ratings.groupBy("user")
        .count()
        .toDF("reviewer_name", "n_reviews")
        .where("n_reviews >= 2")
    )
    non_favourite_counts = non_favourites.groupBy("reviewer_name").agg(
        F.count("*").alias("n_other_restaurants")
    )
    return (
        review_counts.join(
            user_favourites.toDF("reviewer_name", "favourite", "top_rating"),
            "reviewer_name",
        )
        .join(non_favourite_counts, "reviewer_name", "left")
        .fillna(0, ["n_other_restaurants"])
    )


def _load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = load(spark, data_dir, "reviews").select(
        "reviewer_name", "restaurant_name", "rating", "review_id"
    )
    return reviews.toDF("user", "item", "rating", "order")
