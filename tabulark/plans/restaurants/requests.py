"""Restaurant recommendations computed on demand for a table of requests."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.jobs import job
from tabulark.operators.joins import skewed_join
from tabulark.operators.neighbors.filled_rows import nearest_filled_rows
from tabulark.operators.neighbors.vectors import nearest_vectors
from tabulark.plans.restaurants.catalogue import place_vectors
from tabulark.plans.restaurants.collaborative import (
    build_filled_ratings,
    person_favourites,
    with_neighbor_favourite,
)
from tabulark.plans.restaurants.content import ContentRecommender
from tabulark.plans.restaurants.ingest import load_reviews
from tabulark.plans.restaurants.people import PERSON_KEY, person_struct, profiles
from tabulark.runtime import run_concurrently
from tabulark.sources.tables import JobOutput, load

METHODS = ("content", "demographic", "scores")


@job
def requested_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests_path: str | None = None,
    methods: Sequence[str] = METHODS[:2],
    metric: str = "euclidean",
    k: int = 5,
) -> DataFrame:
    """Recommend restaurants for the `requests` table, read from `requests_path` if given. Writes `answers`.

    Each request has a `request_id`, a `reviewer_name` and a `birth_year`. Supported methods are 'content',
    'demographic' and 'scores', corresponding to `content_recommend`, `collab_demographic` and `collab_scores`.
    """
    requests = load(spark, requests_path or data_dir, "requests")
    return answer_requests(requests, data_dir, output_dir, methods, metric, k)


def answer_requests(
    requests: DataFrame,
    data_dir: str,
    output_dir: str | None = None,
    methods: Sequence[str] = METHODS[:2],
    metric: str = "euclidean",
    k: int = 5,
) -> DataFrame:
    """Return up to `k` ranked restaurants per request and method, or a rank 0 placeholder row if there are none.

    The neighbour search runs once per distinct requested person, against all restaurants and people, so a result never
    depends on the other requests. Names must match exactly, and null join keys never match. Writes `answers`.
    """
    if not methods or not set(methods) <= set(METHODS):
        raise ValueError(f"choose the methods from {', '.join(METHODS)}")
    spark = requests.sparkSession

    def run_method(method: str) -> DataFrame:
        if method == "content":
            join_keys = ["reviewer_name"]
            recommendations = _recommend_by_content(requests, data_dir, metric, k)
        else:
            join_keys = PERSON_KEY
            recommendations = _recommend_by_similar_people(
                requests, data_dir, method, metric, k
            )
        recommendations = recommendations.select(
            *join_keys, "rank_no", "restaurant_name", "distance"
        )
        joined = skewed_join(
            requests.select("request_id", *join_keys),
            recommendations,
            *join_keys,
            how="left",
        )
        rank_exprs = [
            "coalesce(rank_no, 0) AS rank_no",
            "rank_no IS NOT NULL AS is_answered",
        ]
        return joined.selectExpr(
            "request_id",
            f"'{method}' AS method",
            *rank_exprs,
            "restaurant_name",
            "distance",
        )

    results = run_concurrently(
        spark, (partial(run_method, method) for method in dict.fromkeys(methods))
    )
    return JobOutput(spark, output_dir, "requested_recommendations").write(
        "answers", reduce(DataFrame.union, results)
    )


def _recommend_by_content(
    requests: DataFrame, data_dir: str, metric: str, k: int
) -> DataFrame:
    recommender = ContentRecommender(
        requests.sparkSession, data_dir, requests.select("reviewer_name")
    )
    return recommender.by_vectors(
        place_vectors(recommender.restaurants)[0], k, [metric]
    )


def _recommend_by_similar_people(
    requests: DataFrame, data_dir: str, method: str, metric: str, k: int
) -> DataFrame:
    reviews = load_reviews(requests.sparkSession, data_dir)
    query_ids = requests.select(person_struct().alias("id")).where(
        F.col("id").isNotNull()
    )
    if method == "demographic":
        neighbors = nearest_vectors(profiles(reviews)[0], k, metric, query_ids)
    else:
        neighbors = nearest_filled_rows(
            build_filled_ratings(requests.sparkSession, data_dir),
            k,
            [metric],
            query_ids=query_ids,
        )
    return with_neighbor_favourite(neighbors, person_favourites(reviews)).select(
        "id.*", "*"
    )
