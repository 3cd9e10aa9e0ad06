"""Build a nearest-neighbour index of restaurants and people, and serve requests without reading the source tables."""

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.columns import all_not_null
from tabulark.jobs import job
from tabulark.operators.encoding import Encoding, Scaler
from tabulark.operators.joins import skewed_join, prefilter_by_keys
from tabulark.operators.neighbors.saved_index import IndexLayout, SavedIndex
from tabulark.plans.restaurants.catalogue import place_vectors
from tabulark.plans.restaurants.collaborative import person_favourites
from tabulark.plans.restaurants.ingest import (
    PERSON_CATEGORICAL_COLUMNS,
    PERSON_NUMERIC_COLUMNS,
    fix_known_typos,
)
from tabulark.plans.restaurants.people import PERSON_KEY, person_struct, profiles
from tabulark.runtime import checkpoint, run_concurrently
from tabulark.sources.reports import Report, read_report
from tabulark.sources.schemas import SCHEMAS
from tabulark.sources.tables import JobOutput, load, read_path

PERSON_ATTRIBUTE_COLUMNS = (*PERSON_NUMERIC_COLUMNS, *PERSON_CATEGORICAL_COLUMNS)
REQUEST_COLUMNS = {"request_id": "bigint"} | {
    name: SCHEMAS["reviews"][name]
    for name in ("restaurant_name", "reviewer_name", *PERSON_ATTRIBUTE_COLUMNS)
}


@job
def build_recommender_index(
    spark: SparkSession,
    data_dir: str,
    index_dir: str,
    layout: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Build and save the index used by `serve_recommendations`, and return the region sizes of the people index."""
    return save_index(
        load(spark, data_dir, "reviews"),
        load(spark, data_dir, "restaurants"),
        index_dir,
        layout,
    )


@job
def serve_recommendations(
    spark: SparkSession,
    data_dir: str,
    index_dir: str,
    output_dir: str | None = None,
    k: int = 5,
) -> DataFrame:
    """Serve recommendations from a saved index for the Parquet or CSV requests at `data_dir`. Writes `answers`.

    Each request has a `request_id`, a `restaurant_name` that the person likes, their `reviewer_name`, and the same
    eight demographic attributes as a review. The person does not need to have any existing reviews.
    """
    return recommend_from_index(
        read_path(spark, data_dir, REQUEST_COLUMNS), index_dir, output_dir, k
    )


def save_index(
    reviews: DataFrame,
    restaurants: DataFrame,
    index_dir: str,
    layout: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Index the restaurants' and the people's vectors, with their category values, scaling and favourites.

    This replaces the whole of an earlier index, which cannot be opened again until the new one is complete.
    """
    spark, reviews = reviews.sparkSession, fix_known_typos(reviews)

    def index_restaurants() -> SavedIndex:
        vectors, encoding = place_vectors(restaurants)
        tables = {
            "vectors": vectors.orderBy("id"),
            "encoding": encoding.to_table(spark),
        }
        index.write_all(
            {f"restaurants/{name}": table for name, table in tables.items()}
        )
        return SavedIndex.build(vectors, index, "restaurants", layout)

    def index_people() -> SavedIndex:
        vectors, encoding = profiles(reviews, standardize=False)
        # Dividing by infinity scales zero-variance features to 0, even if a later request has a different value.
        scaler = Scaler.fit(
            vectors, "vector", constant_deviation=math.inf
        ) or Scaler.identity(len(encoding.terms))
        tables = {
            "encoding": encoding.to_table(spark),
            "scaling": scaler.to_table(spark, encoding.names),
        }
        index.write_all({f"people/{name}": table for name, table in tables.items()})
        return SavedIndex.build(
            vectors.withColumn("vector", scaler.scale("vector")),
            index,
            "people",
            layout,
        )

    def write_favourites() -> None:
        favourites = person_favourites(reviews).selectExpr(
            "user.*", "item AS restaurant_name"
        )
        index.write("people/favourites", favourites.orderBy(*PERSON_KEY))

    with Report(spark, index_dir, "recommender_index") as index:
        people_index, *_ = run_concurrently(
            spark, [index_people, index_restaurants, write_favourites]
        )
    return people_index.regions.select("region", "size", "radius")


def recommend_from_index(
    requests: DataFrame, index_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Return up to `k` ranked restaurants per request and method, or a rank 0 placeholder row if there are none.

    'content' returns the nearest neighbours of the request's restaurant, excluding itself. 'demographic' returns the
    favourite restaurant (or null) of each of the most similar people, excluding the requester. It requires all eight
    attributes, and unseen categories are one-hot encoded as all zeros. Names must match exactly, and nulls never
    match. Queries are deduplicated before the search. Writes `answers`.
    """
    spark = requests.sparkSession
    tables = read_report(spark, index_dir)
    methods = {
        "content": (["restaurant_name"], _recommend_by_content),
        "demographic": (
            ["reviewer_name", *PERSON_ATTRIBUTE_COLUMNS],
            _recommend_by_demographics,
        ),
    }

    def run_method(method: str) -> DataFrame:
        key_columns, recommend_fn = methods[method]
        keyed_requests = fix_known_typos(requests).select(
            "request_id", F.struct(*key_columns).alias("id")
        )
        recommendations = recommend_fn(
            checkpoint(keyed_requests.select("id").distinct()).select("id", "id.*"),
            tables,
            k,
        )
        label_exprs = f"'{method}' AS method", "coalesce(rank_no, 0) AS rank_no"
        joined = skewed_join(keyed_requests, recommendations, "id", how="left")
        return joined.selectExpr(
            "request_id", *label_exprs, "restaurant_name", "distance"
        )

    results = DataFrame.union(
        *run_concurrently(spark, (partial(run_method, method) for method in methods))
    )
    return JobOutput(spark, output_dir, "serve_recommendations").write(
        "answers", results
    )


def _recommend_by_content(
    questions: DataFrame, tables: Mapping[str, DataFrame], k: int
) -> DataFrame:
    vectors = prefilter_by_keys(
        tables["restaurants/vectors"], questions.selectExpr("restaurant_name AS id")
    )
    queries = questions.selectExpr("id", "restaurant_name AS besides").join(
        vectors.toDF("besides", "vector"), "besides"
    )
    neighbors = SavedIndex.among(tables, "restaurants").nearest(queries, k)
    return neighbors.withColumnRenamed("neighbor", "restaurant_name")


def _recommend_by_demographics(
    questions: DataFrame, tables: Mapping[str, DataFrame], k: int
) -> DataFrame:
    encoding = Encoding.from_table(tables["people/encoding"])
    scaler = Scaler.from_table(tables["people/scaling"])
    encoded = questions.where(all_not_null(PERSON_ATTRIBUTE_COLUMNS)).withColumns(
        {"vector": encoding.vector(), "besides": person_struct()}
    )
    queries = encoded.withColumn("vector", scaler.scale("vector"))
    neighbors = checkpoint(
        SavedIndex.among(tables, "people").nearest(queries, k)
    ).select("*", "neighbor.*")
    favourites = prefilter_by_keys(
        tables["people/favourites"], neighbors.select("reviewer_name")
    )
    return skewed_join(neighbors, favourites, *PERSON_KEY, how="left")
