"""End-to-end restaurant analysis, written as tables in a single report directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.jobs import job
from tabulark.operators.embeddings import TextEncoder
from tabulark.operators.neighbors.common import METRICS
from tabulark.operators.neighbors.filled_rows import nearest_filled_rows
from tabulark.operators.neighbors.vectors import nearest_vectors
from tabulark.plans.quality import null_profile
from tabulark.plans.restaurants import collaborative, popularity
from tabulark.plans.restaurants.catalogue import place_vectors, resolve_text_encoder
from tabulark.plans.restaurants.clusters import (
    load_complete_reviews,
    ratings_per_cluster,
    with_clusters,
)
from tabulark.plans.restaurants.content import ContentRecommender
from tabulark.plans.restaurants.ingest import load_reviews, review_attribute_counts
from tabulark.plans.restaurants.people import NEIGHBOR_COLUMNS, PERSON_KEY, profiles
from tabulark.plans.restaurants.rating_models import rating_text_regression
from tabulark.runtime import run_concurrently, create_local_df, measured_broadcasts
from tabulark.sources.reports import Report
from tabulark.sources.tables import load

_COUNT_COLUMNS = ("n_reviews", "n_restaurants", "n_persons")
_MEAN_COLUMNS = (
    "mean_score",
    *(
        f"{method}_hit_rate"
        for method in ("jaccard", "tfidf", "embedding", "demographic", "scores")
    ),
    *(f"{model}_mse" for model in ("profile", "text", "both")),
)


@job
def restaurant_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Run the full restaurant analysis on the raw reviews, write the report tables and return the summary metrics.

    Clusters and neighbour searches are computed once, and hit rates are evaluated on the `k` recommendations that are
    written. Use `sources.reports.read_report` to load the report once it is complete.
    """
    encoder = resolve_text_encoder(spark, data_dir, encoder)
    with measured_broadcasts(spark), Report(
        spark, output_dir, "restaurant_report"
    ) as report:
        section_tasks = (
            partial(_collaboration, report, data_dir, k),
            partial(_content, report, data_dir, k, encoder),
            partial(_rating_models, report, data_dir, encoder),
            partial(_overview, report, data_dir),
        )
        metrics = {
            name: value
            for section_metrics in run_concurrently(spark, section_tasks)
            for name, value in section_metrics.items()
        }
        schema = ", ".join(
            [
                *(f"{name} bigint" for name in _COUNT_COLUMNS),
                *(f"{name} double" for name in _MEAN_COLUMNS),
            ]
        )
        return report.write(
            "headline",
            create_local_df(
                spark,
                [[metrics[name] for name in _COUNT_COLUMNS + _MEAN_COLUMNS]],
                schema,
            ),
        )


def _overview(report: Report, data_dir: str) -> dict:
    spark = report.spark
    tables = {
        "missing_values": null_profile(spark, data_dir, ["reviews", "restaurants"]),
        "attribute_counts": review_attribute_counts(spark, data_dir),
        "scores": popularity.shrinkage_scores(spark, data_dir),
    }
    scores = report.write_all(tables)["scores"]
    restaurants = load(spark, data_dir, "restaurants")
    report.write("best_per_cuisine", popularity.best_per_cuisine(scores, restaurants))
    n_reviews, n_persons = (
        load_reviews(spark, data_dir)
        .agg(F.count("*"), F.count_distinct(*PERSON_KEY))
        .first()
    )
    counts = dict(zip(_COUNT_COLUMNS, (n_reviews, restaurants.count(), n_persons)))
    return counts | {"mean_score": scores.agg(F.avg("mean_rating")).first()[0]}


def _content(report: Report, data_dir: str, k: int, encoder: TextEncoder) -> dict:
    recommender = ContentRecommender(report.spark, data_dir)
    text_methods = recommender.text_methods(k, encoder)
    restaurant_vectors, _ = place_vectors(recommender.restaurants)
    methods = text_methods | {
        "content": partial(recommender.by_vectors, restaurant_vectors, k, METRICS)
    }
    tables = report.build_all(
        {f"{name}_recommendations": recommend for name, recommend in methods.items()}
    )
    rates = recommender.hit_rates(
        {name: tables[f"{name}_recommendations"] for name in text_methods}
    )
    return _collect_by_name(
        report.write("content_hit_rates", rates), "method", "hit_rate", "hit_rate"
    )


def _collaboration(report: Report, data_dir: str, k: int) -> dict:
    reviews = load_reviews(report.spark, data_dir)
    favourites = collaborative.person_favourites(reviews)

    def build_recommendations(neighbors: DataFrame) -> DataFrame:
        recommendations = collaborative.with_neighbor_favourite(neighbors, favourites)
        return recommendations.selectExpr("id.*", *NEIGHBOR_COLUMNS, "restaurant_name")

    def recommend_by_ratings() -> DataFrame:
        clustered_reviews = with_clusters(load_complete_reviews(report.spark, data_dir))
        output_columns = [
            "review_id",
            *PERSON_KEY,
            "restaurant_name",
            "rating",
            "cluster_id",
            "squared_distance",
        ]
        clustered_reviews = report.write(
            "review_clusters", clustered_reviews.select(output_columns)
        )
        report.write("cluster_ratings", ratings_per_cluster(clustered_reviews))
        return build_recommendations(
            nearest_filled_rows(
                collaborative.fill_ratings_from_clusters(clustered_reviews),
                k,
                ["euclidean"],
            )
        )

    methods = {
        "demographic": lambda: build_recommendations(
            nearest_vectors(profiles(reviews)[0], k)
        ),
        "scores": recommend_by_ratings,
    }
    tables = report.build_all(
        {f"{name}_recommendations": recommend for name, recommend in methods.items()}
    )
    rates = collaborative.frequent_reviewer_hit_rates(
        report.spark, data_dir, favourites, dict(zip(methods, tables.values()))
    )
    return _collect_by_name(
        report.write("collaborative_hit_rates", rates), "method", "hit_rate", "hit_rate"
    )


def _rating_models(report: Report, data_dir: str, encoder: TextEncoder) -> dict:
    test_errors = rating_text_regression(
        report.spark, data_dir, report.path("rating_models"), encoder
    )
    return _collect_by_name(
        report.write("rating_model_errors", test_errors),
        "model_name",
        "test_mse",
        "mse",
    )


def _collect_by_name(small_df: DataFrame, name: str, value: str, suffix: str) -> dict:
    return {f"{row[name]}_{suffix}": row[value] for row in small_df.collect()}
