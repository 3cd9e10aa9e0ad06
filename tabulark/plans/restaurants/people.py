"""Reviewer profiles. A person is keyed by name and birth year to distinguish people with the same name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.columns import all_not_null
from tabulark.jobs import job
from tabulark.operators.encoding import Encoding, with_standardized_vector
from tabulark.operators.neighbors.vectors import approximate_nearest_vectors
from tabulark.operators.ranking import first_per_group
from tabulark.plans.restaurants.ingest import (
    PERSON_CATEGORICAL_COLUMNS,
    PERSON_NUMERIC_COLUMNS,
    load_reviews,
)
from tabulark.runtime import checkpoint
from tabulark.sources.tables import JobOutput

PERSON_KEY = ("reviewer_name", "birth_year")
NEIGHBOR_COLUMNS = (
    "rank_no",
    "neighbor.reviewer_name AS neighbor_name",
    "neighbor.birth_year AS neighbor_birth_year",
    "distance",
)

_PROFILE_COLUMNS = (
    "reviewer_name",
    *PERSON_NUMERIC_COLUMNS,
    *PERSON_CATEGORICAL_COLUMNS,
)


def person_struct() -> Column:
    """Return the composite person key as a struct, or null if the name or birth year is missing."""
    return F.when(all_not_null(PERSON_KEY), F.struct(*PERSON_KEY))


def profiles(
    reviews: DataFrame, standardize: bool = True
) -> tuple[DataFrame, Encoding]:
    """Build a demographic feature `vector` for each person (`id`) from their first complete review (`review_id`)."""
    complete_reviews = reviews.where(all_not_null(_PROFILE_COLUMNS)).select(
        "review_id", *_PROFILE_COLUMNS
    )
    first_reviews = checkpoint(
        first_per_group(complete_reviews, PERSON_KEY, ["review_id"])
    )
    if standardize:
        vectors, encoding = with_standardized_vector(
            first_reviews, PERSON_NUMERIC_COLUMNS, PERSON_CATEGORICAL_COLUMNS
        )
    else:
        encoding = Encoding.fit(
            first_reviews, PERSON_NUMERIC_COLUMNS, PERSON_CATEGORICAL_COLUMNS
        )
        vectors = first_reviews.withColumn("vector", encoding.vector())
    return vectors.select(person_struct().alias("id"), "review_id", "vector"), encoding


@job
def reviewer_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one standardised demographic vector per person. Writes the index-to-name mapping as `feature_names`."""
    vectors, encoding = profiles(load_reviews(spark, data_dir))
    JobOutput(spark, output_dir, "reviewer_profiles").write(
        "feature_names", encoding.names_table(spark)
    )
    return vectors.selectExpr("id.*", "review_id", "vector AS features")


@job
def reviewer_name_search(
    spark: SparkSession, data_dir: str, texts: Sequence[str] = ("Ba", "ra Z", "ë")
) -> DataFrame:
    """Find people with a profile whose name contains one of `texts`. Matching is case- and accent-sensitive."""
    return (
        load_reviews(spark, data_dir)
        .where(all_not_null(_PROFILE_COLUMNS))
        .withColumn("search_text", F.explode(F.lit(list(texts))))
        .where(F.contains("reviewer_name", "search_text"))
        .groupBy("search_text", *PERSON_KEY)
        .agg(F.min("review_id").alias("first_review_id"))
    )


@job
def approx_reviewer_neighbors(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Find each person's approximate nearest neighbours by demographics, for datasets too large for an exact search."""
    vectors, _ = profiles(load_reviews(spark, data_dir))
    return approximate_nearest_vectors(vectors, k).selectExpr("id.*", *NEIGHBOR_COLUMNS)
