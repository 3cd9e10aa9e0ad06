"""Ingestion and data profiling for reviews and the restaurant catalogue."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.jobs import job
from tabulark.operators.distributions import histograms
from tabulark.operators.joins import skewed_join
from tabulark.operators.profiling import value_shares
from tabulark.operators.quantiles import numeric_series
from tabulark.runtime import run_concurrently
from tabulark.sources.tables import JobOutput, load

# Self-reported demographic attributes of the reviewer.
PERSON_NUMERIC_COLUMNS = ("birth_year", "weight_lb", "height_in")
PERSON_CATEGORICAL_COLUMNS = (
    "marital_status",
    "has_children",
    "amount_spent",
    "transport_mode",
    "student",
)

# Maps a known typo in the source data to its correction.
MARITAL_STATUS_TYPOS = {"SIngle": "Single"}
# Too sparsely populated to be useful.
UNUSED_COLUMNS = ("vegetarian",)

CLEAN_REVIEW_COLUMNS = (
    "review_id",
    "person_key",
    "reviewer_name",
    "restaurant_name",
    "cuisine",
    "rating",
    "review_text",
    "review_date",
    "birth_year",
    "marital_status",
    "has_children",
    "weight_lb",
    "height_in",
    "amount_spent",
    "transport_mode",
    "student",
)


def load_reviews(
    spark: SparkSession, data_dir: str, only: Collection[str] | None = None
) -> DataFrame:
    """Load the reviews and correct known typos. If `only` is given, only those columns are required."""
    return fix_known_typos(load(spark, data_dir, "reviews", only).drop(*UNUSED_COLUMNS))


def fix_known_typos(df: DataFrame) -> DataFrame:
    """Correct known typos in `marital_status`."""
    return df.replace(MARITAL_STATUS_TYPOS, subset=["marital_status"])


@job
def review_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the review and catalogue exports into the `reviews` and `restaurants` tables, and return the reviews.

    Empty strings become null and other text is preserved as is. Each review is enriched with its restaurant's cuisine
    and a `person_key` of name and birth year, which distinguishes people with the same name.
    """
    output = JobOutput(spark, output_dir, "review_ingest")

    def write_catalogue() -> DataFrame:
        return output.write(
            "restaurants", load(spark, data_dir, "restaurants").replace("", None)
        )

    reviews, catalogue = run_concurrently(
        spark, [partial(load_reviews, spark, data_dir), write_catalogue]
    )
    keyed_reviews = reviews.replace("", None).withColumn(
        "person_key", F.expr("reviewer_name || string(birth_year)")
    )
    enriched_reviews = skewed_join(
        keyed_reviews,
        catalogue.select("restaurant_name", "cuisine"),
        "restaurant_name",
        how="left",
    )
    return output.write("reviews", enriched_reviews.select(*CLEAN_REVIEW_COLUMNS))


@job
def review_attribute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for imbalance by counting reviews per value of each demographic attribute, and restaurants per cuisine."""
    attributes = {name: F.col(name) for name in PERSON_CATEGORICAL_COLUMNS} | {
        name: F.floor(name) for name in PERSON_NUMERIC_COLUMNS
    }
    cuisine_counts = value_shares(
        load(spark, data_dir, "restaurants"), {"cuisine": F.col("cuisine")}
    )
    return value_shares(load_reviews(spark, data_dir), attributes).unionByName(
        cuisine_counts
    )


@job
def answer_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of birth year, weight and height across reviews, with an automatic bin width."""
    return histograms(
        numeric_series(load(spark, data_dir, "reviews"), PERSON_NUMERIC_COLUMNS)
    )
