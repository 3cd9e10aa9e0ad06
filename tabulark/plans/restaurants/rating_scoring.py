"""Saving the rating model with its category values, and scoring any reviews with it later."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.columns import all_not_null
from tabulark.functions.splits import is_held_out
from tabulark.jobs import job
from tabulark.models.holdout import fit_and_test
from tabulark.models.linear import LinearModel
from tabulark.operators.encoding import Encoding
from tabulark.operators.joins import skewed_join
from tabulark.plans.restaurants.ingest import (
    PERSON_CATEGORICAL_COLUMNS,
    PERSON_NUMERIC_COLUMNS,
    load_reviews,
)
from tabulark.plans.restaurants.rating_models import (
    RATING_CATEGORICAL_COLUMNS,
    rated_visits,
)
from tabulark.runtime import create_local_df
from tabulark.sources.tables import JobOutput, load

_REQUIRED_COLUMNS = (
    "review_id",
    "restaurant_name",
    *PERSON_NUMERIC_COLUMNS,
    *PERSON_CATEGORICAL_COLUMNS,
)
_RESULT_SCHEMA = "review_id bigint, status string, is_training boolean, rating double, prediction double"


@job
def rating_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the rating model, then reload it to score every review, rated or not.

    Writes `model` and `predictions`. To reuse the model, pass `output_dir` as the `model_dir` of `score_reviews`, which
    also documents the `status` values. If there are no training rows, no model is saved and the result is empty.
    """
    output = JobOutput(spark, output_dir, "rating_model_scoring")
    training_reviews = rated_visits(spark, data_dir).where(~is_held_out("review_id"))
    model, _ = fit_and_test(
        training_reviews,
        "review_id",
        Encoding.fit(
            training_reviews, PERSON_NUMERIC_COLUMNS, RATING_CATEGORICAL_COLUMNS
        ),
        "rating",
    )
    if not model:
        return output.write("predictions", create_local_df(spark, [], _RESULT_SCHEMA))
    output.write("model", model.to_table(spark))
    is_training = (
        (F.col("status") == "ok")
        & F.col("rating").isNotNull()
        & ~is_held_out("review_id")
    )
    predictions = _score_reviews(spark, data_dir, output.folder).withColumn(
        "is_training", is_training
    )
    return output.write(
        "predictions",
        predictions.select(
            "review_id", "status", "is_training", "rating", "prediction"
        ),
    )


@job
def score_reviews(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the rating of every review with a saved model. The `rating` column is optional. Writes `predictions`.

    The `status` is 'unknown_restaurant' or 'incomplete' when there is no prediction, 'unseen_value' when a categorical
    level was not seen in training (it contributes nothing to the prediction), and 'ok' otherwise.
    """
    return JobOutput(spark, output_dir, "score_reviews").write(
        "predictions", _score_reviews(spark, data_dir, model_dir)
    )


def _score_reviews(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    model = LinearModel.from_table(spark.read.parquet(f"{model_dir}/model"))
    reviews = load_reviews(spark, data_dir, _REQUIRED_COLUMNS)
    rating = (
        (F.col("rating") if "rating" in reviews.columns else F.lit(None))
        .cast("double")
        .alias("rating")
    )
    catalogue = load(spark, data_dir, "restaurants").selectExpr(
        "restaurant_name", "cuisine", "true AS is_listed"
    )
    enriched_reviews = skewed_join(
        reviews.select(*_REQUIRED_COLUMNS, rating),
        catalogue,
        "restaurant_name",
        how="left",
    )
    levels = model.encoding.levels
    status = (
        F.when(F.col("is_listed").isNull(), "unknown_restaurant")
        .when(~all_not_null([*model.encoding.numbers, *levels]), "incomplete")
        .when(
            reduce(
                and_,
                (
                    F.col(name).isin(list(known_levels))
                    for name, known_levels in levels.items()
                ),
            ),
            "ok",
        )
        .otherwise("unseen_value")
    )
    prediction = F.when(
        F.col("status").isin("ok", "unseen_value"), model.prediction()
    ).alias("prediction")
    return enriched_reviews.withColumn("status", status).select(
        "review_id", "status", "rating", prediction
    )
