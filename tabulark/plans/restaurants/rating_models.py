"""Linear models that predict a review's rating from reviewer demographics, cuisine and review text."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.columns import RANKING_DECIMALS, all_not_null
from tabulark.functions.splits import is_held_out, cross_validation_fold
from tabulark.jobs import job
from tabulark.models.holdout import Holdout, fit_and_test
from tabulark.models.inference import FIT_SCHEMA, fit_statistics, regression_summary
from tabulark.models.lasso import lasso, search_penalty
from tabulark.models.linear import (
    INTERCEPT,
    least_squares,
    least_squares_per_group,
    zero_negligible_coefficients,
)
from tabulark.models.moments import Moments, moments_by_part
from tabulark.operators.embeddings import TextEncoder
from tabulark.operators.encoding import Encoding
from tabulark.operators.joins import skewed_join
from tabulark.plans.restaurants.catalogue import resolve_text_encoder
from tabulark.plans.restaurants.ingest import (
    PERSON_CATEGORICAL_COLUMNS,
    PERSON_NUMERIC_COLUMNS,
    load_reviews,
)
from tabulark.runtime import checkpoint, run_concurrently, create_local_df
from tabulark.sources.tables import JobOutput, load

RATING_CATEGORICAL_COLUMNS = ("cuisine", *PERSON_CATEGORICAL_COLUMNS)
COFFEE = "Coffee"


def rated_visits(
    spark: SparkSession,
    data_dir: str,
    predictors: Sequence[str] = (*PERSON_NUMERIC_COLUMNS, *RATING_CATEGORICAL_COLUMNS),
    cuisine: str | None = None,
) -> DataFrame:
    """Load reviews of catalogued restaurants that have a rating and all predictors, optionally filtered by cuisine."""
    restaurants = load(spark, data_dir, "restaurants")
    if cuisine is not None:
        restaurants = restaurants.where(F.col("cuisine") == cuisine)
    reviews = skewed_join(load_reviews(spark, data_dir), restaurants, "restaurant_name")
    return checkpoint(
        reviews.where(all_not_null(["rating", *predictors])).select(
            "review_id", "rating", *predictors
        )
    )


@job
def rating_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the ratings of held-out reviews from reviewer demographics and cuisine.

    Writes `model`, which can be loaded with `LinearModel.from_table` to score new reviews.
    """
    reviews = rated_visits(spark, data_dir)
    model, predictions = fit_and_test(
        reviews,
        "review_id",
        Encoding.fit(reviews, PERSON_NUMERIC_COLUMNS, RATING_CATEGORICAL_COLUMNS),
        "rating",
    )
    if model:
        JobOutput(spark, output_dir, "rating_regression").write(
            "model", model.to_table(spark)
        )
    return predictions.select("review_id", "rating", "prediction", "test_mse")


@job
def rating_ols_summary(
    spark: SparkSession,
    data_dir: str,
    numbers: Sequence[str] = PERSON_NUMERIC_COLUMNS,
    categories: Sequence[str] = RATING_CATEGORICAL_COLUMNS,
    cuisine: str | None = None,
) -> DataFrame:
    """Report the rating model's coefficients, their significance and goodness of fit.

    The first level of each categorical feature is the reference level.
    """
    reviews = rated_visits(spark, data_dir, [*numbers, *categories], cuisine)
    encoding = Encoding.fit(reviews, numbers, categories).without_first_levels()
    moments = moments_by_part(reviews, encoding.vector(), "rating", F.lit(0)).get(0)
    return regression_summary(spark, moments, encoding.names)


@job
def coffee_ols_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the OLS summary of coffee ratings regressed on birth year, weight, height, children and student status."""
    return rating_ols_summary(
        spark, data_dir, categories=("has_children", "student"), cuisine=COFFEE
    )


@job
def rating_coefficient_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the rating model's OLS and cross-validated lasso coefficients.

    Writes both models' `test_errors` and the `removed_terms` that the lasso sets to zero.
    """
    reviews = rated_visits(spark, data_dir)
    encoding = Encoding.fit(
        reviews.where(~is_held_out("review_id")),
        PERSON_NUMERIC_COLUMNS,
        RATING_CATEGORICAL_COLUMNS,
    )
    holdout = Holdout.measure(reviews, "review_id", encoding.vector(), "rating")
    rows, test_errors = [], []
    if holdout.train:
        alpha = search_penalty(holdout.folds).best_alpha
        ols_coefficients = least_squares(holdout.train)
        lasso_coefficients = lasso(holdout.train, alpha)
        rows = [
            (*term, alpha)
            for term in zip(
                encoding.names, ols_coefficients[1:], lasso_coefficients[1:]
            )
        ]
        test_errors = [
            ("ols", holdout.test_mse(ols_coefficients)),
            ("lasso", holdout.test_mse(lasso_coefficients)),
        ]
    report = create_local_df(
        spark,
        rows,
        "term string, ols_coefficient double, lasso_coefficient double, alpha double",
    )
    tables = {
        "test_errors": create_local_df(
            spark, test_errors, "model_name string, test_mse double"
        ),
        "removed_terms": report.where("lasso_coefficient = 0").select("term"),
    }
    JobOutput(spark, output_dir, "rating_coefficient_report").write_all(tables)
    return report


@job
def review_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Embed each review's text using the word vectors or a custom `encoder`. Writes `embeddings`."""
    embeddings = _embed_reviews(
        load(spark, data_dir, "reviews"), resolve_text_encoder(spark, data_dir, encoder)
    )
    return JobOutput(spark, output_dir, "review_embeddings").write(
        "embeddings", embeddings
    )


@job
def rating_text_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Measure the predictive value of review text by comparing models on demographics and cuisine, text, and both.

    Writes `fit_statistics`: R squared, AIC and BIC of each model fitted on all its rows.
    """
    rated_reviews = load(spark, data_dir, "reviews").where("rating IS NOT NULL")
    embed = partial(
        checkpoint,
        _embed_reviews(rated_reviews, resolve_text_encoder(spark, data_dir, encoder)),
    )
    embeddings, complete_reviews = run_concurrently(
        spark, [embed, partial(rated_visits, spark, data_dir)]
    )
    profile_features = Encoding.fit(
        complete_reviews, PERSON_NUMERIC_COLUMNS, RATING_CATEGORICAL_COLUMNS
    ).vector()
    # Force a sort-merge join: Spark estimates an array's size as one element and would broadcast millions of embeddings.
    text_features = F.col("embedding")
    embeddings = embeddings.hint("merge")
    model_inputs = {
        "profile": (complete_reviews, profile_features),
        "text": (rated_reviews.join(embeddings, "review_id"), text_features),
        "both": (
            complete_reviews.join(embeddings, "review_id"),
            F.concat(profile_features, text_features),
        ),
    }
    tasks = (
        partial(Holdout.measure, df, "review_id", features, "rating")
        for df, features in model_inputs.values()
    )
    holdouts = dict(zip(model_inputs, run_concurrently(spark, tasks)))
    fit_rows = (
        (name, *fit_statistics(holdout.everything))
        for name, holdout in holdouts.items()
        if any(holdout.sizes)
    )
    output = JobOutput(spark, output_dir, "rating_text_regression")
    output.write(
        "fit_statistics",
        create_local_df(spark, fit_rows, f"model_name string, {FIT_SCHEMA}"),
    )
    rows = (
        (
            name,
            *holdout.sizes,
            holdout.test_mse(least_squares(holdout.train)) if holdout.train else None,
        )
        for name, holdout in holdouts.items()
    )
    return create_local_df(
        spark, rows, "model_name string, n_train bigint, n_test bigint, test_mse double"
    )


@job
def cuisine_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate demographic rating model for every cuisine."""
    reviews = rated_visits(spark, data_dir)
    return least_squares_per_group(
        reviews,
        "cuisine",
        Encoding.fit(reviews, PERSON_NUMERIC_COLUMNS, PERSON_CATEGORICAL_COLUMNS),
        "rating",
    )


@job
def coffee_feature_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuisine: str = COFFEE,
) -> DataFrame:
    """Select the coffee rating model's features with at least the mean coefficient magnitude, and refit on them.

    Writes the refitted model's regression summary as `refit_summary`.
    """
    feature_names, folds = _cuisine_folds(spark, data_dir, cuisine)
    rows, selected_moments, selected_indices = [], None, []
    if moments := Moments.total(folds.values()):
        slopes = zero_negligible_coefficients(least_squares(moments)[1:])
        selected_indices = np.flatnonzero(
            np.abs(slopes).round(RANKING_DECIMALS)
            >= np.abs(slopes).mean().round(RANKING_DECIMALS)
        )
        selected_moments = moments.select(selected_indices)
        refit_slopes = dict(
            zip(
                selected_indices,
                zero_negligible_coefficients(least_squares(selected_moments)[1:]),
            )
        )
        rows = [
            (name, slopes[i], i in refit_slopes, refit_slopes.get(i))
            for i, name in enumerate(feature_names)
        ]
    summary = regression_summary(
        spark, selected_moments, [feature_names[i] for i in selected_indices]
    )
    JobOutput(spark, output_dir, "coffee_feature_selection").write(
        "refit_summary", summary
    )
    return create_local_df(
        spark,
        rows,
        "term string, coefficient double, is_selected boolean, refit_coefficient double",
    )


@job
def coffee_l1_fit(
    spark: SparkSession, data_dir: str, cuisine: str = COFFEE
) -> DataFrame:
    """Fit a lasso model of coffee ratings with a cross-validated penalty. The intercept is also penalised."""
    feature_names, folds = _cuisine_folds(spark, data_dir, cuisine)
    rows = []
    if moments := Moments.total(folds.values()):
        alpha = search_penalty(folds).best_alpha
        coefficients = lasso(moments, alpha, penalize_intercept=True)
        objective = moments.mse(coefficients) / 2 + alpha * np.abs(coefficients).sum()
        rows = [
            (name, value, alpha, objective)
            for name, value in zip([INTERCEPT, *feature_names], coefficients)
        ]
    return create_local_df(
        spark, rows, "term string, coefficient double, alpha double, objective double"
    )


def _embed_reviews(reviews: DataFrame, encoder: TextEncoder) -> DataFrame:
    texts = reviews.where("review_text IS NOT NULL").selectExpr(
        "review_id AS id", "review_text AS text"
    )
    return encoder(texts).withColumnRenamed("id", "review_id")


def _cuisine_folds(
    spark: SparkSession, data_dir: str, cuisine: str
) -> tuple[list[str], dict[int, Moments]]:
    reviews = rated_visits(spark, data_dir, cuisine=cuisine)
    encoding = Encoding.fit(reviews, PERSON_NUMERIC_COLUMNS, PERSON_CATEGORICAL_COLUMNS)
    return encoding.names, moments_by_part(
        reviews, encoding.vector(), "rating", cross_validation_fold("review_id")
    )
