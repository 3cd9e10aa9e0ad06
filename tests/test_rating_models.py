import math

import numpy as np
import pandas as pd
import pytest

from tabulark.models.inference import two_sided_p_value
from tabulark.models.linear import LinearModel
from tabulark.operators.embeddings import sentence_model_encoder, word_vector_encoder
from tabulark.plans.restaurants import rating_models, rating_scoring
from tabulark.plans.restaurants.ingest import (
    PERSON_CATEGORICAL_COLUMNS,
    PERSON_NUMERIC_COLUMNS,
)
from tabulark.plans.restaurants.rating_models import RATING_CATEGORICAL_COLUMNS
from tabulark.runtime import create_local_df
from tests.brute_force import (
    one_hot_encode,
    lasso_path,
    cross_validate_lasso,
    fit_least_squares,
    mse,
    predict,
)
from tests.support import frame, read_table, rows, split_hashes


@pytest.fixture(scope="module")
def visits(data_dir) -> pd.DataFrame:
    joined = read_table(data_dir, "reviews").merge(
        read_table(data_dir, "restaurants"), on="restaurant_name"
    )
    complete = joined.dropna(
        subset=["rating", *PERSON_NUMERIC_COLUMNS, *RATING_CATEGORICAL_COLUMNS]
    )
    return complete.replace({"marital_status": {"SIngle": "Single"}}).sort_values(
        "review_id", ignore_index=True
    )


def test_holdout_and_saved_model_predictions_match_reference(
    spark, data_dir, visits, out
):
    x = one_hot_encode(visits, PERSON_NUMERIC_COLUMNS, RATING_CATEGORICAL_COLUMNS)
    is_test = split_hashes(visits.review_id) % 5 == 0
    expected = predict(fit_least_squares(x[~is_test], visits.rating[~is_test]), x)
    result = frame(rating_models.rating_regression(spark, data_dir, out), "review_id")
    assert result.review_id.tolist() == visits.review_id[is_test].tolist()
    np.testing.assert_allclose(result.prediction, expected[is_test], rtol=1e-10)
    np.testing.assert_allclose(
        result.test_mse, mse(result.prediction, result.rating), rtol=1e-10
    )
    model = LinearModel.from_table(spark.read.parquet(f"{out}/model"))
    rescored_df = rating_models.rated_visits(spark, data_dir).withColumn(
        "prediction", model.prediction()
    )
    np.testing.assert_allclose(
        frame(rescored_df, "review_id").prediction, expected, rtol=1e-10
    )


def test_ols_summary_reports_standard_errors_and_information_criteria(
    spark, data_dir, visits
):
    x = pd.get_dummies(
        visits[[*PERSON_NUMERIC_COLUMNS, *RATING_CATEGORICAL_COLUMNS]],
        prefix_sep="=",
        drop_first=True,
    ).astype(float)
    x.insert(0, "const", 1.0)
    (n, p), x_pinv = x.shape, np.linalg.pinv(x)
    rss = n * mse(x @ (x_pinv @ visits.rating), visits.rating)
    result = frame(rating_models.rating_ols_summary(spark, data_dir))
    assert result.term.tolist() == x.columns.tolist()
    np.testing.assert_allclose(result.coefficient, x_pinv @ visits.rating, rtol=1e-7)
    np.testing.assert_allclose(
        result.std_error, np.sqrt(rss / (n - p) * (x_pinv**2).sum(axis=1)), rtol=1e-7
    )
    np.testing.assert_allclose(
        result.r_squared, 1 - rss / (n * visits.rating.var(ddof=0))
    )
    np.testing.assert_allclose(
        result.aic, n * math.log(2 * math.pi * rss / n) + n + 2 * p
    )
    np.testing.assert_allclose(result.bic - result.aic, p * (math.log(n) - 2))


def test_ols_summary_supports_custom_predictors_and_cuisine_filter(
    spark, data_dir, visits
):
    result = frame(rating_models.coffee_ols_summary(spark, data_dir))
    assert result.term.tolist() == [
        "const",
        *PERSON_NUMERIC_COLUMNS,
        "has_children=Yes",
        "student=Yes",
    ]
    assert (visits.cuisine == "Coffee").sum() <= result.n_rows[0] < len(visits)


def make_coffee_review(review_id: int, **overrides) -> dict:
    demographics = dict.fromkeys(PERSON_CATEGORICAL_COLUMNS, "same") | {
        "birth_year": 1990,
        "weight_lb": 150.0,
        "height_in": 70.0,
    }
    return {
        "review_id": review_id,
        "restaurant_name": "Cup",
        "rating": float(review_id % 5 + 1),
        **demographics,
        **overrides,
    }


def test_saved_model_scores_reviews_and_reports_scoring_status(
    spark, tables, tmp_path, out
):
    is_test = split_hashes(range(40)) % 5 == 0
    (
        low_weight_id,
        high_weight_id,
        unrated_id,
        unmatched_id,
        null_name_id,
        incomplete_id,
        *_,
    ), (holdout_id, unseen_value_id, *_) = map(np.flatnonzero, (~is_test, is_test))
    # The two training rows determine the regression line: a rating of 1 at 100 lb, plus one star per 20 lb.
    cases = {
        low_weight_id: ({"weight_lb": 100.0, "rating": 1.0}, ("ok", True, 1.0, 1.0)),
        high_weight_id: ({"weight_lb": 180.0, "rating": 5.0}, ("ok", True, 5.0, 5.0)),
        unrated_id: ({"weight_lb": 300.0, "rating": None}, ("ok", False, None, 11.0)),
        holdout_id: ({"rating": 1.0}, ("ok", False, 1.0, 3.5)),
        unseen_value_id: (
            {"rating": 1.0, "student": "other"},
            ("unseen_value", False, 1.0, 3.5),
        ),
        incomplete_id: (
            {"rating": 1.0, "student": None},
            ("incomplete", False, 1.0, None),
        ),
        unmatched_id: (
            {"rating": 1.0, "restaurant_name": "cup", "student": None},
            ("unknown_restaurant", False, 1.0, None),
        ),
        null_name_id: (
            {"rating": 1.0, "restaurant_name": None},
            ("unknown_restaurant", False, 1.0, None),
        ),
    }
    reviews = [
        make_coffee_review(int(review_id), **overrides)
        for review_id, (overrides, _) in cases.items()
    ]
    input_dir = tables(
        reviews=reviews, restaurants=[{"restaurant_name": "Cup", "cuisine": "Coffee"}]
    )
    result_df = rating_scoring.rating_model_scoring(spark, input_dir, out)
    assert rows(result_df) == [
        pytest.approx((review_id, *cases[review_id][1])) for review_id in sorted(cases)
    ]
    read_table(input_dir, "reviews").drop(columns="rating").to_parquet(
        tmp_path / "reviews.parquet"
    )
    read_table(input_dir, "restaurants").to_parquet(tmp_path / "restaurants.parquet")
    rescored_df = rating_scoring.score_reviews(spark, str(tmp_path), out)
    assert rows(rescored_df.drop("rating")) == rows(
        result_df, "review_id", "status", "prediction"
    )


def test_ols_summary_drops_collinear_terms_and_requires_residual_degrees_of_freedom(
    spark, tables
):
    reviews = [
        make_coffee_review(i, weight_lb=100.0 + i * i, height_in=50.0 + i * i / 2)
        for i in range(8)
    ]
    input_dir = tables(
        reviews=reviews, restaurants=[{"restaurant_name": "Cup", "cuisine": "Coffee"}]
    )
    assert rows(rating_models.rating_ols_summary(spark, input_dir), "term") == [
        ("const",),
        ("weight_lb",),
    ]
    assert (
        rating_models.rating_ols_summary(spark, tables(reviews=reviews[:2])).count()
        == 0
    )


def test_single_review_fits_intercept_only_model(spark, tables):
    input_dir = tables(
        reviews=[make_coffee_review(3)],
        restaurants=[{"restaurant_name": "Cup", "cuisine": "Coffee"}],
    )
    coefs = dict(
        rows(rating_models.cuisine_regressions(spark, input_dir), "term", "coefficient")
    )
    assert coefs.pop("const") == 4.0
    assert list(coefs.values()) == [0.0] * 8


@pytest.mark.parametrize("t", [0.0, 0.3, -2.0, 40.0])
def test_p_values_match_closed_forms(t):
    assert two_sided_p_value(t, 1) == pytest.approx(
        1 - 2 / math.pi * math.atan(abs(t)), rel=1e-11
    )
    assert two_sided_p_value(t, 2) == pytest.approx(
        1 - abs(t) / math.sqrt(2 + t * t), rel=1e-11
    )
    assert two_sided_p_value(t / 8, 10**13) == pytest.approx(
        math.erfc(abs(t / 8) / math.sqrt(2)), rel=1e-9
    )


def test_p_values_match_t_table_and_are_zero_when_negligible():
    assert two_sided_p_value(2.042272456, 30) == pytest.approx(0.05, rel=1e-8)
    assert two_sided_p_value(6.5, 1_000) == 0


def test_lasso_report_minimizes_cross_validated_loss(spark, data_dir, visits, out):
    train = visits[split_hashes(visits.review_id) % 5 != 0]
    x = one_hot_encode(train, PERSON_NUMERIC_COLUMNS, RATING_CATEGORICAL_COLUMNS)
    alphas, cv_errors = cross_validate_lasso(
        x, train.rating, split_hashes(train.review_id) // 5 % 5
    )
    result = frame(rating_models.rating_coefficient_report(spark, data_dir, out))
    alpha = result.alpha[0]

    def compute_loss(coefs) -> float:
        return (
            np.var(train.rating - x.to_numpy() @ coefs) / 2
            + alpha * np.abs(coefs).sum()
        )

    assert result.term.tolist() == x.columns.tolist()
    assert alpha == pytest.approx(alphas[cv_errors.argmin()])
    assert compute_loss(result.lasso_coefficient) == pytest.approx(
        compute_loss(lasso_path(x, train.rating, [alpha])[0, 1:]), rel=1e-10
    )
    np.testing.assert_allclose(
        result.ols_coefficient, fit_least_squares(x, train.rating)[1:], atol=1e-10
    )
    assert rows(spark.read.parquet(f"{out}/removed_terms")) == sorted(
        zip(result.term[result.lasso_coefficient == 0])
    )
    assert rows(spark.read.parquet(f"{out}/test_errors"), "model_name") == [
        ("lasso",),
        ("ols",),
    ]


def test_fits_separate_regression_per_cuisine(spark, data_dir, visits):
    result = frame(rating_models.cuisine_regressions(spark, data_dir))
    assert set(result.cuisine) == set(visits.cuisine)
    for cuisine, cuisine_visits in visits.groupby("cuisine"):
        x = one_hot_encode(
            cuisine_visits, PERSON_NUMERIC_COLUMNS, PERSON_CATEGORICAL_COLUMNS
        )
        fit = result[result.cuisine == cuisine]
        assert fit.term.tolist() == ["const", *x.columns]
        assert set(fit.n_rows) == {len(cuisine_visits)}
        np.testing.assert_allclose(
            fit.coefficient,
            fit_least_squares(x, cuisine_visits.rating),
            rtol=1e-8,
            atol=1e-9,
        )


def test_feature_selection_keeps_coefficients_of_at_least_mean_magnitude(
    spark, data_dir, visits, out
):
    coffee_visits = visits[visits.cuisine == "Coffee"]
    x = one_hot_encode(
        coffee_visits, PERSON_NUMERIC_COLUMNS, PERSON_CATEGORICAL_COLUMNS
    )
    abs_coefs = np.abs(fit_least_squares(x, coffee_visits.rating)[1:])
    result = frame(rating_models.coffee_feature_selection(spark, data_dir, out))
    is_selected = abs_coefs >= abs_coefs.mean()
    assert (
        result.is_selected.tolist()
        == is_selected.tolist()
        == result.refit_coefficient.notna().tolist()
    )
    refit_coefs = fit_least_squares(x.loc[:, is_selected], coffee_visits.rating)
    np.testing.assert_allclose(
        result.refit_coefficient[is_selected], refit_coefs[1:], atol=1e-9
    )
    assert frame(spark.read.parquet(f"{out}/refit_summary")).p_value.between(0, 1).all()


def test_l1_fit_with_penalized_intercept_satisfies_kkt_conditions(
    spark, data_dir, visits
):
    coffee_visits = visits[visits.cuisine == "Coffee"]
    x = one_hot_encode(
        coffee_visits, PERSON_NUMERIC_COLUMNS, PERSON_CATEGORICAL_COLUMNS
    )
    alphas, cv_errors = cross_validate_lasso(
        x, coffee_visits.rating, split_hashes(coffee_visits.review_id) % 5
    )
    result = frame(rating_models.coffee_l1_fit(spark, data_dir))
    alpha = result.alpha[0]
    coefs = result.coefficient.to_numpy()
    residuals = coffee_visits.rating.to_numpy() - predict(coefs, x)
    neg_gradient = np.r_[residuals.mean(), residuals @ x.to_numpy() / len(x)]
    assert alpha == pytest.approx(alphas[cv_errors.argmin()])
    assert result.objective[0] == pytest.approx(
        np.mean(residuals**2) / 2 + alpha * np.abs(coefs).sum()
    )
    assert np.abs(neg_gradient).max() <= alpha * (1 + 1e-7)
    np.testing.assert_allclose(
        neg_gradient[coefs != 0], alpha * np.sign(coefs[coefs != 0]), rtol=1e-7
    )


def test_text_regression_evaluates_each_model_on_its_own_test_set(
    spark, data_dir, visits, out
):
    embeddings = frame(rating_models.review_embeddings(spark, data_dir))
    text_reviews = (
        read_table(data_dir, "reviews")
        .dropna(subset="rating")
        .merge(embeddings, on="review_id")
    )
    combined = visits.merge(embeddings, on="review_id")
    model_inputs = {
        "profile": (
            visits,
            one_hot_encode(visits, PERSON_NUMERIC_COLUMNS, RATING_CATEGORICAL_COLUMNS),
        ),
        "text": (text_reviews, np.stack(text_reviews.embedding)),
        "both": (
            combined,
            np.hstack(
                [
                    one_hot_encode(
                        combined, PERSON_NUMERIC_COLUMNS, RATING_CATEGORICAL_COLUMNS
                    ),
                    np.stack(combined.embedding),
                ]
            ),
        ),
    }
    result = {
        name: metrics
        for name, *metrics in rows(
            rating_models.rating_text_regression(spark, data_dir, out)
        )
    }
    for name, (table, x) in model_inputs.items():
        is_test = split_hashes(table.review_id) % 5 == 0
        test_mse = mse(
            predict(fit_least_squares(x[~is_test], table.rating[~is_test]), x[is_test]),
            table.rating[is_test],
        )
        assert result[name] == [
            sum(~is_test),
            sum(is_test),
            pytest.approx(test_mse, rel=1e-9),
        ]
    fit_stats = frame(spark.read.parquet(f"{out}/fit_statistics")).set_index(
        "model_name"
    )
    assert fit_stats.n_rows.to_dict() == {
        name: len(table) for name, (table, _) in model_inputs.items()
    }


def test_embeddings_are_unchanged_when_vocabulary_exceeds_broadcast_limit(spark):
    vectors_df = create_local_df(
        spark,
        [("a", [3.0, 0.0]), ("b", [0.0, 2.0])],
        "token string, embedding array<float>",
    )
    texts_df = create_local_df(
        spark,
        enumerate(["B a, b?", "unknown", "", "a " * 5_000]),
        "id int, text string",
    )
    expected = [(0, 3, [0.6, 0.8]), (1, 0, [0, 0]), (2, 0, [0, 0]), (3, 5_000, [1, 0])]
    assert rows(word_vector_encoder(vectors_df)(texts_df)) == expected
    assert (
        rows(word_vector_encoder(vectors_df, max_shared_words=1)(texts_df)) == expected
    )


def test_review_embeddings_supports_custom_encoder(spark, tables):
    input_dir = tables(
        reviews=[
            {"review_id": i, "review_text": text}
            for i, text in enumerate(["abc", "", None, "a a"])
        ]
    )

    def load_model():
        return lambda texts: [[len(text), text.count("a")] for text in texts]

    embeddings_df = rating_models.review_embeddings(
        spark, input_dir, encoder=sentence_model_encoder(load_model, 2)
    )
    assert rows(embeddings_df) == [(0, [3, 1]), (1, [0, 0]), (3, [3, 2])]
