"""Test the recommenders on small synthetic review and restaurant datasets with hand-computed expected results."""

import math

import pandas as pd
import pytest

from tabulark.plans.restaurants import (
    catalogue,
    collaborative,
    content,
    ingest,
    people,
    popularity,
)
from tabulark.plans.restaurants.ingest import PERSON_CATEGORICAL_COLUMNS
from tabulark.plans.restaurants.report import restaurant_report
from tabulark.plans.restaurants.requests import requested_recommendations
from tests.support import read_table, rows
from tests.test_restaurants import make_restaurants, reviews

DEFAULT_DEMOGRAPHICS = dict.fromkeys(PERSON_CATEGORICAL_COLUMNS, "same") | {
    "birth_year": 1990,
    "weight_lb": 150.0,
    "height_in": 70.0,
}


def approx_distance(distance: float):
    return pytest.approx(distance, abs=1e-9)


def located(
    name: str, latitude: float | None, longitude: float, cuisine: str | None = None
) -> dict:
    coordinates = {"latitude": latitude, "longitude": longitude}
    return {
        "restaurant_name": name,
        **coordinates,
        "average_cost": 0.0,
        "cuisine": cuisine,
    }


def make_reviews(*entries: tuple) -> list[dict]:
    """Build review records from (reviewer name, restaurant name, rating, demographic overrides) tuples."""
    return [
        review | DEFAULT_DEMOGRAPHICS | entry[3]
        for review, entry in zip(reviews(*(entry[:3] for entry in entries)), entries)
    ]


def test_shrinkage_changes_top_restaurant_per_cuisine_and_ties_break_by_name(
    spark, tables
):
    # The mean review count is 3 and the mean of restaurant means is 3.5, so c's single 5 shrinks to 4 and ties with b and B.
    ratings = [
        ("c", 5.0),
        *[("b", 4.0)] * 4,
        *[("B", 4.0)] * 4,
        *[("unlisted", 1.0)] * 3,
    ]
    restaurants = [located(name, 0.0, 0.0, "Thai") for name in "bBc"] + [
        located("unrated", 0.0, 0.0, "Greek")
    ]
    input_dir = tables(
        reviews=reviews(*(("Ann", *rating) for rating in ratings)),
        restaurants=restaurants,
    )
    expected = [("Thai", "raw", "c", 5.0, 1), ("Thai", "shrunk", "B", 4.0, 4)]
    assert rows(popularity.popularity_recommend(spark, input_dir)) == expected


def test_restaurants_are_ranked_by_cosine_and_euclidean_distance(spark, tables):
    restaurants = [
        located("Home", 3.0, 4.0),
        located("Twin", 3.0, 4.0),
        located("Far", 6.0, 8.0),
        located("Zero", 0.0, 0.0),
    ]
    input_dir = tables(
        restaurants=[
            *restaurants,
            located("Thai", 3.0, 4.0, "Thai"),
            located("Lost", None, 4.0),
        ],
        reviews=reviews(
            ("Ann", "Home", 5.0),
            ("Ann", "Far", 5.0),
            ("Bo", "Lost", 5.0),
            ("Bo", "Home", 4.0),
        ),
    )
    result_df = content.content_recommend(spark, input_dir)
    assert set(rows(result_df, "reviewer_name", "favourite")) == {("Ann", "Home")}
    assert [
        row[2:]
        for row in rows(result_df, "metric", "rank_no", "restaurant_name", "distance")
    ] == [
        *[
            ("Far", 0),
            ("Twin", 0),
            ("Thai", approx_distance(1 - 5 / math.sqrt(26))),
            ("Zero", 1),
        ],
        *[("Twin", 0), ("Thai", 1), ("Far", 5), ("Zero", 5)],
    ]


@pytest.fixture
def soups(tables) -> str:
    """Write a dataset in which every term appears in half of the descriptions, giving an IDF of ln 2."""
    return tables(
        restaurants=make_restaurants(
            Both="Soup, tea", Soup="soup SOUP", Tea="tea", Void="!"
        ),
        word_vectors=[
            {"token": "soup", "embedding": [3.0, 0.0]},
            {"token": "tea", "embedding": [0.0, 4.0]},
        ],
        reviews=reviews(
            *[
                ("Ann", "Both", 5.0),
                ("Ann", "Tea", None),
                ("Ann", "Tea", 1.0),
                ("Ann", "Unlisted", 1.0),
            ],
            *[
                ("Bo", "Unlisted", 5.0),
                ("Bo", "Soup", 1.0),
                ("Cy", "Void", 2.0),
                (None, "Tea", 5.0),
            ],
        ),
    )


def test_top_terms_ranks_by_frequency(spark, soups):
    assert rows(catalogue.top_terms(spark, soups)) == [
        ("soup", 1, 3, 2),
        ("tea", 2, 2, 2),
    ]


def test_top_terms_breaks_ties_at_cutoff_by_code_point(spark, tables):
    input_dir = tables(restaurants=make_restaurants(One="é z 9", Two=None))
    assert rows(catalogue.top_terms(spark, input_dir, n_terms=2)) == [
        ("9", 1, 1, 1),
        ("z", 2, 1, 1),
    ]


def test_tfidf_recommend_handles_ties_and_zero_vector(spark, soups):
    idf, sqrt_half = math.log(2), math.sqrt(0.5)
    actual = rows(content.tfidf_recommend(spark, soups).drop("favourite"))
    assert [row[3:] for row in actual] == [
        *[
            ("Soup", approx_distance(1 - sqrt_half)),
            ("Tea", approx_distance(1 - sqrt_half)),
            ("Void", 1),
        ],
        *[(name, approx_distance(idf * sqrt_half)) for name in ("Soup", "Tea", "Void")],
        *[("Both", 1), ("Soup", 1), ("Tea", 1)],
        *[
            ("Both", approx_distance(idf * sqrt_half)),
            ("Soup", approx_distance(idf)),
            ("Tea", approx_distance(idf)),
        ],
    ]


def test_embeddings_have_unit_or_zero_norm(spark, soups):
    assert rows(content.embedding_recommend(spark, soups)) == [
        ("Ann", 1, "Both", "Tea", approx_distance(math.sqrt(0.4))),
        ("Ann", 2, "Both", "Soup", approx_distance(math.sqrt(0.8))),
        ("Ann", 3, "Both", "Void", 1),
        *(
            ("Cy", rank, "Void", name, 1)
            for rank, name in enumerate(["Both", "Soup", "Tea"], 1)
        ),
    ]


def test_content_hit_rate_is_computed_per_method(spark, soups):
    expected = [("embedding", 2, 1, 0.25), ("jaccard", 2, 0, 0.0), ("tfidf", 2, 0, 0.0)]
    assert rows(content.hit_rate_content(spark, soups, k=1)) == expected


def test_demographics_are_counted_and_binned_per_review(spark, tables):
    overrides = [
        {"marital_status": "SIngle", "weight_lb": 100.9},
        {"marital_status": "Single", "weight_lb": 100.0},
    ]
    overrides += [
        {"marital_status": None, "weight_lb": 129.1},
        {"weight_lb": 130.0, "height_in": None},
    ]
    input_dir = tables(
        reviews=make_reviews(
            *(("Ann", None, None, override) for override in overrides)
        ),
        restaurants=make_restaurants(One=None),
    )
    counts_df = ingest.review_attribute_counts(spark, input_dir)
    assert rows(
        counts_df.where("attribute IN ('marital_status', 'weight_lb', 'cuisine')")
    ) == [
        ("marital_status", "Single", 2, 2 / 3),
        ("marital_status", "same", 1, 1 / 3),
        ("weight_lb", "100", 2, 0.5),
        ("weight_lb", "129", 1, 0.25),
        ("weight_lb", "130", 1, 0.25),
    ]
    assert rows(ingest.answer_histograms(spark, input_dir)) == [
        ("birth_year", 0, 1, 1990, 1990, 4),
        ("height_in", 0, 1, 70, 70, 3),
        ("weight_lb", 0, 3, 100, 110, 2),
        ("weight_lb", 2, 3, 120, 130, 2),
    ]


def test_name_search_matches_literal_substrings_in_complete_reviews(spark, tables):
    reviewers = [
        ("BaBara Zoë", {"student": None}),
        ("BaBara Zoë", {}),
        ("BaBara Zoë", {}),
        ("Ba", {"birth_year": 2000}),
    ]
    reviewers += [
        ("Ba", {}),
        ("ba Zoë", {}),
        ("Bart", {"weight_lb": None}),
        (None, {}),
    ]
    input_dir = tables(
        reviews=make_reviews(
            *((name, None, None, overrides) for name, overrides in reviewers)
        )
    )
    assert rows(people.reviewer_name_search(spark, input_dir)) == [
        ("Ba", "Ba", 1990, 4),
        ("Ba", "Ba", 2000, 3),
        *((query, "BaBara Zoë", 1990, 1) for query in ("Ba", "ra Z", "ë")),
    ]


def test_unrated_reviews_count_toward_min_reviews_but_add_no_matrix_entry(
    spark, tables
):
    eligible = [("Ann", "A", 5.0, {}), ("Ann", "A", 2.0, {})]
    eligible += [("Ann", "B", None, {}), ("Ann", None, 1.0, {"student": None})]
    excluded = [
        ("Ann", "A", 1.0, {"height_in": None}),
        ("Ann", "A", 1.0, {"birth_year": 2000}),
    ]
    below_threshold = [
        *[("Bo", "A", 3.0, {})] * 3,
        ("Bo", "A", 3.0, {"has_children": None}),
    ]
    input_dir = tables(reviews=make_reviews(*eligible, *excluded, *below_threshold))
    assert rows(collaborative.rating_matrix(spark, input_dir)) == [
        ("Ann", 1990, "A", 2, 3.5)
    ]


@pytest.fixture
def couple(tables) -> str:
    """Write a dataset with two frequent reviewers whose standardised body weights are -1 and 1.

    Each reviewer forms a separate cluster, and Bo has no favourite restaurant.
    """
    requests = [
        (1, "Ann", 1990),
        (2, "Ann", 1990),
        (3, "Ann", None),
        (4, "Bo", 1990),
        (5, None, 1990),
        (6, "ann", 1990),
    ]
    return tables(
        reviews=make_reviews(
            *[
                ("Ann", "Home", 5.0, {"weight_lb": 100.0}),
                ("Bo", "Home", None, {"weight_lb": 130.0}),
            ]
            * 4
        ),
        restaurants=[located("Home", 0.0, 0.0), located("Next", 3.0, 4.0)],
        requests=[
            dict(zip(["request_id", "reviewer_name", "birth_year"], request))
            for request in requests
        ],
    )


def test_requests_get_recommendations_or_are_flagged_unanswered(spark, couple, out):
    actual = {
        row[:2]: row[2:] for row in rows(requested_recommendations(spark, couple, out))
    }
    expected = dict.fromkeys(actual, (0, False, None, None))
    expected |= {
        (request_id, "content"): (1, True, "Next", 5.0) for request_id in (1, 2, 3)
    }
    expected |= {
        (request_id, "demographic"): (1, True, None, 2.0) for request_id in (1, 2)
    }
    assert actual == expected | {(4, "demographic"): (1, True, "Home", 2.0)}
    assert spark.read.parquet(f"{out}/answers").count() == 12
    score_based_df = requested_recommendations(spark, couple, methods=["scores"]).where(
        "is_answered"
    )
    assert rows(score_based_df, "request_id", "restaurant_name", "distance") == [
        (1, None, 5),
        (2, None, 5),
        (4, "Home", 5),
    ]
    with pytest.raises(ValueError, match="choose the methods"):
        requested_recommendations(spark, couple, methods=["luck"])


def test_demographic_standardization_can_be_disabled(spark, couple):
    assert (
        rows(
            collaborative.collab_demographic(spark, couple, standardize=False),
            "distance",
        )
        == [(30.0,)] * 2
    )
