"""Restaurant tests with hand-computed expected values. All reviewers, restaurants and texts are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from tabulark.functions.text import tokens
from tabulark.operators.recommending import (
    favourites,
    hit_rates,
    get_non_favourite_items,
)
from tabulark.plans.restaurants import catalogue, content, ingest, people, popularity
from tabulark.runtime import create_local_df
from tests.support import rows


def reviews(*records: tuple) -> list[dict]:
    columns = ("review_id", "reviewer_name", "restaurant_name", "rating")
    return [
        dict(zip(columns, (review_id, *record)))
        for review_id, record in enumerate(records)
    ]


def make_restaurants(**descriptions: str | None) -> list[dict]:
    return [
        {"restaurant_name": name, "brief_description": text}
        for name, text in descriptions.items()
    ]


def test_tokenizer_extracts_unicode_alphanumeric_tokens(spark):
    (words,) = spark.range(1).select(tokens(F.lit("Café x_1 ½—寿司🍜 it's"))).first()
    assert words == ["café", "x_1", "½", "寿司", "it", "s"]


def test_review_ingest_maps_csv_headers_to_schema(spark, tmp_path, out):
    (tmp_path / "restaurants.csv").write_text(
        "Restaurant Name,Cuisine,Latitude,Longitude,Average Cost,Open After 8pm?,Brief Description\nCup,Coffee,,,,,\n"
    )
    (tmp_path / "reviews.csv").write_bytes(
        b"Review Id,Reviewer Name,Restaurant Name,Rating,Review Text,Date of Review,Birth Year,Marital Status,"
        b"Has Children?,Vegetarian?,Weight (lb),Height (in),Average Amount Spent,Preferred Mode of Transport,"
        b"Student?\r\n"
        b'1,Ann ,Cup,5," a,""b"" \\\nN/A",1/2/2023,1990,SIngle,No,Yes,120,60,Low,Car,No\r\n'
        b'2,Bo,cup,,"",junk,,N/A,,,,,,,Yes\r\n'
    )
    first, second = rows(ingest.review_ingest(spark, str(tmp_path), out))
    assert first[:10] == (
        1,
        "Ann 1990",
        "Ann ",
        "Cup",
        "Coffee",
        5.0,
        ' a,"b" \\\nN/A',
        "1/2/2023",
        1990,
        "Single",
    )
    assert second == (
        2,
        None,
        "Bo",
        "cup",
        None,
        None,
        None,
        "junk",
        None,
        "N/A",
        None,
        None,
        None,
        None,
        None,
        "Yes",
    )
    assert spark.read.parquet(f"{out}/restaurants").count() == 1


def test_shrinkage_only_adjusts_restaurants_with_few_ratings(spark, tables, out):
    ratings = [
        ("A", 5.0),
        *[("B", 3.0)] * 3,
        *[("C", 4.0)] * 4,
        ("D", None),
        (None, 1.0),
    ]
    input_dir = tables(
        reviews=reviews(*(("Ann", *rating) for rating in ratings)),
        restaurants=[{"restaurant_name": name, "cuisine": "Thai"} for name in "ACE"],
    )
    expected = [("A", 1, 5, 4.5, -0.5), ("B", 3, 3, 3, 0), ("C", 4, 4, 4, 0)]
    assert rows(popularity.shrinkage_scores(spark, input_dir)) == expected
    assert rows(
        popularity.shrinkage_top_movers(spark, input_dir),
        "direction",
        "restaurant_name",
    ) == [("down", "A")]
    scores_df = popularity.restaurant_scores(spark, input_dir, out)
    assert rows(scores_df, "restaurant_name", "in_catalogue", "n_ratings")[3:] == [
        ("D", False, 0),
        ("E", True, None),
    ]
    assert rows(spark.read.parquet(f"{out}/score_summary")) == [
        ("mean_rating", 3, 4, 4),
        ("n_ratings", 4, 2, 2),
    ]
    changes_df = popularity.score_histograms(spark, input_dir).where(
        "series = 'score_change'"
    )
    assert rows(changes_df, "bin_no", "n_values") == [(0, 1), (2, 2)]


def test_tfidf_is_unsmoothed_and_zero_for_unseen_keywords(spark, tables):
    input_dir = tables(restaurants=make_restaurants(One="a A b", Two="b c"))
    assert rows(catalogue.tfidf_matrix(spark, input_dir, n_terms=2)) == [
        ("One", "a", 2, pytest.approx(2 / 3 * math.log(2))),
        ("One", "b", 1, 0.0),
        ("Two", "b", 1, 0.0),
    ]
    unseen_df = catalogue.keyword_tfidf(spark, input_dir, ["Zzz"])
    assert rows(unseen_df) == [
        ("Zzz", "One", 0, 3, 0, True),
        ("Zzz", "Two", 0, 2, 0, False),
    ]


def test_jaccard_matches_empty_token_sets_and_skips_uncatalogued_favourites(
    spark, tables
):
    input_dir = tables(
        restaurants=make_restaurants(Blank="", Bread="bread", Emoji="🍜", Null=None),
        reviews=reviews(
            ("Ann", "Bread", 3.0),
            ("Ann", "Null", 5.0),
            ("Ann", "Blank", 5.0),
            ("Bo", "Unlisted", 5.0),
        ),
    )
    expected = [
        ("Ann", 1, "Null", "Blank", 0.0),
        ("Ann", 2, "Null", "Emoji", 0.0),
        ("Ann", 3, "Null", "Bread", 1.0),
    ]
    assert rows(content.jaccard_recommend(spark, input_dir)) == expected
    assert catalogue.similar_description_pairs(spark, input_dir).count() == 0


def test_hit_rate_is_averaged_over_users_with_targets(spark):
    visits = [
        (1, "a", 5.0),
        (1, "b", 1.0),
        (1, "c", None),
        (2, "a", 4.0),
        (2, "b", 4.0),
        (3, "a", 2.0),
        (4, "b", None),
    ]
    indexed_visits = ((*visit, i) for i, visit in enumerate(visits))
    ratings_df = create_local_df(
        spark, indexed_visits, "user int, item string, rating double, order int"
    )
    recs_df = create_local_df(
        spark, [(1, "b"), (1, "b"), (2, "a"), (3, "b")], "user int, item string"
    )
    rates_df = hit_rates(
        get_non_favourite_items(ratings_df, favourites(ratings_df)),
        {"some": recs_df, "none": recs_df.limit(0)},
    )
    assert rows(rates_df) == [("none", 2, 0, 0.0), ("some", 2, 1, 0.25)]


def test_side_outputs_are_consistent_with_main_results(spark, data_dir, out):
    for job, first_feature in (
        (catalogue.restaurant_features, "latitude"),
        (people.reviewer_profiles, "birth_year"),
    ):
        n_features = len(job(spark, data_dir, out).first().features)
        feature_names = rows(spark.read.parquet(f"{out}/feature_names"))
        assert len(feature_names) == n_features and feature_names[0] == (
            0,
            first_feature,
        )
    n_others = (
        content.reviewer_favourites(spark, data_dir, out)
        .agg(F.sum("n_other_restaurants"))
        .first()[0]
    )
    assert spark.read.parquet(f"{out}/other_restaurants").count() == n_others
