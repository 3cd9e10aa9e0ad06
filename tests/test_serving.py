"""Test that a saved index is self-contained and matches brute-force search. Reviewers and restaurants are synthetic."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tabulark.plans.restaurants.serving import (
    REQUEST_COLUMNS,
    build_recommender_index,
    serve_recommendations,
)
from tests.support import rows

QUERY_SCHEMA = "id string, vector array<double>, besides int"
DEFAULT_DEMOGRAPHICS = {
    "birth_year": 1990,
    "weight_lb": 100.0,
    "height_in": 60.0,
    "marital_status": "Single",
    "has_children": "No",
    "amount_spent": "Low",
    "transport_mode": "Car",
    "student": "No",
}


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Return a shuffled mix of clusters, grid points with tied distances, duplicates (1/3 of rows) and an outlier."""
    rng = np.random.default_rng(0)
    clusters = rng.normal(size=(1_600, 3)) + 30 * rng.normal(size=(20, 3)).repeat(
        80, axis=0
    )
    parts = clusters, rng.integers(5, size=(400, 3)), np.ones((1_000, 3)), [[1e4, 0, 0]]
    return rng.permutation(np.vstack(parts))


def test_serves_new_users_from_latest_index_only(spark, tables, tmp_path):
    def make_review(review_id: int, name: str, weight: float, **overrides) -> dict:
        return (
            DEFAULT_DEMOGRAPHICS
            | {"review_id": review_id, "reviewer_name": name, "weight_lb": weight}
            | overrides
        )

    def make_restaurant(name: str, latitude: float | None) -> dict:
        return {
            "restaurant_name": name,
            "latitude": latitude,
            "longitude": 0.0,
            "average_cost": 10.0,
        }

    index_dir = f"{tmp_path}/index"
    build_recommender_index(
        spark,
        tables(
            reviews=[make_review(1, "Old", 1.0)],
            restaurants=[make_restaurant("Old", 0.0)],
        ),
        index_dir,
    )
    reviews = [
        make_review(1, "Ann", 100.0, restaurant_name="B", rating=5.0),
        make_review(2, "Bo", 200.0, marital_status="Wed"),
    ]
    restaurants = [
        make_restaurant("A", 0.0),
        make_restaurant("B", 3.0),
        make_restaurant("C", -3.0),
        make_restaurant("D", 9.0),
        make_restaurant("Lost", None),
    ]
    build_recommender_index(
        spark, tables(reviews=reviews, restaurants=restaurants), index_dir
    )
    tables(reviews=[], restaurants=[])
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(index_dir).rglob("*")
    }

    requests = [
        DEFAULT_DEMOGRAPHICS
        | {
            "request_id": 1,
            "reviewer_name": "Ann",
            "restaurant_name": "A",
            "marital_status": "SIngle",
        },
        DEFAULT_DEMOGRAPHICS
        | {
            "request_id": 2,
            "restaurant_name": "Lost",
            "marital_status": "?",
            "height_in": 99,
            "student": "Yes",
        },
        DEFAULT_DEMOGRAPHICS
        | {
            "request_id": 3,
            "reviewer_name": "Ann",
            "restaurant_name": "Old",
            "student": None,
        },
    ]
    pd.DataFrame(requests)[list(REQUEST_COLUMNS)].to_csv(
        tmp_path / "requests.csv", index=False
    )
    assert rows(
        serve_recommendations(
            spark, f"{tmp_path}/requests.csv", index_dir, f"{tmp_path}/out", k=2
        )
    ) == [
        (1, "content", 1, "B", 3.0),
        (1, "content", 2, "C", 3.0),
        (1, "demographic", 1, None, round(12**0.5, 9)),
        (2, "content", 0, None, None),
        (2, "demographic", 1, "B", 2.0),
        (2, "demographic", 2, None, round(8**0.5, 9)),
        (3, "content", 0, None, None),
        (3, "demographic", 0, None, None),
    ]
    assert {
        path: path.stat().st_mtime_ns for path in Path(index_dir).rglob("*")
    } == original_mtimes

    build_recommender_index(spark, f"{tmp_path}/data", index_dir)
    assert (
        rows(
            serve_recommendations(spark, f"{tmp_path}/requests.csv", index_dir),
            "rank_no",
        )
        == [(0,)] * 6
    )
