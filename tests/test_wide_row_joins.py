"""Test that tables with array columns are not broadcast based on size estimates, which count an array as one value."""

import pytest
from tabulark.operators.neighbors.common import filter_by_ids
from tabulark.operators.neighbors.token_sets import nearest_sets
from tabulark.operators.tiles import TileSize
from tabulark.plans.restaurants import report as study
from tabulark.plans.restaurants.rating_models import rating_text_regression
from tabulark.plans.restaurants.report import _rating_models
from tabulark.runtime import measured_broadcasts
from tests.support import get_broadcast_columns, rows


@pytest.fixture
def reviews_dir(tables) -> str:
    """Write synthetic review, restaurant and word vector tables and return their directory."""
    texts = ["bad", "good"] * 10
    reviews = [
        {"review_id": i, "rating": float(len(text)), "review_text": text}
        for i, text in enumerate(texts)
    ]
    vectors = [
        {"token": "bad", "embedding": [1.0, 0.0]},
        {"token": "good", "embedding": [0.0, 1.0]},
    ]
    return tables(
        reviews=reviews, restaurants=[{"restaurant_name": "Cafe"}], word_vectors=vectors
    )


def test_sharded_search_does_not_broadcast_token_sets(spark, checkpointed):
    token_sets_df = spark.range(60).selectExpr(
        "id", "array(string(id % 7), string(id % 11), string(id % 13)) AS tokens"
    )
    neighbors_df = nearest_sets(
        token_sets_df, 2, tile=TileSize(queries=16, candidates=32)
    )
    assert not any(
        get_broadcast_columns(df) & {"items", "mass"}
        for df in (*checkpointed, neighbors_df)
    )
    assert rows(neighbors_df) == rows(nearest_sets(token_sets_df, 2))


def test_restaurant_report_disables_estimate_based_broadcasts(
    spark, reviews_dir, monkeypatch
):
    def get_planned_broadcasts() -> set[str]:
        return get_broadcast_columns(filter_by_ids(spark.range(9), spark.range(3)))

    def stub_section(*_) -> dict:
        recorded_broadcasts.append(get_planned_broadcasts())
        return dict.fromkeys(study._COUNT_COLUMNS + study._MEAN_COLUMNS)

    recorded_broadcasts = []
    for name in ("_collaboration", "_content", "_rating_models", "_overview"):
        monkeypatch.setattr(study, name, stub_section)
    study.restaurant_report(spark, reviews_dir)
    assert recorded_broadcasts == [set()] * 4 and get_planned_broadcasts() == {"id"}


def test_broadcast_thresholds_are_restored_after_error(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "3m"})
    original_conf = spark.conf.getAll
    with pytest.raises(ValueError), measured_broadcasts(spark):
        raise ValueError
    assert spark.conf.getAll == original_conf


def test_broadcast_thresholds_are_restored_only_after_last_overlapping_job(spark):
    session = spark.newSession()
    conf_keys = (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    )
    session.conf.set(conf_keys[0], "3m")
    (first_context := measured_broadcasts(session)).__enter__()
    with measured_broadcasts(session):
        first_context.__exit__(None, None, None)
        assert session.conf.get(conf_keys[0]) == "-1"
    assert [session.conf.get(key, None) for key in conf_keys] == ["3m", None]
