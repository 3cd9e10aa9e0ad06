import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabulark.operators.ordering import number_rows, with_block_fold, with_previous
from tabulark.operators.ranking import first_per_group, top_overall, top_per_group
from tabulark.runtime import create_local_df
from tests.support import get_executed_plan, rows


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: a third share one key and timestamp, and another third are duplicates of a single row."""
    rng = random.Random(1)
    uniform_rows = [
        (rng.choice(["a", "B", "é", "", None]), rng.randrange(40), i, i / 2)
        for i in range(300)
    ]
    hot_key_rows = [("hot", 7, i, 1.0) for i in range(300, 600)]
    all_rows = (
        uniform_rows + uniform_rows[:20] + hot_key_rows + [("a", 20, 999, 5.0)] * 300
    )
    rng.shuffle(all_rows)
    return create_local_df(
        spark, all_rows, "key string, time int, id int, amount double"
    )


@pytest.mark.parametrize("rows_per_slice", [1, 9, 10**9])
def test_with_previous_matches_window_lag_for_any_slice_size(events, rows_per_slice):
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = events.distinct().withColumn(
        "previous", F.lag(F.struct("time", "id", "amount")).over(window)
    )
    assert rows(
        with_previous(events, ["key"], ["time", "id"], ["amount"], rows_per_slice)
    ) == rows(expected_df)


def test_with_previous_distributes_hot_key_in_single_shuffle(events):
    lagged_df = with_previous(events, ["key"], ["time", "id"], [], rows_per_slice=9)
    plan = get_executed_plan(lagged_df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "hashpartitioning(_slice" in plan


@pytest.mark.parametrize("rows_per_slice", [7, 10**9])
def test_rows_are_numbered_without_gaps(spark, rows_per_slice):
    values = random.Random(2).sample(range(-(10**12), 10**12), 500)
    df = create_local_df(
        spark, ((value % 3, value) for value in values), "major int, minor bigint"
    )
    numbered_df = number_rows(df, ["major", "minor"], rows_per_slice=rows_per_slice)
    assert [row[2] for row in rows(numbered_df)] == list(range(1, 501))
    assert "Exchange SinglePartition" not in get_executed_plan(numbered_df)


def test_ordering_scales_to_max_slice_boundary_count(spark):
    df = spark.range(200_000).withColumn("key", F.col("id") % 2)
    assert (
        number_rows(df, ["id"], rows_per_slice=1).where("row_no = id + 1").count()
        == 200_000
    )
    assert (
        with_previous(df, ["key"], ["id"], [], rows_per_slice=1)
        .where("previous.id = id - 2")
        .count()
        == 199_998
    )


def test_empty_input_returns_empty_output(events):
    assert number_rows(events.limit(0), ["id"]).count() == 0
    assert with_previous(events.limit(0), ["key"], ["time", "id"], []).count() == 0


@pytest.mark.parametrize(
    ("n", "expected"), [(12, [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4]), (3, [0, 1, 2])]
)
def test_with_block_fold_assigns_remainder_rows_to_first_folds(spark, n, expected):
    assert [
        fold for _, fold in rows(with_block_fold(spark.range(0, 7 * n, 7), ["id"], 5))
    ] == expected


def test_top_per_group_applies_limit_before_shuffle(events):
    top_df = top_per_group(events.distinct(), ["key"], [F.desc("id")], 2)
    assert rows(top_df.where("key = 'hot'"), "rank_no", "id") == [(1, 599), (2, 598)]
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert rows(
        first_per_group(events, ["key"], ["id"]).where("key = 'hot'"), "id"
    ) == [(300,)]


def test_top_overall_returns_ranked_rows(spark):
    df = create_local_df(
        spark, [("b", 2), ("a", 2), ("c", 9), ("d", 1)], "name string, score int"
    )
    assert rows(top_overall(df, [-F.col("score"), "name"], 3), "rank_no", "name") == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
    ]
