"""Check that forests whose trees span multiple tasks do not broadcast rows or checkpoint a copy per tree."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabulark.functions.arrow import to_lists
from tabulark.models import trees, trunks
from tabulark.models.forest import Forest, ForestSettings, held_out_predictions
from tabulark.models.trees import TreeRules
from tabulark.plans.patients import diabetes
from tabulark.plans.patients.report import diabetes_report
from tabulark.sources.schemas import TRACT_FEATURES, TRACT_TARGET
from tabulark.sources.tables import JobOutput
from tests.support import get_broadcast_columns, frame, split_hashes

SMALL_FOREST_SETTINGS = ForestSettings(3, TreeRules(2))
IS_TEST = "id % 5 = 0"
N_ROWS = 300
N_HELD_OUT = int(np.sum(split_hashes(range(N_ROWS)) % 5 == 0))
SMALL_TASK_ROWS = 140


@pytest.fixture(scope="module")
def examples(spark):
    x = np.random.default_rng(0).normal(size=(N_ROWS, 3))
    return spark.createDataFrame(
        pa.table(
            {"id": np.arange(N_ROWS), "features": to_lists(x), "target": x.sum(axis=1)}
        )
    )


def get_tree_member_checkpoints(checkpointed: list) -> list:
    assert any("child_states" in df.columns for df in checkpointed)
    return [df for df in checkpointed if {"tree", "members"} <= set(df.columns)]


def get_columns_per_plan_node(plan) -> list[set[str]]:
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    return [
        set(plan.schema().fieldNames()),
        *(
            columns
            for child in children
            for columns in get_columns_per_plan_node(child)
        ),
    ]


def predicted(examples, candidates: list[ForestSettings], task_rows: int) -> np.ndarray:
    scored = held_out_predictions(
        examples, F.expr(IS_TEST), candidates, task_rows=task_rows
    )
    return np.stack(frame(scored, "id").predictions)


def test_trunks_over_split_limit_fall_back_to_join_without_broadcasting_rows(
    examples, checkpointed, monkeypatch
):
    expected = predicted(examples, [SMALL_FOREST_SETTINGS], N_ROWS)
    np.testing.assert_allclose(
        predicted(examples, [SMALL_FOREST_SETTINGS], 70), expected
    )
    assert not get_tree_member_checkpoints(checkpointed)
    monkeypatch.setattr(trunks, "MAX_SHARED_SPLITS", SMALL_FOREST_SETTINGS.n_trees)
    np.testing.assert_allclose(
        predicted(examples, [SMALL_FOREST_SETTINGS], 70), expected
    )
    level_checkpoints = get_tree_member_checkpoints(checkpointed)
    assert len(level_checkpoints) > 1 and not any(
        "members" in get_broadcast_columns(df) for df in level_checkpoints
    )


def test_saved_forest_scores_rows_with_string_ids_without_broadcasting_them(
    spark, examples, checkpointed, out, monkeypatch
):
    model = Forest.fit(
        examples.where(f"NOT {IS_TEST}"),
        SMALL_FOREST_SETTINGS,
        JobOutput(spark, out, "forest"),
        task_rows=100,
    )
    string_id_df = examples.where(IS_TEST).selectExpr(
        "lpad(id, 3, '0') AS id", "features"
    )
    scored = model.predict(string_id_df)
    expected = predicted(examples, [SMALL_FOREST_SETTINGS], N_ROWS)[:, 0]
    assert not get_tree_member_checkpoints(checkpointed) and not get_broadcast_columns(
        scored
    ) & {"name", "members", "prediction"}
    np.testing.assert_allclose(frame(scored, "id").prediction, expected)
    monkeypatch.setattr(trunks, "MAX_SHARED_SPLITS", 0)
    np.testing.assert_allclose(
        frame(model.predict(string_id_df), "id").prediction, expected
    )


@pytest.fixture
def patients_dir(tables, monkeypatch) -> str:
    """Write a synthetic patients table and return the data directory."""
    monkeypatch.setattr(diabetes, "DIABETES_FOREST", SMALL_FOREST_SETTINGS)
    features = (
        np.random.default_rng(0)
        .integers(99, size=(N_ROWS, len(diabetes.MEASUREMENTS)))
        .tolist()
    )
    rows = [
        dict(zip(diabetes.MEASUREMENTS, row), patient_id=i, outcome=row[1] // 50)
        for i, row in enumerate(features)
    ]
    return tables(patients=rows)


def test_diabetes_report_does_not_checkpoint_rows_per_tree(
    spark, patients_dir, checkpointed
):
    report = frame(
        diabetes_report(spark, patients_dir, n_samples=50, task_rows=SMALL_TASK_ROWS),
        "local_importance",
    )
    assert report.feature.iloc[-1] == "glucose" and not get_tree_member_checkpoints(
        checkpointed
    )


@pytest.fixture
def tracts_dir(tables) -> str:
    """Write a synthetic census tracts table and return the data directory."""
    features = np.random.default_rng(0).random((N_ROWS, len(TRACT_FEATURES))).tolist()
    rows = [
        dict(zip(TRACT_FEATURES, row), tract_id=i) | {TRACT_TARGET: row[0]}
        for i, row in enumerate(features)
    ]
    return tables(census_tracts=rows, state_stats=[])


def test_large_forest_predictions_are_checkpointed_per_candidate_group(
    examples, checkpointed
):
    candidates = [
        SMALL_FOREST_SETTINGS,
        ForestSettings(2, TreeRules(2, 4)),
        ForestSettings(2, TreeRules(2, max_depth=2)),
    ]
    actual = predicted(examples, candidates, 200)
    assert [
        len(df.first().predictions)
        for df in checkpointed
        if "predictions" in df.columns
    ] == [2, 1]
    np.testing.assert_allclose(
        actual,
        np.hstack(
            [predicted(examples, [candidate], N_ROWS) for candidate in candidates]
        ),
    )


@pytest.mark.parametrize("min_leaf_rows", [1, 40])
def test_histogram_splits_match_sort_based_splits(min_leaf_rows):
    rng = np.random.default_rng(0)
    node_sizes = np.array([300, 1_000, 700])
    codes = (rng.integers([2, 9, 60, 60], size=(node_sizes.sum(), 4)) * 4).astype(
        np.uint8
    )
    grower = trees.TreeGrower(
        codes,
        rng.integers(2, size=len(codes)).astype(float),
        TreeRules(2, min_leaf_rows),
    )
    level = trees._Level(
        node_sizes,
        rng.permutation(len(codes)),
        rng.integers(1, 4, len(codes)).astype(float),
    )
    split_args = level, np.zeros(3), np.ones(3), np.array([[0, 1], [2, 3], [3, 0]])
    np.testing.assert_array_equal(
        grower._best_by_counting(*split_args), grower._best_of(*split_args)
    )


def test_diabetes_forest_does_not_checkpoint_rows_per_tree(
    spark, patients_dir, checkpointed
):
    scored = frame(
        diabetes.diabetes_forest(spark, patients_dir, task_rows=SMALL_TASK_ROWS)
    )
    assert (
        len(scored) == N_HELD_OUT
        and scored.probability.between(0, 1).all()
        and not get_tree_member_checkpoints(checkpointed)
    )


def test_diabetes_forest_does_not_broadcast_patients(spark, patients_dir):
    scored = diabetes.diabetes_forest(spark, patients_dir)
    assert (
        not get_broadcast_columns(scored) & {"target", "prediction"}
        and scored.count() == N_HELD_OUT
    )
