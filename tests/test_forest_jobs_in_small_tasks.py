"""Check forest job consistency when a third of the rows have identical features and no tree fits in one task."""

from functools import partial

import numpy as np
import pytest

from tabulark.models.trunks import TASK_ROWS
from tabulark.plans.patients import diabetes
from tabulark.runtime import run_concurrently
from tabulark.sources.schemas import TRACT_FEATURES
from tests.brute_force import mse
from tests.support import frame, read_table

N_ROWS = 750
TASK_SIZES = (TASK_ROWS, 220)


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("alike")
    for table_name, features in (
        ("census_tracts", list(TRACT_FEATURES)),
        ("patients", list(diabetes.MEASUREMENTS)),
    ):
        pdf = read_table(data_dir, table_name).dropna()[:N_ROWS].reset_index(drop=True)
        pdf.loc[::3, features] = pdf.loc[0, features].tolist()
        pdf.to_parquet(path / f"{table_name}.parquet")
    read_table(data_dir, "state_stats").to_parquet(path / "state_stats.parquet")
    return str(path)


def run_with_both_task_sizes(job, spark, input_dir: str, **options) -> list:
    def run_job(task_rows: int):
        return frame(job(spark, input_dir, task_rows=task_rows, **options))

    return run_concurrently(
        spark, (partial(run_job, task_rows) for task_rows in TASK_SIZES)
    )


def test_diabetes_error_importances_and_explanations_are_consistent_across_task_sizes(
    spark, folder, tmp_path
):
    def compute_metrics(task_rows: int) -> tuple:
        model_dir = f"{tmp_path}/{task_rows}"
        scored = frame(diabetes.diabetes_forest(spark, folder, model_dir, task_rows))
        importances = frame(
            diabetes.diabetes_forest_importance(spark, folder, model_dir)
        ).importance
        explanations = frame(
            diabetes.diabetes_local_explanations(spark, folder, forest_dir=model_dir),
            "patient_id",
            "feature",
        )
        return mse(scored.probability, scored.outcome), importances, explanations.weight

    single_task, multi_task = run_concurrently(
        spark, (partial(compute_metrics, task_rows) for task_rows in TASK_SIZES)
    )
    assert multi_task[0] == pytest.approx(single_task[0], rel=0.1)
    np.testing.assert_allclose(multi_task[1], single_task[1], atol=0.05)
    assert np.mean(np.abs(multi_task[2] - single_task[2]) <= 0.03) >= 0.95
