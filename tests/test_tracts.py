import numpy as np
import pandas as pd
import pytest
from tabulark.operators.encoding import Scaler
from tabulark.plans.tracts import areas
from tabulark.sources.schemas import TRACT_FEATURES, TRACT_TARGET
from tests.brute_force import fit_least_squares, mse, predict
from tests.support import frame, read_table, rows, split_hashes


class AreaDataset:
    def __init__(self, data_dir: str, table_name: str):
        self.everything = read_table(data_dir, table_name)
        complete_rows = self.everything.dropna(subset=[*TRACT_FEATURES, TRACT_TARGET])
        self.ids = complete_rows.iloc[:, 0].to_numpy()
        self.x = complete_rows[list(TRACT_FEATURES)].to_numpy()
        self.y = complete_rows[TRACT_TARGET].to_numpy()
        self.test = split_hashes(self.ids) % 5 == 0
        self.train_x = self.x[~self.test]
        self.train_y = self.y[~self.test]
        self.folds = split_hashes(self.ids[~self.test]) // 5 % 5

    def blocks(self) -> list[np.ndarray]:
        return [np.isin(self.ids, block) for block in np.array_split(self.ids, 5)]

    def holdouts(self) -> list[np.ndarray]:
        return [split_hashes(self.ids, seed) % 5 == 0 for seed in range(1, 6)]

    def linear_error(self, test_mask: np.ndarray) -> float:
        return mse(
            predict(
                fit_least_squares(self.x[~test_mask], self.y[~test_mask]),
                self.x[test_mask],
            ),
            self.y[test_mask],
        )


@pytest.fixture(scope="module")
def tracts(data_dir) -> AreaDataset:
    return AreaDataset(data_dir, "census_tracts")


@pytest.fixture(scope="module")
def states(data_dir) -> AreaDataset:
    return AreaDataset(data_dir, "state_stats")


def test_saved_scaler_matches_training_statistics(spark, data_dir, tracts, out):
    areas.tract_split_and_scale(spark, data_dir, out)
    scaler = Scaler.from_table(spark.read.parquet(f"{out}/scaler"))
    np.testing.assert_allclose(
        [scaler.mean, scaler.deviation], [tracts.train_x.mean(0), tracts.train_x.std(0)]
    )


def reference_ridge(x: np.ndarray, y: np.ndarray, alpha: float) -> np.ndarray:
    x_centred = x - x.mean(axis=0)
    coefficients = np.linalg.solve(
        x_centred.T @ x_centred + alpha * np.eye(x.shape[1]), x_centred.T @ y
    )
    return np.r_[y.mean() - x.mean(axis=0) @ coefficients, coefficients]
