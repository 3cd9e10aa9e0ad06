"""Check that tables that scale with the input are not collected to the driver. All test data is synthetic."""

import pickle

import numpy as np
import pyarrow as pa
import pytest

from tabulark.functions.arrow import to_lists
from tabulark.models.binning import BINS, compute_binning_summary
from tabulark.models.forest import Forest, ForestSettings
from tabulark.plans.patients import diabetes
from tabulark.sources.tables import JobOutput
from tests.support import get_broadcast_columns, split_hashes

N_ROWS = 100
N_HELD_OUT = int(np.sum(split_hashes(range(N_ROWS)) % 5 == 0))


@pytest.fixture(scope="module")
def screenings_and_forest(spark):
    x = np.random.default_rng(0).normal(size=(N_ROWS, len(diabetes.MEASUREMENTS)))
    table = pa.table(
        {
            "id": np.arange(N_ROWS),
            "features": to_lists(x),
            "target": 1.0 * (x[:, 0] > 0),
        }
    )
    output = JobOutput(spark, None, "screenings")
    screenings_df = output.write("rows", spark.createDataFrame(table))
    return screenings_df, Forest.fit(screenings_df, ForestSettings(2), output)


def test_local_explanations_do_not_broadcast_patients_or_patterns(
    screenings_and_forest,
):
    explanations = diabetes.local_explanations(*screenings_and_forest, n_samples=20)
    assert not get_broadcast_columns(
        explanations
    ) and explanations.count() == N_HELD_OUT * len(diabetes.MEASUREMENTS)


@pytest.fixture
def fetched_bytes(spark, monkeypatch) -> list[int]:
    """Record the pickled size in bytes of each result collected to the driver during a test."""
    sizes, dataframe_cls = [], type(spark.range(0))

    def track_result_size(action):
        def wrapper(df):
            sizes.append(len(pickle.dumps(result := action(df))))
            return result

        return wrapper

    for method_name in ("collect", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls,
            method_name,
            track_result_size(getattr(dataframe_cls, method_name)),
        )
    return sizes


def test_binning_summary_collects_less_than_twice_the_size_of_bin_edges(
    spark, fetched_bytes
):
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "array(rand(1), rand(2)) features", "id < 5000 is_guest"
    )
    summary = compute_binning_summary(df)
    assert (
        summary.n_rows == 40_000
        and [len(edges) for edges in summary.edges] == [BINS - 1] * 2
    )
    assert sum(fetched_bytes) < 2 * sum(edges.nbytes for edges in summary.edges)
    assert compute_binning_summary(df.where("is_guest")) == (
        5_000,
        [],
    ) and compute_binning_summary(df.limit(0)) == (0, [])
