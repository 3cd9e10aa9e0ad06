import os
from pathlib import Path

import pytest

from tabulark.runtime import SHARED_DIR_SETTING
from tabulark.session import build_session
from tests.support import write_table

TASK_ATTEMPTS = 2


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder below TEST_DATA_DIR that whole jobs are tested on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = build_session("tabulark-tests", f"local[*,{TASK_ATTEMPTS}]", spark_conf)
    if not session.conf.get(SHARED_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--tables", "sf0.01")
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings, restoring them after the test."""
    original_conf = {}

    def set_conf(values: dict[str, str]) -> None:
        for key, value in values.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture
def checkpointed(spark, monkeypatch) -> list:
    """Record the DataFrames checkpointed during a test."""
    checkpointed_dfs = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return checkpointed_dfs


@pytest.fixture
def tables(tmp_path):
    """Provide a function that writes rows to Parquet tables and returns their directory. Omitted columns are null."""

    def write_tables(**rows_by_table: list[dict]) -> str:
        for name, rows in rows_by_table.items():
            write_table(tmp_path / "data" / f"{name}.parquet", name, rows)
        return str(tmp_path / "data")

    return write_tables


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
