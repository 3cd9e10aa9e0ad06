"""Input loading and intermediate table storage for the corpus operators."""

import os
from collections.abc import Callable
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tabulark.runtime import make_unique_path, get_parallelism
from tabulark.sources.files import get_file_system_and_path
from tabulark.sources.tables import write_table

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

# Directories created by `materialize` during the current `RollingCheckpoint` step, if any.
_created_paths: ContextVar[list[str]] = ContextVar("made")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the file or directory `<table>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def materialize(
    df: DataFrame, label: str, rows_per_group: int | None = None
) -> DataFrame:
    """Write `df` to the cluster's shared storage and read it back, so it is computed once and survives executor loss.

    Unlike a Spark checkpoint, a Parquet table is compressed, supports column pruning and gives the planner an accurate
    size. For very wide rows, set `rows_per_group` to cap the row group size, which bounds what a reader loads at once.
    """
    path = make_unique_path(df.sparkSession, label)
    write_table(df, path, rows_per_group)
    _created_paths.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RollingCheckpoint:
    """Materializes each step of a loop or pipeline, retaining only the latest table."""

    def __init__(self) -> None:
        self._latest: list[str] = []

    def advance(self, build: Callable[[], DataFrame], label: str) -> DataFrame:
        """Materialize the result of `build`, then delete its intermediate tables and the previous checkpoint."""
        new_paths: list[str] = []
        token = _created_paths.set(new_paths)
        try:
            table = materialize(build(), label)
        finally:
            _created_paths.reset(token)
        stale_paths, self._latest = self._latest + new_paths[:-1], new_paths[-1:]
        _created_paths.get([]).extend(self._latest)
        for stale_path in stale_paths:
            file_system, path = get_file_system_and_path(table.sparkSession, stale_path)
            file_system.delete(path, True)
        return table


def task_count(df: DataFrame) -> int:
    """Return a partition count for small but compute-heavy rows, which AQE would over-coalesce based on byte size."""
    return max(
        get_parallelism(df),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def vocabulary_path(name: str) -> Path:
    """Return a vocabulary file's path on the submitting machine. Relative names resolve against `TOKENIZER_DIR`."""
    return Path(os.environ.get(TOKENIZER_DIR_VARIABLE, ""), name)
