"""Load input tables and write output tables."""

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.runtime import run_concurrently, make_unique_path
from tabulark.sources.exports import read_export
from tabulark.sources.files import glob_paths, get_file_system_and_path
from tabulark.sources.schemas import SCHEMAS, MissingColumnsError, ddl

_SUFFIXES = (".parquet", ".csv")

logger = logging.getLogger(__name__)


def load(
    spark: SparkSession,
    data_dir: str,
    table: str,
    subset: Collection[str] | None = None,
) -> DataFrame:
    """Read a table from `data_dir` and validate it against its schema, or against a `subset` of its columns.

    The table is `<table>.parquet` or `<table>.csv` (a file or a directory), or a `<table>` directory written by another
    job. For a job with a single input, `data_dir` may be the Parquet or CSV path itself. Columns that are not in the
    schema are preserved.
    """
    columns = {
        name: dtype
        for name, dtype in SCHEMAS[table].items()
        if subset is None or name in subset
    }
    return read_path(
        spark,
        _resolve_table_path(spark, str(data_dir).rstrip("/"), table),
        columns,
        table,
    )


def read_path(
    spark: SparkSession, path: str, columns: Mapping[str, str], table: str = ""
) -> DataFrame:
    """Read Parquet, or CSV if the path ends in `.csv`, requiring and casting the given `columns` (name to type)."""
    if path.endswith(".csv"):
        return read_export(spark, path, table, columns)
    df = spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    if missing := [name for name in columns if name not in actual_types]:
        raise MissingColumnsError(path, missing)
    casts = {
        name: F.col(name).cast(dtype)
        for name, dtype in columns.items()
        if actual_types[name] != dtype
    }
    return df.withColumns(casts) if casts else df


def load_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the `<table>.parquet` directory in `data_dir` as a file stream with the table's schema."""
    reader = spark.readStream.schema(ddl(SCHEMAS[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern so that the path can also be a single file.
    return reader.parquet(f"{str(data_dir).rstrip('/')}/{{{table}.parquet}}")


def write_table(
    df: DataFrame,
    path: str,
    rows_per_group: int | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a Parquet table in overwrite mode, with a `_SUCCESS` marker.

    Spark reads thousands of rows from a row group at once, so set `rows_per_group` for tables with very wide rows.
    """
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        "partitionOverwriteMode": "static",
    }
    if rows_per_group:
        options["parquet.block.row.count.limit"] = rows_per_group
    (df.coalesce(1) if df.isLocal() else df).write.options(**options).parquet(
        path, "overwrite", list(partition_by)
    )
    logger.info("wrote %s", path)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory path under the shared directory and delete it on exit."""
    temp_dir = make_unique_path(spark, purpose)
    fs, path = get_file_system_and_path(spark, temp_dir)
    try:
        yield temp_dir
    finally:
        fs.delete(path, True)


class JobOutput:
    """A job's output directory, which defaults to a unique path under the cluster's shared directory.

    Each table has its own subdirectory. A rerun overwrites those tables and leaves other contents untouched.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, job_name: str):
        self.spark = spark
        self.folder = (
            str(output_dir).rstrip("/")
            if output_dir
            else make_unique_path(spark, job_name)
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(
        self,
        name: str,
        df: DataFrame,
        rows_per_group: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a table and read it back, so that downstream queries do not recompute it."""
        write_table(df, self.path(name), rows_per_group, partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        written = run_concurrently(
            self.spark, (partial(self.write, name, df) for name, df in tables.items())
        )
        return dict(zip(tables, written))


def _resolve_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    if data_dir.endswith(_SUFFIXES):
        return data_dir
    for path in (f"{data_dir}/{table}{suffix}" for suffix in (*_SUFFIXES, "")):
        if glob_paths(spark, path):
            return path
    raise FileNotFoundError(f"{data_dir} holds neither {table}.parquet nor {table}.csv")
