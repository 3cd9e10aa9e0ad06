"""Runtime utilities for Spark jobs: shared storage, checkpoints, size-checked broadcasts and concurrent actions."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import islice
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NullType,
    StringType,
    StructType,
)

SHARED_DIR_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_CONCURRENT_ACTIONS = 8
# Measured in compressed shuffle bytes. The broadcast table built on the driver is several times larger.
MAX_AUTOMATIC_BROADCAST_BYTES = 256 << 10

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
_OFFSET_BYTES = 4
# Maps each session to its number of active `measured_broadcasts` contexts and its original settings.
_active_measurements: dict[SparkSession, tuple[int, dict[str, str | None]]] = {}
_measurement_lock = threading.Lock()

T = TypeVar("T")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. If unset, only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_DIR_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tabulark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tabulark/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the context. Lost partitions are recomputed."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect `df`, raising `ValueError` rather than truncating if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows:,} {description}")
    return rows


def measure_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated in-memory size in bytes, without collecting the data to the driver."""
    n_rows, n_bytes = df.agg(
        F.count("*"), F.sum(_estimate_bytes(F.struct("*"), df.schema))
    ).first()
    return n_rows, n_bytes or 0


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    if not isinstance(dtype, _VARIABLE_WIDTH_TYPES):
        return F.lit(
            0
            if isinstance(dtype, NullType)
            else max(to_arrow_type(dtype).bit_width // 8, 1)
        ).cast("bigint")
    if isinstance(dtype, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in dtype),
            F.lit(0),
        )
    if isinstance(dtype, MapType):
        key_bytes = _estimate_bytes(F.map_keys(value), ArrayType(dtype.keyType))
        return key_bytes + _estimate_bytes(
            F.map_values(value), ArrayType(dtype.valueType)
        )
    if not isinstance(dtype, ArrayType):
        data_bytes = F.octet_length(value).cast("bigint")
    elif isinstance(dtype.elementType, _VARIABLE_WIDTH_TYPES):
        data_bytes = F.aggregate(
            value,
            F.lit(0).cast("bigint"),
            lambda acc, x: acc + _estimate_bytes(x, dtype.elementType),
        )
    else:
        data_bytes = F.array_size(value) * _estimate_bytes(value, dtype.elementType)
    return F.coalesce(data_bytes, F.lit(0)) + _OFFSET_BYTES


def collect_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> pa.Table | None:
    """Collect `df` to Arrow, or return None if it is too large to broadcast. Variable-width rows are measured first."""
    if any(isinstance(field.dataType, _VARIABLE_WIDTH_TYPES) for field in df.schema):
        n_rows, n_bytes = measure_size(df)
        if n_rows > max_rows or n_bytes > MAX_BROADCAST_BYTES:
            return None
    table = df.limit(max_rows + 1).toArrow()
    return (
        table
        if table.num_rows <= max_rows and table.nbytes <= MAX_BROADCAST_BYTES
        else None
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint `df` to avoid recomputation, then broadcast it if small enough or leave it for a shuffle join."""
    checkpointed_df = checkpoint(df)
    table = collect_if_small(checkpointed_df, max_rows)
    return (
        checkpointed_df
        if table is None
        else F.broadcast(df.sparkSession.createDataFrame(table, df.schema))
    )


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily restrict automatic broadcast joins to inputs that AQE measures as very small at runtime.

    Intended for jobs with many concurrent joins: Spark's threshold applies to per-join estimates, but the driver holds
    all broadcasts at once. Contexts from concurrent jobs may overlap; the last one to exit restores the settings.
    """
    static_key = "spark.sql.autoBroadcastJoinThreshold"
    adaptive_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    with _measurement_lock:
        current_conf = {
            name: spark.conf.get(name, None) for name in (static_key, adaptive_key)
        }
        ref_count, original_conf = _active_measurements.get(spark, (0, current_conf))
        is_disabled = (
            current_conf[adaptive_key] or current_conf[static_key] or ""
        ).startswith("-")
        spark.conf.set(static_key, -1)
        spark.conf.set(
            adaptive_key, -1 if is_disabled else MAX_AUTOMATIC_BROADCAST_BYTES
        )
        _active_measurements[spark] = ref_count + 1, original_conf
    try:
        yield
    finally:
        with _measurement_lock:
            if ref_count := _active_measurements.pop(spark)[0] - 1:
                _active_measurements[spark] = ref_count, original_conf
            else:
                for name, value in original_conf.items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a plain scan for expensive per-row work, only if it has too few partitions to use every core."""
    return (
        df.repartition(get_parallelism(df))
        if df.rdd.getNumPartitions() < get_parallelism(df)
        else df
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition a plain scan evenly to a multiple of the core count, for work that costs far more than a shuffle.

    File splits are rarely this balanced, and having one more partition than cores can double the runtime.
    """
    n_cores = get_parallelism(df)
    return df.repartition(
        n_cores * max(math.ceil(df.rdd.getNumPartitions() / n_cores), 1)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def prefetch(spark: SparkSession, items: Iterator[T]) -> Iterator[T]:
    """Yield from an iterator that runs Spark jobs, prefetching the next item in a background thread."""
    fetch_next = inheritable_thread_target(spark)(lambda: list(islice(items, 1)))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(fetch_next)
        while current := future.result():
            future = pool.submit(fetch_next)
            yield from current
