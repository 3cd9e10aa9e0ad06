"""Shared test helpers."""

import hashlib
import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tabulark.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
}


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def make_transaction(
    txn_id: int, seconds: int, amount: float | None = 10.0, **overrides
) -> dict:
    """Build a synthetic transaction timestamped `seconds` after the start of 2023."""
    timestamp = (datetime(2023, 1, 1) + timedelta(seconds=seconds)).isoformat()
    row = {
        "txn_id": txn_id,
        "account_number": 1,
        "merchant_name": "Shop",
        "is_fraud": False,
    }
    return (
        row | {"transaction_time": timestamp, "transaction_amount": amount} | overrides
    )


def read_table(data_dir: str, table: str) -> pd.DataFrame:
    """Read an input table into pandas, sorted by its first column."""
    pdf = pd.read_parquet(f"{data_dir}/{table}.parquet")
    return pdf.sort_values(pdf.columns[0], ignore_index=True)


def frame(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def split_hashes(ids, seed: int = 1) -> np.ndarray:
    return np.array(
        [int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) for key in ids]
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def get_broadcast_columns(df: DataFrame) -> set[str]:
    """Return the columns Spark plans to broadcast based on size estimates, before runtime statistics are available."""
    stack = [df._jdf.queryExecution().sparkPlan()]
    columns = set()
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName().startswith("Broadcast"):
            build_side = (
                node.left()
                if node.buildSide().toString() == "BuildLeft"
                else node.right()
            )
            columns.update(build_side.schema().fieldNames())
    return columns


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        expected = pa.table(connection.sql(query))
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (f.name, pa.list_(f.type.value_type) if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records,
        key=lambda row: _sort_key(
            v if not isinstance(v, float | list) else 0 for v in row
        ),
    )


def _sort_key(row) -> list:
    return [(value is not None, value) for value in row]


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-13)
    if isinstance(ours, list | tuple) and isinstance(theirs, list | tuple):
        return len(ours) == len(theirs) and all(map(_is_close, ours, theirs))
    return ours == theirs
