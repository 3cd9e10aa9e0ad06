"""Vectorized conversions between Arrow columns and NumPy matrices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ArrowColumn = pa.Array | pa.ChunkedArray


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    """Return the column as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert non-null, equal-length lists or byte strings to a matrix with one row per value."""
    column = to_contiguous_array(column)
    if len(column) == 0:
        return np.empty((0, 0))
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        start, stop = np.frombuffer(offsets, np.int64)[
            [column.offset, column.offset + len(column)]
        ]
        return np.frombuffer(data, np.uint8)[start:stop].reshape(len(column), -1)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one flattened list per entry along the first axis."""
    width = matrix.size // max(len(matrix), 1)
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * width, matrix.reshape(-1)
    )


def to_struct_lists(n_rows: int, **fields: np.ndarray | pa.Array) -> pa.ListArray:
    """Build `n_rows` equal-length lists of structs from flat field arrays in row-major order."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * (len(structs) // n_rows), structs
    )


def explode_lists(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Explode variable-length lists into the row index and value of each element."""
    column = to_contiguous_array(column)
    row_indices = np.repeat(
        np.arange(len(column)), pc.list_value_length(column).to_numpy()
    )
    return row_indices, column.flatten().to_numpy(zero_copy_only=False)


def in_slices(
    function: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str,
    rows: int
) -> Column:
    """Apply `function` as an Arrow UDF to at most `rows` rows at a time. Intended for wide or expensive rows."""

    @F.arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), rows):
                yield function(*batch[start : start + rows].flatten())

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for each use of its result.
    return apply_to_slices.asNondeterministic()(F.struct(*columns))
