"""Helpers for processing Arrow batches of variable-length values as flat NumPy arrays with offsets."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.functions.arrow import arrow_schema

SLICE_SIZE = 1 << 20
ROWS_PER_BATCH = 256


def apply_in_slices(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply `function` as an Arrow UDF to non-null strings or lists, about `slice_size` bytes or elements at a time.

    Values are never split, so peak working memory depends on the longest value rather than on Spark's batch size.
    """

    @F.arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = (
                batch.value_lengths()
                if pa.types.is_list(batch.type)
                else pc.binary_length(batch)
            )
            yield from (
                function(batch[row_slice]) for row_slice in slices(lengths, slice_size)
            )
            # Workers are reused across tasks, and Arrow would otherwise hold its largest buffers until they exit.
            pa.default_memory_pool().release_unused()

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for each use of its result.
    return apply_to_slices.asNondeterministic()(column)


def slices(lengths: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield consecutive row slices with a total length of at most `slice_size`. An oversized row gets its own slice."""
    # Add a fixed per-row overhead, or a batch of empty values would never be split.
    offsets = lengths_to_offsets(lengths.to_numpy() + 256)
    start = 0
    while start < len(lengths):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + slice_size, side="right") - 1,
        )
        yield slice(start, stop)
        start = stop


def map_rows(
    df: DataFrame, function: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition through a row generator, flushing at `ROWS_PER_BATCH` rows or about `SLICE_SIZE` of text."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + ROWS_PER_BATCH]
            for batch in batches
            for i in range(0, len(batch), ROWS_PER_BATCH)
        )
        buffer, buffer_size = [], 0
        for result in function(row for chunk in chunks for row in chunk.to_pylist()):
            buffer.append(result)
            buffer_size += _text_size(result)
            if len(buffer) == ROWS_PER_BATCH or buffer_size >= SLICE_SIZE:
                yield pa.RecordBatch.from_pylist(buffer, output_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, output_schema)

    return df.mapInArrow(process_partition, schema)


def _text_size(value: object) -> int:
    if isinstance(value, (str, bytes)):
        return len(value)
    if isinstance(value, (dict, list)):
        return sum(
            map(_text_size, value.values() if isinstance(value, dict) else value)
        )
    return 0


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the end offset of the last value."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent row index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element of a flattened array within its parent row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def sums(
    elements: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment defined by `offsets` along the first axis. Empty segments sum to zero."""
    totals = np.zeros((len(offsets) - 1, *elements.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(elements, offsets[non_empty], dtype=dtype)
    return totals


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated elements of non-null lists, and their offsets."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def to_binary(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of each segment defined by `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * elements.itemsize),
        pa.py_buffer(elements),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list(elements: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat elements and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
