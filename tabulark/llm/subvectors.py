"""Lossless, paged dictionary encoding of integer vectors by their distinct subvectors."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabulark.functions.arrow import to_matrix

MAX_PAGE_VECTORS = 1 << 16
# Up to this L2 norm, squared distances between vectors, or to their rounded means, fit in 63 bits.
MAX_VECTOR_LENGTH = 1.5e9

_CODE = np.dtype("<u2")
_COMPONENT = np.dtype("<i4")


@dataclass(frozen=True)
class PageLayout:
    """Dimensions per block and vectors per page. A page's vectors share dictionaries. Neither size affects results."""

    block_width: int = 2
    page_vectors: int = MAX_PAGE_VECTORS

    def __post_init__(self) -> None:
        if self.block_width < 1 or not 1 <= self.page_vectors <= MAX_PAGE_VECTORS:
            raise ValueError(
                f"a block needs a dimension, and a page from 1 to {MAX_PAGE_VECTORS:,} vectors"
            )


class Page(NamedTuple):
    """A dictionary of distinct subvectors per block of dimensions, and each vector's index into those dictionaries."""

    dictionaries: list[np.ndarray]
    codes: np.ndarray

    @classmethod
    def encode(cls, vectors: np.ndarray, block_width: int) -> "Page":
        blocks = np.split(
            vectors, range(block_width, vectors.shape[1], block_width), axis=1
        )
        dictionaries, codes = zip(*map(_distinct_rows, blocks))
        return cls(list(dictionaries), np.array(codes, _CODE))

    @classmethod
    def from_row(cls, pages: pa.RecordBatch, row: int) -> "Page":
        """Deserialize a page from a row produced by `encode_pages`."""
        sizes = pages["sizes"][row].as_py()
        entries = (
            np.frombuffer(entry.as_buffer(), _COMPONENT)
            for entry in pages["dictionaries"][row].values
        )
        codes = np.frombuffer(pages["codes"][row].as_buffer(), _CODE).reshape(
            len(sizes), -1
        )
        return cls(
            [
                entry.reshape(size, -1).astype(np.int64)
                for entry, size in zip(entries, sizes)
            ],
            codes,
        )

    def decode(self) -> np.ndarray:
        return np.hstack([dictionary[codes] for dictionary, codes in zip(*self)])

    def squared_distances(self, centroids: np.ndarray) -> np.ndarray:
        """Return the exact squared distance from every vector to every centroid.

        Partial distances are computed once per distinct subvector and then looked up by code.
        """
        totals = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        columns = iter(centroids.T)
        for dictionary, codes in zip(*self):
            block_distances = sum(
                np.square(components[:, None] - next(columns))
                for components in dictionary.T
            )
            totals += block_distances.take(codes, axis=0)
        return totals


def encode_pages(
    vectors: DataFrame, dimensions: int, layout: PageLayout = PageLayout()
) -> DataFrame:
    """Encode consecutive (`id`, `vector`) rows as one row per page, with their `ids`. Needs no shuffle or broadcast.

    Dictionaries are built per page, so their size is bounded for any input, and duplicates share dictionary entries.
    """

    def serialize_page(rows: pa.Table) -> pa.RecordBatch:
        if set(pc.unique(pc.list_value_length(rows["vector"])).to_pylist()) != {
            dimensions
        }:
            raise ValueError(f"every vector must have {dimensions} components")
        matrix = to_matrix(rows["vector"])
        if not np.linalg.norm(matrix, axis=1).max() <= MAX_VECTOR_LENGTH:
            raise ValueError(
                f"exact distances need vectors without nulls and no longer than {MAX_VECTOR_LENGTH:g}"
            )
        page = Page.encode(matrix.astype(np.int64), layout.block_width)
        columns = {
            "ids": pa.ListArray.from_arrays(
                [0, len(rows)], rows["id"].combine_chunks()
            ),
            "sizes": [list(map(len, page.dictionaries))],
            "dictionaries": [
                [
                    dictionary.astype(_COMPONENT).tobytes()
                    for dictionary in page.dictionaries
                ]
            ],
            "codes": [page.codes.tobytes()],
        }
        return pa.record_batch(columns)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            rows = pa.Table.from_batches([*pending_batches, batch])
            while len(rows) >= layout.page_vectors:
                yield serialize_page(rows[: layout.page_vectors])
                rows = rows[layout.page_vectors :]
            pending_batches = list(filter(len, rows.to_batches()))
        if pending_batches:
            yield serialize_page(pa.Table.from_batches(pending_batches))

    ids_field = f"ids array<{vectors.schema['id'].dataType.simpleString()}>"
    schema = (
        f"{ids_field}, sizes array<bigint>, dictionaries array<binary>, codes binary"
    )
    return vectors.select("id", "vector").mapInArrow(encode_partition, schema)


def _distinct_rows(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of `block` and each input row's index into them.

    Factorizing one column at a time only sorts plain integers, which is much faster than sorting rows.
    """
    codes = np.zeros(len(block), np.int64)
    for column in block.T:
        codes = np.unique((codes << 32) + column, return_inverse=True)[1]
    dictionary = np.empty((codes.max() + 1, block.shape[1]), np.int64)
    dictionary[codes] = block
    return dictionary, codes
