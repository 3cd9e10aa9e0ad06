"""Row numbering and lag without putting an entire table or hot key in a single window partition.

Sampled boundary rows range-partition the sort order into slices of roughly equal size. A key with a third of all rows
spans a third of the slices. The sample only determines which task sorts a row; results never depend on it.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulark.runtime import cached, create_local_df, get_parallelism

ROWS_PER_SLICE = 20_000
MAX_BOUNDARIES = 65_535


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lag_columns: Sequence[str],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add `previous`, a struct of the `order` and `lag_columns` values of the preceding row with the same `keys`.

    Rows are deduplicated on `keys` and `order`, and are shuffled once.
    """
    sliced = _RangeBoundaries(df, [*keys, *order], 1 / rows_per_slice).with_context(df)
    previous = F.lag(F.struct(*order, *lag_columns)).over(
        Window.partitionBy("_slice", *keys).orderBy(*order)
    )
    is_duplicate = F.struct(*order).eqNullSafe(
        F.struct(*(F.col("previous")[name].alias(name) for name in order))
    )
    should_keep = ~F.col("_is_context") & (F.col("previous").isNull() | ~is_duplicate)
    return (
        sliced.withColumn("previous", previous)
        .where(should_keep)
        .select(*df.columns, "previous")
    )


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    output_col: str = "row_no",
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add a 1-based global row number by ascending `order`, which must be a unique key. `df` is read more than once."""
    fraction = max(1 / rows_per_slice, 2 * get_parallelism(df) / max(df.count(), 1))
    sliced = _RangeBoundaries(df.select(*order), order, fraction).locate(df)
    sizes = sorted(sliced.groupBy("_slice").count().collect())
    starts = accumulate((size for _, size in sizes), initial=0)
    offsets = create_local_df(
        df.sparkSession,
        zip((idx for idx, _ in sizes), starts),
        "_slice int, _offset bigint",
    )
    row_number = F.col("_offset") + F.row_number().over(
        Window.partitionBy("_slice").orderBy(*order)
    )
    return sliced.join(F.broadcast(offsets), "_slice").select(
        *df.columns, row_number.alias(output_col)
    )


def with_block_fold(
    df: DataFrame, order: Sequence[str], n_folds: int, output_col: str = "fold"
) -> DataFrame:
    """Assign the ordered rows to contiguous folds, numbered from 0. Remainder rows go to the first folds.

    Only the `order` columns are numbered, to find the fold boundaries; the full rows are not shuffled.
    """
    fold_size, remainder = divmod(df.count(), n_folds)
    fold_ends = set(
        accumulate(fold_size + (fold < remainder) for fold in range(n_folds - 1))
    )
    last_rows = (
        number_rows(df.select(*order), order)
        .where(F.col("row_no").isin(fold_ends))
        .select(*order)
        .collect()
    )
    is_after_fold = (
        F.struct(*order) > F.struct(*(F.lit(row[key]).alias(key) for key in order))
        for row in last_rows
    )
    return df.withColumn(
        output_col,
        sum((condition.cast("int") for condition in is_after_fold), F.lit(0)),
    )


class _RangeBoundaries:
    """Sorted range partition boundaries, made up of at most `MAX_BOUNDARIES` sampled rows.

    The boundaries are collected up front so that retried tasks partition rows identically.
    """

    def __init__(self, df: DataFrame, order: Sequence[str], fraction: float):
        self.spark = df.sparkSession
        self.order = list(order)
        with cached(df.sample(min(fraction, 1.0), seed=0)) as sample:
            sample_size = sample.count()
            downsampled = sample.sample(
                min(MAX_BOUNDARIES / 2 / max(sample_size, 1), 1.0), seed=1 << 32
            )
            ordered = downsampled.dropDuplicates(self.order).orderBy(self.order)
            self.boundaries = ordered.limit(min(sample_size, MAX_BOUNDARIES)).toArrow()

    def locate(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, the number of boundaries before the row, using a binary search that runs in Spark codegen."""
        sort_keys = self.boundaries.select(self.order).to_pylist()
        bounds = create_local_df(
            self.spark,
            [(sort_keys,)],
            f"cuts array<struct<{df.select(self.order).schema.toDDL()}>>",
        )
        rows = df.withColumns(
            {
                "_cuts": bounds.scalar(),
                "_position": F.struct(self.order),
                "_slice": F.lit(0),
            }
        )
        for bit in reversed(range(len(sort_keys).bit_length())):
            probe = f"_slice + {1 << bit}"
            rows = rows.withColumn(
                "_slice",
                F.expr(
                    f"if(try_element_at(_cuts, {probe}) < _position, {probe}, _slice)"
                ),
            )
        # The generator acts as an optimiser barrier. Without it, any downstream filter or join on these columns would
        # inline each search step into the next, and the query plan would grow exponentially.
        slice_columns = F.expr(
            "inline(array(struct(_slice, get(_cuts, _slice) <=> _position AS _is_boundary)))"
        )
        return rows.select(*df.columns, slice_columns)

    def with_context(self, df: DataFrame) -> DataFrame:
        """Assign slices so that each boundary row ends its own slice and, flagged `_is_context`, starts the next.

        Duplicates of a boundary row are dropped before the shuffle. A heavily duplicated row is practically certain to
        be sampled, so its duplicates do not skew a single task.
        """
        if not (n_boundaries := len(self.boundaries)):
            return df.withColumns({"_slice": F.lit(0), "_is_context": F.lit(False)})
        interior_rows = (
            self.locate(df)
            .where("NOT _is_boundary")
            .withColumnRenamed("_is_boundary", "_is_context")
        )
        is_context = np.repeat([False, True], n_boundaries)
        boundary_rows = (
            pa.concat_tables([self.boundaries] * 2)
            .append_column(
                "_slice", pa.array(np.tile(np.arange(n_boundaries), 2) + is_context)
            )
            .append_column("_is_context", pa.array(is_context))
        )
        return interior_rows.union(
            self.spark.createDataFrame(boundary_rows, interior_rows.schema)
        )
