"""Map-side partial aggregation for values that Spark does not pre-aggregate itself, such as matrices and weights."""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from tabulark.functions.workers import freeze_worker_gc

FAN_IN = 32

T = TypeVar("T")


def reduce_partitions(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], T],
    merge: Callable[[T, T], T],
    zero_value: T,
) -> T:
    """Summarise each Arrow batch and merge the summaries. Return `zero_value` if `df` is empty.

    Each task merges its own batches, and the partial results are tree-reduced so that no process receives more than
    about `FAN_IN` of them. Summaries may only contain built-in and NumPy values.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        batches = (batch for batch in batches if len(batch))
        if (first := next(batches, None)) is None:
            return
        yield pa.record_batch(
            {
                "summary": [
                    pickle.dumps(
                        reduce(merge, map(summarize, batches), summarize(first))
                    )
                ]
            }
        )

    partials = df.mapInArrow(summarize_partition, "summary binary")
    if partials.rdd.getNumPartitions() <= FAN_IN:
        return reduce(
            merge,
            map(pickle.loads, partials.toArrow()["summary"].to_pylist()),
            zero_value,
        )
    return tree_reduce(
        partials.rdd.map(lambda row: pickle.loads(row.summary)), merge, zero_value
    )


def tree_reduce(summaries: RDD, merge: Callable[[T, T], T], zero_value: T) -> T:
    """Tree-aggregate the summaries, with enough depth that no process receives more than about `FAN_IN` of them."""
    depth = math.ceil(math.log(max(summaries.getNumPartitions(), 2), FAN_IN))
    return summaries.treeAggregate(zero_value, merge, merge, depth)


def merge_by_key(merge: Callable[[T, T], T]) -> Callable[[dict, dict], dict]:
    """Return a function that merges two dictionaries, combining the values of shared keys with `merge`."""

    def merge_dictionaries(left: dict, right: dict) -> dict:
        return left | {
            key: merge(left[key], value) if key in left else value
            for key, value in right.items()
        }

    return merge_dictionaries
