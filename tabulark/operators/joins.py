"""Join helpers for skewed keys and predicate pushdown."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PUSHDOWN_KEYS = 2_000


def skewed_join(
    left: DataFrame, right: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can always split a hot key across tasks. Key types must match.

    Spark only optimises a skewed join if the join shuffles both sides itself and nothing downstream reuses that
    partitioning. An input just aggregated by the join key silently disables this, even after a checkpoint. Adding a
    hash of the keys to the join forces a new partitioning without changing the result. Small sides are still broadcast.
    """
    left, right = (
        df.withColumn("_key_hash", F.xxhash64(*join_keys)) for df in (left, right)
    )
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter a stored table by the single column of `keys`, ahead of a join on that column.

    Up to `MAX_PUSHDOWN_KEYS` keys are pushed down as a predicate, so the scan can prune partitions and row groups.
    With more keys, the table is returned unfiltered.
    """
    (key_col,) = keys.columns
    key_values = [
        key
        for (key,) in keys.dropna().distinct().limit(MAX_PUSHDOWN_KEYS + 1).collect()
    ]
    return (
        table.where(F.col(key_col).isin(key_values))
        if len(key_values) <= MAX_PUSHDOWN_KEYS
        else table
    )
