"""Exact ranking within strata of any size, without putting a whole stratum in one window partition."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 100_000
MIN_BUCKETS = 1 << 10
MAX_BUCKETS = 1 << 20


def with_rank(
    df: DataFrame,
    strata: Sequence[str],
    draw_column: str,
    tie_breakers: Sequence[str],
    n_rows: int,
) -> DataFrame:
    """Add a zero-based `_rank` per stratum, ordered by `draw_column` then `tie_breakers`, and the stratum size `_total`.

    `draw_column` must be uniformly distributed over [0, 1), and `strata` must not be null. Each stratum is split by
    draw into range buckets that are sorted independently, so only the bucket counts (at most `MAX_BUCKETS` per
    stratum) are shuffled to a single task. `n_rows` is the approximate row count of `df`, which is read twice.
    """
    n_buckets = min(max(math.ceil(n_rows / ROWS_PER_BUCKET), MIN_BUCKETS), MAX_BUCKETS)
    bucketed = df.withColumn("_bucket", F.floor(F.col(draw_column) * n_buckets))
    bucket_keys = [*strata, "_bucket"]
    stratum_window = Window.partitionBy(*strata)
    offset = F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col("count")
    total = F.sum("count").over(stratum_window)
    bucket_offsets = (
        bucketed.groupBy(bucket_keys)
        .count()
        .select(*bucket_keys, offset.alias("_rank"), total.alias("_total"))
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy(bucket_keys).orderBy(draw_column, *tie_breakers)
        )
        - 1
    )
    return (
        bucketed.join(bucket_offsets, bucket_keys)
        .withColumn("_rank", F.col("_rank") + local_rank)
        .drop("_bucket")
    )
