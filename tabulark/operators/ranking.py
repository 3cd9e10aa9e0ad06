"""Top-k operators. Each keeps k rows per partition before the shuffle, so no task receives an entire skewed group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulark.functions.splits import uniform_draw


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first `k` rows of each group, ranked from 1."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def top_overall(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str = "rank_no"
) -> DataFrame:
    """Return the first `k` rows by ascending `order_by`, ranked from 1. Negate a numeric column to sort descending."""
    entry = F.struct(
        F.struct(*order_by).alias("position"), F.struct(*df.columns).alias("row")
    )
    top_k_df = (
        df.orderBy(*order_by)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return top_k_df.select(F.posexplode("entries")).select(
        "col.row.*", (F.col("pos") + 1).alias(rank_col)
    )


def repeatable_sample(
    df: DataFrame, n_rows: int, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample at most `sample_size` of the `n_rows` rows, in a random order determined only by `id` and `seed`."""
    random_value = uniform_draw("id", seed=seed)
    return (
        df.where(random_value < 2 * sample_size / n_rows)
        .orderBy(random_value)
        .limit(sample_size)
    )
