"""Positive rates of a boolean label by category. Results have the columns `n_rows`, `n_positive` and `rate`.

Each input row counts as `weight` rows, so the input can be either raw rows or pre-aggregated counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tabulark.functions.columns import all_not_null, melt
from tabulark.operators.profiling import MISSING_LABEL

TOTAL_LABEL = "Total"


def label_rates(
    df: DataFrame, keys: Sequence[str], label_col: str, weight: Column | int = 1
) -> DataFrame:
    """Compute the positive rate grouped by `keys`. Null keys are included; rows with a null label are excluded."""
    labelled_df = df.where(F.col(label_col).isNotNull())
    n_positive = F.col(label_col).cast("int") * weight
    counts_df = labelled_df.select(
        *keys, F.lit(weight).alias("n_rows"), n_positive.alias("n_positive")
    )
    return _aggregate_rates(counts_df.groupBy(*keys))


def label_rates_by_attribute(
    df: DataFrame,
    attributes: Mapping[str, Column],
    label_col: str,
    weight: Column | int = 1,
) -> DataFrame:
    """Compute the positive rate per `attribute` and `category` (its value as a string, or null) in a single pass."""
    string_cols = {name: column.cast("string") for name, column in attributes.items()}
    melted_df = df.select(
        label_col,
        F.lit(weight).alias("weight"),
        melt(string_cols, "attribute", "category"),
    )
    return label_rates(melted_df, ["attribute", "category"], label_col, F.col("weight"))


def expand_null_modes(rates: DataFrame, category_cols: Sequence[str]) -> DataFrame:
    """Re-aggregate rates per `null_mode`: 'dropped' excludes null categories and 'kept' counts them as 'None'."""
    modes = F.when(all_not_null(category_cols), F.lit(["dropped", "kept"])).otherwise(
        F.lit(["kept"])
    )
    filled_df = rates.select(F.explode(modes).alias("null_mode"), "*").fillna(
        MISSING_LABEL, list(category_cols)
    )
    return _aggregate_rates(filled_df.groupBy(*_get_group_keys(filled_df)))


def with_totals(rates: DataFrame, category_col: str) -> DataFrame:
    """Return the rates for non-null values of `category_col`, plus a 'Total' row that aggregates them."""
    keys = _get_group_keys(rates)
    subtotal_keys = [key for key in keys if key != category_col]
    grouped = rates.where(F.col(category_col).isNotNull()).groupingSets(
        [keys, subtotal_keys], *keys
    )
    return _aggregate_rates(grouped).fillna(TOTAL_LABEL, [category_col])


def _get_group_keys(rates: DataFrame) -> list[str]:
    return [
        name for name in rates.columns if name not in ("n_rows", "n_positive", "rate")
    ]


def _aggregate_rates(grouped: GroupedData) -> DataFrame:
    totals_df = grouped.agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_positive").alias("n_positive")
    )
    return totals_df.withColumn("rate", F.col("n_positive") / F.col("n_rows"))
