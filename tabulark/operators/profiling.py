"""Data quality checks and value counts. Each scans its table once, regardless of the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.functions.columns import melt, quote_identifier

MISSING_LABEL = "None"


def missing_counts(df: DataFrame) -> Column:
    """Build an aggregate that returns the `missing_values` rows as an array, so other checks can share the scan."""
    conditions = (
        f"{quote_identifier(name)} IS NULL"
        + (
            f" OR isnan({quote_identifier(name)})"
            if dtype in ("float", "double")
            else ""
        )
        for name, dtype in df.dtypes
    )

    def summarize(name: Column, missing: Column) -> Column:
        n_rows = F.count("*")
        share = F.try_divide(missing, n_rows).alias("missing_share")
        is_empty = (missing == n_rows).alias("all_missing")
        return F.struct(
            name.alias("column_name"),
            n_rows.alias("n_rows"),
            missing.alias("n_missing"),
            share,
            is_empty,
        )

    return F.zip_with(
        F.lit(df.columns),
        F.expr(f"array({', '.join(f'count_if({c})' for c in conditions)})"),
        summarize,
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column. Empty or malformed strings do not count as missing."""
    return df.agg(missing_counts(df).alias("columns")).select(F.inline("columns"))


def empty_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns whose values are all missing, in alphabetical order."""
    return sorted(
        row.column_name for row in missing_values(df).where("all_missing").collect()
    )


def compare_columns(
    df: DataFrame, pairs: Sequence[tuple[str, str]], key: str
) -> DataFrame:
    """Return the mismatch count and the lowest mismatching `key` for each column pair, using null-safe equality."""
    return df.agg(column_differences(pairs, key).alias("pairs")).select(
        F.inline("pairs")
    )


def column_differences(pairs: Sequence[tuple[str, str]], key: str) -> Column:
    """Build an aggregate that returns the `compare_columns` rows as an array, so other checks can share the scan."""

    def compare_pair(left: str, right: str) -> Column:
        is_mismatch = ~F.col(quote_identifier(left)).eqNullSafe(
            F.col(quote_identifier(right))
        )
        return F.struct(
            F.lit(left).alias("left_column"),
            F.lit(right).alias("right_column"),
            (F.count_if(is_mismatch) == 0).alias("is_duplicate"),
            F.count_if(is_mismatch).alias("n_different"),
            F.min(F.when(is_mismatch, F.col(quote_identifier(key)))).alias(
                f"first_different_{key}"
            ),
        )

    return F.array(*(compare_pair(*pair) for pair in pairs))


def value_shares(df: DataFrame, attributes: Mapping[str, Column]) -> DataFrame:
    """Return `n_rows` per attribute and non-null `category`, with its `share` of the attribute's non-null rows."""
    string_columns = {
        name: column.cast("string") for name, column in attributes.items()
    }
    counts = (
        df.select(melt(string_columns, "attribute", "category"))
        .where(F.col("category").isNotNull())
        .groupBy("attribute", "category")
        .agg(F.count("*").alias("n_rows"))
    )
    total_per_attribute = counts.groupBy("attribute").agg(
        F.sum("n_rows").alias("total")
    )
    with_totals = counts.join(F.broadcast(total_per_attribute), "attribute")
    return with_totals.select(*counts.columns, F.expr("n_rows / total AS share"))


def count_with_zeros(
    df: DataFrame, expected: DataFrame, name: str, weight: Column | int = 1
) -> DataFrame:
    """Count rows grouped by the columns of `expected`, zero-filling any expected group that is absent from `df`."""
    rows = df.select(*expected.columns, F.lit(weight).alias(name))
    return (
        rows.unionByName(expected.withColumn(name, F.lit(0)))
        .groupBy(*expected.columns)
        .agg(F.sum(name).alias(name))
    )
