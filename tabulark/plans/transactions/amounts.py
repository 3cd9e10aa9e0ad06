"""Distributions and outliers of the monetary columns. These jobs profile the raw export, including duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.jobs import job
from tabulark.operators.distributions import density_curves, histograms
from tabulark.operators.outliers import (
    box_statistics,
    fence_outliers,
    quartile_fences,
    zscore_outliers,
)
from tabulark.operators.profiling import count_with_zeros
from tabulark.operators.quantiles import (
    numeric_series,
    summarize,
    summarize_approximately,
    summarize_exactly,
)
from tabulark.runtime import create_local_df
from tabulark.sources.tables import JobOutput, load

MONEY_COLUMNS = (
    "credit_limit",
    "available_money",
    "transaction_amount",
    "current_balance",
)
TAIL_THRESHOLDS = (500, 1200)

_OUTPUT_RENAMES = {"series": "column_name", "value": "amount"}


@job
def outliers_zscore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 3.0,
) -> DataFrame:
    """Flag monetary values more than `threshold` standard deviations from their column's mean.

    Writes `outliers` and the per-column `outlier_counts`.
    """
    values = _load_money_values(spark, data_dir)
    outliers = zscore_outliers(values, summarize(values), threshold)
    return _write_outliers(outliers, JobOutput(spark, output_dir, "outliers_zscore"))


@job
def outliers_iqr(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spread: float = 1.5,
) -> DataFrame:
    """Flag monetary values more than `spread` interquartile ranges outside their column's exact quartiles.

    Writes `outliers` and the per-column `outlier_counts`.
    """
    values = _load_money_values(spark, data_dir)
    outliers = fence_outliers(
        values, quartile_fences(summarize_exactly(values), spread)
    )
    return _write_outliers(outliers, JobOutput(spark, output_dir, "outliers_iqr"))


@job
def zscore_outlier_counts(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Count the values in each monetary column that are more than `threshold` standard deviations from its mean."""
    values = _load_money_values(spark, data_dir)
    return _count_outliers_per_column(
        zscore_outliers(values, summarize(values), threshold).withColumnsRenamed(
            _OUTPUT_RENAMES
        )
    )


@job
def money_box_stats(
    spark: SparkSession, data_dir: str, spread: float = 1.5
) -> DataFrame:
    """Summarise each monetary column: count, mean, dispersion, exact quartiles, box plot whiskers and outlier count."""
    values = _load_money_values(spark, data_dir)
    summaries = summarize_exactly(values)
    box_stats = box_statistics(
        values, MONEY_COLUMNS, summaries, quartile_fences(summaries, spread)
    )
    return box_stats.drop(
        "low_fence", "high_fence", "n_zscore_outliers"
    ).withColumnsRenamed(_OUTPUT_RENAMES)


@job
def approx_outlier_fences(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate quartiles and IQR fences with a one-pass sketch, then get the exact count of values outside the fences."""
    values = _load_money_values(spark, data_dir)
    summaries = summarize_approximately(values, rank_error=rank_error)
    box_stats = box_statistics(
        values, MONEY_COLUMNS, summaries, quartile_fences(summaries, decimals=None)
    )
    fences = box_stats.select(
        "series", "n_values", "q1", "q2", "q3", "low_fence", "high_fence", "n_outliers"
    )
    return fences.withColumnsRenamed(_OUTPUT_RENAMES)


@job
def amount_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin transaction amounts with an automatic bin width, overall and for two upper tails that one chart would hide."""
    amount = F.col("transaction_amount")
    scopes = {"all": amount} | {
        f"over_{threshold}": F.when(amount > threshold, amount)
        for threshold in TAIL_THRESHOLDS
    }
    values = numeric_series(load(spark, data_dir, "card_transactions"), scopes)
    return histograms(values).withColumnRenamed("series", "scope")


@job
def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density curve of all transaction amounts, to overlay on their histogram."""
    values = numeric_series(
        load(spark, data_dir, "card_transactions"), ["transaction_amount"]
    )
    return density_curves(values).drop("series")


@job
def density_by_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of each monetary column separately for fraudulent and non-fraudulent transactions."""
    return compute_money_densities(load(spark, data_dir, "card_transactions"))


def compute_money_densities(transactions: DataFrame) -> DataFrame:
    """Compute a density curve per monetary column and label, each with area 1 so the rare fraud class stays visible."""
    values = numeric_series(transactions, MONEY_COLUMNS, keep=["is_fraud"])
    return density_curves(values, by=["is_fraud"]).withColumnsRenamed(_OUTPUT_RENAMES)


def _load_money_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return numeric_series(
        load(spark, data_dir, "card_transactions"), MONEY_COLUMNS, keep=["txn_id"]
    )


def _count_outliers_per_column(outliers: DataFrame) -> DataFrame:
    columns_df = create_local_df(
        outliers.sparkSession, zip(MONEY_COLUMNS), "column_name string"
    )
    return count_with_zeros(outliers, columns_df, "n_outliers")


def _write_outliers(raw_outliers: DataFrame, output: JobOutput) -> DataFrame:
    outliers = output.write(
        "outliers", raw_outliers.distinct().withColumnsRenamed(_OUTPUT_RENAMES)
    )
    output.write("outlier_counts", _count_outliers_per_column(outliers))
    return outliers
