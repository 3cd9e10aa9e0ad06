"""The full transaction analysis, written as a directory of report tables.

The report sections share seven scans: one for the column checks, one for the small aggregate table used by all rates
and shares, two for repeated charges, and three for exact quartiles and outliers.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.columns import all_not_null
from tabulark.functions.dates import time_range
from tabulark.jobs import job
from tabulark.operators.outliers import box_statistics, quartile_fences
from tabulark.operators.profiling import column_differences, missing_counts
from tabulark.operators.quantiles import numeric_series, summarize_exactly
from tabulark.plans.quality import SUSPECTED_DUPLICATES
from tabulark.plans.transactions import fraud
from tabulark.plans.transactions.amounts import MONEY_COLUMNS
from tabulark.plans.transactions.cleaning import build_card_checks, transaction_ts
from tabulark.plans.transactions.repeats import (
    repeat_fraud_rates,
    repeated_charges,
    count_by_time_of_day,
)
from tabulark.runtime import checkpoint, run_concurrently
from tabulark.sources.reports import Report
from tabulark.sources.tables import load


@job
def fraud_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analyze the raw transactions, write the report tables and return the summary metrics.

    Read the completed report with `sources.reports.read_report`. A rerun overwrites every table.
    """
    transactions = load(spark, data_dir, "card_transactions")
    with Report(spark, output_dir, "fraud_report") as report:
        section_writers = (
            partial(_write_checks_and_rates, report, transactions),
            lambda: report.write(
                "repeated_charges",
                repeated_charges(transactions, fraud.CATEGORY_COLUMNS),
            ),
            partial(_write_amount_statistics, report, transactions),
        )
        (empty_columns, counts), repeats, _ = run_concurrently(spark, section_writers)
        tables = {
            "headline": _compute_summary_metrics(counts, repeats, empty_columns),
            "fraud_by_time_of_day": count_by_time_of_day(counts, repeats),
            "repeat_fraud_rates": repeat_fraud_rates(repeats),
        }
        return report.write_all(tables)["headline"]


def _write_checks_and_rates(
    report: Report, transactions: DataFrame
) -> tuple[list[str], DataFrame]:
    """Write the data quality and fraud rate tables. Return the names of empty columns and the aggregated counts."""
    differences = column_differences(SUSPECTED_DUPLICATES, "txn_id")
    checks = checkpoint(
        transactions.agg(
            missing_counts(transactions).alias("missing"), differences.alias("pairs")
        )
    )
    empty_columns = sorted(
        column.column_name for column in checks.first().missing if column.all_missing
    )
    counts = checkpoint(_aggregate_transactions(transactions, empty_columns))
    weight = F.col("n_copies")
    report.write_all(
        {
            "missing_values": checks.select(F.inline("missing")),
            "duplicate_columns": checks.select(F.inline("pairs")),
            "fraud_by_category": fraud.compute_category_rates(counts, weight),
            "fraud_by_category_pair": fraud.compute_category_pair_rates(counts, weight),
            "fraud_by_card_check": fraud.compute_card_check_rates(counts, weight),
        }
    )
    return empty_columns, counts


def _write_amount_statistics(report: Report, transactions: DataFrame) -> None:
    values = numeric_series(transactions, MONEY_COLUMNS)
    summaries = summarize_exactly(values)
    box_stats = box_statistics(
        values, MONEY_COLUMNS, summaries, quartile_fences(summaries)
    )
    column_stats = box_stats.withColumnRenamed("series", "column_name")
    report.write_all(
        {
            "amount_statistics": column_stats.drop(
                "low_fence", "high_fence", "n_zscore_outliers"
            ),
            "zscore_outlier_counts": column_stats.selectExpr(
                "column_name", "n_zscore_outliers AS n_outliers"
            ),
        }
    )


def _aggregate_transactions(
    transactions: DataFrame, empty_columns: Sequence[str]
) -> DataFrame:
    """Group by categories and flags, computing the row count (`n_copies`) and the deduplicated count and total amount."""
    amount = F.col("transaction_amount")
    flags = build_card_checks() | {
        "time_range": time_range(transaction_ts()),
        "is_incomplete": ~all_not_null(
            name for name in transactions.columns if name not in empty_columns
        ),
        "is_free": amount == 0,
    }
    group_columns = ["is_fraud", *fraud.CATEGORY_COLUMNS, *flags]
    deduplicated_df = (
        transactions.withColumns(flags)
        .groupBy("txn_id", amount, *group_columns)
        .count()
    )
    aggregations = (
        F.sum("count").alias("n_copies"),
        F.count("*").alias("n_transactions"),
        F.sum(amount).alias("amount"),
    )
    return deduplicated_df.groupBy(group_columns).agg(*aggregations)


def _compute_summary_metrics(
    counts: DataFrame, repeats: DataFrame, empty_columns: Sequence[str]
) -> DataFrame:
    """Summarize distinct transactions in one row, including the incomplete, zero-amount, fraud and repeat shares."""
    repeat_amounts = repeats.selectExpr(
        "is_fraud", "transaction_amount AS repeat_amount"
    )

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n_transactions"))), F.lit(0))

    total_count = count_where(F.lit(True))
    is_fraud = F.col("is_fraud")
    conditions = {
        "incomplete_share": F.col("is_incomplete"),
        "zero_amount_share": F.col("is_free"),
        "fraud_share": is_fraud,
        "non_fraud_share": ~is_fraud,
    }
    return counts.unionByName(repeat_amounts, allowMissingColumns=True).agg(
        total_count.alias("n_transactions"),
        F.lit(empty_columns).cast("array<string>").alias("empty_columns"),
        *(
            F.try_divide(count_where(condition), total_count).alias(name)
            for name, condition in conditions.items()
        ),
        F.count("repeat_amount").alias("n_repeats"),
        F.try_divide(F.count("repeat_amount"), total_count).alias("repeat_share"),
        F.try_divide(
            F.coalesce(F.sum("repeat_amount"), F.lit(0.0)), F.sum("amount")
        ).alias("repeat_amount_share"),
        F.avg(F.when(~is_fraud, F.col("repeat_amount"))).alias("mean_non_fraud_repeat"),
    )
