"""Fraud rates and counts by category, card check and card suffix. Input rows are not deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.jobs import job
from tabulark.operators.ordering import number_rows
from tabulark.operators.rates import (
    expand_null_modes,
    label_rates,
    label_rates_by_attribute,
    with_totals,
)
from tabulark.plans.transactions.cleaning import build_card_checks
from tabulark.runtime import checkpoint
from tabulark.sources.tables import load

CATEGORY_COLUMNS = (
    "merchant_country",
    "pos_entry_mode",
    "pos_condition_code",
    "merchant_category",
    "transaction_type",
)
CATEGORY_PAIR = ("merchant_category", "transaction_type")
FRAUD_RATE_RENAMES = {"n_positive": "n_fraud", "rate": "fraud_rate"}


def compute_category_rates(
    transactions: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Compute the fraud rate for every value of `CATEGORY_COLUMNS`, both excluding and including nulls."""
    rates = label_rates_by_attribute(
        transactions,
        {name: F.col(name) for name in CATEGORY_COLUMNS},
        "is_fraud",
        weight,
    )
    return expand_null_modes(rates, ["category"]).withColumnsRenamed(FRAUD_RATE_RENAMES)


def compute_category_pair_rates(
    transactions: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Compute the fraud rate for every combination of `CATEGORY_PAIR`, both excluding and including nulls."""
    rates = label_rates(transactions, CATEGORY_PAIR, "is_fraud", weight)
    return expand_null_modes(rates, CATEGORY_PAIR).withColumnsRenamed(
        FRAUD_RATE_RENAMES
    )


def compute_card_check_rates(
    transactions: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Compute counts and fraud rates per check and result, with totals. Requires the `build_card_checks` columns."""
    rates = label_rates_by_attribute(
        transactions,
        {name: F.col(name) for name in build_card_checks()},
        "is_fraud",
        weight,
    )
    return with_totals(rates, "category").selectExpr(
        "attribute AS check_name",
        "category AS check_result",
        "n_rows - n_positive AS n_non_fraud",
        "n_positive AS n_fraud",
        "n_rows",
        "rate AS fraud_rate",
    )


@job
def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for every value of the categorical columns, both excluding and including nulls."""
    return compute_category_rates(load(spark, data_dir, "card_transactions"))


@job
def fraud_rate_by_category_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate per merchant category and transaction type, both excluding and including nulls."""
    return compute_category_pair_rates(load(spark, data_dir, "card_transactions"))


@job
def card_check_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the card checks against the fraud label, with totals and the fraud rate per result."""
    return compute_card_check_rates(
        load(spark, data_dir, "card_transactions").withColumns(build_card_checks())
    )


@job
def card_suffix_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank card suffixes by fraudulent transaction count, and flag those that are not four digits long."""
    counts = checkpoint(
        load(spark, data_dir, "card_transactions")
        .where(F.col("card_last4").isNotNull())
        .groupBy("card_last4")
        .agg(F.count("*").alias("n_rows"), F.count_if("is_fraud").alias("n_fraud"))
        .withColumn("most_fraud_first", -F.col("n_fraud"))
    )
    return number_rows(counts, ["most_fraud_first", "card_last4"]).select(
        F.col("card_last4").cast("string").alias("last4_text"),
        (~build_card_checks()["is_four_digits"]).alias("is_irregular"),
        "n_rows",
        "n_fraud",
        F.col("row_no").cast("int").alias("fraud_rank"),
    )
