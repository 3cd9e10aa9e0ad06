"""Data quality checks to run on the raw tables before analysis: missing values, duplicate columns and class balance."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.jobs import job
from tabulark.operators.profiling import (
    MISSING_LABEL,
    compare_columns,
    missing_values,
    value_shares,
)
from tabulark.sources.image_records import RecordLayout
from tabulark.sources.tables import load

PROFILED_TABLES = ("card_transactions", "reviews", "restaurants")
# Pairs of transaction columns that may contain identical values.
SUSPECTED_DUPLICATES = (
    ("account_number", "customer_id"),
    ("acq_country", "merchant_country"),
    ("card_cvv", "entered_cvv"),
    ("account_open_date", "address_change_date"),
    ("expiry_key_match", "is_fraud"),
)


@job
def null_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Report missing values for every column of the transaction, review and restaurant tables."""
    profiles = (
        missing_values(load(spark, data_dir, table)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in tables
    )
    return reduce(DataFrame.unionByName, profiles)


@job
def duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check suspected duplicate transaction columns for equality and report the first mismatched row of each pair."""
    return compare_columns(
        load(spark, data_dir, "card_transactions"), SUSPECTED_DUPLICATES, "txn_id"
    )


@job
def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class distribution of each labelled table. Null labels are counted as 'None'."""
    label_cols = {
        "card_transactions": F.col("is_fraud"),
        "patients": F.col("outcome"),
        "image_records": RecordLayout().label(F.col("payload")),
    }
    distributions = (
        value_shares(
            load(spark, data_dir, table),
            {table: F.coalesce(label.cast("string"), F.lit(MISSING_LABEL))},
        )
        for table, label in label_cols.items()
    )
    return reduce(DataFrame.unionByName, distributions).withColumnsRenamed(
        {"attribute": "table_name", "category": "label"}
    )
