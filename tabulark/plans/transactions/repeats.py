"""Repeated charge detection: multiple swipes of one card at the same merchant, close in time and for the same amount.

A charge is a transaction with a non-null account, merchant and amount and a valid timestamp. Charges are deduplicated,
partitioned by account and merchant, ordered by timestamp and ID, and compared with the previous charge.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.columns import all_not_null
from tabulark.functions.dates import TIME_RANGES, seconds_between, time_range
from tabulark.jobs import job
from tabulark.operators.ordering import with_previous
from tabulark.operators.profiling import MISSING_LABEL, count_with_zeros
from tabulark.operators.rates import label_rates_by_attribute
from tabulark.plans.transactions.amounts import MONEY_COLUMNS, compute_money_densities
from tabulark.plans.transactions.cleaning import transaction_ts
from tabulark.plans.transactions.fraud import (
    CATEGORY_COLUMNS,
    CATEGORY_PAIR,
    FRAUD_RATE_RENAMES,
    compute_category_pair_rates,
)
from tabulark.runtime import checkpoint, create_local_df, get_parallelism
from tabulark.sources.csv_files import read_csv, write_csv
from tabulark.sources.tables import JobOutput, load

MAX_GAP_SECONDS = 300
MAX_AMOUNT_GAP = 0.01
IDS_PER_TASK = 500_000

CHARGE_KEYS = ("account_number", "merchant_name")
TIME_ORDER = ("transaction_ts", "txn_id")
FILE_ORDER = ("txn_id", "transaction_ts")
REPEAT_COLUMNS = {
    "txn_id": "bigint",
    "account_number": "bigint",
    "merchant_name": "string",
    "transaction_ts": "timestamp_ntz",
    "transaction_amount": "double",
    "is_fraud": "boolean",
}


def charges(transactions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Filter transactions to valid charges and select the comparison columns plus those in `keep`."""
    required_columns = ["txn_id", *CHARGE_KEYS, "transaction_ts", "transaction_amount"]
    parsed_df = transactions.withColumn("transaction_ts", transaction_ts())
    return parsed_df.where(all_not_null(required_columns)).select(
        *dict.fromkeys([*required_columns, *keep])
    )


def with_gaps(
    charges_df: DataFrame,
    keys: Sequence[str] = CHARGE_KEYS,
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Deduplicate charges and add `previous_txn_id`, `gap_seconds` and `amount_gap` (null for each key's first charge)."""
    lagged_df = with_previous(charges_df, keys, order, ["transaction_amount"])
    return lagged_df.select(
        *charges_df.columns,
        F.col("previous.txn_id").alias("previous_txn_id"),
        seconds_between(
            F.col("previous.transaction_ts"), F.col("transaction_ts")
        ).alias("gap_seconds"),
        F.abs(F.col("transaction_amount") - F.col("previous.transaction_amount")).alias(
            "amount_gap"
        ),
    )


def is_repeat(
    max_gap_seconds: int = MAX_GAP_SECONDS, max_amount_gap: float = MAX_AMOUNT_GAP
) -> Column:
    """Build a predicate for `with_gaps` rows that repeat the previous charge. Both thresholds are inclusive."""
    return (
        (F.col("gap_seconds") <= max_gap_seconds)
        & (F.col("amount_gap") <= max_amount_gap)
    ).eqNullSafe(True)


def repeated_charges(
    transactions: DataFrame,
    keep: Sequence[str] = (),
    max_gap_seconds: int = MAX_GAP_SECONDS,
    max_amount_gap: float = MAX_AMOUNT_GAP,
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Return repeated charges with `REPEAT_COLUMNS` and the `keep` columns, excluding each sequence's first charge."""
    charges_df = charges(transactions, ["is_fraud", *keep])
    return (
        with_gaps(charges_df, order=order)
        .where(is_repeat(max_gap_seconds, max_amount_gap))
        .select(*charges_df.columns)
    )


def repeat_fraud_rates(repeats: DataFrame) -> DataFrame:
    """Compute fraud rates per category (nulls dropped) and per merchant category and transaction type (nulls kept)."""
    pair_key = F.concat_ws(
        "|", *(F.coalesce(name, F.lit(MISSING_LABEL)) for name in CATEGORY_PAIR)
    )
    attributes = {name: F.col(name) for name in CATEGORY_COLUMNS} | {
        "category_and_type": pair_key
    }
    rates = label_rates_by_attribute(repeats, attributes, "is_fraud").where(
        F.col("category").isNotNull()
    )
    return rates.withColumnsRenamed({"n_rows": "n_repeats", **FRAUD_RATE_RENAMES})


def count_by_time_of_day(
    counts: DataFrame, repeats: DataFrame, include_hour_zero: bool = False
) -> DataFrame:
    """Count distinct transactions by scope ('all' or 'repeats'), fraud label and time bucket, including zero counts.

    `counts` must cover all transactions and have the columns `is_fraud`, `time_range` and `n_transactions`.
    """
    all_counts = counts.select(
        F.lit("all").alias("scope"), "is_fraud", "time_range", "n_transactions"
    )
    time_bucket = time_range(F.col("transaction_ts"), include_hour_zero)
    scoped_counts = all_counts.union(
        repeats.select(F.lit("repeats"), "is_fraud", time_bucket, F.lit(1))
    )
    expected_groups = create_local_df(
        counts.sparkSession,
        product(("all", "repeats"), (False, True), TIME_RANGES),
        "scope string, is_fraud boolean, time_range string",
    )
    return count_with_zeros(
        scoped_counts.dropna(),
        expected_groups,
        "n_transactions",
        F.col("n_transactions"),
    )


@job
def multi_swipe_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_gap_seconds: int = MAX_GAP_SECONDS,
    max_amount_gap: float = MAX_AMOUNT_GAP,
    in_file_order: bool = False,
) -> DataFrame:
    """Find charges that repeat the previous one on the same account and merchant, and export them as CSV.

    Writes `repeated_charges.csv` and returns the rows read back from it. With `in_file_order`, charges are compared in
    source file order, so a charge timestamped earlier than its predecessor always satisfies the time threshold.
    """
    path = JobOutput(spark, output_dir, "multi_swipe_export").path(
        "repeated_charges.csv"
    )
    transactions = load(spark, data_dir, "card_transactions")
    order = FILE_ORDER if in_file_order else TIME_ORDER
    write_csv(
        repeated_charges(transactions, (), max_gap_seconds, max_amount_gap, order), path
    )
    return read_csv(spark, path, REPEAT_COLUMNS)


@job
def previous_charge_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each charge's time and amount difference from the previous charge on the same account and merchant."""
    gaps_df = with_gaps(charges(load(spark, data_dir, "card_transactions")))
    return gaps_df.select("txn_id", "previous_txn_id", "gap_seconds", "amount_gap")


@job
def multi_swipe_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate of repeated charges by category."""
    return repeat_fraud_rates(
        repeated_charges(load(spark, data_dir, "card_transactions"), CATEGORY_COLUMNS)
    )


@job
def multi_swipe_pair_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate among repeats per merchant category and transaction type, with nulls dropped and kept."""
    repeats = repeated_charges(
        load(spark, data_dir, "card_transactions"), CATEGORY_PAIR
    )
    return compute_category_pair_rates(repeats).withColumnRenamed("n_rows", "n_repeats")


@job
def multi_swipe_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the densities of limits, balances and amounts for fraudulent and non-fraudulent repeated charges."""
    return compute_money_densities(
        checkpoint(
            repeated_charges(load(spark, data_dir, "card_transactions"), MONEY_COLUMNS)
        )
    )


@job
def fraud_by_time_of_day(
    spark: SparkSession, data_dir: str, include_hour_zero: bool = False
) -> DataFrame:
    """Count fraudulent and non-fraudulent transactions by time of day, for all transactions and for repeated charges.

    Hour 0 is excluded unless `include_hour_zero` is set, which assigns it to the 'midnight' bucket.
    """
    transactions = load(spark, data_dir, "card_transactions")
    time_bucket = time_range(transaction_ts(), include_hour_zero).alias("time_range")
    # These rows compress so well that AQE would leave a single task with many millions of IDs to deduplicate.
    n_partitions = max(
        get_parallelism(transactions), math.ceil(transactions.count() / IDS_PER_TASK)
    )
    partitioned_df = transactions.select("txn_id", "is_fraud", time_bucket).repartition(
        n_partitions, "txn_id"
    )
    counts = partitioned_df.distinct().withColumn("n_transactions", F.lit(1))
    return count_by_time_of_day(
        counts, repeated_charges(transactions), include_hour_zero
    )
