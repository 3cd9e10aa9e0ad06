"""Clean the raw transaction export and convert it to a typed table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.columns import all_not_null
from tabulark.functions.dates import (
    parse_date,
    parse_month,
    parse_timestamp,
    time_of_day,
    time_range,
)
from tabulark.jobs import job
from tabulark.operators.ordering import number_rows
from tabulark.operators.profiling import empty_columns
from tabulark.runtime import checkpoint
from tabulark.sources.tables import JobOutput, load

# Maps each raw date column to its (parsed column name, parser).
DATE_COLUMNS = {
    "transaction_time": ("transaction_ts", parse_timestamp),
    "card_expiry": ("expiry_date", parse_month),
    "account_open_date": ("opened_date", parse_date),
    "address_change_date": ("address_date", parse_date),
}
DERIVED_COLUMNS = (
    "transaction_ts",
    "transaction_date",
    "time_of_day",
    "time_range",
    "expiry_date",
    "opened_date",
    "address_date",
    "last4_text",
    "is_four_digits",
    "cvv_match",
)


def transaction_ts() -> Column:
    """Parse `transaction_time` as a timestamp, returning null if it is missing or invalid."""
    return parse_timestamp(F.col("transaction_time"))


def build_card_checks() -> dict[str, Column]:
    """Build the CVV and suffix length checks. Codes were read as numbers, so a suffix with leading zeros fails."""
    return {
        "cvv_match": F.col("card_cvv") == F.col("entered_cvv"),
        "is_four_digits": F.length(F.col("card_last4").cast("string")) == 4,
    }


def with_derived_columns(transactions: DataFrame) -> DataFrame:
    """Add parsed dates, the time of day and the card checks. Invalid input yields null; no rows are dropped."""
    parsed_df = transactions.withColumns(
        {
            parsed_col: parse(F.col(source_col))
            for source_col, (parsed_col, parse) in DATE_COLUMNS.items()
        }
    )
    timestamp = F.col("transaction_ts")
    return parsed_df.withColumns(
        {
            "transaction_date": timestamp.cast("date"),
            "time_of_day": time_of_day(timestamp),
            "time_range": time_range(timestamp),
            "last4_text": F.col("card_last4").cast("string"),
            **build_card_checks(),
        }
    )


def date_problems(clean_df: DataFrame) -> DataFrame:
    """Count the missing and unparsable values in each date column."""

    def count_problems(source_col: str, parsed_col: str) -> Column:
        n_non_null = F.count(
            source_col if source_col in clean_df.columns else F.lit(None)
        )
        return F.struct(
            F.lit(source_col).alias("column_name"),
            (F.count("*") - n_non_null).alias("n_missing"),
            (n_non_null - F.count(parsed_col)).alias("n_unparsable"),
        )

    column_stats = F.array(
        *(
            count_problems(source_col, parsed_col)
            for source_col, (parsed_col, _) in DATE_COLUMNS.items()
        )
    )
    return clean_df.agg(column_stats.alias("columns")).select(F.inline("columns"))


@job
def transaction_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw export: deduplicate rows, drop empty columns, parse dates, and derive time and card flags.

    Writes `clean_transactions` and `date_problems`, and returns the derived columns of every transaction.
    """
    raw_df = load(spark, data_dir, "card_transactions")
    output = JobOutput(spark, output_dir, "transaction_cleaning")
    clean_df = output.write(
        "clean_transactions",
        with_derived_columns(raw_df.distinct()).drop(*_find_empty_columns(raw_df)),
    )
    output.write("date_problems", date_problems(clean_df))
    return clean_df.select("txn_id", *DERIVED_COLUMNS)


@job
def transaction_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop transactions with a null time or amount, and assign consecutive row numbers from 1 in file order."""
    valid_df = load(spark, data_dir, "card_transactions").where(
        all_not_null(["transaction_time", "transaction_amount"])
    )
    return number_rows(checkpoint(valid_df.select("txn_id").distinct()), ["txn_id"])


@job
def complete_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop entirely empty columns, then keep the distinct transactions with no missing values.

    Writes `complete_transactions`, and returns one summary row with the number retained and the fraction dropped.
    """
    raw_df = load(spark, data_dir, "card_transactions")
    pruned_df = raw_df.drop(*_find_empty_columns(raw_df))
    complete_df = pruned_df.where(all_not_null(pruned_df.columns)).distinct()
    n_complete = (
        JobOutput(spark, output_dir, "complete_transactions")
        .write("complete_transactions", complete_df)
        .count()
    )
    counts = raw_df.agg(
        F.count_distinct("txn_id").alias("n_transactions"),
        F.lit(n_complete).cast("long").alias("n_complete"),
    )
    return counts.withColumn(
        "lost_share", F.expr("try_divide(n_transactions - n_complete, n_transactions)")
    )


def _find_empty_columns(transactions: DataFrame) -> list[str]:
    """Return the names of empty columns. Excludes `txn_id`, since every column is empty in a table with no rows."""
    return [name for name in empty_columns(transactions) if name != "txn_id"]
