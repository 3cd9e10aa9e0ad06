"""Compute fraud rates and detect repeated charges in a transaction stream that may have late or duplicate records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.dates import seconds_between
from tabulark.jobs import job
from tabulark.operators.joins import skewed_join
from tabulark.operators.profiling import MISSING_LABEL
from tabulark.operators.rates import label_rates
from tabulark.plans.transactions.cleaning import transaction_ts
from tabulark.plans.transactions.fraud import FRAUD_RATE_RENAMES
from tabulark.plans.transactions.repeats import (
    CHARGE_KEYS,
    MAX_GAP_SECONDS,
    REPEAT_COLUMNS,
    charges,
    is_repeat,
    with_gaps,
)
from tabulark.runtime import checkpoint, run_concurrently, collect_if_small
from tabulark.sources.schemas import ddl
from tabulark.sources.tables import JobOutput, load_stream
from tabulark.streaming.sinks import KeyedTable, run_stream

DAYS_PER_PARTITION = 32
MAX_PRUNING_DAYS = 5_000

_TIME_BUCKETS_PER_DAY = 24 * 60 * 60 // MAX_GAP_SECONDS
_RATE_KEYS = ("transaction_date", "merchant_category")
_RATE_SCHEMA = "transaction_date date, merchant_category string, n_transactions bigint, n_fraud bigint, fraud_rate double"


def daily_fraud_rates(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of `fraud_rate_stream`, which can be read while the stream is running."""
    return KeyedTable(
        spark, f"{output_dir}/daily_fraud_rates", _RATE_SCHEMA, _RATE_KEYS
    )


def get_repeats_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of `multi_swipe_stream`, which can be read while the stream is running."""
    return KeyedTable(
        spark, f"{output_dir}/repeated_charges", ddl(REPEAT_COLUMNS), ["txn_id"]
    )


@job
def fraud_rate_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Upsert the fraud rate per day and merchant category into `daily_fraud_rates`.

    Duplicates can arrive at any time, so all ids are stored in the `counted` table rather than in the state store.
    Each batch reads only the affected days and recomputes the affected groups.
    """
    output = JobOutput(spark, output_dir, "fraud_rate_stream")
    table = daily_fraud_rates(spark, output.folder)
    history_path = output.path("counted")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history = (
            _read_history_for_days(batch_df.select("day"), batch_df, history_path)
            if batch_id
            else batch_df.limit(0)
        )
        affected = skewed_join(
            history,
            batch_df.select(*_RATE_KEYS).distinct(),
            *_RATE_KEYS,
            how="left_semi",
        )
        rates = label_rates(
            affected.unionByName(batch_df).distinct(), _RATE_KEYS, "is_fraud"
        )
        updates = rates.withColumnsRenamed(
            {"n_rows": "n_transactions", **FRAUD_RATE_RENAMES}
        )
        writes = lambda: _append_to_history(
            batch_df, history_path, "day"
        ), lambda: table.upsert(updates, batch_id)
        run_concurrently(spark, writes)

    transactions = load_stream(
        spark, data_dir, "card_transactions", files_per_batch
    ).select(
        "txn_id",
        transaction_ts().cast("date").alias("transaction_date"),
        F.coalesce("merchant_category", F.lit(MISSING_LABEL)).alias(
            "merchant_category"
        ),
        "is_fraud",
    )
    run_stream(
        _with_day_and_period(transactions.dropna(), F.unix_date("transaction_date")),
        process_batch,
        output,
        every_seconds,
    )
    return table.read()


@job
def multi_swipe_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain `repeated_charges`. A late charge can create a repeat, or retract one by falling between two charges.

    Charge history is stored in the `charges` table rather than in per-key state, which a hot account would outgrow.
    """
    output = JobOutput(spark, output_dir, "multi_swipe_stream")
    table = get_repeats_table(spark, output.folder)
    history_path = output.path("charges")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = _with_time_bucket(batch_df).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        history = (
            _read_adjacent_history(new_df, history_path).where(
                F.col("batch_id") < batch_id
            )
            if batch_id
            else new_df.limit(0)
        )
        writes = (
            lambda: _append_to_history(new_df, history_path, "slot"),
            lambda: table.upsert(_compute_repeat_changes(history, new_df), batch_id),
        )
        run_concurrently(spark, writes)

    stream = charges(
        load_stream(spark, data_dir, "card_transactions", files_per_batch), ["is_fraud"]
    )
    run_stream(stream, process_batch, output, every_seconds)
    return table.read()


def _with_time_bucket(df: DataFrame) -> DataFrame:
    """Add a time bucket (`slot`) of `MAX_GAP_SECONDS`, so that a charge only affects its own bucket and the next."""
    epoch_seconds = seconds_between(
        F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("transaction_ts")
    )
    bucket = F.floor(epoch_seconds / MAX_GAP_SECONDS)
    return _with_day_and_period(
        df.withColumn("slot", bucket), F.floor(bucket / _TIME_BUCKETS_PER_DAY)
    )


def _with_day_and_period(df: DataFrame, day: Column) -> DataFrame:
    return df.withColumns({"day": day, "period": F.floor(day / DAYS_PER_PARTITION)})


def _append_to_history(new_df: DataFrame, path: str, sort_column: str) -> None:
    """Append rows to the history table. A replayed batch adds duplicates, which are safely deduplicated downstream."""
    sorted_df = (
        new_df.distinct()
        .hint("rebalance", "period")
        .sortWithinPartitions("period", sort_column)
    )
    sorted_df.write.partitionBy("period").parquet(path, mode="append")


def _read_history_for_days(
    days: DataFrame, template_df: DataFrame, path: str
) -> DataFrame:
    """Read the history for at least the given `day` values, pruning other partitions and row groups where possible."""
    history = template_df.sparkSession.read.schema(template_df.schema).parquet(path)
    if (collected_days := collect_if_small(days.distinct(), MAX_PRUNING_DAYS)) is None:
        return history
    day_set = set(collected_days["day"].to_pylist())
    return history.where(
        _is_in("period", {day // DAYS_PER_PARTITION for day in day_set})
        & _is_in("day", day_set)
    )


def _read_adjacent_history(new_df: DataFrame, path: str) -> DataFrame:
    """Read stored charges that match a new charge's account and merchant, in the same or an adjacent time bucket."""
    buckets = new_df.select(
        *CHARGE_KEYS, F.expr("explode(array(slot - 1, slot, slot + 1)) AS slot")
    )
    history = _read_history_for_days(
        buckets.select(F.floor(F.col("slot") / _TIME_BUCKETS_PER_DAY).alias("day")),
        new_df,
        path,
    )
    return skewed_join(
        history, buckets.distinct(), *CHARGE_KEYS, "slot", how="left_semi"
    )


def _is_in(column: str, values: set[int]) -> Column:
    return F.expr(
        f"{column} IN ({', '.join(map(str, sorted(values)))})" if values else "false"
    )


def _compute_repeat_changes(history: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the repeats that the new charges create or retract, with retractions flagged by `is_withdrawn`.

    Repeats are detected without the new charges (change -1) and with them (change +1). A charge at the edge of the
    loaded time buckets may be missing its predecessor, but this happens in both versions and cancels out.
    """
    versions = history.selectExpr(
        *REPEAT_COLUMNS, "explode(array(-1, 1)) AS change"
    ).union(new_df.selectExpr(*REPEAT_COLUMNS, "1 AS change"))
    repeats = with_gaps(checkpoint(versions), [*CHARGE_KEYS, "change"]).where(
        is_repeat()
    )
    net_changes = repeats.groupBy(*REPEAT_COLUMNS).agg(F.sum("change").alias("change"))
    return net_changes.where("change != 0").selectExpr(
        *REPEAT_COLUMNS, "change < 0 AS is_withdrawn"
    )
