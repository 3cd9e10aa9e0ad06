"""Transaction tests with hand-computed expected values. All accounts, merchants and card codes are synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from tabulark.plans.transactions import amounts, cleaning, repeats
from tabulark.sources.schemas import MissingColumnsError
from tabulark.sources.tables import load
from tests.support import make_transaction, get_executed_plan, frame, read_table, rows


def get_repeat_ids(spark, input_dir: str, **thresholds) -> list[int]:
    return [
        txn_id
        for (txn_id,) in rows(
            repeats.multi_swipe_export(spark, input_dir, **thresholds), "txn_id"
        )
    ]


def test_multi_swipe_thresholds_are_inclusive_and_apply_to_consecutive_charges(
    spark, tables
):
    input_dir = tables(
        card_transactions=[
            *(
                make_transaction(1 + i, seconds)
                for i, seconds in enumerate([0, 300, 600, 901])
            ),
            *(
                make_transaction(11 + i, 60 * i, amount, account_number=2)
                for i, amount in enumerate([10.0, 99.0, 10.0])
            ),
            *(
                make_transaction(21 + i, i, amount, account_number=3)
                for i, amount in enumerate([10.0, 10.01, 1.0, 1.01])
            ),
        ]
    )
    assert get_repeat_ids(spark, input_dir) == [2, 3, 22]
    assert get_repeat_ids(spark, input_dir, max_gap_seconds=60, max_amount_gap=89) == [
        12,
        13,
        22,
        23,
        24,
    ]


def test_multi_swipe_detection_ignores_duplicates_and_invalid_rows(spark, tables):
    ignored_txns = [
        make_transaction(2, 1, None),
        make_transaction(3, 2, transaction_time="unknown"),
        make_transaction(4, 3, merchant_name="shop"),
    ]
    null_merchant_txns = [
        make_transaction(7, 0, merchant_name=None),
        make_transaction(8, 1, merchant_name=None),
    ]
    input_dir = tables(
        card_transactions=[
            make_transaction(9, 0),
            make_transaction(9, 0),
            *ignored_txns,
            make_transaction(1, 4),
            *null_merchant_txns,
        ]
    )
    assert get_repeat_ids(spark, input_dir) == [1]


def test_time_deltas_ignore_daylight_saving(spark, tables):
    times = ["2023-03-12T01:59:00", "2023-03-12T02:30:00", "2023-03-12T03:01:00"]
    input_dir = tables(
        card_transactions=[
            make_transaction(i, 0, transaction_time=time)
            for i, time in enumerate(times)
        ]
    )
    deltas_df = repeats.previous_charge_delta(spark, input_dir)
    assert rows(deltas_df) == [(0, None, None, None), (1, 0, 1860, 0), (2, 1, 1860, 0)]
    assert rows(cleaning.transaction_cleaning(spark, input_dir), "time_of_day") == [
        (time[11:],) for time in times
    ]


def test_export_preserves_special_characters_and_overwrites_only_its_output(
    spark, tables, out
):
    names = ["", " ", ' "Joe\'s", \\ Café ', "two\r\nlines\n", "null"]
    txns = [
        make_transaction(2 * i + j, j, merchant_name=name, is_fraud=None)
        for i, name in enumerate(names)
        for j in (0, 1)
    ]
    result_df = repeats.multi_swipe_export(spark, tables(card_transactions=txns), out)
    expected_time = datetime(2023, 1, 1) + timedelta(seconds=1)
    assert rows(result_df) == [
        (2 * i + 1, 1, name, expected_time, 10.0, None) for i, name in enumerate(names)
    ]
    Path(out, "notes.txt").write_text("keep me")
    assert (
        repeats.multi_swipe_export(
            spark, tables(card_transactions=txns[:1]), out
        ).count()
        == 0
    )
    assert Path(out, "notes.txt").exists()


def test_malformed_and_invalid_dates_parse_to_null(spark, tables, out):
    invalid_times = [
        "2023-02-30T10:15:00",
        "2023-05-04T24:00:00",
        "2023-5-04T10:00:00",
        "2023-05-04 10:00:00",
    ]
    invalid_times += [
        "2023-05-04",
        "2023-05-04T10:00:00Z",
        "2023-05-04T10:00:00\n",
        " 2023-05-04T10:00:00",
        "",
    ]
    card_codes = {"card_last4": 42, "card_cvv": 7, "entered_cvv": 7}
    valid_fields = {
        "card_expiry": "02/2027",
        "account_open_date": "2020-02-29",
        **card_codes,
    }
    invalid_fields = {
        "card_expiry": "13/2026",
        "account_open_date": "2021-02-29",
        "address_change_date": "0000-01-01",
    }
    raw_txns = [
        make_transaction(0, 3_600, **valid_fields),
        *(
            make_transaction(1 + i, 0, transaction_time=t, **invalid_fields)
            for i, t in enumerate(invalid_times)
        ),
    ]
    valid_row, *invalid_rows = rows(
        cleaning.transaction_cleaning(
            spark, tables(card_transactions=raw_txns * 2), out
        )
    )
    assert valid_row[1:5] == (
        datetime(2023, 1, 1, 1),
        date(2023, 1, 1),
        "01:00:00",
        "midnight",
    )
    assert valid_row[5:] == (
        date(2027, 2, 1),
        date(2020, 2, 29),
        None,
        "42",
        False,
        True,
    )
    assert [row[1:] for row in invalid_rows] == [(None,) * 10] * 9
    assert ("address_change_date", 1, 9) in rows(
        spark.read.parquet(f"{out}/date_problems")
    )
    columns = spark.read.parquet(f"{out}/clean_transactions").columns
    assert "merchant_name" in columns and "credit_limit" not in columns


def test_hours_are_binned_into_right_closed_time_ranges(spark, tables):
    input_dir = tables(
        card_transactions=[
            make_transaction(hour, hour * 3_600 + 3_599)
            for hour in (0, 1, 6, 7, 12, 13, 18, 19, 23)
        ]
    )
    time_ranges = [
        label
        for _, label in rows(
            cleaning.transaction_cleaning(spark, input_dir), "txn_id", "time_range"
        )
    ]
    assert time_ranges == [
        None,
        *np.repeat(["midnight", "morning", "afternoon", "evening"], 2),
    ]
    assert [
        count for *_, count in rows(repeats.fraud_by_time_of_day(spark, input_dir))
    ] == [2] * 4 + [0] * 12


def test_csv_input_matches_parquet_and_raises_on_missing_columns(
    spark, data_dir, tmp_path
):
    raw_df = spark.read.parquet(f"{data_dir}/card_transactions.parquet")
    raw_df = raw_df.withColumnRenamed("transaction_time", "transactionDateTime")
    raw_df.write.csv(
        f"{tmp_path}/a/card_transactions.csv",
        header=True,
        escape='"',
        ignoreTrailingWhiteSpace=False,
    )
    assert rows(repeats.multi_swipe_export(spark, f"{tmp_path}/a")) == rows(
        repeats.multi_swipe_export(spark, data_dir)
    )
    raw_df.drop("card_cvv").limit(1).write.csv(
        f"{tmp_path}/b/card_transactions.csv", header=True
    )
    with pytest.raises(MissingColumnsError, match="card_cvv"):
        cleaning.transaction_cleaning(spark, f"{tmp_path}/b")


def test_charge_delta_plan_prunes_columns_and_avoids_python_udfs(spark, data_dir):
    plan = get_executed_plan(repeats.previous_charge_delta(spark, data_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull" in plan
    assert not any(term in plan for term in ("credit_limit", "Python", "Arrow"))


def test_approx_quartiles_are_within_tolerance_and_outlier_counts_are_exact(
    spark, data_dir
):
    transactions = read_table(data_dir, "card_transactions")
    for row in frame(amounts.approx_outlier_fences(spark, data_dir)).itertuples():
        values = transactions[row.column_name].dropna()
        assert row.n_values == len(values)
        for p, quartile in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert (values < quartile).mean() <= p + 0.001 and (
                values <= quartile
            ).mean() >= p - 0.001
        assert row.high_fence == row.q3 + 1.5 * (row.q3 - row.q1)
        assert row.n_outliers == (~values.between(row.low_fence, row.high_fence)).sum()
