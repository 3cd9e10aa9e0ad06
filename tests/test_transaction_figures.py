"""Test transaction statistics on small synthetic datasets with hand-computed expected values."""

import math
from statistics import NormalDist

import pytest

from tabulark.plans import quality
from tabulark.plans.transactions import amounts, cleaning, fraud, repeats
from tests.support import make_transaction, rows


def make_transactions_with_amounts(*values: float | None, **overrides) -> list[dict]:
    return [
        make_transaction(txn_id, 0, value, **overrides)
        for txn_id, value in enumerate(values)
    ]


def assert_density_curve(density_df, values: list[float], stddev: float) -> None:
    bandwidth = stddev * len(values) ** -0.2
    start = min(values) - 3 * bandwidth
    stop = max(values) + 3 * bandwidth
    grid = [start + (stop - start) * i / 199 for i in range(200)]
    densities = [
        sum(NormalDist(value, bandwidth).pdf(x) for value in values) / len(values)
        for x in grid
    ]
    expected = [
        pytest.approx((i, bandwidth, *point))
        for i, point in enumerate(zip(grid, densities))
    ]
    assert rows(density_df, "point_no", "bandwidth", "x", "density") == expected


def test_null_profile_duplicate_columns_and_class_balance(spark, tables):
    null_txn = make_transaction(
        5, 0, None, merchant_name="", customer_id=1, card_cvv=7, is_fraud=None
    )
    nan_txn = make_transaction(
        3,
        0,
        math.nan,
        merchant_name=None,
        customer_id=1,
        card_cvv=7,
        entered_cvv=7,
        acq_country="US",
    )
    # Synthetic image records: one with an out-of-range class label and one with a truncated payload.
    payloads = [bytes([0] * 7 + [200] + [0] * 12_288), bytes(9)]
    input_dir = tables(
        card_transactions=[
            null_txn,
            null_txn,
            nan_txn,
            make_transaction(9, 0, customer_id=1, is_fraud=True, expiry_key_match=True),
        ],
        reviews=[],
        restaurants=[{"restaurant_name": " "}],
        patients=[{"patient_id": 1, "outcome": 0}],
        image_records=[
            {"record_no": i, "payload": payload} for i, payload in enumerate(payloads)
        ],
    )
    profile = {row[:2]: row[2:] for row in rows(quality.null_profile(spark, input_dir))}
    assert profile["card_transactions", "transaction_amount"] == (4, 3, 0.75, False)
    assert profile["card_transactions", "merchant_name"] == (4, 1, 0.25, False)
    assert profile["restaurants", "cuisine"] == (1, 1, 1.0, True)
    assert profile["reviews", "review_id"] == (0, 0, None, True)
    assert rows(quality.duplicate_columns(spark, input_dir)) == [
        ("account_number", "customer_id", True, 0, None),
        ("account_open_date", "address_change_date", True, 0, None),
        ("acq_country", "merchant_country", False, 1, 3),
        ("card_cvv", "entered_cvv", False, 2, 5),
        ("expiry_key_match", "is_fraud", False, 1, 3),
    ]
    assert rows(quality.class_balance(spark, input_dir)) == [
        ("card_transactions", "None", 2, 0.5),
        ("card_transactions", "false", 1, 0.25),
        ("card_transactions", "true", 1, 0.25),
        ("image_records", "200", 1, 0.5),
        ("image_records", "None", 1, 0.5),
        ("patients", "0", 1, 1.0),
    ]


def test_numbering_and_completeness_deduplicate_transactions(spark, tables, out):
    raw_txns = [
        make_transaction(70, 0),
        make_transaction(70, 0),
        make_transaction(-2, 9, transaction_time="junk"),
        make_transaction(5, 0, None),
    ]
    input_dir = tables(
        card_transactions=[*raw_txns, make_transaction(8, 0, transaction_time=None)]
    )
    assert rows(cleaning.transaction_numbering(spark, input_dir)) == [(-2, 1), (70, 2)]
    assert rows(cleaning.complete_transactions(spark, input_dir, out)) == [(4, 2, 0.5)]
    assert rows(spark.read.parquet(f"{out}/complete_transactions"), "txn_id") == [
        (-2,),
        (70,),
    ]


def test_duplicate_outlier_is_counted_twice_but_listed_once(spark, tables):
    # Two values of -25 and 23 zeros give a mean of -2 and a sample variance of (2 * 23^2 + 23 * 2^2) / 24.
    baseline_txns = make_transactions_with_amounts(*[0.0] * 23, None, credit_limit=5.0)
    outlier_txn = make_transaction(99, 0, -25.0)
    input_dir = tables(card_transactions=[*baseline_txns, outlier_txn, outlier_txn])
    z_score = pytest.approx(-23 / math.sqrt(1150 / 24))
    assert rows(amounts.outliers_zscore(spark, input_dir)) == [
        (99, "transaction_amount", -25.0, z_score)
    ]
    assert [
        count for _, count in rows(amounts.zscore_outlier_counts(spark, input_dir))
    ] == [0, 0, 0, 2]


def test_values_on_iqr_fences_are_not_outliers(spark, tables):
    # Interpolating at positions 2.25, 4.5 and 6.75 gives quartiles of 1, 5 and 9, so the IQR fences are -11 and 21.
    values = [-12.0, -11.0, 0.0, 4.0, 4.0, 6.0, 6.0, 10.0, 21.0, 22.0]
    input_dir = tables(
        card_transactions=[
            *make_transactions_with_amounts(*values),
            make_transaction(50, 0, None, credit_limit=7.0),
        ]
    )
    assert rows(amounts.outliers_iqr(spark, input_dir)) == [
        (0, "transaction_amount", -12.0, "low", -11.0),
        (9, "transaction_amount", 22.0, "high", 21.0),
    ]
    assert rows(amounts.money_box_stats(spark, input_dir))[1:] == [
        ("credit_limit", 1, 7.0, None, *[7.0] * 7, 0),
        ("current_balance", 0, *[None] * 9, 0),
        (
            "transaction_amount",
            10,
            5.0,
            pytest.approx(math.sqrt(1144 / 9)),
            -12,
            1,
            5,
            9,
            22,
            -11,
            21,
            2,
        ),
    ]


def test_histograms_skip_empty_bins_and_empty_scopes(spark, tables):
    # Sturges gives 4 bins. Freedman-Diaconis (quartiles 175 and 425) gives 1200 * 2 / 500 = 4.8, so 5 bins are used.
    input_dir = tables(
        card_transactions=make_transactions_with_amounts(
            0.0, 100.0, 200.0, 240.0, 300.0, 400.0, 500.0, 1200.0, None
        )
    )
    assert rows(amounts.amount_histograms(spark, input_dir)) == [
        ("all", 0, 5, 0, 240, 3),
        ("all", 1, 5, 240, 480, 3),
        ("all", 2, 5, 480, 720, 1),
        ("all", 4, 5, 960, 1200, 1),
        ("over_500", 0, 1, 1200, 1200, 1),
    ]


def test_density_curves_include_duplicates_and_skip_constant_groups(spark, tables):
    non_fraud_txns = [
        make_transaction(1, 0, 0.0),
        make_transaction(1, 0, 0.0),
        make_transaction(2, 0, 3.0),
        make_transaction(3, 0, None),
    ]
    other_txns = [
        make_transaction(4, 0, 3.0, is_fraud=True),
        make_transaction(5, 0, 3.0, is_fraud=True),
        make_transaction(6, 0, 9.0, is_fraud=None),
    ]
    input_dir = tables(card_transactions=non_fraud_txns + other_txns)
    density_df = amounts.density_by_fraud(spark, input_dir)
    assert set(rows(density_df, "column_name", "is_fraud")) == {
        ("transaction_amount", False)
    }
    assert_density_curve(density_df, [0, 0, 3], math.sqrt(3))
    assert_density_curve(
        amounts.amount_density(spark, input_dir), [0, 0, 3, 3, 3, 9], math.sqrt(54 / 5)
    )


def test_multi_swipe_rates_and_density_exclude_first_charges_and_duplicates(
    spark, tables
):
    food_sale = {"merchant_category": "food", "transaction_type": "SALE"}
    second_txn = make_transaction(2, 10, credit_limit=1.0, **food_sale)
    later_txns = [
        make_transaction(3, 20, is_fraud=True, **food_sale),
        make_transaction(4, 30, credit_limit=5.0, merchant_category="food"),
    ]
    unlabelled_txn = make_transaction(
        5, 40, is_fraud=None, credit_limit=8.0, **food_sale
    )
    input_dir = tables(
        card_transactions=[
            make_transaction(1, 0, credit_limit=99.0, **food_sale),
            second_txn,
            second_txn,
            *later_txns,
            unlabelled_txn,
        ]
    )
    assert rows(repeats.multi_swipe_fraud_rates(spark, input_dir)) == [
        ("category_and_type", "food|None", 1, 0, 0.0),
        ("category_and_type", "food|SALE", 2, 1, 0.5),
        ("merchant_category", "food", 3, 1, 1 / 3),
        ("transaction_type", "SALE", 2, 1, 0.5),
    ]
    assert rows(repeats.multi_swipe_pair_rates(spark, input_dir)) == [
        ("dropped", "food", "SALE", 2, 1, 0.5),
        ("kept", "food", "None", 1, 0, 0.0),
        ("kept", "food", "SALE", 2, 1, 0.5),
    ]
    assert_density_curve(
        repeats.multi_swipe_density(spark, input_dir), [1, 5], math.sqrt(8)
    )


def test_null_categories_group_with_none_string_only_in_kept_mode(spark, tables):
    none_string_txn = make_transaction(
        1, 0, is_fraud=True, merchant_category="None", transaction_type="05"
    )
    other_txns = [
        make_transaction(2, 0, transaction_type="05"),
        make_transaction(3, 0, merchant_category="none ", transaction_type="5"),
    ]
    input_dir = tables(
        card_transactions=[
            none_string_txn,
            none_string_txn,
            *other_txns,
            make_transaction(4, 0, is_fraud=None, merchant_category="x"),
        ]
    )
    category_rates_df = fraud.fraud_rate_by_category(spark, input_dir).where(
        "attribute = 'merchant_category'"
    )
    assert rows(category_rates_df.drop("attribute")) == [
        ("dropped", "None", 2, 2, 1.0),
        ("dropped", "none ", 1, 0, 0.0),
        ("kept", "None", 3, 2, 2 / 3),
        ("kept", "none ", 1, 0, 0.0),
    ]
    assert rows(fraud.fraud_rate_by_category_pair(spark, input_dir)) == [
        ("dropped", "None", "05", 2, 2, 1.0),
        ("dropped", "none ", "5", 1, 0, 0.0),
        ("kept", "None", "05", 3, 2, 2 / 3),
        ("kept", "none ", "5", 1, 0, 0.0),
    ]


def test_card_checks_and_suffix_ranks(spark, tables):
    fraud_txn = make_transaction(
        1, 0, is_fraud=True, card_last4=1000, card_cvv=1, entered_cvv=2
    )
    other_txns = [
        make_transaction(2, 0, card_last4=99, card_cvv=1),
        make_transaction(3, 0, card_last4=1000, card_cvv=3, entered_cvv=4),
    ]
    other_txns += [
        make_transaction(4, 0, is_fraud=None, card_last4=100),
        make_transaction(5, 0),
    ]
    input_dir = tables(card_transactions=[fraud_txn, fraud_txn, *other_txns])
    assert rows(fraud.card_check_crosstab(spark, input_dir)) == [
        ("cvv_match", "Total", 1, 2, 3, 2 / 3),
        ("cvv_match", "false", 1, 2, 3, 2 / 3),
        ("is_four_digits", "Total", 2, 2, 4, 0.5),
        ("is_four_digits", "false", 1, 0, 1, 0.0),
        ("is_four_digits", "true", 1, 2, 3, 2 / 3),
    ]
    expected = [("100", True, 1, 0, 3), ("1000", False, 3, 2, 1), ("99", True, 1, 0, 2)]
    assert rows(fraud.card_suffix_frequency(spark, input_dir)) == expected


def test_in_file_order_and_include_hour_zero_options(spark, tables):
    input_dir = tables(
        card_transactions=[
            make_transaction(1, 9_000),
            make_transaction(2, 10),
            make_transaction(3, 0),
        ]
    )
    assert rows(repeats.multi_swipe_export(spark, input_dir), "txn_id") == [(2,)]
    assert rows(
        repeats.multi_swipe_export(spark, input_dir, in_file_order=True), "txn_id"
    ) == [(2,), (3,)]
    counts_df = repeats.fraud_by_time_of_day(
        spark, input_dir, include_hour_zero=True
    ).where("n_transactions > 0")
    assert rows(counts_df) == [
        ("all", False, "midnight", 3),
        ("repeats", False, "midnight", 1),
    ]
