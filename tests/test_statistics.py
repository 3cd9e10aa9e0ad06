import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tabulark.operators.encoding import Encoding, Scaler, with_standardized_vector
from tabulark.operators.outliers import (
    box_statistics,
    fence_outliers,
    quartile_fences,
    zscore_outliers,
)
from tabulark.operators.partials import FAN_IN, reduce_partitions
from tabulark.operators.profiling import compare_columns, empty_columns, missing_values
from tabulark.operators.quantiles import numeric_series, summarize, summarize_exactly
from tabulark.operators.rates import expand_null_modes, label_rates
from tabulark.runtime import create_local_df
from tests.support import frame, rows


def series(spark, **columns):
    parts = [
        pa.table({"series": [name] * len(v), "value": np.asarray(v, float)})
        for name, v in columns.items()
    ]
    return spark.createDataFrame(pa.concat_tables(parts))


@pytest.mark.parametrize("max_bracket_values", [3, 50_000])
def test_exact_quantiles_match_numpy(spark, max_bracket_values):
    rng = np.random.default_rng(0)
    columns = {
        "long_tail": rng.lognormal(3, 2, 20_001),
        "one_third_equal": np.r_[rng.normal(size=8_000), np.zeros(4_000)],
        "narrow": 1e9 + rng.random(6_002) * 1e-3,
        "few_levels": rng.integers(3, size=5_000),
        "pair": [-1, 4],
        "single": [7],
    }
    probabilities = [0, 0.001, 0.25, 0.5, 0.75, 1]
    summaries = summarize_exactly(
        series(spark, **columns), probabilities, max_bracket_values
    )
    for name, values in columns.items():
        np.testing.assert_allclose(
            summaries[name].quantiles, np.quantile(values, probabilities), rtol=1e-15
        )


def test_iqr_fences_flag_only_values_strictly_outside(spark):
    series_df = series(spark, a=[1, 2, 3, 10], on_the_fence=[0.1, 0.1, 0.3, 0.3, 0.6])
    fences = quartile_fences(summarize_exactly(series_df))
    assert fences == {"a": (-2.75, 9.25), "on_the_fence": (-0.2, 0.6)}
    assert rows(fence_outliers(series_df, fences)) == [("a", 10.0, "high", 9.25)]


def test_constant_series_has_no_zscore_outliers(spark):
    series_df = series(spark, constant=[0.1] * 50, lone=[3], spiked=[0] * 30 + [-9])
    assert rows(
        zscore_outliers(series_df, summarize(series_df)), "series", "value"
    ) == [("spiked", -9.0)]


def test_empty_series_has_null_box_statistics(spark):
    series_df = series(spark, a=[1, 2, 3, 10])
    summaries = summarize_exactly(series_df)
    populated_stats, empty_stats = rows(
        box_statistics(series_df, ["a", "b"], summaries, quartile_fences(summaries))
    )
    assert populated_stats[-4:] == (1.0, 3.0, 1, 0)
    assert empty_stats == ("b", 0, *[None] * 11, 0, 0)


def test_nan_counts_as_missing_but_empty_string_does_not(spark):
    df = create_local_df(
        spark,
        [(float("nan"), "", None), (1.0, " ", None)],
        "`Weight (lb)` double, `a.b?` string, c int",
    )
    assert rows(missing_values(df), "column_name", "n_missing") == [
        ("Weight (lb)", 1),
        ("a.b?", 0),
        ("c", 2),
    ]
    assert empty_columns(df) == ["c"]
    assert rows(numeric_series(df, ["Weight (lb)", "c"])) == [("Weight (lb)", 1.0)]
    assert (
        rows(missing_values(df.limit(0)), "missing_share", "all_missing")
        == [(None, True)] * 3
    )


def test_compare_columns_uses_null_safe_equality(spark):
    records = [(1, None, None, None), (2, "x", "x", None), (3, "y", "y", "Y")]
    df = create_local_df(spark, records, "id int, a string, b string, c string")
    comparison_df = compare_columns(df, [("a", "b"), ("a", "c")], "id")
    assert rows(comparison_df) == [("a", "b", True, 0, None), ("a", "c", False, 2, 2)]


def test_kept_mode_groups_nulls_with_none_string(spark):
    df = create_local_df(
        spark,
        [(None, True), ("None", False), ("x", None)],
        "kind string, label boolean",
    )
    rates_df = expand_null_modes(label_rates(df, ["kind"], "label"), ["kind"])
    assert rows(rates_df) == [
        ("dropped", "None", 1, 0, 0.0),
        ("kept", "None", 2, 1, 0.5),
    ]


def test_one_hot_encoding_uses_code_point_order_and_encodes_null_as_zeros(spark):
    df = create_local_df(
        spark, [(1, "y"), (2, "it's \\"), (3, None), (4, "Z")], "n int, `Open?` string"
    )
    encoding = Encoding.fit(df, ["n"], ["Open?"])
    assert encoding.names == ["n", "Open?=Z", "Open?=it's \\", "Open?=y"]
    assert rows(df.select(encoding.vector())) == [
        ([1, 0, 0, 1],),
        ([2, 0, 1, 0],),
        ([3, 0, 0, 0],),
        ([4, 1, 0, 0],),
    ]


def test_encoding_rejects_high_cardinality_columns(spark):
    with pytest.raises(ValueError, match="category values"):
        Encoding.fit(spark.range(5_000), [], ["id"])


def test_standardization_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = create_local_df(spark, [(1, 0.1), (2, 0.1), (3, 0.1)], "a int, b double")
    scaled_df, _ = with_standardized_vector(df, ["a", "b"], [])
    np.testing.assert_array_equal(
        np.stack(frame(scaled_df, "a").vector).round(6),
        [[-1.224745, 0], [0, 0], [1.224745, 0]],
    )


def test_scaler_round_trips_through_table(spark):
    scaler = Scaler(np.array([1 / 3, -2e9]), np.array([0.1, 7.0]))
    restored = Scaler.from_table(scaler.to_table(spark, ["a", "b"]))
    assert (restored.mean.tolist(), restored.deviation.tolist()) == (
        scaler.mean.tolist(),
        scaler.deviation.tolist(),
    )


@pytest.mark.parametrize("partitions", [1, FAN_IN + 8])
def test_reduce_partitions_sums_with_and_without_tree_reduction(spark, partitions):
    df = spark.range(0, 30, numPartitions=partitions)
    assert (
        reduce_partitions(df, lambda batch: batch["id"].to_numpy().sum(), np.add, 0)
        == 435
    )
    assert reduce_partitions(df.where(F.col("id") < 0), len, np.add, 0) == 0
