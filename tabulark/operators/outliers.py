"""Outlier detection by z-score and IQR fences, over the (`series`, `value`) rows from `numeric_series`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.operators.quantiles import Summary
from tabulark.runtime import create_local_df

FENCE_DECIMALS = 6
MAX_ZSCORE = 3.0

_BOX_SCHEMA = (
    "series string, n_values bigint, mean_value double, std_value double, min_value double, q1 double, q2 double, "
    "q3 double, max_value double, low_fence double, high_fence double, low_whisker double, high_whisker double, "
    "n_outliers bigint, n_zscore_outliers bigint"
)

Fences = Mapping[str, tuple[float, float]]


def zscore_outliers(
    values: DataFrame, summaries: Mapping[str, Summary], threshold: float = MAX_ZSCORE
) -> DataFrame:
    """Return the rows whose signed `z_score` exceeds `threshold` in magnitude. A constant series has no outliers."""
    return _with_zscore(values, summaries).where(F.abs("z_score") > threshold)


def quartile_fences(
    summaries: Mapping[str, Summary],
    iqr_multiplier: float = 1.5,
    decimals: int | None = FENCE_DECIMALS,
) -> Fences:
    """Return each series' fences, `iqr_multiplier` interquartile ranges below Q1 and above Q3.

    Fences are rounded to `decimals` so that floating-point error cannot flag a value exactly on a fence as an outlier.
    """
    fences = {}
    for series, summary in summaries.items():
        q1, _, q3 = summary.quantiles
        low = q1 - iqr_multiplier * (q3 - q1)
        high = q3 + iqr_multiplier * (q3 - q1)
        fences[series] = (
            (low, high)
            if decimals is None
            else (round(low, decimals), round(high, decimals))
        )
    return fences


def fence_outliers(values: DataFrame, fences: Fences) -> DataFrame:
    """Return the rows strictly outside their series' fences, with the `side` and the `fence` they exceed."""
    return (
        _with_fences(values, fences)
        .where("NOT is_inside")
        .select(
            *values.columns,
            F.expr("if(value < low_fence, 'low', 'high') AS side"),
            F.expr("if(value < low_fence, low_fence, high_fence) AS fence"),
        )
    )


def box_statistics(
    values: DataFrame,
    series: Sequence[str],
    summaries: Mapping[str, Summary],
    fences: Fences,
) -> DataFrame:
    """Compute box plot statistics for each of `series`, counting z-scores beyond `MAX_ZSCORE` in the same pass.

    An empty series gets zero counts and nulls for all other statistics.
    """
    inlier = F.when(F.col("is_inside"), F.col("value"))
    by_series = _with_fences(_with_zscore(values, summaries), fences).groupBy("series")
    outlier_counts = F.count_if(inlier.isNull()), F.count_if(
        F.abs("z_score") > MAX_ZSCORE
    )
    stats_df = by_series.agg(F.min(inlier), F.max(inlier), *outlier_counts)
    stats_by_series = {row[0]: row[1:] for row in stats_df.collect()}

    def build_row(name: str) -> tuple:
        if name not in summaries:
            return name, 0, *[None] * 11, 0, 0
        s = summaries[name]
        return (
            name,
            s.n,
            s.mean,
            s.std,
            s.low,
            *s.quantiles,
            s.high,
            *fences[name],
            *stats_by_series[name],
        )

    return create_local_df(values.sparkSession, map(build_row, series), _BOX_SCHEMA)


def _with_zscore(values: DataFrame, summaries: Mapping[str, Summary]) -> DataFrame:
    rows = (
        (series, s.mean, s.std if s.low < s.high else None)
        for series, s in summaries.items()
    )
    moments = F.broadcast(
        create_local_df(
            values.sparkSession, rows, "series string, mean double, std double"
        )
    )
    return values.join(moments, "series").select(
        *values.columns, F.expr("try_divide(value - mean, std) AS z_score")
    )


def _with_fences(values: DataFrame, fences: Fences) -> DataFrame:
    rows = ((series, low, high) for series, (low, high) in fences.items())
    bounds = create_local_df(
        values.sparkSession, rows, "series string, low_fence double, high_fence double"
    )
    is_inside = F.col("value").between(F.col("low_fence"), F.col("high_fence"))
    return values.join(F.broadcast(bounds), "series").withColumn("is_inside", is_inside)
