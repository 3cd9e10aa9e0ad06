"""Summary statistics for numeric series, with exact or approximate quantiles.

Spark's exact `percentile` collects every distinct value of a column in a single task. Here, a quantile sketch first
brackets each target rank, and the next pass counts the values below the bracket and collects only the few inside it.
Brackets that still hold too many values are refined recursively, shrinking about 100x per pass.
"""

import math
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.functions.columns import melt, quote_identifier
from tabulark.runtime import checkpoint, collect_bounded, create_local_df

QUARTILES = (0.25, 0.5, 0.75)
MAX_SERIES = 1_000
MAX_BRACKET_VALUES = 50_000

_GRID_STEPS = 1_000
# The sketch's rank error is at most half a grid step, which bounds the number of steps a bracket's values can span.
_BRACKET_MARGIN = 2
_BRACKET_STEPS = 2 * _BRACKET_MARGIN + 2


@dataclass(frozen=True)
class Summary:
    """Statistics of a series' non-missing values. `std` is the sample standard deviation, or None if `n` < 2."""

    n: int
    mean: float
    std: float | None
    low: float
    high: float
    quantiles: tuple[float, ...] = ()


@dataclass(frozen=True)
class _Bracket:
    """A value range within a series, with an upper bound on the number of values strictly inside it."""

    series: str
    low: float
    high: float
    max_inside: int


@dataclass(frozen=True)
class _Wanted:
    """A target order statistic, identified by its 0-based rank in the series and a bracket that contains it."""

    rank: int
    bracket: _Bracket

    @classmethod
    def from_sketch(
        cls, series: str, rank: int, n: int, grid: Sequence[float]
    ) -> "_Wanted":
        step = (rank + 1) * _GRID_STEPS // n
        low = grid[max(step - _BRACKET_MARGIN, 0)]
        high = grid[min(step + 1 + _BRACKET_MARGIN, _GRID_STEPS)]
        return cls(
            rank,
            _Bracket(series, low, high, math.ceil(n * _BRACKET_STEPS / _GRID_STEPS)),
        )


def numeric_series(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, Column],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the columns or named expressions into (`series`, `value`) rows, dropping nulls and NaNs."""
    if not isinstance(columns, Mapping):
        columns = {name: F.col(quote_identifier(name)) for name in columns}
    double_columns = {name: column.cast("double") for name, column in columns.items()}
    return df.select(*keep, melt(double_columns, "series", "value")).where(
        "value IS NOT NULL AND NOT isnan(value)"
    )


def summarize(values: DataFrame, quantiles: Column | None = None) -> dict[str, Summary]:
    """Summarise every non-empty series in a single pass. `quantiles` is an optional array-valued aggregate."""
    statistics = [
        F.count("value"),
        F.avg("value"),
        F.stddev_samp("value"),
        F.min("value"),
        F.max("value"),
    ]
    stats_df = values.groupBy("series").agg(
        *statistics, F.array() if quantiles is None else quantiles
    )
    return {
        row[0]: Summary(*row[1:-1], tuple(row[-1]))
        for row in collect_bounded(stats_df, MAX_SERIES, "series")
    }


def summarize_approximately(
    values: DataFrame,
    probabilities: Sequence[float] = QUARTILES,
    rank_error: float = 0.0005,
) -> dict[str, Summary]:
    """Summarise each series in a single pass. Each quantile has a relative rank error of at most `rank_error`."""
    return summarize(
        values,
        F.percentile_approx("value", list(probabilities), math.ceil(1 / rank_error)),
    )


def summarize_exactly(
    values: DataFrame,
    probabilities: Sequence[float] = QUARTILES,
    max_bracket_values: int = MAX_BRACKET_VALUES,
) -> dict[str, Summary]:
    """Summarise each series with exact quantiles, linearly interpolated at index p * (n - 1) of the sorted values."""
    approx_summaries = summarize(values, _quantile_sketch("value"))
    targets = {
        (series, rank): _Wanted.from_sketch(series, rank, summary.n, summary.quantiles)
        for series, summary in approx_summaries.items()
        for p in probabilities
        for rank in (math.floor(p * (summary.n - 1)), math.ceil(p * (summary.n - 1)))
    }
    order_statistics = _find_order_statistics(values, targets, max_bracket_values)

    def interpolate(series: str, position: float) -> float:
        lower = order_statistics[series, math.floor(position)]
        upper = order_statistics[series, math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return {
        series: replace(
            summary,
            quantiles=tuple(
                interpolate(series, p * (summary.n - 1)) for p in probabilities
            ),
        )
        for series, summary in approx_summaries.items()
    }


def _quantile_sketch(column: str) -> Column:
    grid = ", ".join(f"{step / _GRID_STEPS}D" for step in range(_GRID_STEPS + 1))
    return F.expr(
        f"percentile_approx({column}, array({grid}), {2 * _GRID_STEPS})"
    ).alias("grid")


def _find_order_statistics(
    values: DataFrame, targets: dict[Hashable, _Wanted], max_bracket_values: int
) -> dict[Hashable, float]:
    """Return the exact value of each target by key, recursing into the brackets while any is too large to collect."""
    brackets = list({target.bracket for target in targets.values()})
    is_last_pass = all(bracket.max_inside <= max_bracket_values for bracket in brackets)
    bracketed = _assign_brackets(values, brackets)
    inside_agg = (
        F.sort_array(F.collect_list("inside"))
        if is_last_pass
        else _quantile_sketch("inside")
    )
    stats_df = bracketed.groupBy("bracket").agg(
        F.expr("count_if(value <= low)"), F.count("inside"), inside_agg
    )
    stats_by_bracket = {brackets[row.bracket]: row for row in stats_df.collect()}
    resolved, unresolved = {}, {}
    for key, target in targets.items():
        bracket_id, n_before, n_inside, inside = stats_by_bracket[target.bracket]
        rank = target.rank - n_before
        if rank < 0:
            resolved[key] = target.bracket.low
        elif rank >= n_inside:
            resolved[key] = target.bracket.high
        elif is_last_pass:
            resolved[key] = inside[rank]
        else:
            unresolved[key] = _Wanted.from_sketch(
                str(bracket_id), rank, n_inside, inside
            )
    if unresolved:
        remaining = checkpoint(
            bracketed.where("inside IS NOT NULL").selectExpr(
                "string(bracket) AS series", "value"
            )
        )
        resolved |= _find_order_statistics(remaining, unresolved, max_bracket_values)
    return resolved


def _assign_brackets(values: DataFrame, brackets: Sequence[_Bracket]) -> DataFrame:
    """Join each value to every `bracket` of its series whose upper bound it does not exceed.

    `inside` holds the value if it lies strictly between the bracket's bounds, and is null otherwise.
    """
    bounds = create_local_df(
        values.sparkSession,
        (
            (bracket_id, bracket.series, bracket.low, bracket.high)
            for bracket_id, bracket in enumerate(brackets)
        ),
        "bracket int, series string, low double, high double",
    )
    bracketed = values.join(F.broadcast(bounds), "series").where("value <= high")
    return bracketed.withColumn(
        "inside", F.expr("if(low < value AND value < high, value, NULL)")
    )
