"""Feature vector assembly: one-hot encoding of categorical columns, and standardisation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.columns import melt, quote_identifier, sql_double, sql_string
from tabulark.runtime import collect_bounded, create_local_df

MAX_FEATURES = 2_000


@dataclass(frozen=True)
class Encoding:
    """Numeric columns followed by one-hot encoded categorical columns. Null and unseen levels encode as all zeros."""

    numbers: Sequence[str]
    levels: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> "Encoding":
        """Learn the distinct levels in `df`, compared as exact strings and sorted by code point."""
        if not categorical_cols:
            return cls(tuple(numeric_cols))
        string_cols = {
            name: F.col(quote_identifier(name)).cast("string")
            for name in categorical_cols
        }
        values = df.select(melt(string_cols, "category", "level")).dropna()
        rows = sorted(
            collect_bounded(
                values.distinct(), MAX_FEATURES, "category values to encode"
            )
        )
        return cls(
            tuple(numeric_cols),
            {
                name: tuple(level for col, level in rows if col == name)
                for name in categorical_cols
            },
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Encoding":
        """Load an encoding from the output of `to_table`."""
        numeric_cols, levels = [], {}
        for _, column, level in sorted(
            collect_bounded(table, 2 * MAX_FEATURES, "features")
        ):
            if level is None:
                numeric_cols.append(column)
            else:
                levels[column] = (*levels.get(column, ()), level)
        return cls(tuple(numeric_cols), levels)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per vector position with its column and level. The level is null for numeric columns."""
        rows = ((position, *term) for position, term in enumerate(self.terms))
        return create_local_df(spark, rows, "position int, column string, level string")

    @property
    def terms(self) -> list[tuple[str, str | None]]:
        """The (column, level) pair for each vector position. The level is None for numeric columns."""
        indicators = [
            (name, level) for name, levels in self.levels.items() for level in levels
        ]
        return [(name, None) for name in self.numbers] + indicators

    @property
    def names(self) -> list[str]:
        """The feature names in vector order: the column name if numeric, otherwise `column=level`."""
        return [
            name if level is None else f"{name}={level}" for name, level in self.terms
        ]

    def without_first_levels(self) -> "Encoding":
        """Drop each categorical column's first level as the baseline, so its indicators do not sum to a constant."""
        return Encoding(
            self.numbers, {name: levels[1:] for name, levels in self.levels.items()}
        )

    def expressions(self) -> list[str]:
        """Return the SQL expression for each vector position."""
        return [
            (
                f"double({quote_identifier(name)})"
                if level is None
                else f"double(string({quote_identifier(name)}) <=> {sql_string(level)})"
            )
            for name, level in self.terms
        ]

    def vector(self) -> Column:
        """Return the feature vector as an `array<double>` column."""
        return F.expr(f"array({', '.join(self.expressions())})").cast("array<double>")

    def names_table(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table from zero-based `position` to `feature` name."""
        return create_local_df(
            spark, enumerate(self.names), "position int, feature string"
        )


@dataclass(frozen=True)
class Scaler:
    """Standardises vectors using the mean and population standard deviation of the training data."""

    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, vector_col: str, constant_deviation: float = 1
    ) -> "Scaler | None":
        """Fit a scaler, or return None if `df` is empty. Constant features use `constant_deviation` and scale to exactly 0."""
        metrics = Summarizer.metrics("count", "mean", "variance", "min", "max")
        summary = metrics.summary(
            array_to_vector(F.col(quote_identifier(vector_col)))
        ).alias("summary")
        # Group by a constant so that empty input returns no rows; a global aggregate would fail.
        if (
            row := df.groupBy(F.lit(True)).agg(summary).select("summary.*").first()
        ) is None:
            return None
        n_rows = row["count"]
        mean, variance, mins, maxs = (values.toArray() for values in row[1:])
        stddev = np.sqrt(variance * (n_rows - 1) / n_rows)
        return cls(
            np.where(mins < maxs, mean, mins),
            np.where(mins < maxs, stddev, constant_deviation),
        )

    @classmethod
    def identity(cls, n_features: int) -> "Scaler":
        """Return a scaler that leaves vectors unchanged."""
        return cls(np.zeros(n_features), np.ones(n_features))

    @classmethod
    def from_table(cls, table: DataFrame) -> "Scaler":
        """Load a scaler from the output of `to_table`."""
        rows = sorted(
            collect_bounded(
                table.select("position", "mean", "deviation"), MAX_FEATURES, "features"
            )
        )
        return cls(
            np.array([row.mean for row in rows]),
            np.array([row.deviation for row in rows]),
        )

    def to_table(self, spark: SparkSession, feature_names: Sequence[str]) -> DataFrame:
        """Return one row per feature with its mean and standard deviation."""
        rows = zip(
            range(len(feature_names)),
            feature_names,
            self.mean.tolist(),
            self.deviation.tolist(),
            strict=True,
        )
        return create_local_df(
            spark, rows, "position int, feature string, mean double, deviation double"
        )

    def scale(self, vector_col: str) -> Column:
        """Standardise the array column `vector_col`."""
        scaled_exprs = (
            f"({quote_identifier(vector_col)}[{position}] - {sql_double(mean)}) / {sql_double(stddev)}"
            for position, (mean, stddev) in enumerate(zip(self.mean, self.deviation))
        )
        return F.expr(f"array({', '.join(scaled_exprs)})")


def with_standardized_vector(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    output_col: str = "vector",
) -> tuple[DataFrame, Encoding]:
    """Add a feature vector column with each feature standardised over all rows. Scans `df` more than once."""
    encoding = Encoding.fit(df, numeric_cols, categorical_cols)
    encoded = df.withColumn(output_col, encoding.vector())
    scaler = Scaler.fit(encoded, output_col)
    return (
        encoded.withColumn(output_col, scaler.scale(output_col)) if scaler else encoded
    ), encoding
