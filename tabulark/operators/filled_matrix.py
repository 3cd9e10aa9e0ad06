"""Sparse representation of a matrix whose missing cells are imputed with per-group defaults."""

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.operators.joins import skewed_join
from tabulark.runtime import broadcast_if_small


@dataclass(frozen=True)
class FilledMatrix:
    """A member-by-item matrix. Each cell is the observed value, falling back to the group's default and then to 0.

    The materialised matrix would be nearly dense, so it is stored as three tables that stay as small as the input:
    `members` has `id` and `group`, a small zero-based integer; `own_cells` has the observed values as `id`, `item` and
    `value`; `group_cells` has the defaults as `group`, `item` and `value`.
    """

    members: DataFrame
    own_cells: DataFrame
    group_cells: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "FilledMatrix":
        """Read a matrix whose `tables` were written as Parquet under `path`."""
        return cls(
            *(spark.read.parquet(f"{path}/{field.name}") for field in fields(cls))
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the component tables by name, for writing."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def cells_of(self, ids: DataFrame) -> DataFrame:
        """Return the observed and imputed cells of the members in `ids` as `id`, `item`, `value` and `is_filled`."""
        selected = self.members.join(ids, "id", "left_semi")
        observed = self.own_cells.join(selected, "id", "left_semi")
        imputed = (
            selected.join(self.group_cells, "group")
            .drop("group")
            .join(observed, ["id", "item"], "left_anti")
        )
        return observed.withColumn("is_filled", F.lit(False)).unionByName(
            imputed.withColumn("is_filled", F.lit(True))
        )

    def row_summaries(self) -> DataFrame:
        """Return each member's count and sum of observed and of imputed cells, and the L2 norm of its full row.

        Imputed totals are the group totals minus the defaults that observed cells override, so no row is materialised.
        """
        group_totals = self.group_cells.groupBy("group").agg(
            *_power_sums("value", "group")
        )
        defaults = self.group_cells.withColumnRenamed("value", "fallback")
        cells = skewed_join(
            skewed_join(self.own_cells, self.members, "id"),
            defaults,
            "group",
            "item",
            how="left",
        )
        row_totals = cells.groupBy("id").agg(
            *_power_sums("value", "own"), *_power_sums("fallback", "covered")
        )
        rows = (
            self.members.join(row_totals, "id", "left")
            .join(broadcast_if_small(group_totals), "group", "left")
            .fillna(0)
        )
        return rows.withColumn("n_filled", F.expr("n_group - n_covered")).selectExpr(
            "id",
            "group",
            "n_own",
            "own_sum",
            "n_filled",
            "if(n_filled = 0, 0D, group_sum - covered_sum) AS filled_sum",
            "sqrt(own_squares + if(n_filled = 0, 0D, greatest(group_squares - covered_squares, 0D))) AS length",
        )


def _power_sums(column: str, name: str) -> list[Column]:
    return [
        F.count(column).alias(f"n_{name}"),
        F.sum(column).alias(f"{name}_sum"),
        F.sum(F.col(column) ** 2).alias(f"{name}_squares"),
    ]
