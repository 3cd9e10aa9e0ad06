"""Sharding by proportional stratified interleaving, so that every shard has the same mix of sources."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.functions.splits import uniform_draw
from tabulark.llm.ranks import with_rank
from tabulark.llm.storage import materialize


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    carry: Mapping[str, Column] | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return the id, the derived `carry` columns and a zero-based `shard` and `slot` for each row of `docs`.

    Rows are randomly ordered within each source using `seed`, then spaced evenly over [0, 1) by rank. All rows are
    ordered by that fraction and split into shards whose row counts differ by at most one. As a result, every shard,
    and every contiguous range of slots within it, preserves the source proportions.

    Null sources and ids are treated as ordinary values. Duplicate documents and rows each get their own slot. Some
    shards are empty if there are fewer rows than shards. Other columns of `docs` are ignored. No single task sorts an
    entire source or shard. Ties on the fraction are broken by id, then by the `carry` columns. Text length does not
    affect the assignment, and no text is shuffled.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    fields = F.struct(
        id_column, *(column.alias(name) for name, column in (carry or {}).items())
    )
    source = F.coalesce(
        F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")
    )
    projected = docs.select(
        fields.alias("row"),
        source.alias("source"),
        uniform_draw(id_column, seed=seed).alias("draw"),
    )
    rows = materialize(projected, "shard-rows")
    n_rows = max(rows.count(), 1)

    # Give each source its own random offset. Otherwise all single-row sources would land in the middle shard.
    fraction = (F.col("_rank") + uniform_draw("source", seed=seed)) / F.col("_total")
    with_fraction = with_rank(rows, ["source"], "draw", ["row"], n_rows).select(
        "row", fraction.alias("fraction")
    )
    interleaved = with_rank(
        materialize(with_fraction, "shard-fractions"), [], "fraction", ["row"], n_rows
    )
    shard = F.expr(f"int(_rank * {n_shards} div {n_rows})")
    slot = F.expr(f"_rank - (bigint(shard) * {n_rows} + {n_shards - 1}) div {n_shards}")
    return interleaved.withColumn("shard", shard).select(
        "row.*", "shard", slot.alias("slot")
    )


def write_shards(
    docs: DataFrame, assignment: DataFrame, path: str, id_column: str = "doc_id"
) -> None:
    """Write the documents to the new directory `path`, partitioned by shard and sorted by slot across files.

    `assignment` is the output of `assign_shards`. Rows with the same id are treated as duplicates. Existing `shard`
    and `slot` columns in `docs` are replaced.
    """
    slots = assignment.select(id_column, "shard", "slot").alias("slots")
    unique_docs = docs.drop("shard", "slot").dropDuplicates([id_column]).alias("docs")
    join_condition = F.col(f"docs.{id_column}").eqNullSafe(F.col(f"slots.{id_column}"))
    assigned_docs = unique_docs.join(slots, join_condition).select(
        "docs.*", "shard", "slot"
    )
    sorted_docs = assigned_docs.repartitionByRange(
        "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(path)
