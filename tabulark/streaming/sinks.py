"""Idempotent streaming sinks on plain Parquet, so that a batch can be replayed safely."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.operators.ranking import first_per_group
from tabulark.runtime import create_local_df
from tabulark.sources.files import list_committed_tables
from tabulark.sources.tables import JobOutput, write_table

BATCHES_PER_SNAPSHOT = 25


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: JobOutput,
    every_seconds: int | None,
    mode: str = "append",
) -> None:
    """Process the available data once, or repeatedly at an interval. Progress is saved in the output's `checkpoint`."""
    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    writer.option(
        "checkpointLocation", output.path("checkpoint")
    ).start().awaitTermination()


class BatchTable:
    """A table partitioned by batch id. A replayed batch overwrites its partition; uncommitted batches are ignored."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = path
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch to its partition."""
        write_table(df, f"{self.folder}/batch_id={batch_id}")

    def batch_ids(self) -> list[int]:
        """Return the ids of the committed batches in ascending order."""
        return sorted(
            int(path.rpartition("=")[2])
            for path in list_committed_tables(self.spark, f"{self.folder}/batch_id=*")
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default, with a `batch_id` column."""
        selected_ids = self.batch_ids() if batch_ids is None else batch_ids
        paths = [f"{self.folder}/batch_id={batch_id}" for batch_id in selected_ids]
        schema = f"{self.schema}, batch_id bigint"
        if not paths:
            return create_local_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )


class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by key.

    Each batch writes only its changes, and reads return the latest version of each key. A full snapshot is written
    periodically, so a read only needs the latest snapshot and the changes after it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self.keys = keys
        self.batches_per_snapshot = batches_per_snapshot
        self.changes = BatchTable(
            spark, f"{path}/changes", f"{schema}, is_withdrawn boolean"
        )
        self.snapshots = BatchTable(
            spark, f"{path}/snapshots", f"{schema}, is_withdrawn boolean"
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write one row per changed key. Rows where `is_withdrawn` is true are tombstones that delete their key."""
        self.changes.append(df, batch_id)
        if (
            (batch_id + 1) % self.batches_per_snapshot == 0
            and batch_id not in self.snapshots.batch_ids()
        ):
            self.snapshots.append(self.read(), batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        snapshot_ids = self.snapshots.batch_ids()[-1:]
        change_ids = [
            batch_id
            for batch_id in self.changes.batch_ids()
            if batch_id > max(snapshot_ids, default=-1)
        ]
        versions = self.snapshots.read(snapshot_ids).unionByName(
            self.changes.read(change_ids)
        )
        current = first_per_group(versions, self.keys, [F.desc("batch_id")])
        return current.where("is_withdrawn IS NOT TRUE").drop(
            "is_withdrawn", "batch_id"
        )
