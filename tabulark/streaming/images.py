"""Streaming classification of image records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.jobs import job
from tabulark.models.networks import Network, log_probabilities
from tabulark.operators.encoding import Scaler
from tabulark.operators.evaluation import likeliest_class
from tabulark.plans.images.scoring import SavedClassifier
from tabulark.runtime import run_concurrently, repartition_if_needed
from tabulark.sources.files import list_committed_tables
from tabulark.sources.image_records import get_invalid_records, get_valid_images
from tabulark.sources.tables import JobOutput, load_stream
from tabulark.streaming.sinks import BatchTable, run_stream

_PREDICTION_SCHEMA = "record_no bigint, predicted_label int, confidence double"
_QUARANTINE_SCHEMA = "record_no bigint, status string, payload binary"


@job
def image_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    model: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """Append each valid image's predicted class to `predictions`, and each invalid record to `quarantine`.

    The first run saves the classifier's channel statistics to `input_scaling`. Later runs reuse them, even if the
    directory they were computed from keeps growing.
    """
    output = JobOutput(spark, output_dir, "image_scoring_stream")
    network = _with_frozen_scaling(model, data_dir, output)
    predictions = BatchTable(spark, output.path("predictions"), _PREDICTION_SCHEMA)
    quarantine = BatchTable(spark, output.path("quarantine"), _QUARANTINE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored = repartition_if_needed(get_valid_images(batch_df)).withColumn(
            "scores", log_probabilities(network, "pixels")
        )
        classified = scored.select(
            "record_no",
            likeliest_class("scores").alias("predicted_label"),
            F.exp(F.array_max("scores")).alias("confidence"),
        )
        writes = (predictions, classified), (quarantine, get_invalid_records(batch_df))
        run_concurrently(
            spark, (partial(table.append, df, batch_id) for table, df in writes)
        )

    run_stream(
        load_stream(spark, data_dir, "image_records", files_per_batch),
        process_batch,
        output,
        every_seconds,
    )
    return predictions.read().drop("batch_id")


def _with_frozen_scaling(
    model: SavedClassifier, data_dir: str, output: JobOutput
) -> Network:
    spark = output.spark
    if scaler_paths := list_committed_tables(spark, output.path("input_scaling")):
        return model.load(
            spark, data_dir, Scaler.from_table(spark.read.parquet(*scaler_paths))
        )
    network = model.load(spark, data_dir)
    channels = [f"channel {i}" for i in range(len(network.mean))]
    output.write(
        "input_scaling", Scaler(network.mean, network.scale).to_table(spark, channels)
    )
    return network
