"""Compute restaurant scores from a stream of reviews."""

from pyspark.sql import DataFrame, SparkSession

from tabulark.jobs import job
from tabulark.operators.recommending import item_scores, shrink_scores
from tabulark.sources.tables import JobOutput, load_stream
from tabulark.streaming.sinks import KeyedTable, run_stream

_SCORE_SCHEMA = "restaurant_name string, n_ratings bigint, mean_rating double"


def read_current_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current raw and shrinkage-adjusted scores of `restaurant_scores_stream`, even while it is running."""
    return shrink_scores(_get_score_table(spark, output_dir).read())


@job
def restaurant_scores_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Upsert each restaurant's mean rating into `scores`, and return the scores with shrinkage-adjusted ratings.

    Every review changes the global mean and therefore every adjusted rating. Shrinkage is applied at read time, so a
    batch only writes the restaurants that have new reviews.
    """
    output = JobOutput(spark, output_dir, "restaurant_scores_stream")
    scores = item_scores(
        load_stream(spark, data_dir, "reviews", files_per_batch), "restaurant_name"
    )
    run_stream(
        scores,
        _get_score_table(spark, output.folder).upsert,
        output,
        every_seconds,
        mode="update",
    )
    return read_current_scores(spark, output.folder)


def _get_score_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/scores", _SCORE_SCHEMA, ["restaurant_name"])
