"""Prepare tract and state data as model input. Rows missing a feature or the target are not used to train or test."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.columns import all_not_null
from tabulark.functions.splits import is_held_out
from tabulark.jobs import job
from tabulark.operators.encoding import Encoding, Scaler
from tabulark.sources.schemas import TRACT_FEATURES, TRACT_TARGET
from tabulark.sources.tables import JobOutput, load

FEATURE_ENCODING = Encoding(TRACT_FEATURES)
# Maps each dataset to its (table name, key column).
DATASETS = {
    "tracts": ("census_tracts", "tract_id"),
    "states": ("state_stats", "state_id"),
}


def load_complete_areas(
    spark: SparkSession, data_dir: str, dataset: str = "tracts"
) -> DataFrame:
    """Load the rows with non-null features and target. Loading validates that all feature columns exist by name."""
    return load(spark, data_dir, DATASETS[dataset][0]).where(
        all_not_null([*TRACT_FEATURES, TRACT_TARGET])
    )


def load_examples(
    spark: SparkSession, data_dir: str, dataset: str = "tracts"
) -> DataFrame:
    """Load the complete rows of a dataset as `id`, `features` and `target` columns."""
    examples = load_complete_areas(spark, data_dir, dataset).select(
        DATASETS[dataset][1], FEATURE_ENCODING.vector(), TRACT_TARGET
    )
    return examples.toDF("id", "features", "target")


@job
def tract_split_and_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split tracts deterministically into training and test sets, and standardise both using training set statistics.

    Writes `scaler`, which can be loaded with `Scaler.from_table` and applied to other tables.
    """
    examples = (
        load_examples(spark, data_dir)
        .select("id", is_held_out("id"), "features")
        .toDF("tract_id", "is_test", "features")
    )
    scaler = Scaler.fit(examples.where(~F.col("is_test")), "features")
    if not scaler:
        return examples.limit(0)
    JobOutput(spark, output_dir, "tract_split_and_scale").write(
        "scaler", scaler.to_table(spark, TRACT_FEATURES)
    )
    return examples.withColumn("features", scaler.scale("features"))
