"""Jobs that analyze the logs of previous training runs. Identical epoch records are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.jobs import job
from tabulark.sources.tables import load

METRICS = ("train_accuracy", "validation_accuracy", "train_loss", "validation_loss")


@job
def learning_curves(spark: SparkSession, data_dir: str, epochs: int = 20) -> DataFrame:
    """Unpivot each run's accuracy and loss for its first `epochs` epochs, without imputation or smoothing."""
    first_epochs = _load_epochs(spark, data_dir).where(
        F.col("epoch_no").between(0, epochs - 1)
    )
    curves = first_epochs.unpivot(
        ["run_id", "epoch_no", "model_name"], list(METRICS), "metric", "metric_value"
    )
    return curves.select("run_id", "epoch_no", "metric", "model_name", "metric_value")


@job
def best_training_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best checkpoint of each validated run: the earliest epoch with the highest validation accuracy."""
    sort_key = F.struct(
        "validation_accuracy", (-F.col("epoch_no").cast("long")).alias("earliness")
    )
    runs = _load_epochs(spark, data_dir).groupBy("run_id")
    return (
        runs.agg(
            F.max_by(F.struct("model_name", "epoch_no", *METRICS), sort_key).alias(
                "best"
            ),
            F.count("*").alias("n"),
        )
        .where("best.validation_accuracy IS NOT NULL")
        .selectExpr(
            "run_id",
            "best.model_name",
            "best.epoch_no",
            "int(n) AS n_epochs",
            "best.validation_accuracy",
            "best.validation_loss",
            "best.train_accuracy",
        )
    )


def _load_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        load(spark, data_dir, "training_history")
        .select("run_id", "epoch_no", "model_name", *METRICS)
        .distinct()
    )
