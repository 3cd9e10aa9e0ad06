"""End-to-end diabetes report, written as a single directory of tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.jobs import job
from tabulark.models.explanations.tabular import N_SAMPLES
from tabulark.models.forest import FOREST_TABLES
from tabulark.models.holdout import Holdout
from tabulark.models.trunks import TASK_ROWS
from tabulark.plans.patients import diabetes
from tabulark.runtime import create_local_df
from tabulark.sources.reports import Report
from tabulark.sources.tables import JobOutput, load

_HEADLINE_SCHEMA = (
    "feature string, n_train bigint, n_test bigint, positive_share double, lasso_weight double, importance double, "
    "importance_std double, local_importance double"
)


@job
def diabetes_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_samples: int = N_SAMPLES,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Build the diabetes report tables from raw screenings and compare three importance metrics per measurement.

    The metrics are the lasso weight (requires two non-empty folds), the random forest importance, and the mean absolute
    weight in the same forest's local explanations on the test set. The result is empty if there are no training rows.
    Other jobs accept the `forest` subdirectory as `forest_dir`; `sources.reports.read_report` loads the full report.
    """
    patients = load(spark, data_dir, "patients")
    screenings = diabetes.complete_screenings(patients)
    holdout = Holdout.measure(screenings, "id", F.col("features"), "target")
    with Report(spark, output_dir, "diabetes_report") as report:
        forest_dir = report.chapter("forest", FOREST_TABLES if holdout.train else ())
        forest = diabetes.fit_forest(
            screenings, JobOutput(spark, forest_dir, "forest"), task_rows
        )
        table_builders = {
            "outcome_shares": partial(_outcome_shares, patients),
            "lasso_weights": lambda: diabetes.lasso_weights(spark, holdout).where(
                F.lit(len(holdout.folds) >= 2)
            ),
            "importances": partial(diabetes.importances, spark, forest),
            "probabilities": partial(diabetes.probabilities, screenings, forest),
            "explanations": partial(
                diabetes.local_explanations, screenings, forest, n_samples
            ),
        }
        tables = report.build_all(table_builders)
        share = dict(
            tables["outcome_shares"]
            .where("outcome = 1")
            .select("outcome", "share")
            .collect()
        ).get(1, 0.0)
        weights = dict(tables["lasso_weights"].select("feature", "weight").collect())
        local_imp = dict(
            tables["explanations"]
            .groupBy("feature")
            .agg(F.avg(F.abs("weight")))
            .collect()
        )
        ranked = (
            tables["importances"].orderBy("rank_no").drop("rank_no").collect()
            if forest
            else []
        )
        rows = (
            (
                name,
                *holdout.sizes,
                share,
                weights.get(name),
                *stats,
                local_imp.get(name),
            )
            for name, *stats in ranked
        )
        return report.write("headline", create_local_df(spark, rows, _HEADLINE_SCHEMA))


def _outcome_shares(patients: DataFrame) -> DataFrame:
    """Compute the outcome distribution over all screenings, including incomplete ones."""
    counts = patients.groupBy("outcome").agg(F.count("*").alias("n_rows"))
    return counts.withColumn(
        "share", F.col("n_rows") / patients.agg(F.count("*")).scalar()
    )
