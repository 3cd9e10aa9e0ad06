"""Diabetes outcome models. Screenings with nulls are dropped; zeros that mean "not measured" are kept as values."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.columns import all_not_null
from tabulark.functions.splits import is_held_out
from tabulark.jobs import job
from tabulark.models.explanations.tabular import N_SAMPLES, explain_rows
from tabulark.models.forest import Forest, ForestSettings
from tabulark.models.holdout import Holdout
from tabulark.models.lasso import lasso, search_penalty
from tabulark.models.trees import TreeRules
from tabulark.models.trunks import TASK_ROWS
from tabulark.operators.encoding import Encoding
from tabulark.runtime import create_local_df
from tabulark.sources.tables import JobOutput, load

MEASUREMENTS = (
    "pregnancies",
    "glucose",
    "blood_pressure",
    "skin_thickness",
    "insulin",
    "bmi",
    "pedigree_score",
    "age",
)
DIABETES_FOREST = ForestSettings(n_trees=100, rules=TreeRules(features_per_split=2))


def screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete screenings from `data_dir`."""
    return complete_screenings(load(spark, data_dir, "patients"))


def complete_screenings(patients: DataFrame) -> DataFrame:
    """Drop rows with a null measurement or outcome and return `id`, `features` and `target`."""
    complete_df = patients.where(all_not_null([*MEASUREMENTS, "outcome"]))
    encoded_df = complete_df.select(
        "patient_id", Encoding(MEASUREMENTS).vector(), F.col("outcome").cast("double")
    )
    return encoded_df.toDF("id", "features", "target")


@job
def diabetes_lasso_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the measurements by their absolute weight in a cross-validated lasso model of the outcome."""
    return lasso_weights(
        spark,
        Holdout.measure(screenings(spark, data_dir), "id", F.col("features"), "target"),
    )


def lasso_weights(spark: SparkSession, holdout: Holdout) -> DataFrame:
    """Compute the result of `diabetes_lasso_weights`, which is empty if there are no training rows."""
    rows = []
    if holdout.train:
        alpha = search_penalty(holdout.folds).best_alpha
        weights = lasso(holdout.train, alpha)[1:]
        rows = [
            (*row, alpha)
            for row in zip(MEASUREMENTS, weights, _rank_measurements(np.abs(weights)))
        ]
    return create_local_df(
        spark, rows, "feature string, weight double, rank_no int, alpha double"
    )


@job
def diabetes_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Train a random forest and predict a probability for each held-out patient.

    Saves the forest in `output_dir`, which the importance and explanation jobs accept as `forest_dir`. A subtree with
    at most `task_rows` rows is built in a single task.
    """
    rows = screenings(spark, data_dir)
    return probabilities(
        rows,
        fit_forest(rows, JobOutput(spark, output_dir, "diabetes_forest"), task_rows),
    )


def probabilities(rows: DataFrame, forest: Forest | None) -> DataFrame:
    """Score the held-out screenings to produce the result of `diabetes_forest`."""
    test_df = rows.where(is_held_out("id"))
    if not forest:
        return create_local_df(
            rows.sparkSession,
            [],
            "patient_id bigint, outcome int, probability double, predicted int",
        )
    return forest.with_prediction(test_df).selectExpr(
        "id AS patient_id",
        "int(target) AS outcome",
        "prediction AS probability",
        "int(prediction > 0.5) AS predicted",
    )


@job
def diabetes_forest_importance(
    spark: SparkSession, data_dir: str, forest_dir: str | None = None
) -> DataFrame:
    """Rank the measurements by mean normalized impurity decrease, with the standard deviation across trees.

    Loads the forest from `forest_dir` if given; otherwise retrains an identical forest.
    """
    return importances(
        spark, _load_or_fit_forest(screenings(spark, data_dir), forest_dir)
    )


def importances(spark: SparkSession, forest: Forest | None) -> DataFrame:
    """Compute the result of `diabetes_forest_importance`."""
    shares = forest.feature_shares() if forest else []
    mean, std = (
        (shares.mean(axis=0), shares.std(axis=0))
        if len(shares)
        else np.zeros((2, len(MEASUREMENTS)))
    )
    rows = zip(MEASUREMENTS, mean, std, _rank_measurements(mean))
    return create_local_df(
        spark,
        rows,
        "feature string, importance double, importance_std double, rank_no int",
    )


@job
def diabetes_local_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest_dir: str | None = None,
    n_samples: int = N_SAMPLES,
) -> DataFrame:
    """Explain the forest's probability for every held-out patient with a local linear model. Writes `explanations`.

    Loads the forest from `forest_dir` if given; otherwise retrains an identical forest.
    """
    rows = screenings(spark, data_dir)
    explanations = local_explanations(
        rows, _load_or_fit_forest(rows, forest_dir), n_samples
    )
    return JobOutput(spark, output_dir, "diabetes_local_explanations").write(
        "explanations", explanations
    )


def local_explanations(
    rows: DataFrame, forest: Forest | None, n_samples: int = N_SAMPLES
) -> DataFrame:
    """Compute the result of `diabetes_local_explanations` for the held-out screenings."""
    empty = create_local_df(
        rows.sparkSession,
        [],
        "patient_id bigint, feature string, bin_no int, weight double",
    )
    if not forest:
        return empty
    test_df = rows.where(is_held_out("id"))
    train_df = rows.where(~is_held_out("id"))
    weights = explain_rows(
        test_df, train_df, forest.predict, len(MEASUREMENTS), n_samples
    )
    return weights.select(
        "id", F.lit(list(MEASUREMENTS))[F.col("feature_no")], "bin_no", "weight"
    ).toDF(*empty.columns)


def fit_forest(
    rows: DataFrame, output: JobOutput, task_rows: int = TASK_ROWS
) -> Forest | None:
    """Fit a forest on the training split and save it. Return None if there are no training rows."""
    return Forest.fit(
        rows.where(~is_held_out("id")), DIABETES_FOREST, output, task_rows=task_rows
    )


def _load_or_fit_forest(rows: DataFrame, forest_dir: str | None) -> Forest | None:
    spark = rows.sparkSession
    return (
        Forest.read(spark, forest_dir)
        if forest_dir
        else fit_forest(rows, JobOutput(spark, None, "diabetes_forest"))
    )


def _rank_measurements(scores: Sequence[float]) -> list[int]:
    """Return the 1-based rank of each measurement by descending score, breaking ties by name."""
    ranked = sorted(zip(MEASUREMENTS, scores), key=lambda pair: (-pair[1], pair[0]))
    rank_by_name = {name: rank for rank, (name, _) in enumerate(ranked, 1)}
    return [rank_by_name[name] for name in MEASUREMENTS]
