from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabulark.functions.arrow import to_lists
from tabulark.models import parcels
from tabulark.models.binning import BINS, bin_codes, compute_binning_summary
from tabulark.models.forest import Forest, ForestSettings, held_out_predictions
from tabulark.models.trees import (
    LEAF,
    Roots,
    TreeGrower,
    TreeRules,
    Trees,
    bootstrap_weights,
    root_keys,
)
from tabulark.plans.patients import diabetes
from tabulark.plans.patients.diabetes import MEASUREMENTS
from tabulark.plans.patients.report import diabetes_report
from tabulark.runtime import run_concurrently
from tabulark.sources.tables import JobOutput
from tests.brute_force import (
    forest,
    lasso_path,
    cross_validate_lasso,
    mse,
    fit_predict_tree,
)
from tests.support import frame, read_table, rows, split_hashes


def make_examples_df(spark, x: np.ndarray, y: np.ndarray):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(x)), "features": to_lists(x), "target": y})
    )


@pytest.fixture(scope="module")
def planted() -> tuple[np.ndarray, np.ndarray]:
    """Generate synthetic regression data.

    Features 0 and 1 are informative, 2 is noise and 3 is constant. Every third row has identical features.
    """
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3_000, 4)) * [1, 1, 1, 0]
    x[::3] = x[0]
    return x, 3 * (x[:, 0] > 0) + x[:, 1] + 0.3 * rng.normal(size=len(x))


def bin_features(x: np.ndarray) -> np.ndarray:
    return np.clip(30 * x + 128, 0, BINS - 1).astype(np.uint8)


def fit_trees(
    codes: np.ndarray, y: np.ndarray, sample_weights: np.ndarray, rules: TreeRules
) -> Trees:
    tree_ids, in_bag = np.nonzero(sample_weights)
    roots = Roots(
        root_keys(np.arange(len(sample_weights)), 0),
        np.zeros(len(sample_weights), int),
        np.bincount(tree_ids),
    )
    return TreeGrower(codes[in_bag], y[in_bag], rules).grow(
        roots, sample_weights[tree_ids, in_bag]
    )


@pytest.mark.parametrize(
    "rules", [TreeRules(), TreeRules(None, 4, 10, 5)], ids=["full", "limited"]
)
def test_tree_matches_recursive_reference_on_same_bootstrap_sample(planted, rules):
    x = bin_features(planted[0][:400])
    y = planted[1][:400]
    gains = np.zeros(4)
    stopping_criteria = (
        rules.min_leaf_rows,
        rules.min_split_rows,
        rules.max_depth or np.inf,
    )
    expected = fit_predict_tree(
        x, y, x, 4, np.random.default_rng(1), gains, *stopping_criteria
    )
    sample_weights = np.bincount(
        np.random.default_rng(1).integers(400, size=400), minlength=400
    )
    tree = fit_trees(x, y, sample_weights[None], rules)
    in_bag = np.flatnonzero(sample_weights)
    np.testing.assert_allclose(
        tree.value[tree.leaves(x[in_bag], 0 * in_bag)], expected[in_bag]
    )
    assert tree.gains(4).sum() == pytest.approx(gains.sum())
    assert tree.rows[tree.left == LEAF].min() >= rules.min_leaf_rows


def test_stricter_stopping_rules_are_equivalent_to_pruning_full_trees(planted):
    x = bin_features(planted[0])
    y = planted[1]
    roots = np.arange(3_000) // 1_000
    strict_rules = TreeRules(min_split_rows=300, max_depth=4)
    sample_weights = bootstrap_weights(np.arange(3), np.arange(len(x)), 0)
    full, shallow = (
        fit_trees(x, y, sample_weights, rules) for rules in (TreeRules(), strict_rules)
    )
    np.testing.assert_allclose(
        full.values_under(strict_rules)[full.leaves(x, roots)],
        shallow.value[shallow.leaves(x, roots)],
    )


def test_bootstrap_samples_are_independent_across_trees():
    weights = np.vstack(
        [
            bootstrap_weights(np.arange(3), np.arange(-50_000, 50_000), seed)
            for seed in (0, 1)
        ]
    )
    np.testing.assert_allclose(
        [weights.mean(axis=1), (weights == 0).mean(axis=1) * np.e], 1, atol=0.02
    )
    np.testing.assert_allclose(np.cov(weights), np.eye(6), atol=0.02)


def test_bins_have_equal_frequency_regardless_of_partitioning_and_outliers(spark):
    rng = np.random.default_rng(1)
    x = np.column_stack(
        [rng.normal(size=60_000), 1e9 + rng.random(60_000), rng.integers(-2, 3, 60_000)]
    )
    x[0, :2] = 1e300, -1e300
    df = make_examples_df(spark, x, x[:, 2]).withColumn("is_guest", F.lit(False))
    edges, repartitioned_edges = (
        compute_binning_summary(df.repartition(n)).edges for n in (1, 7)
    )
    assert all(map(np.array_equal, edges, repartitioned_edges)) and edges[
        2
    ].tolist() == [-1.5, -0.5, 0.5, 1.5]
    np.testing.assert_allclose(
        [np.bincount(codes) for codes in bin_codes(x, edges).T[:2]],
        len(x) / BINS,
        rtol=0.25,
    )


def test_large_node_splits_use_the_full_bootstrap_sample(
    spark, planted, out, monkeypatch
):
    monkeypatch.setattr(parcels, "ROWS_PER_GROUP", 500)
    (x, y), rules = planted, TreeRules(max_depth=2)
    df = make_examples_df(spark, x, y).repartition(3)
    output = JobOutput(spark, out, "forest")
    model = Forest.fit(df, ForestSettings(12, rules), output, task_rows=10)
    expected = fit_trees(
        bin_codes(x, model.edges),
        y,
        bootstrap_weights(np.arange(12), np.arange(len(x)), 0),
        rules,
    )
    expected_nodes = zip(
        expected.root,
        expected.rows,
        expected.value,
        expected.feature,
        expected.threshold,
        expected.gain,
    )
    actual_nodes = rows(
        model.trunks.fillna(0), "tree", "rows", "value", "feature", "threshold", "gain"
    )
    np.testing.assert_allclose(actual_nodes, sorted(expected_nodes), rtol=1e-6)
    assert len(set(expected.gain[:12])) == 12 and model.branches.isEmpty()


def test_forest_predictions_are_independent_of_task_size(spark, planted, out):
    x, y = planted
    df = make_examples_df(spark, x, y)
    is_test = F.col("id") >= 2_500
    full_settings = ForestSettings(40, TreeRules(2))
    candidates = [
        full_settings,
        ForestSettings(30, TreeRules(2, max_depth=1)),
        ForestSettings(9, TreeRules(2, min_split_rows=700)),
    ]

    def predict_held_out(task_rows: int) -> np.ndarray:
        scored = frame(
            held_out_predictions(df, is_test, candidates, task_rows=task_rows), "id"
        )
        assert scored.id.tolist() == list(range(2_500, 3_000))
        return np.stack(scored.predictions).T

    def predict_with_saved_model() -> np.ndarray:
        Forest.fit(
            df.where(~is_test),
            full_settings,
            JobOutput(spark, out, "forest"),
            task_rows=400,
        )
        return frame(
            Forest.read(spark, out).predict(df.where(is_test)), "id"
        ).prediction

    predict_fns = (
        partial(predict_held_out, 10_000),
        partial(predict_held_out, 400),
        predict_with_saved_model,
    )
    single_task, multi_task, reloaded = run_concurrently(spark, predict_fns)
    np.testing.assert_allclose(multi_task, single_task)
    np.testing.assert_allclose(reloaded, single_task[0])
    assert (
        1.15 * mse(single_task[0], y[2_500:])
        < 0.06 * y.var()
        < mse(single_task[1], y[2_500:])
    )
    saved_model = Forest.read(spark, out)
    np.testing.assert_allclose(
        saved_model.feature_shares().mean(axis=0),
        forest(x, y, x[:1], 20, 2)[1],
        atol=0.06,
    )
    assert saved_model.branches.agg(F.max(F.array_max("rows"))).first()[0] <= 400
    assert (
        saved_model.trunks.where("feature IS NULL AND rows > 400").count()
        == full_settings.n_trees
    )


def test_extreme_outlier_does_not_change_mse(spark, planted):
    def compute_test_mse(outlier: float) -> float:
        x, y = planted[0].copy(), planted[1]
        x[1, :2], candidates = outlier, [ForestSettings(10, TreeRules(max_depth=3))]
        scored = frame(
            held_out_predictions(
                make_examples_df(spark, x, y),
                F.col("id") >= 2_500,
                candidates,
                task_rows=400,
            )
        )
        return mse(np.concatenate(scored.predictions), scored.target)

    baseline_mse, outlier_mse = run_concurrently(
        spark, (partial(compute_test_mse, outlier) for outlier in (5, 1e12))
    )
    assert (
        outlier_mse == pytest.approx(baseline_mse)
        and baseline_mse < 0.1 * planted[1].var()
    )


def test_constant_target_produces_no_splits_or_feature_importances(spark, planted, out):
    df = make_examples_df(spark, planted[0][:50], np.full(50, 0.1))
    model = Forest.fit(df, ForestSettings(3), JobOutput(spark, out, "forest"))
    assert model.feature_shares().shape == (0, 4)
    np.testing.assert_allclose(frame(model.predict(df)).prediction, np.full(50, 0.1))


@pytest.fixture(scope="module")
def patients(data_dir):
    complete_cases = read_table(data_dir, "patients").dropna()
    is_test = split_hashes(complete_cases.patient_id) % 5 == 0
    return complete_cases[~is_test], complete_cases[is_test]


@pytest.fixture(scope="module")
def diabetes_forest(spark, data_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("forest"))
    return (
        frame(diabetes.diabetes_forest(spark, data_dir, model_dir), "patient_id"),
        model_dir,
    )


def measurements(table) -> np.ndarray:
    return table[list(MEASUREMENTS)].to_numpy(float)


def test_lasso_weights_are_ranked(spark, data_dir, patients):
    train, _ = patients
    alphas, errors = cross_validate_lasso(
        measurements(train), train.outcome, split_hashes(train.patient_id) // 5 % 5
    )
    expected = lasso_path(
        measurements(train), train.outcome, [alphas[errors.argmin()]]
    )[0, 1:]
    result = frame(diabetes.diabetes_lasso_weights(spark, data_dir))
    np.testing.assert_allclose(result.weight, expected, rtol=1e-8)
    ranked_features = [name for _, name in sorted(zip(-abs(expected), MEASUREMENTS))]
    assert result.sort_values("rank_no").feature.tolist() == ranked_features


def test_probabilities_and_importances_match_a_single_machine_forest(
    spark, data_dir, patients, diabetes_forest
):
    (train, test), (result, model_dir) = patients, diabetes_forest
    probabilities, expected_importances = forest(
        measurements(train), train.outcome.to_numpy(), measurements(test), 100, 2
    )
    assert result.patient_id.tolist() == test.patient_id.tolist()
    assert result.predicted.tolist() == (result.probability > 0.5).tolist()
    assert mse(result.probability, test.outcome) <= 1.1 * mse(
        probabilities, test.outcome
    )
    importances = diabetes.diabetes_forest_importance(spark, data_dir, model_dir)
    np.testing.assert_allclose(
        frame(importances).importance, expected_importances, atol=0.03
    )
    assert rows(importances) == rows(
        diabetes.diabetes_forest_importance(spark, data_dir)
    )


def test_local_explanation_weights_approximate_large_sample_reference(
    spark, data_dir, patients, diabetes_forest
):
    train, test = map(measurements, patients)
    rng = np.random.default_rng(9)
    n_samples = 80_000
    edges = [np.unique(np.quantile(column, [0.25, 0.5, 0.75])) for column in train.T]
    samples, sample_bins = np.zeros((2, n_samples, 8))
    for feature, (column, column_edges) in enumerate(zip(train.T, edges)):
        bins = np.searchsorted(column_edges, column)
        bounds = np.r_[column.min(), column_edges, column.max()]
        sample_bins[:, feature] = rng.choice(bins, n_samples)
        for b in np.unique(bins):
            in_bin = sample_bins[:, feature] == b
            values = rng.normal(
                column[bins == b].mean(), column[bins == b].std(), 3 * n_samples
            )
            samples[in_bin, feature] = values[
                (values >= bounds[b]) & (values <= bounds[b + 1])
            ][: in_bin.sum()]
    model = Forest.read(spark, diabetes_forest[1])
    probabilities = frame(
        model.predict(make_examples_df(spark, samples, np.zeros(n_samples))), "id"
    ).prediction.to_numpy()
    result = frame(
        diabetes.diabetes_local_explanations(
            spark, data_dir, forest_dir=diabetes_forest[1]
        )
    )
    pivoted = result.pivot(index="patient_id", columns="feature")
    test_bins = np.column_stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, test.T)
        ]
    )
    np.testing.assert_array_equal(measurements(pivoted.bin_no), test_bins)
    expected = []
    for bins in test_bins:
        design = np.column_stack([np.ones(n_samples), sample_bins == bins])
        weighted = (
            design.T
            * np.exp(-(sample_bins != bins).sum(axis=1) / 9)
            * 5_000
            / n_samples
        )
        expected.append(
            np.linalg.solve(
                weighted @ design + np.diag([0] + [1] * 8), weighted @ probabilities
            )[1:]
        )
    np.testing.assert_allclose(measurements(pivoted.weight), expected, atol=0.01)
