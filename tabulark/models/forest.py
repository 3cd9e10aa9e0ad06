"""Random forests of unlimited depth for DataFrames with a unique integer `id`, `features` and a numeric `target`.

MLlib limits depth to 30, runs jobs for every level and holds all nodes in one process, which rules out fully grown
trees on large tables. Here `binning` quantizes features to bytes, `trunks` splits the top of each tree until every node
fits in one task, and tasks grow the remaining subtrees (branches) with `trees`. Branches are never collected to the
driver. With a 0/1 target, the predictions are class probabilities.

Rows flagged `is_guest` are prediction-only: they are routed through the trees but not used for training.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.arrow import to_lists
from tabulark.models.binning import BinningSummary, compute_binning_summary
from tabulark.models.histogram_splits import SPLIT_SCHEMA, best_splits
from tabulark.models.parcels import (
    FINAL,
    LARGE,
    SMALL,
    BinnedRows,
    NodeBlocks,
    build_root_blocks,
    unpack_node_blocks,
)
from tabulark.models.trees import TreeRules, Trees
from tabulark.models.trunks import (
    TASK_ROWS,
    SubtreeBatch,
    collect_splits_if_small,
    grow_subtrees,
    route_through_trunks,
)
from tabulark.operators.tiles import TileSize, score_in_tiles
from tabulark.runtime import checkpoint, create_local_df
from tabulark.sources.tables import JobOutput

FOREST_TABLES = ("shape", "trunks", "branches")

_BRANCHES_PER_ROW_GROUP = 8
_FOREST_METADATA_SCHEMA = (
    "n_trees int, seed int, root_state string, edges array<array<double>>"
)
_BRANCH_SCHEMA = (
    "tree int, node bigint, gains array<double>, root array<bigint>, depth array<bigint>, rows array<bigint>, "
    "value array<double>, feature array<bigint>, threshold array<bigint>, gain array<double>, left array<bigint>"
)
_VOTE_SCHEMA = "id bigint, target double, totals array<double>, votes array<double>"
_SCORED_FIELDS = ("value", "feature", "threshold", "left")
_SCORING_TILE = TileSize(queries=16, candidates=1, in_slices=False, tiles_per_chunk=1)


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters: the number of trees and the rules for growing each one."""

    n_trees: int
    rules: TreeRules = TreeRules()


@dataclass(frozen=True)
class Forest:
    """A persisted forest: bin `edges`, one `trunks` row per large node and one `branches` row per small node."""

    n_trees: int
    seed: int
    root_state: str
    edges: Sequence[Sequence[float]]
    trunks: DataFrame
    branches: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        settings: ForestSettings,
        output: JobOutput,
        seed: int = 0,
        task_rows: int = TASK_ROWS,
    ) -> "Forest | None":
        """Train and persist a forest, or return None for empty input. Deterministic given data, settings and seed."""
        df = df.withColumn("is_guest", F.lit(False))
        if not (summary := compute_binning_summary(df)).edges:
            return None
        splits, terminal_blocks = _grow_trunks(df, summary, settings, seed, task_rows)
        to_batch = partial(_to_branch_batch, n_features=len(summary.edges))
        branches = grow_subtrees(
            terminal_blocks,
            summary.n_rows * settings.n_trees,
            settings.rules,
            to_batch,
            _BRANCH_SCHEMA,
        )
        metadata = (
            settings.n_trees,
            seed,
            LARGE if splits else SMALL,
            [edges.tolist() for edges in summary.edges],
        )
        trunks = reduce(
            DataFrame.union, splits, create_local_df(df.sparkSession, [], SPLIT_SCHEMA)
        ).drop("n_members")
        tables = output.write_all(
            {
                "shape": create_local_df(
                    df.sparkSession, [metadata], _FOREST_METADATA_SCHEMA
                ),
                "trunks": trunks,
            }
        )
        return cls(
            *metadata,
            tables["trunks"],
            output.write("branches", branches, _BRANCHES_PER_ROW_GROUP),
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Forest":
        """Load the forest that `fit` wrote to `path`."""
        metadata_df, *tables = (
            spark.read.parquet(f"{path}/{name}") for name in FOREST_TABLES
        )
        return cls(*metadata_df.first(), *tables)

    def predict(self, df: DataFrame) -> DataFrame:
        """Return `id` and the mean `prediction` across trees. `df` needs `features` and a unique `id` of any type."""
        if dict(df.dtypes)["id"] != "bigint":
            indexed_df = checkpoint(
                df.selectExpr(
                    "id AS name", "monotonically_increasing_id() AS id", "features"
                )
            )
            return self.with_prediction(indexed_df).selectExpr(
                "name AS id", "prediction"
            )

        def lookup_splits(parcels: NodeBlocks) -> DataFrame:
            return (
                parcels.table()
                .groupBy("node")
                .agg(F.sum("size").alias("n_members"))
                .join(self.trunks, "node")
            )

        scoring_df = df.selectExpr("id", "features", "0D AS target", "true AS is_guest")
        if self.root_state == LARGE:
            binned = BinnedRows.of(scoring_df, self.edges, self.n_trees, self.seed)
            splits = collect_splits_if_small(self.trunks)
            terminal_blocks = (
                route_through_trunks(binned, lookup_splits)[1]
                if splits is None
                else binned.ends_below(splits)
            )
            vote_dfs = [
                _compute_trunk_leaf_votes(
                    terminal_blocks, [ForestSettings(self.n_trees)]
                )
            ]
        else:
            terminal_blocks = build_root_blocks(
                scoring_df, self.edges, self.n_trees, self.seed
            )
            vote_dfs = []
        small_node_blocks = terminal_blocks.where(F.col("state") == SMALL)
        blocks = small_node_blocks.selectExpr(
            "node AS bucket", "xxhash64(members) AS id", "size", "members"
        )
        branches = self.branches.selectExpr(
            "node AS bucket", "node AS id", *_SCORED_FIELDS
        )
        vote_dfs.append(
            score_in_tiles(
                blocks, branches, _compute_branch_votes, _VOTE_SCHEMA, _SCORING_TILE
            )
        )
        return _average_votes(vote_dfs, 1).selectExpr(
            "id", "predictions[0] AS prediction"
        )

    def with_prediction(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column to `df`. The input requirements are the same as for `predict`."""
        # Force a sort-merge join: Spark sizes an array as one value and would broadcast oversized feature tables.
        return df.join(self.predict(df).hint("merge"), "id")

    def feature_shares(self) -> np.ndarray:
        """Return the feature importances (shares of impurity decrease) of each tree with at least one split."""
        branch_gains = self.branches.selectExpr(
            "tree", "posexplode(gains) AS (feature, gain)"
        )
        all_gains = branch_gains.union(
            self.trunks.select("tree", "feature", "gain").dropna()
        )
        gains = np.zeros((self.n_trees, len(self.edges)))
        for tree, feature, gain in (
            all_gains.groupBy("tree", "feature").sum("gain").collect()
        ):
            gains[tree, feature] = gain
        gains = gains[gains.any(axis=1)]
        return gains / gains.sum(axis=1, keepdims=True)


def held_out_predictions(
    df: DataFrame,
    is_test: Column,
    candidates: Sequence[ForestSettings],
    seed: int = 0,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Train on the non-test rows and return each test row's `id`, `target` and `predictions` (one per candidate).

    Test rows are routed with the training rows, so each branch is scored in the task that grew it. Candidates that
    differ only in tree count or stopping rules share trees: a smaller forest is a prefix of a larger one, and a tree
    that stops earlier is a pruned version of a deeper one. A tree with an empty bootstrap sample, which can happen on
    tiny inputs, does not vote. The result is empty if there are no training rows.
    """
    flagged_df = df.select("id", "features", "target", is_test.alias("is_guest"))
    if not (summary := compute_binning_summary(flagged_df)).edges:
        return create_local_df(
            df.sparkSession, [], "id bigint, target double, predictions array<double>"
        )
    group_keys = dict.fromkeys(
        _without_stopping_rules(settings.rules) for settings in candidates
    )
    groups = [
        [
            settings
            for settings in candidates
            if _without_stopping_rules(settings.rules) == key
        ]
        for key in group_keys
    ]
    group_dfs = [
        _predict_candidate_group(flagged_df, summary, group, seed, task_rows)
        for group in groups
    ]
    if len(group_dfs) == 1:
        return group_dfs[0]
    renamed_dfs = (
        group_df.withColumnRenamed("predictions", f"family_{i}")
        for i, group_df in enumerate(group_dfs)
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), renamed_dfs
    )
    agg_exprs = (
        F.expr(f"any_value(family_{i}, true) AS family_{i}") for i in range(len(groups))
    )
    candidate_exprs = {
        settings: f"family_{i}[{j}]"
        for i, group in enumerate(groups)
        for j, settings in enumerate(group)
    }
    predictions_expr = (
        f"array({', '.join(map(candidate_exprs.get, candidates))}) AS predictions"
    )
    return (
        combined_df.groupBy("id", "target")
        .agg(*agg_exprs)
        .selectExpr("id", "target", predictions_expr)
    )


def _predict_candidate_group(
    df: DataFrame,
    summary: BinningSummary,
    candidates: Sequence[ForestSettings],
    seed: int,
    task_rows: int,
) -> DataFrame:
    """Predict the test rows for candidates that share trees. For a large forest, only the result stays on disk."""
    settings = _get_covering_settings(candidates)
    splits, terminal_blocks = _grow_trunks(df, summary, settings, seed, task_rows)
    compute_votes = partial(_compute_subtree_votes, candidates=candidates)
    vote_dfs = [
        grow_subtrees(
            terminal_blocks,
            summary.n_rows * settings.n_trees,
            settings.rules,
            compute_votes,
            _VOTE_SCHEMA,
        )
    ]
    if not splits:
        return _average_votes(vote_dfs, len(candidates))
    if not reduce(DataFrame.union, splits).where("feature IS NULL").isEmpty():
        vote_dfs.append(_compute_trunk_leaf_votes(terminal_blocks, candidates))
    checkpointed_df = checkpoint(
        predictions_df := _average_votes(vote_dfs, len(candidates))
    )
    predictions_df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def _grow_trunks(
    df: DataFrame,
    summary: BinningSummary,
    settings: ForestSettings,
    seed: int,
    task_rows: int,
) -> tuple[list[DataFrame], DataFrame]:
    if summary.n_rows <= task_rows:
        return [], build_root_blocks(df, summary.edges, settings.n_trees, seed)
    binned = BinnedRows.of(df, summary.edges, settings.n_trees, seed)
    return route_through_trunks(
        binned, partial(best_splits, rules=settings.rules, task_rows=task_rows)
    )


def _to_branch_batch(plot: SubtreeBatch, n_features: int) -> pa.RecordBatch:
    offsets, contiguous_trees = plot.trees.one_after_another()
    columns = {
        name: pa.ListArray.from_arrays(offsets, column)
        for name, column in contiguous_trees._asdict().items()
    }
    tree_ids, node_ids = (
        [node[name] for node in plot.nodes] for name in ("tree", "node")
    )
    metadata = {
        "tree": pa.array(tree_ids, pa.int32()),
        "node": node_ids,
        "gains": to_lists(plot.trees.gains(n_features)),
    }
    return pa.record_batch(metadata | columns)


def _compute_branch_votes(parcels: pa.Table, branch: pa.Table) -> pa.Table:
    tree = Trees(
        *(
            branch[name][0].values.to_numpy() if name in _SCORED_FIELDS else None
            for name in Trees._fields
        )
    )
    rows = np.concatenate([block_rows for _, block_rows in unpack_node_blocks(parcels)])
    values = tree.value[tree.leaves(rows["codes"], np.zeros(len(rows), int))][:, None]
    columns = [
        rows["id"].copy(),
        rows["target"].copy(),
        to_lists(values),
        to_lists(np.ones_like(values)),
    ]
    return pa.table(columns, ["id", "target", "totals", "votes"])


def _compute_subtree_votes(
    plot: SubtreeBatch, candidates: Sequence[ForestSettings]
) -> pa.RecordBatch:
    """Return the sum and count of the batch's subtree predictions per prediction-only row and candidate."""
    ids, first_indices, inverse_indices = np.unique(
        plot.guests["id"], return_index=True, return_inverse=True
    )
    leaves = plot.trees.leaves(plot.guests["codes"], plot.node_of_guest)
    tree_ids = np.array([node["tree"] for node in plot.nodes])[plot.node_of_guest]
    predictions = {}
    for rules in {settings.rules for settings in candidates if settings.n_trees}:
        stop_values = np.array(
            [_get_early_stop_value(node, rules) for node in plot.nodes]
        )[plot.node_of_guest]
        predictions[rules] = np.where(
            np.isnan(stop_values), plot.trees.values_under(rules)[leaves], stop_values
        )
    totals, votes = np.zeros((2, len(ids), len(candidates)))
    for i, settings in enumerate(candidates):
        if (in_forest := tree_ids < settings.n_trees).any():
            totals[:, i] = np.bincount(
                inverse_indices, predictions[settings.rules] * in_forest
            )
            votes[:, i] = np.bincount(inverse_indices, in_forest)
    columns = [
        ids,
        plot.guests["target"][first_indices],
        to_lists(totals),
        to_lists(votes),
    ]
    return pa.record_batch(columns, ["id", "target", "totals", "votes"])


def _compute_trunk_leaf_votes(
    parcels: DataFrame, candidates: Sequence[ForestSettings]
) -> DataFrame:
    """Return prediction sums and counts for trunk leaves. A leaf's rows need no shuffle, regardless of its size."""

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, rows in (
            pair for batch in batches for pair in unpack_node_blocks(batch)
        ):
            leaf_batch = SubtreeBatch(
                [node],
                Trees.leaf(node["above_values"][-1]),
                rows,
                np.zeros(len(rows), int),
            )
            yield _compute_subtree_votes(leaf_batch, candidates)

    return parcels.where(F.col("state") == FINAL).mapInArrow(
        compute_votes, _VOTE_SCHEMA
    )


def _get_early_stop_value(node: dict, rules: TreeRules) -> float:
    """Return the value of the shallowest ancestor that `rules` would not split, or NaN if there is none."""
    ancestors = enumerate(zip(node["above_rows"], node["above_values"]))
    return next(
        (
            value
            for depth, (n_rows, value) in ancestors
            if not rules.may_split(n_rows, depth)
        ),
        np.nan,
    )


def _average_votes(vote_dfs: Sequence[DataFrame], n_candidates: int) -> DataFrame:
    means = ", ".join(
        f"try_divide(sum(totals[{i}]), sum(votes[{i}]))" for i in range(n_candidates)
    )
    return (
        reduce(DataFrame.union, vote_dfs)
        .groupBy("id", "target")
        .agg(F.expr(f"array({means}) AS predictions"))
    )


def _without_stopping_rules(rules: TreeRules) -> TreeRules:
    return TreeRules(rules.features_per_split, rules.min_leaf_rows)


def _get_covering_settings(candidates: Sequence[ForestSettings]) -> ForestSettings:
    """Return settings with the largest tree count and the least restrictive stopping rules among the candidates."""
    depths = [settings.rules.max_depth for settings in candidates]
    min_split_rows = min(settings.rules.min_split_rows for settings in candidates)
    rules = replace(
        candidates[0].rules,
        min_split_rows=min_split_rows,
        max_depth=None if None in depths else max(depths),
    )
    return ForestSettings(max(settings.n_trees for settings in candidates), rules)
