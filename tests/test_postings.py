"""Compare single-shard searches with brute force on many random tables, without the overhead of a Spark job per case."""

from fractions import Fraction
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tabulark.operators.neighbors import set_postings, weight_postings
from tabulark.operators.neighbors.common import METRICS
from tabulark.operators.neighbors.postings import Work
from tests.brute_force import distance_matrix

PARAMETRIZE_SEEDS = pytest.mark.parametrize("seed", range(12))


def counted() -> tuple[Work, list[int], list[int]]:
    touched, scored = [], []
    return (
        Work(SimpleNamespace(add=touched.append), SimpleNamespace(add=scored.append)),
        touched,
        scored,
    )


def random_weights(seed: int, n_rows: int = 500) -> np.ndarray:
    """Generate a weight matrix with Zipf-distributed items and a seed-dependent vocabulary size.

    Includes duplicates, near duplicates, empty rows and a few dense rows.
    """
    rng = np.random.default_rng(seed)
    n_items = (6, 40, 400)[seed % 3]
    is_nonzero = rng.random((n_rows, n_items)) < rng.choice([0.05, 1, 3]) / np.arange(
        2, n_items + 2
    )
    is_nonzero[:3] = rng.random((3, n_items)) < 0.8
    weights = (
        is_nonzero
        * rng.integers(1, 4, is_nonzero.shape)
        / rng.choice([1, 7, 1000], (n_rows, 1))
    )
    weights[-100:] = weights[rng.integers(20, size=100)] * (
        rng.random((100, n_items)) < 0.9
    )
    return rng.permutation(weights)


def to_arrow_table(
    weights: np.ndarray, with_weights: bool = False, **extra_columns
) -> pa.Table:
    columns = {
        "id": np.arange(len(weights)),
        "items": pa.array(map(np.flatnonzero, weights), pa.list_(pa.int64())),
    }
    if with_weights:
        columns["weights"] = pa.array(
            (row[row > 0] for row in weights), pa.list_(pa.float64())
        )
    return pa.table(
        columns
        | {
            name: np.broadcast_to(values, len(weights))
            for name, values in extra_columns.items()
        }
    )[::-1]


def make_set_overlaps(seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    membership = (random_weights(seed) > 0).astype(float)
    membership = membership[membership.any(axis=1)]
    intersections = (membership @ membership.T).astype(int)
    return (
        membership,
        intersections,
        intersections.diagonal() + intersections.diagonal()[:, None] - intersections,
    )


def assert_nearest(search_fn, table: pa.Table, distances: np.ndarray, k: int) -> None:
    """Assert that the search returns the exact k nearest neighbours, with and without a search radius.

    The radius equals a neighbour's distance, simulating a bound set by another shard.
    """
    distances = np.floor(distances * 1e9 + 0.5) / 1e9 + np.diag(
        np.full(len(distances), np.inf)
    )
    top_k = np.argsort(distances, axis=1, kind="stable")[:, :k]
    radii = distances[np.arange(len(top_k)), top_k[:, k // 2]]
    for queries, limits in (
        (table, np.full(len(top_k), np.inf)),
        (table.append_column("radius", [radii[::-1]]), radii),
    ):
        actual = sorted(
            zip(*search_fn(queries, table).drop_columns("rank_no").to_pydict().values())
        )
        expected = sorted(
            (row, neighbor, distances[row, neighbor])
            for row in range(len(top_k))
            for neighbor in top_k[row]
        )
        assert [p for p in actual if p[2] <= limits[p[0]]] == [
            p for p in expected if p[2] <= limits[p[0]]
        ]


@PARAMETRIZE_SEEDS
@pytest.mark.parametrize("advantage", [0, 10**9], ids=["lists", "bitmaps"])
def test_set_search_matches_brute_force(seed, advantage, monkeypatch):
    monkeypatch.setattr(set_postings, "_BITMAP_ADVANTAGE", advantage)
    monkeypatch.setattr(set_postings, "_MAX_BITMAP_WORDS", 300)
    (membership, intersections, unions), k = (
        make_set_overlaps(seed),
        (1, 4, 20)[seed // 4],
    )

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return set_postings.nearest_in_shard(
            queries, candidates, k=k, work=counted()[0]
        )

    assert_nearest(search, to_arrow_table(membership), 1 - intersections / unions, k)


@PARAMETRIZE_SEEDS
def test_similar_sets_are_found_in_exactly_one_shard(seed):
    (membership, intersections, unions), threshold, actual = (
        make_set_overlaps(seed),
        Fraction(1 + seed // 3, 4),
        [],
    )
    for bucket in range(3):
        table = to_arrow_table(membership, n_copies=1, bucket=bucket)
        pairs = set_postings.similar_in_shard(
            table, table, least=threshold, n_shards=3, work=counted()[0]
        )
        actual += [
            (*sorted([row["a"], row["b"]]), row["n_shared"], row["n_either"])
            for row in pairs.to_pylist()
        ]
    is_similar = np.triu(
        intersections * threshold.denominator >= unions * threshold.numerator, 1
    )
    assert sorted(actual) == [
        (a, b, intersections[a, b], unions[a, b]) for a, b in np.argwhere(is_similar)
    ]


@PARAMETRIZE_SEEDS
@pytest.mark.parametrize("metric", METRICS)
def test_weighted_search_matches_brute_force(seed, metric, monkeypatch):
    monkeypatch.setattr(weight_postings, "BLOCK_ROWS", 32)
    weights = random_weights(seed, 250)
    k = (1, 4, 20)[seed // 4]
    if metric == "cosine":
        weights /= np.linalg.norm(weights, axis=1, keepdims=True).clip(1e-99)

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return weight_postings.nearest_in_shard(
            queries, candidates, k=k, metric=metric, work=counted()[0]
        )

    assert_nearest(
        search, to_arrow_table(weights, True), distance_matrix(weights, metric), k
    )
    assert_nearest(
        search,
        to_arrow_table(weights[:30] * 0, True),
        distance_matrix(weights[:30] * 0, metric),
        k,
    )


def test_large_shard_search_prunes_most_pairs():
    rng = np.random.default_rng(0)
    item_probs = 2 / np.arange(3, 103)
    weights = (
        (rng.random((8_000, 100)) < item_probs)
        * rng.integers(1, 3, (8_000, 100))
        * -np.log(item_probs)
    )
    sets, vectors = (
        to_arrow_table(weights[weights.any(axis=1)], with_weights)
        for with_weights in (False, True)
    )
    work, _, scored = counted()
    set_postings.nearest_in_shard(sets, sets, k=10, work=work)
    assert sum(scored) < 0.05 * len(sets) ** 2
    work, touched, scored = counted()
    weight_postings.nearest_in_shard(
        vectors, vectors, k=10, metric="euclidean", work=work
    )
    assert sum(touched) < 0.25 * len(sets) ** 2 and sum(scored) < 0.01 * len(sets) ** 2


def test_weighted_search_rejects_negative_weights():
    table = pa.table({"id": [1], "items": [[1]], "weights": [[-1.0]]})
    with pytest.raises(ValueError, match="negative"):
        weight_postings.nearest_in_shard(
            table, table, k=1, metric="cosine", work=counted()[0]
        )
