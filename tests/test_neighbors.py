"""Compare neighbour searches with brute force, using a single tile and small tiles that exercise every search pass."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabulark.functions.columns import RANKING_DECIMALS
from tabulark.operators.filled_matrix import FilledMatrix
from tabulark.operators.neighbors import long_rows, token_sets, vector_balls
from tabulark.operators.neighbors.common import METRICS
from tabulark.operators.neighbors.deviations import Deviations
from tabulark.operators.neighbors.filled_rows import nearest_filled_rows
from tabulark.operators.neighbors.postings import Work
from tabulark.operators.neighbors.scoring import SparseRows, sparse_products
from tabulark.operators.neighbors.sparse_vectors import nearest_sparse_vectors
from tabulark.operators.neighbors.token_sets import nearest_sets, similar_set_pairs
from tabulark.operators.neighbors.vectors import (
    approximate_nearest_vectors,
    nearest_vectors,
)
from tabulark.operators.tiles import TileSize, score_in_tiles
from tabulark.runtime import create_local_df
from tests.brute_force import assert_same_neighbors, distance_matrix, nearest
from tests.support import rows

PARAMETRIZE_TILES = pytest.mark.parametrize(
    "tile", [TileSize(), TileSize(16, 64)], ids=["one_tile", "many_tiles"]
)


def names(count: int) -> list[str]:
    return [f"{'éZa😀'[i % 4]}{i}" for i in range(count)]


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Return clusters far from the origin, grid points with ties, duplicates (a third of rows), zeros and an outlier."""
    rng = np.random.default_rng(3)
    clusters = (
        rng.normal(size=(150, 4)) * 0.01
        + rng.normal(size=(5, 4)).repeat(30, axis=0) * 3
        + 100
    )
    parts = (
        clusters,
        rng.integers(3, size=(60, 4)),
        np.ones((110, 4)),
        np.zeros((8, 4)),
        [[-900, 0, 0, 1]],
    )
    return rng.permutation(np.vstack(parts))


@PARAMETRIZE_TILES
@pytest.mark.parametrize("metric", ["euclidean", "cosine"])
def test_vector_search_is_exact(spark, vectors, metric, tile):
    ids = names(len(vectors))
    points_df = create_local_df(
        spark, zip(ids, vectors.tolist()), "id string, vector array<double>"
    )
    result_df = nearest_vectors(points_df, 5, metric, tile=tile)
    assert_same_neighbors(result_df, nearest(ids, distance_matrix(vectors, metric), 5))


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("scale", [1e-12, 1e-4, 1, 1e30])
@pytest.mark.parametrize("ball_rows", [1, 40, 1024])
def test_single_precision_search_is_exact_across_scales(
    spark, vectors, metric, scale, ball_rows, monkeypatch
):
    monkeypatch.setattr(vector_balls, "BALL_ROWS", ball_rows)
    monkeypatch.setattr(vector_balls, "QUERIES_AT_ONCE", 50)
    near_duplicates = 7 + 1e-7 * np.random.default_rng(9).normal(size=(60, 4))
    matrix = scale * np.vstack([vectors[vectors.any(axis=1)], near_duplicates])
    if metric == "cosine":
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    table = pa.table({"id": np.arange(len(matrix)), "vector": matrix.tolist()})
    result = vector_balls.nearest_in_shard(
        table, table, k=5, metric=metric, work=Work.counter(spark)
    )

    diffs = matrix[:, None] - matrix
    sq_distances = np.einsum("ijk,ijk->ij", diffs, diffs)
    quantized = np.floor(
        (sq_distances / 2 if metric == "cosine" else np.sqrt(sq_distances))
        * 10**RANKING_DECIMALS
        + 0.5
    )
    np.fill_diagonal(quantized, np.inf)
    expected = np.argsort(quantized / 10**RANKING_DECIMALS, kind="stable")[:, :5]
    np.testing.assert_array_equal(
        result["neighbor"].to_numpy().reshape(-1, 5), expected
    )


@pytest.mark.parametrize("dimensions, most_touched", [(3, 0.25), (32, 1)])
def test_vector_search_scores_few_pairs_and_prunes_distant_balls(
    spark, dimensions, most_touched, monkeypatch
):
    monkeypatch.setattr(vector_balls, "BALL_ROWS", 128)
    matrix = np.random.default_rng(10).normal(size=(4_000, dimensions))
    work = Work.counter(spark)
    points_df = spark.createDataFrame(
        pa.table({"id": np.arange(len(matrix)), "vector": matrix.tolist()})
    )
    assert len(nearest_vectors(points_df, 5, work=work).toArrow()) == 5 * len(matrix)
    assert work.touched.value <= most_touched * len(matrix) ** 2
    assert work.scored.value < 0.01 * len(matrix) ** 2


def test_vector_search_supports_struct_ids_and_query_subset(spark, vectors):
    ids = [(name[0], 2000 - i) for i, name in enumerate(names(len(vectors)))]
    points_df = create_local_df(
        spark,
        zip(ids, vectors.tolist()),
        "id struct<name: string, year: int>, vector array<double>",
    )
    result_df = nearest_vectors(
        points_df, 3, query_ids=points_df.where("id.name = 'Z'"), tile=TileSize(16, 64)
    )
    assert_same_neighbors(
        result_df,
        [row for row in nearest(ids, distance_matrix(vectors), 3) if row[0][0] == "Z"],
    )


def test_vector_search_supports_non_nullable_struct_id_fields(spark):
    points_df = spark.range(3).selectExpr(
        "struct(id AS number) AS id", "array(double(id * id)) AS vector"
    )
    assert rows(nearest_vectors(points_df, 1), "id.number", "distance") == [
        (0, 1.0),
        (1, 1.0),
        (2, 3.0),
    ]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_vector_search_returns_all_pairs_when_k_exceeds_row_count(spark, count):
    points_df = create_local_df(
        spark, ((i, [float(i)]) for i in range(count)), "id int, vector array<double>"
    )
    assert nearest_vectors(points_df, 10, "cosine").count() == count * (count - 1)


def test_vector_search_rejects_unknown_metric(spark):
    with pytest.raises(ValueError, match="manhattan"):
        nearest_vectors(spark.range(1), 1, "manhattan")


def test_approximate_search_meets_recall_target_with_exact_distances(spark):
    vectors = np.random.default_rng(4).normal(size=(1_500, 12))
    points_df = create_local_df(
        spark, enumerate(vectors.tolist()), "id int, vector array<double>"
    )
    result_df = approximate_nearest_vectors(points_df, 10, tile=TileSize(128, 256))
    ids, _, neighbors, distances = map(
        np.array, zip(*rows(result_df, "id", "rank_no", "neighbor", "distance"))
    )
    exact_distances = distance_matrix(vectors)
    assert np.bincount(ids).tolist() == [10] * len(vectors)
    np.testing.assert_allclose(distances, exact_distances[ids, neighbors], atol=1e-9)
    assert (
        0.93
        < np.mean(distances <= np.sort(exact_distances, axis=1)[ids, 10] + 1e-9)
        < 1
    )


@pytest.fixture(scope="module")
def word_lists() -> list[list[str]]:
    """Return Zipf texts with repeated tokens, near and exact duplicates, empty and disjoint texts, and one long text."""
    rng = np.random.default_rng(5)
    texts = [
        [f"w{word}" for word in rng.zipf(1.3, rng.integers(1, 12)) % 150]
        for _ in range(160)
    ]
    near_duplicates = [[*text, "extra"] for text in texts[:30]]
    return (
        texts
        + near_duplicates
        + [texts[0]] * 60
        + [[]] * 4
        + [["loner"], ["other"], [f"w{word}" for word in range(150)]]
    )


@PARAMETRIZE_TILES
def test_set_search_is_exact(spark, word_lists, tile):
    ids = names(len(word_lists))
    sets = [set(words) for words in word_lists]
    distances = np.array(
        [[1 - len(a & b) / len(a | b) if a | b else 0 for b in sets] for a in sets]
    )
    df = create_local_df(spark, zip(ids, word_lists), "id string, tokens array<string>")
    assert_same_neighbors(nearest_sets(df, 6, tile=tile), nearest(ids, distances, 6))


@PARAMETRIZE_TILES
@pytest.mark.parametrize("tenths", [3, 5, 10])
def test_similarity_join_returns_each_pair_exactly_once(
    spark, word_lists, tenths, tile, monkeypatch
):
    monkeypatch.setattr(token_sets, "_COPIES_PER_BLOCK", 16)
    sets = dict(zip(names(len(word_lists)), map(set, word_lists)))
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    expected = [pair for pair in pairs if pair[2] and 10 * pair[2] >= tenths * pair[3]]
    df = create_local_df(
        spark, zip(sets, word_lists), "id string, tokens array<string>"
    )
    assert rows(similar_set_pairs(df, tenths / 10, tile)) == expected


def test_overlapping_sets_are_scored_once_and_duplicates_are_skipped(spark):
    shared_tokens = [f"w{word}" for word in range(10)]
    df = create_local_df(
        spark,
        ((n, [f"own{n % 80}", *shared_tokens]) for n in range(240)),
        "id int, tokens array<string>",
    )
    search_work, join_work = (Work.counter(spark) for _ in range(2))
    nearest_sets(
        df.where("id < 80"), 3, tile=TileSize(16, 64), work=search_work
    ).collect()
    assert (
        len(similar_set_pairs(df, 0.5, TileSize(16, 64), join_work).toArrow())
        == 240 * 239 / 2
    )
    assert (search_work.scored.value, join_work.scored.value) == (80 * 80, 80 * 79 / 2)


def test_scored_pair_fraction_decreases_with_input_size(spark):
    texts = (
        (np.random.default_rng(8).zipf(1.2, (6_000, 12)) % 2_000).astype(str).tolist()
    )

    def get_scored_fraction(n_rows: int) -> float:
        work = Work.counter(spark)
        df = create_local_df(
            spark, enumerate(texts[:n_rows]), "id int, tokens array<string>"
        )
        nearest_sets(df, 10, tile=TileSize(256, 512), work=work).count()
        return work.scored.value / n_rows**2

    assert get_scored_fraction(6_000) < 0.75 * get_scored_fraction(600) < 0.3


@pytest.mark.parametrize("metric", ["jaccard", *METRICS])
def test_queries_with_close_neighbors_search_only_their_own_shard(spark, metric):
    group_tokens_sql = "transform(sequence(0, 7), word -> concat(id div 6, '-', word))"
    df = spark.range(3_000).selectExpr(
        "id", f"concat({group_tokens_sql}, array('common', string(id))) AS tokens"
    )
    work = Work.counter(spark)
    tile = TileSize(64, 250)
    cells_df = df.selectExpr("id", "explode(tokens) AS item", "1D AS value")
    if metric == "jaccard":
        result_df = nearest_sets(df, 5, tile=tile, work=work)
    else:
        result_df = nearest_sparse_vectors(
            df, cells_df, 5, metric, tile=tile, work=work
        )
    assert rows(result_df.groupBy(F.expr("id div 6 = neighbor div 6")).count()) == [
        (True, 15_000)
    ]
    assert work.touched.value < 3_000 * tile.candidates


@PARAMETRIZE_TILES
@pytest.mark.parametrize("metric", METRICS)
def test_sparse_vector_search_is_exact(spark, metric, tile):
    rng = np.random.default_rng(9)
    dense = (
        rng.integers(1, 4, (200, 30))
        * (rng.random((200, 30)) < 0.8 / np.arange(1, 31))
        / 7
    )
    dense[::3], ids = dense[0], names(200)
    entries = ((ids[row], item, dense[row, item]) for row, item in np.argwhere(dense))
    cells_df = create_local_df(spark, entries, "id string, item int, value double")
    result_df = nearest_sparse_vectors(
        create_local_df(spark, zip(ids), "id string"), cells_df, 4, metric, tile=tile
    )
    assert not dense.any(axis=1).all()
    assert_same_neighbors(result_df, nearest(ids, distance_matrix(dense, metric), 4))


def make_filled_matrix(
    spark, defaults_std: float
) -> tuple[FilledMatrix, list[str], np.ndarray]:
    """Return a rating matrix imputed with group defaults, its member IDs and its dense equivalent.

    Group 3 has no defaults, nearly all members rate item 0, members 0 and 1 rate most items, and some rate none.
    """
    rng = np.random.default_rng(6)
    ids = names(200)
    groups = rng.integers(4, size=200)
    defaults = (3 + defaults_std * rng.normal(size=(4, 40))) * (rng.random(40) < 0.9)
    defaults[3] = 0
    is_rated = rng.random((200, 40)) < np.r_[0.9, 0.4, np.full(38, 0.05)]
    is_rated[:2], is_rated[170:] = rng.random((2, 40)) < 0.8, False
    ratings = rng.integers(1, 6, size=(200, 40)) * is_rated
    matrix = FilledMatrix(
        create_local_df(spark, zip(ids, groups), "id string, group int"),
        create_local_df(
            spark,
            ((ids[m], i, ratings[m, i]) for m, i in np.argwhere(ratings)),
            "id string, item int, value double",
        ),
        create_local_df(
            spark,
            ((g, i, defaults[g, i]) for g, i in np.argwhere(defaults)),
            "group int, item int, value double",
        ),
    )
    return matrix, ids, np.where(is_rated, ratings, defaults[groups])


@pytest.mark.parametrize(
    ("metrics", "tile", "base_spread", "long_row_cells"),
    [
        pytest.param(METRICS, TileSize(), 1.0, 256, id="one_tile"),
        pytest.param(METRICS, TileSize(8, 64), 1.0, 256, id="distant_groups"),
        pytest.param(
            METRICS, TileSize(8, 64), 0.05, 20, id="close_groups_and_long_rows"
        ),
        pytest.param(METRICS, TileSize(8, 64), 1.0, 3, id="many_long_rows"),
        pytest.param(["euclidean"], TileSize(8, 64), 0.3, 256, id="one_metric"),
    ],
)
def test_filled_row_search_is_exact(spark, metrics, tile, base_spread, long_row_cells):
    matrix, ids, dense = make_filled_matrix(spark, base_spread)
    result_df = nearest_filled_rows(matrix, 4, metrics, tile, long_row_cells).cache()
    for metric in metrics:
        assert_same_neighbors(
            result_df.where(F.col("metric") == metric),
            nearest(ids, distance_matrix(dense, metric), 4),
        )
    result_df.unpersist()


def test_long_row_search_is_exact_and_avoids_large_arrays(spark):
    rng = np.random.default_rng(10)
    groups = rng.integers(2, size=160)
    defaults = 3 + rng.normal(size=(2, 4_000))
    is_rated = rng.random((160, 4_000)) < np.repeat([0.5, 0.002], [100, 60])[:, None]
    ratings = rng.integers(1, 6, is_rated.shape) * is_rated

    def to_cells_df(values: np.ndarray, key_col: str):
        keys, items = np.nonzero(values)
        columns = {
            key_col: keys.astype(np.int32),
            "item": items,
            "value": values[keys, items],
        }
        return spark.createDataFrame(pa.table(columns))

    members_df = create_local_df(spark, enumerate(groups), "id int, group int")
    matrix = FilledMatrix(
        members_df,
        to_cells_df(ratings.astype(float), "id"),
        to_cells_df(defaults, "group"),
    )
    expected = nearest(
        list(range(160)),
        distance_matrix(np.where(ratings > 0, ratings, defaults[groups])),
        3,
    )
    assert_same_neighbors(nearest_filled_rows(matrix, 3, ["euclidean"]), expected)
    assert Deviations.of(matrix).rows.agg(F.max(F.size("codes"))).first()[0] < 30


def test_long_row_search_runs_only_requested_ids_and_prunes_most_short_queries(
    spark, monkeypatch
):
    (matrix, ids, dense), query_dfs, original_search = (
        make_filled_matrix(spark, 1.0),
        [],
        long_rows._search,
    )
    monkeypatch.setattr(
        long_rows,
        "_search",
        lambda *args: query_dfs.append(args[1]) or original_search(*args),
    )
    requested_df = create_local_df(spark, zip(ids[1:60]), "id string")
    result_df = nearest_filled_rows(
        matrix, 4, ["euclidean"], long_row_cells=20, query_ids=requested_df
    )
    assert_same_neighbors(
        result_df,
        [row for row in nearest(ids, distance_matrix(dense), 4) if row[0] in ids[1:60]],
    )
    searched_ids = {
        query_id for query_df in query_dfs for (query_id,) in rows(query_df, "id")
    }
    assert ids[1] in searched_ids <= set(ids[1:60]) and len(searched_ids) < 10


def test_filled_matrix_summaries_and_cells_match_dense_matrix(spark):
    matrix, ids, dense = make_filled_matrix(spark, 1.0)
    summaries = {row.id: row for row in matrix.row_summaries().collect()}
    for member_id, vector in zip(ids, dense):
        summary = summaries[member_id]
        assert summary.n_own + summary.n_filled == np.count_nonzero(vector)
        assert summary.own_sum + summary.filled_sum == pytest.approx(vector.sum())
        assert summary.length == pytest.approx(np.linalg.norm(vector))
    cells = rows(
        matrix.cells_of(create_local_df(spark, [(ids[5],)], "id string")),
        "item",
        "value",
    )
    assert cells == [(item, dense[5, item]) for item in np.flatnonzero(dense[5])]


def test_sparse_products_match_dense_product():
    rng = np.random.default_rng(7)
    left, right = (
        rng.normal(size=(n, 300)) * (rng.random((n, 300)) < 1 / np.arange(1, 301))
        for n in (70, 90)
    )
    sparse_matrices = [
        SparseRows(len(dense), *np.nonzero(dense), dense[dense != 0])
        for dense in (left, right)
    ]
    np.testing.assert_allclose(
        sparse_products(*sparse_matrices), left @ right.T, atol=1e-12
    )


def test_skewed_bucket_is_split_into_small_tiles_covering_each_pair_once(spark):
    df = spark.range(900).withColumn("bucket", F.expr("if(id < 300, 0, id div 3)"))

    def compute_tile_stats(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        n_pairs = np.sum(
            queries["bucket"].to_numpy()[:, None] == candidates["bucket"].to_numpy()
        )
        return pa.table(
            {"n_rows": [len(queries) + len(candidates)], "pairs": [n_pairs]}
        )

    tile_stats_df = score_in_tiles(
        df, df, compute_tile_stats, "n_rows bigint, pairs bigint", TileSize(30, 30)
    )
    max_tile_rows, total_pairs = tile_stats_df.agg(
        F.max("n_rows"), F.sum("pairs")
    ).first()
    assert total_pairs == 300**2 + 200 * 3**2
    assert max_tile_rows < 100
