import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabulark.functions.geometry import nearest_centroid
from tabulark.models import kmeans
from tabulark.models.kmeans import fit_kmeans
from tabulark.models.silhouette import mean_silhouettes
from tabulark.operators.filled_matrix import FilledMatrix
from tabulark.plans.restaurants import catalogue, clusters, collaborative, people
from tabulark.plans.restaurants.clusters import CLUSTER_CATEGORICAL_COLUMNS
from tabulark.plans.restaurants.ingest import (
    PERSON_CATEGORICAL_COLUMNS,
    PERSON_NUMERIC_COLUMNS,
)
from tabulark.runtime import create_local_df
from tabulark.sources.tables import load
from tests.brute_force import (
    assert_same_neighbors,
    best_kmeans_inertia,
    distance_matrix,
    one_hot_encode,
    nearest,
    silhouette,
)
from tests.support import frame, read_table, rows

PERSON_KEY_COLUMNS = ["reviewer_name", "birth_year"]


@pytest.fixture(scope="module")
def clustered(spark, data_dir) -> pd.DataFrame:
    reviews = read_table(data_dir, "reviews").replace(
        {"marital_status": {"SIngle": "Single"}}
    )
    complete_reviews = reviews.dropna(
        subset=[*PERSON_NUMERIC_COLUMNS, *CLUSTER_CATEGORICAL_COLUMNS]
    )
    return complete_reviews.merge(
        frame(clusters.reviewer_clusters(spark, data_dir)), on="review_id", how="outer"
    )


@pytest.fixture(scope="module")
def points(clustered) -> np.ndarray:
    encoded = one_hot_encode(
        clustered, PERSON_NUMERIC_COLUMNS, CLUSTER_CATEGORICAL_COLUMNS
    ).to_numpy()
    return (encoded - encoded.mean(axis=0)) / encoded.std(axis=0)


@pytest.fixture(scope="module")
def filled(clustered) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the mean rating matrix of frequent reviewers, before and after imputing cluster means."""
    frequent_reviewers = (
        clustered.groupby(PERSON_KEY_COLUMNS)
        .cluster_id.agg(["first", "size"])
        .query("size >= 4")
    )
    cluster_means = clustered.pivot_table(
        "rating", "cluster_id", "restaurant_name"
    ).reindex(frequent_reviewers["first"])
    observed = clustered.pivot_table(
        "rating", PERSON_KEY_COLUMNS, "restaurant_name"
    ).reindex(frequent_reviewers.index, columns=cluster_means.columns)
    return observed, observed.fillna(cluster_means.set_axis(observed.index)).fillna(0)


def as_neighbors(recommendations):
    key_structs = {
        "id": F.struct(*PERSON_KEY_COLUMNS),
        "neighbor": F.struct("neighbor_name", "neighbor_birth_year"),
    }
    return recommendations.withColumns(key_structs)


def test_clusters_converge_with_low_inertia_and_are_numbered_by_first_review(
    clustered, points
):
    labels = clustered.cluster_id.to_numpy()
    sq_distances = np.stack(
        [
            ((points - points[labels == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ],
        axis=1,
    )
    assert clustered.cluster_id.drop_duplicates().tolist() == [0, 1, 2, 3, 4]
    assert np.mean(sq_distances.argmin(axis=1) == labels) >= 0.99
    assert clustered.squared_distance.sum() <= 1.05 * best_kmeans_inertia(points, 5)
    np.testing.assert_allclose(
        clustered.squared_distance,
        sq_distances[np.arange(len(labels)), labels],
        atol=1e-9,
    )


def test_clusters_are_independent_of_row_order_and_partitioning(
    spark, data_dir, clustered, tmp_path
):
    load(spark, data_dir, "reviews").repartition(7).write.parquet(
        f"{tmp_path}/reviews.parquet"
    )
    reclustered = frame(clusters.reviewer_clusters(spark, str(tmp_path)), "review_id")
    assert reclustered.cluster_id.tolist() == clustered.cluster_id.tolist()


def test_cluster_count_is_capped_at_distinct_point_count(spark, tables):
    demographics = {
        "marital_status": "Single",
        "has_children": "No",
        "weight_lb": 150.0,
        "height_in": 70.0,
    }
    input_dir = tables(
        reviews=[
            {"review_id": i, "birth_year": 1990 - i % 3, **demographics}
            for i in range(9)
        ]
    )
    assert rows(clusters.reviewer_clusters(spark, input_dir)) == [
        (i, i % 3, 0.0) for i in range(9)
    ]
    assert rows(clusters.silhouette_sweep(spark, input_dir))[1:] == [
        (3, 9, 0.0, pytest.approx(1, abs=1e-6))
    ]


def test_sweep_metrics_match_saved_cluster_assignments(spark, data_dir, points, out):
    sweep = frame(clusters.silhouette_sweep(spark, data_dir, out), "k")
    distances = distance_matrix(points)
    assignments = frame(spark.read.parquet(f"{out}/review_clusters"), "review_id")
    assert sweep.k.tolist() == list(range(2, 11))
    for k, n_points, inertia, score in sweep.itertuples(index=False):
        labels = assignments.cluster_id[assignments.k == k].to_numpy()
        assert n_points == len(labels) == len(points)
        points_by_cluster = [points[labels == cluster] for cluster in range(k)]
        assert inertia == pytest.approx(
            sum(
                len(members) * members.var(axis=0).sum()
                for members in points_by_cluster
            )
        )
        assert inertia <= 1.1 * best_kmeans_inertia(points, k)
        assert score == pytest.approx(silhouette(distances, labels), abs=0.01)


def test_cell_refinement_gives_tight_error_bound_on_weighted_silhouette(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1_000, 3)) + 3 * rng.integers(2, size=(1_000, 3))
    weights = np.r_[700, rng.integers(1, 3, size=999)]
    schema = "vector array<double>, weight bigint, first_id bigint"
    df = create_local_df(spark, zip(vectors.tolist(), weights, range(1_000)), schema)
    models = fit_kmeans(df, [4])
    repeated_vectors = vectors.repeat(weights, axis=0)
    estimate, bound = mean_silhouettes(df, models, n_cells=10)[4]
    exact = silhouette(
        distance_matrix(repeated_vectors),
        nearest_centroid(repeated_vectors, models[4].centres),
    )
    assert 0 < abs(estimate - exact) <= bound <= 0.01
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="has not settled"):
        fit_kmeans(df, [4])


def test_silhouettes_and_neighbors_stay_accurate_for_thousands_of_distinct_reviewers(
    spark, tables, out
):
    features = np.random.default_rng(1).normal([1980, 160, 68], [15, 30, 4], (4_500, 3))
    features[:, 0] = features[:, 0].round()
    numeric_rows = [
        dict(zip(PERSON_NUMERIC_COLUMNS, (int(year), *measurements)))
        for year, *measurements in features.tolist()
    ]
    categoricals = dict.fromkeys(PERSON_CATEGORICAL_COLUMNS, "same")
    reviews = [
        {"review_id": i, "reviewer_name": f"{i:04}"} | row | categoricals
        for i, row in enumerate(numeric_rows)
    ]
    input_dir = tables(reviews=reviews)
    vectors = (features - features.mean(axis=0)) / features.std(axis=0)
    distances = distance_matrix(vectors)
    sweep = clusters.silhouette_sweep(spark, input_dir, out, max_clusters=4)
    assignments = frame(spark.read.parquet(f"{out}/review_clusters"), "review_id")
    for (k, score), (_, bound) in zip(
        rows(sweep, "k", "silhouette"), rows(spark.read.parquet(f"{out}/error_bounds"))
    ):
        assert (
            abs(
                score
                - silhouette(
                    distances, assignments.cluster_id[assignments.k == k].to_numpy()
                )
            )
            <= bound
            <= 0.01
        )
    assert_mostly_nearest(
        frame(
            people.approx_reviewer_neighbors(spark, input_dir), *PERSON_KEY_COLUMNS
        ).distance,
        vectors,
    )


def test_cluster_ratings_and_demographics(spark, data_dir, clustered):
    expected = (
        clustered.groupby(["cluster_id", "restaurant_name"])
        .rating.agg(["count", "mean"])
        .query("count > 0")
    )
    by_cluster = clustered.groupby("cluster_id")
    result = frame(
        clusters.cluster_ratings(spark, data_dir), "cluster_id", "restaurant_name"
    )
    assert result.n_ratings.tolist() == expected["count"].tolist()
    np.testing.assert_allclose(result.mean_rating, expected["mean"])
    np.testing.assert_allclose(
        result.cluster_mean_rating, by_cluster.rating.mean()[result.cluster_id]
    )
    demographics = frame(clusters.cluster_demographics(spark, data_dir), "cluster_id")
    assert demographics.n_reviews.tolist() == by_cluster.size().tolist()
    np.testing.assert_allclose(
        demographics.std_height_in, by_cluster.height_in.std(ddof=0)
    )


def test_imputed_matrix_preserves_observed_ratings_and_can_be_reloaded(
    spark, data_dir, filled, out
):
    observed, imputed = filled
    result = frame(
        collaborative.rating_matrix_fill(spark, data_dir, out), *PERSON_KEY_COLUMNS
    )
    assert list(zip(result.reviewer_name, result.birth_year)) == observed.index.tolist()
    assert result.n_rated.tolist() == observed.count(axis=1).tolist()
    assert (
        result.n_filled.tolist()
        == ((imputed > 0) & observed.isna()).sum(axis=1).tolist()
    )
    np.testing.assert_allclose(result.rated_sum, observed.sum(axis=1))
    np.testing.assert_allclose(result.filled_sum, imputed[observed.isna()].sum(axis=1))
    np.testing.assert_allclose(result.vector_length, np.linalg.norm(imputed, axis=1))
    reloaded = FilledMatrix.read(spark, out)
    cells = dict(
        rows(
            reloaded.cells_of(reloaded.members.orderBy("id").limit(1)), "item", "value"
        )
    )
    assert cells == pytest.approx(imputed.iloc[0][imputed.iloc[0] > 0].to_dict())


def test_rating_neighbors_and_hit_rates_match_reference(spark, data_dir, filled, out):
    _, imputed = filled
    rating_recs = collaborative.collab_scores(spark, data_dir, out)
    for metric in ("euclidean", "cosine"):
        expected = nearest(
            imputed.index.tolist(), distance_matrix(imputed.to_numpy(), metric), 10
        )
        assert_same_neighbors(
            as_neighbors(rating_recs.where(F.col("metric") == metric)), expected
        )

    reviews = read_table(data_dir, "reviews").dropna(subset="restaurant_name")
    ranked_reviews = reviews.dropna(subset="rating").sort_values(
        "rating", ascending=False, kind="stable"
    )
    top_rated = ranked_reviews.groupby(PERSON_KEY_COLUMNS).restaurant_name.first()
    visited = reviews.groupby(PERSON_KEY_COLUMNS).restaurant_name.agg(set)
    targets = {
        key: visited[key] - {top_rated[key]}
        for key in imputed.index
        if key in top_rated and len(visited[key]) > 1
    }
    for name, year, restaurant in rows(
        rating_recs, "neighbor_name", "neighbor_birth_year", "restaurant_name"
    ):
        assert restaurant == top_rated.get((name, year))
    distinct_recs = (
        rating_recs.select(*PERSON_KEY_COLUMNS, "metric", "restaurant_name")
        .dropna()
        .distinct()
    )
    assert rows(spark.read.parquet(f"{out}/recommended_restaurants")) == rows(
        distinct_recs
    )

    def compute_hit_rate(recommendations) -> float:
        recommended = (
            frame(recommendations).groupby(PERSON_KEY_COLUMNS).restaurant_name.agg(set)
        )
        return np.mean(
            [
                len(relevant & recommended.get(key, set())) / len(relevant)
                for key, relevant in targets.items()
            ]
        )

    demographic_recs = collaborative.collab_demographic(spark, data_dir, k=10)
    hit_rates = compute_hit_rate(demographic_recs), compute_hit_rate(
        rating_recs.where("metric = 'euclidean'")
    )
    assert tuple(
        collaborative.hit_rate_collab(spark, data_dir).first()
    ) == pytest.approx((len(targets), *hit_rates))


def test_cosine_and_approximate_demographic_neighbors(spark, data_dir):
    profiles = frame(people.reviewer_profiles(spark, data_dir), *PERSON_KEY_COLUMNS)
    ids = list(zip(profiles.reviewer_name, profiles.birth_year))
    vectors = np.stack(profiles.features)
    cosine_recs = collaborative.collab_demographic(
        spark, data_dir, k=3, metric="cosine"
    )
    assert_same_neighbors(
        as_neighbors(cosine_recs), nearest(ids, distance_matrix(vectors, "cosine"), 3)
    )
    assert_mostly_nearest(
        frame(
            people.approx_reviewer_neighbors(spark, data_dir), *PERSON_KEY_COLUMNS
        ).distance,
        vectors,
    )


def test_approximate_description_neighbors(spark, data_dir):
    encoder = catalogue.resolve_text_encoder(spark, data_dir, None)
    embeddings = catalogue.embedding_vectors(
        load(spark, data_dir, "restaurants"), encoder
    )
    neighbors = frame(
        catalogue.approx_description_neighbors(spark, data_dir), "restaurant_name"
    )
    assert_mostly_nearest(neighbors.distance, np.stack(frame(embeddings, "id").vector))


def assert_mostly_nearest(distances: pd.Series, vectors: np.ndarray) -> None:
    kth_distances = np.sort(distance_matrix(vectors), axis=1)[:, [10]]
    assert (
        np.mean(distances.to_numpy().reshape(len(vectors), 10) <= kth_distances + 1e-9)
        >= 0.9
    )
