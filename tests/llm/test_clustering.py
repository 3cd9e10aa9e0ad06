import hashlib
import math

import numpy as np
import pytest

from tabulark.llm.clustering import cluster_vectors, quantize
from tabulark.llm.queries import embedding_clusters
from tabulark.llm.subvectors import Page, PageLayout
from tabulark.runtime import create_local_df
from tests.llm.support import EMBEDDING_SCHEMA, documents, records
from tests.support import rows

VECTOR_SCHEMA = "id bigint, vector array<bigint>"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_clusters(
    embeddings: list[tuple], n_clusters: int = 40, dimensions: int = 64
) -> list[tuple]:
    """Compute the k-means job's expected rows using exact Python integer arithmetic."""
    points = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in embeddings
        if vector
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    by_hash = sorted(
        (sha256(f"2:{'' if vec_id is None else vec_id}"), vector)
        for vec_id, vector in points
    )
    centroids = [vector for _, vector in by_hash[:n_clusters]]

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(5):
        labels = [find_nearest_centroid(vector)[1] for _, vector in points]
        for cluster in set(labels):
            members = [
                vector for (_, vector), label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    assignments = [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in points
    ]
    inertias = [
        sum(distance for _, distance, label in assignments if label == cluster)
        for cluster in range(n_clusters)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (vec_id, label, distance, inertias[label], sum(inertias), digests[label])
        for vec_id, distance, label in assignments
    ]
    return sorted(expected, key=lambda row: (row[0] is not None, row))


def test_job_matches_integer_reference(spark, data_dir):
    embeddings = [
        (row["vec_id"], row["embedding"]) for row in records(data_dir, "embeddings")
    ]
    assert rows(embedding_clusters(spark, data_dir)) == reference_clusters(embeddings)


@pytest.mark.parametrize(
    "layout", [PageLayout(), PageLayout(3, 7), PageLayout(9, 1)], ids=str
)
def test_handles_edge_case_vectors_ties_and_duplicates_in_any_layout(
    spark, tmp_path, layout
):
    grid = np.random.default_rng(0).integers(-3, 3, (150, 5)) / 512
    grid[::3] = grid[0]
    invalid = [
        None,
        [],
        [1.0] * 4,
        [1.0] * 6,
        *([x] + [0.0] * 4 for x in (None, math.nan, math.inf, -math.inf)),
    ]
    embeddings = list(
        enumerate([*grid.tolist(), *invalid, [-4096.0, 65536.0, 0.0, -0.0, 1.0]])
    )
    embeddings += [*embeddings[:5], (None, [1.0] * 5), (3, [0.5] * 5)]
    documents(spark, embeddings, EMBEDDING_SCHEMA).repartition(3).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = rows(
        embedding_clusters(
            spark, str(tmp_path), n_clusters=12, dimensions=5, layout=layout
        )
    )
    assert actual == reference_clusters(embeddings, 12, 5)


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_fewer_vectors_than_clusters(spark, tmp_path, n_rows):
    embeddings = [(n, [n % 2 / 4] * 64) for n in range(n_rows)]
    documents(spark, embeddings, EMBEDDING_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert rows(embedding_clusters(spark, str(tmp_path))) == reference_clusters(
        embeddings
    )


def test_page_encoding_is_lossless_and_deduplicates_subvectors():
    rng = np.random.default_rng(1)
    vectors = rng.choice([-(10**8), -1, 0, 10**8], (2_000, 7))
    centroids = rng.integers(-9, 9, (5, 7))
    page = Page.encode(vectors, 2)
    assert [len(dictionary) for dictionary in page.dictionaries] == [16, 16, 16, 4]
    np.testing.assert_array_equal(page.decode(), vectors)
    np.testing.assert_array_equal(
        page.squared_distances(centroids),
        ((vectors[:, None] - centroids) ** 2).sum(axis=2),
    )


def test_distances_are_exact_beyond_float_precision(spark):
    result = cluster_vectors(
        create_local_df(spark, [(0, [-(10**9)]), (1, [10**9 + 3])], VECTOR_SCHEMA), 1, 1
    )
    assert rows(result.assignments) == [
        (0, 0, (10**9 + 1) ** 2),
        (1, 0, (10**9 + 2) ** 2),
    ]
    assert rows(result.clusters, "centroid", "size", "inertia") == [
        ([1], 2, (10**9 + 1) ** 2 + (10**9 + 2) ** 2)
    ]


def test_rejects_inputs_that_would_overflow(spark):
    with pytest.raises(Exception, match="no longer than"):
        cluster_vectors(
            quantize(documents(spark, [(1, [1e30])], EMBEDDING_SCHEMA), 1, 256), 2, 1
        )
    with pytest.raises(ValueError, match="63 bits"):
        cluster_vectors(
            create_local_df(
                spark, [(n, [(-1) ** n * 10**9]) for n in range(20)], VECTOR_SCHEMA
            ),
            1,
            1,
        )
