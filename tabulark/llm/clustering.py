"""K-means clustering of embeddings in integer arithmetic, for identical results on any Spark cluster or partitioning.

Vectors are dictionary-encoded and materialized once. Each iteration broadcasts the centroids, scans the pages and
merges one small partial aggregate per task. Vectors are never shuffled, so there is no limit on the size of a cluster
or the number of duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.functions.arrow import to_matrix
from tabulark.llm.storage import materialize
from tabulark.llm.subvectors import Page, PageLayout, encode_pages
from tabulark.operators.partials import reduce_partitions
from tabulark.runtime import MAX_BROADCAST_BYTES, create_local_df

_CLUSTERS_SCHEMA = "cluster int, centroid array<bigint>, size bigint, cluster_inertia bigint, inertia bigint"
# A page's full vector-to-centroid distance matrix is held in memory, so many clusters require smaller pages.
_MAX_PAGE_DISTANCES = 1 << 22


@dataclass(frozen=True)
class Clustering:
    """K-means result. `assignments` contains each `id` with its `cluster` and squared `distance` to the centroid.

    `clusters` contains each `cluster` with its `centroid`, `size`, and the sum of squared distances within the cluster
    (`cluster_inertia`) and across all vectors (`inertia`).
    """

    assignments: DataFrame
    clusters: DataFrame


def quantize(
    embeddings: DataFrame,
    dimensions: int,
    scale: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return `id` and `vector`, with each component x quantized to floor(scale * x). Extra columns are ignored.

    Vectors that are null, have the wrong number of dimensions, or contain a null, NaN or infinity are dropped.
    """
    df = embeddings.select(
        F.col(id_column).alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    # Spark sorts NaN above infinity, so this also rejects NaN.
    is_finite = F.expr(
        "array_min(vector) > double('-inf') AND array_max(vector) < double('inf')"
    )
    is_complete = (F.array_size("vector") == dimensions) & (
        F.array_size(F.array_compact("vector")) == dimensions
    )
    quantized = F.transform("vector", lambda component: F.floor(component * scale))
    return df.where(is_complete & is_finite).select("id", quantized.alias("vector"))


def cluster_vectors(
    vectors: DataFrame,
    n_clusters: int,
    max_iter: int,
    seed: int = 0,
    layout: PageLayout = PageLayout(),
) -> Clustering:
    """Run up to `max_iter` Lloyd iterations on rows of `id` and integer `vector`, then a final assignment pass.

    Centroids are initialized from the vectors with the lowest SHA-256 of `<seed>:<id>`, in hash order. A null id is
    treated as an empty string, and duplicate ids are ordered by vector. Distance ties go to the lowest cluster id. Each
    centroid is updated to the floored mean of its vectors, or left unchanged if its cluster is empty.

    Duplicate rows are all counted. With fewer rows than clusters, there is one cluster per row, so empty input produces
    empty results. Distances or sums exceeding 63 bits raise an error.
    """
    if n_clusters < 1 or max_iter < 0:
        raise ValueError("there must be a cluster, and no negative number of rounds")
    spark = vectors.sparkSession
    sample_key = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("id").cast("string")), 256
    ).alias("draw")
    initial_centroids = (
        vectors.select(sample_key, "vector").orderBy("draw", "vector").limit(n_clusters)
    )
    centroids = to_matrix(initial_centroids.toArrow()["vector"]).astype(np.int64)
    if centroids.nbytes > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"{n_clusters:,} centroids are too large to send to every task"
        )

    vectors_per_page = min(
        layout.page_vectors, max(_MAX_PAGE_DISTANCES // n_clusters, 1)
    )
    encoded_df = encode_pages(
        vectors, centroids.shape[1], PageLayout(layout.block_width, vectors_per_page)
    )
    pages = materialize(encoded_df, "subvector-pages", rows_per_group=4)
    sizes, inertias, sums = _aggregate_cluster_stats(pages, centroids)
    for _ in range(max_iter):
        new_centroids = np.where(
            sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], centroids
        ).astype(np.int64)
        if np.array_equal(new_centroids, centroids):
            break
        sizes, inertias, sums = _aggregate_cluster_stats(
            pages, centroids := new_centroids
        )

    if (total_inertia := sum(inertias)) >> 63:
        raise ValueError(
            "the summed distances do not fit 63 bits; quantize with a smaller scale"
        )
    cluster_rows = (
        (i, *stats, total_inertia)
        for i, stats in enumerate(zip(centroids.tolist(), sizes, inertias))
    )
    return Clustering(
        _assign_clusters(pages, centroids),
        create_local_df(spark, cluster_rows, _CLUSTERS_SCHEMA),
    )


def _find_nearest_centroids(
    page: Page, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = page.squared_distances(centroids)
    return distances.argmin(axis=1), distances.min(axis=1)


def _aggregate_cluster_stats(
    pages: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the size, inertia and vector sum of each cluster as arbitrary-precision integers."""
    broadcast_centroids = pages.sparkSession.sparkContext.broadcast(centroids)
    shape = len(centroids), 3 + centroids.shape[1]

    def aggregate_page(page: Page) -> np.ndarray:
        labels, distances = _find_nearest_centroids(page, broadcast_centroids.value)
        totals = np.zeros(shape, np.int64)
        # Sum the high and low 32 bits of the distances separately to avoid overflow within a page.
        distance_parts = divmod(distances, 1 << 32)
        np.add.at(
            totals,
            labels,
            np.column_stack([np.ones_like(labels), *distance_parts, page.decode()]),
        )
        return totals.astype(object)

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            aggregate_page(Page.from_row(batch, row_index))
            for row_index in range(len(batch))
        )

    totals = reduce_partitions(
        pages.drop("ids"), aggregate_batch, np.add, np.zeros(shape, object)
    )
    broadcast_centroids.destroy()
    return totals[:, 0], (totals[:, 1] << 32) + totals[:, 2], totals[:, 3:]


def _assign_clusters(pages: DataFrame, centroids: np.ndarray) -> DataFrame:
    broadcast_centroids = pages.sparkSession.sparkContext.broadcast(centroids)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, ids in enumerate(batch["ids"]):
                labels, distances = _find_nearest_centroids(
                    Page.from_row(batch, row_index), broadcast_centroids.value
                )
                yield pa.record_batch(
                    {
                        "id": ids.values,
                        "cluster": labels.astype(np.int32),
                        "distance": distances,
                    }
                )

    id_type = pages.schema["ids"].dataType.elementType.simpleString()
    return pages.mapInArrow(
        assign_partition, f"id {id_type}, cluster int, distance bigint"
    )
