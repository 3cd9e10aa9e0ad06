"""Executor-side helpers for computing distances between the rows of NumPy matrices."""

import math

import numpy as np

MAX_SCRATCH_VALUES = 4_000_000


def block_slices(n_rows: int, width: int) -> list[slice]:
    """Return row slices that bound the size of a scratch matrix with `width` columns. Always returns at least one."""
    block_size = math.ceil(MAX_SCRATCH_VALUES / max(width, 1))
    return [
        slice(start, start + block_size)
        for start in range(0, max(n_rows, 1), block_size)
    ]


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances. Centering the data first limits floating-point cancellation."""
    origin = right.mean(axis=0)
    left, right = left - origin, right - origin
    sq_distances = left @ (-2 * right.T)
    sq_distances += squared_norms(left)[:, None]
    sq_distances += squared_norms(right)
    return np.maximum(sq_distances, 0, out=sq_distances)


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each vector."""
    blocks = block_slices(len(vectors), len(centroids))
    return np.concatenate(
        [
            squared_distances(vectors[block], centroids).argmin(axis=1)
            for block in blocks
        ]
    )


def group_sums(values: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows of `values` by group."""
    return np.stack(
        [np.bincount(groups, column, n_groups) for column in values.T], axis=1
    )


def update_centroids(
    vectors: np.ndarray, weights: np.ndarray, centroids: np.ndarray, max_iter: int
) -> np.ndarray:
    """Run up to `max_iter` iterations of weighted k-means and return the updated centroids."""
    weighted = np.asfortranarray(np.column_stack([weights, vectors * weights[:, None]]))
    for _ in range(max_iter):
        sums = group_sums(
            weighted, nearest_centroid(vectors, centroids), len(centroids)
        )
        new_centroids = np.divide(
            sums[:, 1:], sums[:, :1], out=centroids.copy(), where=sums[:, :1] > 0
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids
