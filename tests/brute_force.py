"""Naive single-machine reference implementations used to verify the library's results."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tests.support import rows


def distance_matrix(vectors: np.ndarray, metric: str = "euclidean") -> np.ndarray:
    if metric == "euclidean":
        return np.stack(
            [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
        )
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    normalized = vectors / np.where(norms > 0, norms, 1)
    return 1 - normalized @ normalized.T


def nearest(ids: list, distances: np.ndarray, k: int) -> list[tuple]:
    """Return the k nearest neighbours of each id as sorted (id, rank, neighbour, distance) rows."""
    neighbors = []
    for query_id, row in zip(ids, distances.round(9)):
        ranked = sorted(
            (distance, other_id)
            for other_id, distance in zip(ids, row)
            if other_id != query_id
        )
        neighbors += [
            (query_id, rank, other_id, distance)
            for rank, (distance, other_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(neighbors)


def assert_same_neighbors(actual_df: DataFrame, expected: list[tuple]) -> None:
    actual = rows(actual_df, "id", "rank_no", "neighbor", "distance")
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3] for row in actual], [row[3] for row in expected], rtol=0, atol=1.1e-9
    )


def one_hot_encode(df: pd.DataFrame, numeric_cols, categorical_cols) -> pd.DataFrame:
    return pd.get_dummies(
        df[[*numeric_cols, *categorical_cols]],
        columns=list(categorical_cols),
        prefix_sep="=",
    ).astype(float)


def fit_least_squares(x, y) -> np.ndarray:
    """Return the intercept followed by the minimum-norm least-squares slopes."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    slopes = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-12)[0]
    return np.r_[y.mean() - x.mean(axis=0) @ slopes, slopes]


def predict(coefficients: np.ndarray, x) -> np.ndarray:
    return coefficients[0] + np.asarray(x, float) @ coefficients[1:]


def mse(predictions, y) -> float:
    return float(np.mean((np.asarray(predictions) - np.asarray(y)) ** 2))


def lasso_path(x, y, alphas, unpenalized_intercept: bool = True) -> np.ndarray:
    """Fit the lasso for all alphas by coordinate descent, returning one row of intercept and slopes per alpha."""
    x = np.asarray(x, float)
    y = np.asarray(y, float)
    alphas = np.asarray(alphas, float)
    design = (
        x - x.mean(axis=0)
        if unpenalized_intercept
        else np.column_stack([np.ones(len(x)), x])
    )
    gram = design.T @ design / len(x)
    xty = design.T @ y / len(x)
    weights = np.zeros((len(alphas), design.shape[1]))
    for _ in range(20_000):
        previous_weights = weights.copy()
        for j in np.flatnonzero(gram.diagonal()):
            residual_corr = xty[j] - weights @ gram[j] + weights[:, j] * gram[j, j]
            weights[:, j] = (
                np.sign(residual_corr)
                * np.maximum(np.abs(residual_corr) - alphas, 0)
                / gram[j, j]
            )
        if np.abs(weights - previous_weights).max() < 1e-13:
            break
    return (
        np.column_stack([y.mean() - weights @ x.mean(axis=0), weights])
        if unpenalized_intercept
        else weights
    )


def cross_validate_lasso(x, y, folds) -> tuple[np.ndarray, np.ndarray]:
    """Return 100 candidate alphas and the cross-validated MSE of each."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    alphas = np.abs((x - x.mean(axis=0)).T @ y).max() / len(y) * np.logspace(0, -3, 100)
    errors = []
    for is_test in (folds == fold for fold in np.unique(folds)):
        errors.append(
            [
                mse(predict(coef, x[is_test]), y[is_test])
                for coef in lasso_path(x[~is_test], y[~is_test], alphas)
            ]
        )
    return alphas, np.mean(errors, axis=0)


def fit_predict_tree(
    x,
    y,
    x_test,
    max_features: int,
    rng,
    gains,
    min_leaf=1,
    min_split=2,
    depth_left=np.inf,
) -> np.ndarray:
    """Fit a regression tree on a bootstrap sample and predict `x_test`, adding per-feature split gains to `gains`."""
    weights = np.bincount(rng.integers(len(y), size=len(y)), minlength=len(y))
    predictions = np.zeros(len(x_test))

    def grow_subtree(
        train_idx: np.ndarray, test_idx: np.ndarray, remaining_depth: float
    ) -> None:
        predictions[test_idx] = np.average(y[train_idx], weights=weights[train_idx])
        candidates = []
        if (
            np.ptp(y[train_idx]) == 0
            or len(train_idx) < min_split
            or remaining_depth == 0
        ):
            return
        for n_evaluated, feature in enumerate(rng.permutation(x.shape[1])):
            if n_evaluated >= max_features and candidates:
                break
            sorted_idx = train_idx[np.argsort(x[train_idx, feature])]
            values = x[sorted_idx, feature]
            count = np.cumsum(weights[sorted_idx])
            total = np.cumsum((weights * y)[sorted_idx])
            splits = np.flatnonzero(np.diff(values))
            splits = splits[
                (splits + 1 >= min_leaf) & (len(values) - splits - 1 >= min_leaf)
            ]
            gain = total[splits] ** 2 / count[splits] + (
                total[-1] - total[splits]
            ) ** 2 / (count[-1] - count[splits])
            if len(splits):
                split = splits[gain.argmax()]
                candidates.append(
                    (
                        gain.max() - total[-1] ** 2 / count[-1],
                        feature,
                        values[split : split + 2].mean(),
                    )
                )
        if candidates:
            gain, feature, threshold = max(
                candidates, key=lambda candidate: candidate[0]
            )
            gains[feature] += gain
            grow_subtree(
                train_idx[x[train_idx, feature] <= threshold],
                test_idx[x_test[test_idx, feature] <= threshold],
                remaining_depth - 1,
            )
            grow_subtree(
                train_idx[x[train_idx, feature] > threshold],
                test_idx[x_test[test_idx, feature] > threshold],
                remaining_depth - 1,
            )

    grow_subtree(np.flatnonzero(weights), np.arange(len(x_test)), depth_left)
    return predictions


def forest(
    x, y, x_test, n_trees: int, max_features: int, **tree_params
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a random forest and return its predictions and normalised feature importances, averaged over the trees."""
    rng = np.random.default_rng(0)
    gains = np.zeros((n_trees, x.shape[1]))
    predictions = [
        fit_predict_tree(x, y, x_test, max_features, rng, tree_gains, **tree_params)
        for tree_gains in gains
    ]
    return np.mean(predictions, axis=0), (
        gains / gains.sum(axis=1, keepdims=True)
    ).mean(axis=0)


def fit_predict_mlp(
    x, y, x_test, hidden_layers: int, activation: str, optimizer: str
) -> np.ndarray:
    """Train an MLP on mini-batches for 100 epochs in a single process and return predictions for `x_test`."""
    x, x_test = (
        (features - x.mean(axis=0)) / x.std(axis=0) for features in (x, x_test)
    )
    rng = np.random.default_rng(11)
    widths = [x.shape[1], *[15] * hidden_layers, 1]
    layers = [
        rng.uniform(-1, 1, (fan_in + 1, fan_out)) / np.sqrt(fan_in)
        for fan_in, fan_out in zip(widths, widths[1:])
    ]
    moment1 = [0.0] * len(layers)
    moment2 = [0.0] * len(layers)
    step = 0

    def forward(inputs: np.ndarray) -> list[np.ndarray]:
        outputs = [inputs]
        for layer in layers:
            z = outputs[-1] @ layer[1:] + layer[0]
            activated = (
                np.where(z > 0, z, np.expm1(np.minimum(z, 0)))
                if activation == "elu"
                else (1 + np.tanh(z / 2)) / 2
            )
            outputs.append(z if layer is layers[-1] else activated)
        return outputs

    for start in list(range(0, len(y), 200)) * 100:
        outputs, step = forward(x[start : start + 200]), step + 1
        error = 2 * (outputs[-1] - y[start : start + 200, None]) / len(outputs[0])
        for i in reversed(range(len(layers))):
            update = np.vstack([error.sum(axis=0), outputs[i].T @ error])
            derivative = (
                np.where(outputs[i] > 0, 1, outputs[i] + 1)
                if activation == "elu"
                else outputs[i] * (1 - outputs[i])
            )
            error = error @ layers[i][1:].T * derivative
            if optimizer == "adam":
                moment1[i], moment2[i] = (
                    0.9 * moment1[i] + 0.1 * update,
                    0.999 * moment2[i] + 0.001 * update**2,
                )
                update = (
                    moment1[i]
                    / (1 - 0.9**step)
                    / (np.sqrt(moment2[i] / (1 - 0.999**step)) + 1e-8)
                )
            layers[i] -= 0.001 * update
    return forward(x_test)[-1][:, 0]


def cnn_log_probabilities(
    tensors: dict[str, np.ndarray], images: np.ndarray
) -> np.ndarray:
    """Return class log-probabilities for standardised images from two conv-ReLU-pool blocks and a dense layer."""
    for block in ("conv1", "conv2"):
        n, _, height, width = images.shape
        padded = np.pad(images, ((0, 0), (0, 0), (1, 1), (1, 1)))
        weight = tensors[f"{block}.weight"].astype(float)
        conv_terms = (
            np.einsum(
                "oc,nchw->nohw",
                weight[:, :, i, j],
                padded[:, :, i : i + height, j : j + width],
                optimize=True,
            )
            for i, j in np.ndindex(3, 3)
        )
        activations = np.maximum(
            sum(conv_terms) + tensors[f"{block}.bias"][:, None, None], 0
        )
        images = activations.reshape(n, -1, height // 2, 2, width // 2, 2).max(
            axis=(3, 5)
        )
    logits = (
        images.reshape(len(images), -1) @ tensors["fc.weight"].T + tensors["fc.bias"]
    )
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def best_kmeans_inertia(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest inertia over `n_init` runs of Lloyd's algorithm with k-means++ initialisation."""
    rng, inertias = np.random.default_rng(k), []

    def squared_distances(centroids) -> np.ndarray:
        return np.stack(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
        )

    for _ in range(n_init):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            weights = squared_distances(centroids).min(axis=1)
            centroids.append(rng.choice(points, p=weights / weights.sum()))
        for _ in range(30):
            labels = squared_distances(centroids).argmin(axis=1)
            centroids = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        inertias.append(squared_distances(centroids).min(axis=1).sum())
    return min(inertias)


def silhouette(distances: np.ndarray, labels: np.ndarray) -> float:
    sizes = np.bincount(labels)
    distance_sums = distances @ np.eye(labels.max() + 1)[labels]
    scores = []
    for label, row in zip(labels, distance_sums):
        intra_cluster = row[label] / max(sizes[label] - 1, 1)
        inter_cluster = np.delete(row / sizes, label).min()
        scores.append(
            (inter_cluster - intra_cluster) / max(intra_cluster, inter_cluster)
            if sizes[label] > 1
            else 0
        )
    return float(np.mean(scores))
