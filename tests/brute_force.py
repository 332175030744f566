"""Brute-force reference implementations that follow each algorithm's definition."""

from __future__ import annotations

import math

import numpy as np


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.stack([np.linalg.norm(right - point, axis=1) for point in left])


def standardize(points: np.ndarray) -> np.ndarray:
    scale = np.where(np.ptp(points, axis=0) > 0, points.std(axis=0), 1)
    return (points - points.mean(axis=0)) / scale


def reference_dbscan(
    distance_matrix: np.ndarray, eps: float, min_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return cluster labels and point types, expanding clusters breadth-first from each core point in order."""
    adjacency = distance_matrix <= eps
    is_core = adjacency.sum(axis=1) >= min_samples
    labels = np.full(len(distance_matrix), -1)
    cluster_id = 0
    for start in np.flatnonzero(is_core):
        if labels[start] < 0:
            frontier = [start]
            while len(frontier):
                reached = adjacency[frontier].any(axis=0) & (labels < 0)
                labels[reached] = cluster_id
                frontier = np.flatnonzero(reached & is_core)
            cluster_id += 1
    return labels, np.where(is_core, "core", np.where(labels >= 0, "border", "noise"))


def silhouette_scores(distance_matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    clusters, cluster_idx, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    distance_sums = distance_matrix @ np.eye(len(clusters))[cluster_idx]
    row_idx = np.arange(len(labels))
    a = distance_sums[row_idx, cluster_idx] / np.maximum(sizes[cluster_idx] - 1, 1)
    distance_sums[row_idx, cluster_idx] = np.inf
    b = (distance_sums / sizes).min(axis=1)
    return np.where(
        sizes[cluster_idx] > 1, (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0
    )


def kmeans_cost(points: np.ndarray, k: int, restarts: int) -> float:
    rng = np.random.default_rng(1)
    best_cost = math.inf
    for _ in range(restarts):
        centroids = points[rng.choice(len(points), 1)]
        while len(centroids) < k:
            weights = distances(centroids, points).min(axis=0) ** 2
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        for _ in range(30):
            labels = distances(centroids, points).argmin(axis=0)
            centroids = np.stack(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        best_cost = min(
            best_cost, np.square(distances(centroids, points).min(axis=0)).sum()
        )
    return best_cost


def predict_ridge(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    centred = x_train - x_train.mean(axis=0)
    weights = np.linalg.solve(
        centred.T @ centred + np.eye(x_train.shape[1]),
        centred.T @ (y_train - y_train.mean()),
    )
    return y_train.mean() + (x_test - x_train.mean(axis=0)) @ weights


def predict_balanced_logistic(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    """Fit class-balanced logistic regression to convergence by gradient descent and predict class probabilities."""

    def predict_proba(points: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(points @ weights + intercepts)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    n, weights, intercepts = len(y_train), np.zeros((x_train.shape[1], 3)), np.zeros(3)
    sample_weights = (n / 3 / np.bincount(y_train))[y_train, None]
    for _ in range(8000):
        error = sample_weights * (predict_proba(x_train) - np.eye(3)[y_train])
        weights, intercepts = (
            weights - (x_train.T @ error + weights) / n,
            intercepts - error.sum(axis=0) / n,
        )
    return predict_proba(x_test)


def dickey_fuller(series: np.ndarray) -> tuple[int, float] | None:
    """Return the AIC-selected lag order and ADF statistic, using one least-squares fit per order."""
    diffs = np.diff(series)

    def fit_ols(lags: int, start: int) -> tuple[np.ndarray, np.ndarray, float]:
        idx = np.arange(start, len(diffs))
        design = np.column_stack(
            [
                series[idx],
                np.ones(len(idx)),
                *(diffs[idx - lag] for lag in range(1, lags + 1)),
            ]
        )
        coefficients = np.linalg.lstsq(design, diffs[idx])[0]
        return design, coefficients, np.square(diffs[idx] - design @ coefficients).sum()

    max_lag = math.ceil(12 * (len(series) / 100) ** 0.25)
    design, _, rss = fit_ols(max_lag, max_lag)
    if np.linalg.matrix_rank(design) < design.shape[1] or rss < 1e-15:
        return None
    aic_scores = [
        len(design) * math.log(fit_ols(lags, max_lag)[2]) + 2 * lags
        for lags in range(max_lag + 1)
    ]
    lags = int(np.argmin(aic_scores))
    design, coefficients, rss = fit_ols(lags, lags)
    variance = (
        rss / (len(design) - design.shape[1]) * np.linalg.inv(design.T @ design)[0, 0]
    )
    return lags, coefficients[0] / math.sqrt(variance)


def student_t_two_sided(statistic: float, dof: float) -> float:
    """Return the two-sided p-value by Gauss-Legendre quadrature of the density over theta = atan(t / sqrt(dof))."""
    nodes, weights = np.polynomial.legendre.leggauss(400)
    limit = math.atan(abs(statistic) / math.sqrt(dof))
    integral = (
        (weights * np.cos((nodes + 1) * limit / 2) ** (dof - 1)).sum() * limit / 2
    )
    return 1 - 2 * integral * math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(math.pi)


def chunks(
    text: str,
    size: int = 500,
    overlap: int = 50,
    separators: tuple = ("\n\n", "\n", " "),
) -> list[str]:
    """Recursively split text and merge the splits into overlapping chunks using an explicit buffer."""
    matched_separators = [separator for separator in separators if separator in text]
    splits = list(text)
    if matched_separators:
        head, *rest = text.split(matched_separators[0])
        splits = [head, *(matched_separators[0] + split for split in rest)]
    result, buffer = [], []
    for split in filter(None, splits):
        if len(split) >= size:
            result += [
                "".join(buffer),
                *chunks(split, size, overlap, tuple(matched_separators[1:])),
            ]
            buffer = []
            continue
        if len("".join(buffer) + split) > size:
            result.append("".join(buffer))
            while len("".join(buffer)) > min(overlap, size - len(split)):
                del buffer[0]
        buffer.append(split)
    return [chunk.strip() for chunk in (*result, "".join(buffer)) if chunk.strip()]


def warp_image(
    image: np.ndarray, flipped: bool, angle: float, zoom: float
) -> np.ndarray:
    """Flip, rotate and zoom a square image pixel by pixel, using bilinear interpolation and symmetric padding."""
    size, theta = len(image), math.radians(angle)
    padded = np.pad(
        image[:, ::-1] if flipped else image,
        ((size, size), (size, size), (0, 0)),
        "symmetric",
    )
    result = np.zeros(image.shape)
    centre = (size - 1) / 2
    for row, column in np.ndindex(size, size):
        x, y = column - centre, row - centre
        left, dx = divmod(
            zoom * (x * math.cos(theta) - y * math.sin(theta)) + centre + size, 1
        )
        top, dy = divmod(
            zoom * (x * math.sin(theta) + y * math.cos(theta)) + centre + size, 1
        )
        corners = padded[int(top) : int(top) + 2, int(left) : int(left) + 2]
        result[row, column] = np.einsum("i,j,ijc", [1 - dy, dy], [1 - dx, dx], corners)
    return result
