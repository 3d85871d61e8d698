"""Brute-force reference implementations used to validate the distributed models."""

import numpy as np
import pandas as pd


def to_matrix(pdf: pd.DataFrame, columns) -> np.ndarray:
    return pdf[list(columns)].to_numpy(dtype=float)


def standardize(
    values: np.ndarray, train: np.ndarray | slice = slice(None)
) -> np.ndarray:
    scales = np.where(np.ptp(values[train], axis=0) > 0, values[train].std(axis=0), 1)
    return (values - values[train].mean(axis=0)) / scales


def _build_design_matrix(
    features: np.ndarray, train: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix (intercept first) and an L2 penalty that excludes the intercept."""
    design = np.column_stack([np.ones(len(features)), standardize(features, train)])
    return design, np.diag([0.0] + [1.0] * features.shape[1])


def ridge_predictions(
    features: np.ndarray, target: np.ndarray, train: np.ndarray
) -> np.ndarray:
    design, penalty = _build_design_matrix(features, train)
    x_train = design[train]
    return design @ np.linalg.solve(
        x_train.T @ x_train + penalty, x_train.T @ target[train]
    )


def logistic_probabilities(
    features: np.ndarray, label: np.ndarray, train: np.ndarray
) -> np.ndarray:
    design, penalty = _build_design_matrix(features, train)
    x_train = design[train]
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        p = sigmoid(x_train @ weights)
        hessian = x_train.T @ (x_train * (p * (1 - p))[:, None]) + penalty
        weights -= (
            np.linalg.solve(hessian, x_train.T @ (p - label[train]) + penalty @ weights)
            / 2
        )
    return sigmoid(design @ weights)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.linalg.norm(left[:, None] - right[None], axis=2)


def group_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    _, clusters, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = np.zeros(len(points))
    for index, cluster in enumerate(clusters):
        if sizes[cluster] > 1 and len(sizes) > 1:
            totals = np.bincount(
                clusters, np.linalg.norm(points - points[index], axis=1)
            )
            a = totals[cluster] / (sizes[cluster] - 1)
            b = np.delete(totals / sizes, cluster).min()
            scores[index] = (b - a) / max(a, b) if max(a, b) else 0
    return scores


def run_lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray, tolerance: float
) -> tuple[np.ndarray, int]:
    for iteration in range(1, 301):
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        new_centroids = centroids.copy()
        new_centroids[np.unique(labels)] = group_means(points, labels)
        if ((new_centroids - centroids) ** 2).sum() <= tolerance:
            break
        centroids = new_centroids
    return new_centroids, iteration


def lowest_inertia(points: np.ndarray, k: int, restarts: int = 5) -> float:
    """Return the lowest inertia over several k-means runs with k-means++ initialization."""
    rng, inertias = np.random.default_rng(k), []
    for _ in range(restarts):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        centroids, _ = run_lloyd_kmeans(points, centroids, 0)
        inertias.append((pairwise_distances(points, centroids).min(axis=1) ** 2).sum())
    return min(inertias)


def density(values: np.ndarray, grid: np.ndarray, bandwidth: float) -> np.ndarray:
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
    return kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
