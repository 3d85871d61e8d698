"""K-means centroid initialization from a grid summary of all points.

Like the last step of Spark's k-means||, this runs weighted k-means++ on a bounded set of
representatives. Using grid cells instead of sampled rows makes initialization independent of
partitioning and ensures that even a single outlier is represented.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tillmark.models.distances import squared_distances
from tillmark.models.points import AXES, GridCells, Grid, collect_cells

_INITIAL_GRID = Grid(np.zeros(len(AXES)), radius=1.0, resolution=12)
# Maximum within-cell sum of squares, as a fraction of the lowest inertia.
_MAX_WITHIN_CELL_SHARE = 0.05
_RESTARTS = 5
_CANDIDATES = 4
_MAX_ITERATIONS = 100


def initialize_centroids(
    points: DataFrame, k_values: Sequence[int], seed: int
) -> dict[int, np.ndarray]:
    """Return initial centroids for each k in `k_values` below the number of distinct points.

    Refine the grid until the within-cell sum of squares is small relative to the lowest inertia, or
    until no cell contains two distinct points. Raise `AccuracyError` if that takes too many cells.
    """
    grid = _INITIAL_GRID
    while True:
        cells = collect_cells(points, grid)
        fits = {
            k: _fit_with_restarts(cells, k, seed)
            for k in k_values
            if k < len(cells.weights)
        }
        min_inertia = (
            min(inertia for inertia, _ in fits.values())
            if len(fits) == len(k_values)
            else 0
        )
        if cells.weights @ cells.scatter <= _MAX_WITHIN_CELL_SHARE * min_inertia:
            return {k: centroids for k, (_, centroids) in fits.items()}
        grid = grid.refined(4)


def _fit_with_restarts(cells: GridCells, k: int, seed: int) -> tuple[float, np.ndarray]:
    """Return the lowest-inertia restart, with centroids sorted for deterministic cluster IDs."""
    rng = np.random.default_rng([seed, k])
    fits = [
        _run_weighted_kmeans(cells, _init_kmeans_plus_plus(cells, k, rng))
        for _ in range(_RESTARTS)
    ]
    inertia, centroids = min(fits, key=lambda fit: np.float32(fit[0]))
    return inertia, centroids[np.lexsort(centroids.round(9).T[::-1])]


def _init_kmeans_plus_plus(
    cells: GridCells, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: at each step, sample distant cells and keep the best by inertia."""
    selected = []
    min_distances = np.full(len(cells.weights), np.inf)
    for _ in range(k):
        weights = cells.weights * min_distances if selected else cells.weights
        candidates = rng.choice(
            len(weights), _CANDIDATES if selected else 1, p=weights / weights.sum()
        )
        candidate_distances = np.minimum(
            min_distances, squared_distances(cells.means[candidates], cells.means)
        )
        best = np.float32(candidate_distances @ cells.weights).argmin()
        selected.append(candidates[best])
        min_distances = candidate_distances[best]
    return cells.means[selected]


def _run_weighted_kmeans(
    cells: GridCells, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run weighted Lloyd's algorithm on the cells until convergence or the iteration limit."""
    cell_sums = cells.means * cells.weights[:, None]
    for _ in range(_MAX_ITERATIONS):
        distances = squared_distances(cells.means, centroids)
        labels = distances.argmin(axis=1)
        sizes = np.bincount(labels, cells.weights, len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, axis, len(centroids)) for axis in cell_sums.T]
        )
        new_centroids = np.divide(sums, sizes, out=centroids.copy(), where=sizes > 0)
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return float(cells.weights @ distances.min(axis=1)), centroids
