"""K-means (Lloyd's algorithm) implemented with Spark aggregations.

Spark ML's `KMeans` does not accept initial centroids, fits one k at a time, and gives results that
depend on the partitioning. Here a single pass over the points updates every k at once and collects
one row per cluster.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import product
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillmark.errors import AccuracyError
from tillmark.models.distances import cluster_sums
from tillmark.models.points import AXES
from tillmark.operators.scaling import sql_double

MAX_ITERATIONS = 300
MOVEMENT_TOLERANCE = 1e-4
MISPLACED_SHARE = 0.005

_POINTS_PER_TASK = 25_000
# Sentinel coordinate that pads smaller centroid sets with centroids that are never the nearest.
_OUT_OF_REACH = 1e100

CentroidSets = Mapping[int, np.ndarray]


@dataclass(frozen=True)
class Clustering:
    """A set of centroids and the statistics of the points assigned to them."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    radii: np.ndarray
    inertia: float


@contextmanager
def held_in_memory(points: DataFrame, *labels: str) -> Iterator[DataFrame]:
    """Repartition the points based on their row count and cache them for repeated passes."""
    num_partitions = max(1, ceil(points.count() / _POINTS_PER_TASK))
    cached = points.select(*AXES, *labels).repartition(num_partitions).persist()
    try:
        yield cached
    finally:
        cached.unpersist()


def with_nearest_centroid(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest centroid's index as `cluster` and its distance as `cluster_distance`."""
    return with_nearest_centroid_per_k(points, cluster={len(centroids): centroids})


def with_nearest_centroid_per_k(
    points: DataFrame, **named_sets: CentroidSets
) -> DataFrame:
    """Repeat each point for every `k`, with the index of its nearest centroid in each named set.

    A set named `cluster` adds `cluster` and `cluster_distance`. Ties go to the lowest index.
    """
    max_k = max(max(centroids_by_k) for centroids_by_k in named_sets.values())
    sq_dist_exprs = (
        f"{_squared_distances_sql(name, max_k)} AS {name}" for name in named_sets
    )
    index_exprs = (
        f"int(array_position({s}, array_min({s}))) - 1 AS {s}" for s in named_sets
    )
    distance_exprs = (f"sqrt(array_min({s})) AS {s}_distance" for s in named_sets)
    return (
        points.selectExpr("*", _centroid_columns_sql(named_sets, max_k))
        .selectExpr(*points.columns, "k", *sq_dist_exprs)
        .selectExpr(*points.columns, "k", *index_exprs, *distance_exprs)
    )


def _centroid_columns_sql(named_sets: Mapping[str, CentroidSets], size: int) -> str:
    """Build a SQL generator with one row per `k` and coordinate columns like `cluster_0_z_recency`.

    The generator makes the centroids data rather than constants in Spark's generated code, so
    iterations reuse the compiled code.
    """
    rows = []
    for k in next(iter(named_sets.values())):
        padded = np.full((len(named_sets), size, len(AXES)), _OUT_OF_REACH)
        padded[:, :k] = [centroids_by_k[k] for centroids_by_k in named_sets.values()]
        rows.append(f"struct({k}, {', '.join(map(sql_double, padded.flat))})")
    columns = (
        f"{name}_{i}_{axis}" for name, i, axis in product(named_sets, range(size), AXES)
    )
    return f"inline(array({', '.join(rows)})) AS (k, {', '.join(columns)})"


def _squared_distances_sql(name: str, size: int) -> str:
    """Build a SQL array of a point's squared distances to the centroids of the named set."""
    diffs_by_centroid = (
        [f"({axis} - {name}_{i}_{axis})" for axis in AXES] for i in range(size)
    )
    sq_dists = (
        " + ".join(f"{diff} * {diff}" for diff in diffs) for diffs in diffs_by_centroid
    )
    return f"array({', '.join(sq_dists)})"


def fit_centroids(
    points: DataFrame,
    centroids: np.ndarray,
    tolerance: float = MOVEMENT_TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> tuple[np.ndarray, int]:
    """Iterate until the total squared centroid shift is within the tolerance.

    Returns the final centroids and the number of iterations. Centroids of empty clusters are left
    unchanged.
    """
    for iteration in range(1, max_iterations + 1):
        new_centroids = centroids.copy()
        by_cluster = with_nearest_centroid(points, centroids).groupBy("cluster")
        for cluster, *mean in by_cluster.avg(*AXES).collect():
            new_centroids[cluster] = mean
        shift = ((new_centroids - centroids) ** 2).sum()
        centroids = new_centroids
        if shift <= tolerance:
            break
    return centroids, iteration


def fit(points: DataFrame, initial_centroids: CentroidSets) -> dict[int, Clustering]:
    """Run k-means for each k until no cluster is empty and nearly all assignments are stable.

    Convergence of a clustering is checked in the next pass, which counts the points reassigned when
    its means become the centroids. Raises `AccuracyError` if any k has not converged after
    `MAX_ITERATIONS`.
    """
    fitted: dict[int, Clustering] = {}
    pending = dict(initial_centroids)
    for _ in range(MAX_ITERATIONS):
        if not pending:
            break
        former = {k: fitted[k].centres if k in fitted else pending[k] for k in pending}
        for k, (clustering, num_reassigned) in _run_iteration(
            points, pending, former
        ).items():
            if (
                k in fitted
                and num_reassigned <= MISPLACED_SHARE * clustering.sizes.sum()
            ):
                del pending[k]
            elif clustering.sizes.all():
                fitted[k], pending[k] = clustering, clustering.means
            else:
                fitted.pop(k, None)
                pending[k] = _reseed_empty_clusters(points, clustering)
    if pending:
        raise AccuracyError(f"k-means did not settle for k in {sorted(pending)}")
    return fitted


def _run_iteration(
    points: DataFrame, current: CentroidSets, former: CentroidSets
) -> dict[int, tuple[Clustering, int]]:
    """Return each k's clustering under the current centroids and its count of reassigned points."""
    schema = (
        "k BIGINT, cluster BIGINT, size BIGINT, changed BIGINT, "
        "total ARRAY<DOUBLE>, length DOUBLE, cost DOUBLE"
    )
    mean_exprs = (f"sum(total[{i}]) / sum(size)" for i in range(len(AXES)))
    rows = (
        points.select(*AXES)
        .mapInArrow(partial(cluster_sums, current, former), schema)
        .filter("size > 0")
        .groupBy("k", "cluster")
        .agg(
            F.expr("sum(size) AS size"),
            F.expr("sum(changed) AS changed"),
            F.expr(f"array({', '.join(mean_exprs)}) AS mean"),
            F.expr("sum(length) / sum(size) AS radius"),
            F.expr("sum(cost) AS cost"),
        )
        .collect()
    )
    rows_by_k = {k: [row for row in rows if row.k == k] for k in current}
    return {
        k: (
            _build_clustering(current[k], cluster_rows),
            sum(row.changed for row in cluster_rows),
        )
        for k, cluster_rows in rows_by_k.items()
    }


def _build_clustering(centroids: np.ndarray, cluster_rows: list[Row]) -> Clustering:
    sizes = np.zeros(len(centroids), dtype=np.int64)
    radii = np.zeros(len(centroids))
    means = centroids.copy()
    for row in cluster_rows:
        sizes[row.cluster], means[row.cluster], radii[row.cluster] = (
            row.size,
            row.mean,
            row.radius,
        )
    # Inertia about the means is the cost about the centroids minus the size-weighted squared shift.
    inertia = sum(row.cost for row in cluster_rows) - sizes @ (
        (means - centroids) ** 2
    ).sum(axis=1)
    return Clustering(centroids, sizes, means, radii, max(float(inertia), 0.0))


def _reseed_empty_clusters(points: DataFrame, clustering: Clustering) -> np.ndarray:
    """Move one empty cluster's centroid to the point farthest from its nearest centroid."""
    centroids = clustering.means.copy()
    assignments = with_nearest_centroid(points, centroids)
    farthest_point = (
        assignments.orderBy(F.desc("cluster_distance"), *AXES).select(*AXES).first()
    )
    centroids[clustering.sizes.argmin()] = tuple(farthest_point)
    return centroids
