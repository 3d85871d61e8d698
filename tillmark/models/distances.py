"""Distances from a batch of points to a few centroids or grid cells, aggregated within each task.

These functions run on Arrow batches, so Spark does not materialize a row per pair. They are
pickled by value, so executors need numpy and pyarrow but not this package.
"""

import sys
from collections.abc import Hashable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sized so that a block of distances fits in a CPU core's cache.
_PAIRS_PER_BLOCK = 2**15
# Fraction of a cell's variance orthogonal to the point-to-cell direction, which adds to distances.
_ORTHOGONAL_VARIANCE_SHARE = 2 / 3


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the matrix of squared Euclidean distances between two small sets of points."""
    sq_dists = np.zeros((len(left), len(right)))
    for left_coords, right_coords in zip(left.T, right.T):
        diffs = np.subtract.outer(left_coords, right_coords)
        sq_dists += np.square(diffs, out=diffs)
    return sq_dists


def cluster_sums(
    current: Mapping[int, np.ndarray],
    former: Mapping[int, np.ndarray],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates per batch and `k`, grouping points by nearest current centroid."""
    for batch in filter(len, batches):
        points = _to_coordinates(batch)
        for k, centroids in current.items():
            sq_dists = squared_distances(centroids, points)
            nearest, cost = sq_dists.argmin(axis=0), sq_dists.min(axis=0)
            is_reassigned = nearest != squared_distances(former[k], points).argmin(
                axis=0
            )
            coord_sums = np.column_stack(
                [np.bincount(nearest, coords, k) for coords in points.T]
            )
            yield pa.record_batch(
                {
                    "k": np.full(k, k),
                    "cluster": np.arange(k),
                    "size": np.bincount(nearest, minlength=k),
                    "changed": np.bincount(nearest[is_reassigned], minlength=k),
                    "total": coord_sums.tolist(),
                    "length": np.bincount(nearest, np.sqrt(cost), k),
                    "cost": np.bincount(nearest, cost, k),
                }
            )


def distance_bounds(
    trials: Mapping[Hashable, Mapping[Hashable, tuple]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield bounds on each point's mean intra-cluster (a) and nearest-cluster (b) distance.

    `group` is the point's own group and `rival` is the nearest other group. `trials` holds the
    cell weights, means and variances for each group of each trial. A distance is null if there are
    no other points to measure against.
    """
    for batch in batches:
        for trial, groups in trials.items():
            rows = batch.filter(pc.equal(batch["trial"], trial))
            points = _to_coordinates(rows.drop_columns(["trial", "group"]))
            group_keys = pa.array(list(groups), rows["group"].type)
            row_idx = np.arange(len(rows))
            own_idx = pc.index_in(rows["group"], group_keys).to_numpy()
            is_own_group = np.arange(len(group_keys))[:, None] == own_idx
            other_counts = (
                np.array([[weights.sum()] for weights, _, _ in groups.values()])
                - is_own_group
            )
            sums = np.stack(
                [_distance_sum_bounds(points, *cells) for cells in groups.values()],
                axis=1,
            )
            lower, upper = sums / np.where(other_counts, other_counts, np.nan)
            rel_gap = (upper - lower) / np.where(upper, upper, np.nan)
            nearest_idx = np.where(is_own_group, np.inf, lower).argmin(axis=0)
            no_other_group = is_own_group.all(axis=0)
            columns = {
                "a_gap": rel_gap[own_idx, row_idx],
                "b_gap": np.where(
                    no_other_group, np.nan, rel_gap[nearest_idx, row_idx]
                ),
            }
            estimates = {
                "low": lower,
                "high": upper,
                "likely": lower + _ORTHOGONAL_VARIANCE_SHARE * (upper - lower),
            }
            for suffix, mean_dists in estimates.items():
                columns[f"a_{suffix}"] = mean_dists[own_idx, row_idx]
                columns[f"b_{suffix}"] = np.fmin.reduce(
                    np.where(is_own_group, np.nan, mean_dists)
                )
            yield pa.record_batch(
                {
                    "trial": rows["trial"],
                    "group": rows["group"],
                    "rival": group_keys.take(
                        pa.array(nearest_idx, mask=no_other_group)
                    ),
                    **{
                        name: pa.array(values, from_pandas=True)
                        for name, values in columns.items()
                    },
                }
            )


def _distance_sum_bounds(
    points: np.ndarray, weights: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    """Return lower and upper bounds on each point's total distance to all points in the cells."""
    sums = np.empty((2, len(points)))
    block_size = max(1, _PAIRS_PER_BLOCK // len(weights))
    for start in range(0, len(points), block_size):
        block = slice(start, start + block_size)
        sq_dists = squared_distances(means, points[block])
        sums[0, block] = weights @ np.sqrt(sq_dists)
        sq_dists += variances[:, None]
        sums[1, block] = weights @ np.sqrt(sq_dists, out=sq_dists)
    return sums


def _to_coordinates(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([column.to_numpy() for column in batch.columns]).T
