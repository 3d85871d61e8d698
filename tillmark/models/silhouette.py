"""Approximate the mean Euclidean silhouette score in time linear in the number of customers.

The exact score needs all pairwise distances, which Spark's evaluator avoids only by using squared
distances. Here each group is aggregated into grid cells, and the executors compute each customer's
distance to those cells. For a point at distance d from a cell's centroid, the mean distance to the
cell's members is between d and sqrt(d^2 + scatter). This bounds each silhouette score, and the
grids are refined until the bounds are within the error tolerance.
"""

from collections.abc import Hashable, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.literals import join_literals
from tillmark.models.distances import distance_bounds
from tillmark.models.points import AXES, Grid, collect_cells_by_trial

MAX_ERROR = 0.025
INITIAL_RESOLUTION = 2


class Silhouette(NamedTuple):
    """A group's size, mean silhouette score, and a guaranteed error bound on that mean."""

    size: int
    mean: float
    error: float


def combine_silhouettes(groups: list[Silhouette]) -> Silhouette:
    """Combine per-group scores and error bounds into size-weighted averages."""
    sizes, means, errors = np.array(groups).T
    weights = sizes / sizes.sum()
    return Silhouette(
        sum(g.size for g in groups), float(weights @ means), float(weights @ errors)
    )


def build_group_grids(points: DataFrame) -> dict[Hashable, Grid]:
    """Build a grid around each group's centroid in two passes. `group` must be low-cardinality."""
    means = (
        points.groupBy("group")
        .agg(F.array(*map(F.avg, AXES)).alias("centre"))
        .collect()
    )
    squared_distance = " + ".join(
        f"pow({axis} - centre[{i}], 2)" for i, axis in enumerate(AXES)
    )
    radii = (
        join_literals(
            points, "group", (row.asDict() for row in means), "centre ARRAY<DOUBLE>"
        )
        .groupBy("group")
        .agg(F.expr(f"avg(sqrt({squared_distance}))"))
    )
    centroids = dict(means)
    return {
        group: Grid(np.array(centroids[group]), radius, INITIAL_RESOLUTION)
        for group, radius in radii.collect()
    }


def group_silhouettes(
    points: DataFrame, grids: Mapping[Hashable, Grid], max_error: float = MAX_ERROR
) -> dict[Hashable, Silhouette]:
    """Estimate the mean silhouette score of each `group` in its `trial`, to within `max_error`.

    A customer scores 0 if its group is a singleton or the only group in the trial.
    """
    scores, grids = {}, dict(grids)
    while grids:
        groups = _aggregate_silhouette_bounds(
            _mean_distance_bounds(points, grids)
        ).collect()
        scores |= {
            row.group: Silhouette(row.size, row.mean, row.error) for row in groups
        }
        unconverged = [row for row in groups if row.error > max_error]
        pending_trials = {row.trial for row in unconverged}
        # The error is at most the sum of the relative gaps in the intra- and nearest-cluster
        # distance bounds, so every unconverged group has a gap greater than `max_error / 2`.
        groups_to_refine = {
            gap.target
            for row in unconverged
            for gap in row.gaps
            if gap.share > max_error / 2
        }
        grids = {
            row.group: grids[row.group].refined(
                2 if row.group in groups_to_refine else 1
            )
            for row in groups
            if row.trial in pending_trials
        }
    return scores


def _aggregate_silhouette_bounds(point_bounds: DataFrame) -> DataFrame:
    """Compute each group's `size`, `mean`, `error` and the largest relative gaps in its bounds."""

    def build_sum_expr(a_bound: str, b_bound: str) -> str:
        return f"sum(nvl(try_divide(b_{b_bound} - a_{a_bound}, greatest(a_{a_bound}, b_{b_bound})), 0))"

    by_nearest_group = point_bounds.groupBy("trial", "group", "rival").agg(
        F.expr("count(*) AS size"),
        F.expr(f"{build_sum_expr('likely', 'likely')} AS likely"),
        F.expr(f"{build_sum_expr('high', 'low')} AS low"),
        F.expr(f"{build_sum_expr('low', 'high')} AS high"),
        F.expr("""array(struct(group AS target, nvl(max(a_gap), 0) AS share),
                     struct(rival AS target, nvl(max(b_gap), 0) AS share)) AS gaps"""),
    )
    return by_nearest_group.groupBy("trial", "group").agg(
        F.expr("sum(size) AS size"),
        F.expr("sum(likely) / sum(size) AS mean"),
        F.expr("greatest(sum(high - likely), sum(likely - low)) / sum(size) AS error"),
        F.expr("flatten(collect_list(gaps)) AS gaps"),
    )


def _mean_distance_bounds(
    points: DataFrame, grids: Mapping[Hashable, Grid]
) -> DataFrame:
    """Return one row of `distance_bounds` output per point in the trials that have grids."""
    cells_by_trial = {
        trial: {group: tuple(cells) for group, cells in groups.items()}
        for trial, groups in collect_cells_by_trial(points, grids).items()
    }
    label_fields = "trial {trial}, group {group}, rival {group}".format_map(
        dict(points.dtypes)
    )
    bound_fields = (
        f"{prefix}_{stat} DOUBLE"
        for stat in ("gap", "low", "high", "likely")
        for prefix in "ab"
    )
    return (
        points.filter(F.col("trial").isin(list(cells_by_trial)))
        .select("trial", "group", *AXES)
        .mapInArrow(
            partial(distance_bounds, cells_by_trial),
            ", ".join([label_fields, *bound_fields]),
        )
    )
