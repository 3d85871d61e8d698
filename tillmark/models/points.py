"""Customers as points in standardized recency, frequency and spend, and summaries of them."""

from collections.abc import Hashable, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.errors import AccuracyError
from tillmark.functions.literals import join_literals
from tillmark.operators.scaling import Scaler, sql_double
from tillmark.operators.scoring import METRICS
from tillmark.sources.scratch import stage_with_metrics

AXES = tuple(f"z_{metric}" for metric in METRICS)

# Cells are broadcast or collected. A summary that would need more than this is refused.
CELL_LIMIT = 1_000_000


def with_standardized_features(customers: DataFrame) -> DataFrame:
    """Add the three metrics standardized over all customers."""
    return Scaler.fit(customers, METRICS).transform(customers)


def with_principal_components(points: DataFrame, count: int = 2) -> DataFrame:
    """Add `pc1`, `pc2` and so on. Each axis is signed so that its largest loading is positive."""
    products = points.selectExpr(
        *(f"nvl(avg({a} * {b}), 0)" for a in AXES for b in AXES)
    ).first()
    _, vectors = np.linalg.eigh(np.reshape(tuple(products), (len(AXES), len(AXES))))
    components = []
    for number, vector in enumerate(vectors.T[::-1][:count], start=1):
        loadings = vector * np.sign(vector[np.abs(vector).round(12).argmax()])
        terms = (
            f"{sql_double(loading)} * {axis}" for loading, axis in zip(loadings, AXES)
        )
        components.append(f"{' + '.join(terms)} AS pc{number}")
    return points.selectExpr("*", *components)


class Grid(NamedTuple):
    """Cells that are `radius / resolution` wide at the centre and widen with the distance from it.

    The widening keeps their number logarithmic in how far the biggest spenders lie from the rest.
    """

    centre: np.ndarray
    radius: float
    resolution: float

    def refined(self, factor: float) -> "Grid":
        return self._replace(resolution=factor * self.resolution)


class GridCells(NamedTuple):
    """Occupied grid cells: their points' number, mean, and mean squared distance from that mean."""

    weights: np.ndarray
    means: np.ndarray
    scatter: np.ndarray


def aggregate_grid_cells(
    points: DataFrame, grids: Mapping[Hashable, Grid], *labels: str
) -> DataFrame:
    """The `weight`, `scatter` and mean of each occupied cell of each `group`; every point counts.

    The cells are computed here and checked to be at most `CELL_LIMIT`.
    """
    table = (
        {
            "group": group,
            "centre": centre.tolist(),
            "radius": radius or 1.0,
            "steps": steps,
        }
        for group, (centre, radius, steps) in grids.items()
    )
    cell = (
        F.expr(f"rint(steps * asinh(({axis} - centre[{i}]) / radius)) AS cell_{i}")
        for i, axis in enumerate(AXES)
    )
    scatter = " + ".join(
        f"if(min({axis}) < max({axis}), var_pop({axis}), 0)" for axis in AXES
    )
    cells, measured = stage_with_metrics(
        join_literals(
            points, "group", table, "centre ARRAY<DOUBLE>, radius DOUBLE, steps DOUBLE"
        )
        .groupBy(*labels, "group", *cell)
        .agg(
            F.count("*").alias("weight"),
            F.expr(scatter).alias("scatter"),
            # Rounding must not move the mean of equal points away from them.
            *(
                F.expr(f"least(greatest(avg({a}), min({a})), max({a})) AS {a}")
                for a in AXES
            ),
        ),
        cells=F.count("*"),
    )
    if measured["cells"] > CELL_LIMIT:
        raise AccuracyError(
            f"a close enough summary would take over {CELL_LIMIT} cells"
        )
    return cells


def collect_cells(points: DataFrame, grid: Grid) -> GridCells:
    """The cells of one grid over all points, in a repeatable order."""
    return _as_cells(
        _to_sorted_pandas(
            aggregate_grid_cells(points.withColumn("group", F.lit(0)), {0: grid})
        )
    )


def collect_cells_by_trial(
    points: DataFrame, grids: Mapping[Hashable, Grid]
) -> dict[Hashable, dict[Hashable, GridCells]]:
    """The cells of each `group` that has a grid, under its `trial`."""
    return {
        trial: {group: _as_cells(own) for group, own in cells.groupby("group")}
        for trial, cells in _to_sorted_pandas(
            aggregate_grid_cells(points, grids, "trial")
        ).groupby("trial")
    }


def _to_sorted_pandas(cells: DataFrame) -> pd.DataFrame:
    return (
        cells.toArrow().to_pandas().sort_values([f"cell_{i}" for i in range(len(AXES))])
    )


def _as_cells(cells: pd.DataFrame) -> GridCells:
    return GridCells(
        cells.weight.to_numpy(), cells[list(AXES)].to_numpy(), cells.scatter.to_numpy()
    )
