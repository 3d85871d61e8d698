"""Tests that approximate results stay within their documented error bounds."""

from fractions import Fraction

import numpy as np
import pytest

from tests import brute_force, samples
from tests.comparison import as_pandas, run_sql
from tillmark.operators import distributions
from tillmark.operators.scoring import METRICS
from tillmark.queries.exploration import rfm_density_curves
from tillmark.queries.revenue import EXACT_DISTINCT_COUNTS_SQL, approx_distinct_counts
from tillmark.queries.segmentation import RFM_SCORES_SQL


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
def test_distinct_counts_are_within_tolerance_and_revenue_is_exact(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    rows = (
        tuple(row.values())
        for row in run_sql(EXACT_DISTINCT_COUNTS_SQL, data_dir).to_pylist()
    )
    exact = {row[:3]: row[3:] for row in rows}
    actual = {
        row[:3]: row[3:] for row in approx_distinct_counts(spark, data_dir).collect()
    }
    assert actual.keys() == exact.keys()
    for group, (revenue, *counts) in exact.items():
        assert actual[group][0] == revenue
        assert actual[group][1:] == pytest.approx(counts, rel=0.03)


def assert_curves_are_close(curves, customers):
    curves = as_pandas(curves, "metric", "point_no")
    for metric in METRICS:
        values = customers[metric].to_numpy(dtype=float)
        curve = curves.loc[metric]
        grid = np.linspace(values.min(), values.max(), 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        exact = brute_force.density(values, grid, bandwidth)
        assert list(curve.grid_value) == pytest.approx(grid)
        assert list(curve.bandwidth) == pytest.approx([bandwidth] * 200)
        assert np.abs(curve.density - exact).max() < 0.002 * exact.max()


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_density_curves_match_exact_kde(request, spark, data):
    data_dir = request.getfixturevalue(data)
    customers = run_sql(RFM_SCORES_SQL, data_dir).to_pandas()
    assert_curves_are_close(rfm_density_curves(spark, data_dir), customers)


def test_density_curves_match_exact_kde_when_grid_step_exceeds_bandwidth(spark):
    segments = samples.skewed_segments(spark, 40_000)
    curves = distributions.density_curves(segments, METRICS)
    assert_curves_are_close(curves, as_pandas(segments, "customer_id"))


def test_density_curves_skip_constant_metrics(spark):
    rfm_df = samples.values(spark, [1, 9], [2, 2], [0.1, 0.1])
    curves = distributions.density_curves(rfm_df, METRICS)
    assert {row.metric for row in curves.collect()} == {"recency"}


@pytest.mark.parametrize(
    ("size", "extent", "quartile_range", "bins"),
    [
        (5, 0, 0, 1),
        (8, 10, 0, 4),
        (9, 10, 0, 5),
        (1000, 10, 1, 50),
        (1001, 10, 1, 51),
        (8, 3, 3, 4),
    ],
)
def test_bin_counts_are_exact_at_the_boundaries(size, extent, quartile_range, bins):
    actual = distributions.automatic_bin_count(
        size, Fraction(extent), Fraction(quartile_range)
    )
    assert actual == bins
