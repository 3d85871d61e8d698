from datetime import datetime
from math import ceil

import numpy as np
import pandas as pd
import pytest

from tests import brute_force, samples
from tests.comparison import as_pandas, get_single_row, run_sql
from tillmark import schemas
from tillmark.models import lifetime_value
from tillmark.operators import rfm, sales
from tillmark.queries import lifetime_value as queries


@pytest.fixture(scope="module")
def results(results_of):
    return results_of(queries)


@pytest.fixture(scope="module")
def customers(results, medium_data):
    predictions = as_pandas(results["clv_predictions"], "customer_id")
    features = as_pandas(run_sql(queries.CLV_FEATURES_SQL, medium_data), "customer_id")
    return features.join(predictions).astype({"actual_clv": float})


@pytest.fixture(scope="module")
def residuals(customers):
    return (customers.actual_clv - customers.predicted_clv)[customers.is_test]


def train_model(spark, rows):
    lines_df = samples.make_dataframe(spark, rows, schemas.CLEAN_LINES)
    return lifetime_value.train(
        rfm.segment_customers(sales.from_lines(lines_df)), lines_df
    )


def test_predictions_match_reference_ridge_regression(customers):
    expected = brute_force.ridge_predictions(
        brute_force.to_matrix(customers, lifetime_value.FEATURES),
        customers.monetary.to_numpy(dtype=float),
        ~customers.is_test.to_numpy(),
    )
    assert customers.is_test.sum() == ceil(len(customers) / 5)
    assert list(customers.predicted_clv) == pytest.approx(expected, rel=1e-6, abs=1e-4)


def test_tiers_split_at_the_quartiles(customers):
    clv = customers.predicted_clv
    tiers = np.select(
        [clv >= clv.quantile(0.75), clv <= clv.quantile(0.25)],
        ["High", "Low"],
        "Medium",
    )
    assert list(customers.clv_tier) == list(tiers)


def test_metrics_are_computed_on_holdout_set(results, customers, residuals):
    actual = get_single_row(results["clv_model_metrics"])
    holdout = customers.loc[
        customers.is_test, ["actual_clv", "predicted_clv"]
    ].to_numpy()
    mse = (residuals**2).mean()
    expected = (1 - mse / holdout[:, 0].var(), residuals.abs().mean(), mse**0.5)
    assert actual == pytest.approx(
        (len(residuals), *expected, holdout.min(), holdout.max())
    )


def test_holdout_predictions_include_residuals(results, residuals):
    predictions = as_pandas(results["clv_actual_vs_predicted"], "customer_id")
    assert predictions.residual.to_dict() == pytest.approx(residuals.to_dict())


def test_feature_importance_coefficients_reproduce_predictions(results, customers):
    model = as_pandas(results["clv_feature_importance"], "rank_no")
    features = brute_force.to_matrix(customers, model.feature)
    scaled = (features - model.train_mean.to_numpy()) / model.train_scale.to_numpy()
    predictions = scaled @ model.coefficient + model.intercept[1]
    assert list(customers.predicted_clv) == pytest.approx(predictions)
    assert model.intercept[1] == pytest.approx(
        customers.actual_clv[~customers.is_test].mean()
    )
    assert model.coefficient.abs().is_monotonic_decreasing


def test_residual_histogram_matches_numpy(results, residuals):
    bins = as_pandas(results["clv_residual_histogram"], "bin_no")
    num_bins = max(
        len(np.histogram_bin_edges(residuals, rule)) - 1 for rule in ("sturges", "fd")
    )
    counts, edges = np.histogram(residuals, num_bins)
    assert set(bins.bin_count) == {num_bins}
    assert bins.customer_count.to_dict() == {
        i + 1: n for i, n in enumerate(counts) if n
    }
    assert list(bins.bin_upper) == pytest.approx(edges[bins.index])


def test_residual_density_matches_exact_kde(results, residuals):
    curve = as_pandas(results["clv_residual_density"], "point_no")
    grid = curve.grid_value.to_numpy()
    exact = brute_force.density(residuals.to_numpy(), grid, curve.bandwidth[1])
    assert np.abs(curve.density - exact).max() < 0.002 * exact.max()


def test_tier_crosstab_matches_pandas(results, customers):
    actual = as_pandas(results["clv_tier_crosstab"], "segment")
    expected = pd.crosstab(
        customers.segment, customers.clv_tier, margins=True
    ).sort_index()
    assert list(actual.index) == list(expected.index)
    assert (
        actual.to_numpy() == expected[["High", "Medium", "Low", "All"]].to_numpy()
    ).all()


def test_segment_ranking_flags_top_and_bottom_segments(results, customers):
    actual = as_pandas(results["clv_segment_ranking"], "rank_no")
    expected = (
        customers.groupby("segment").predicted_clv.mean().sort_values(ascending=False)
    )
    assert list(actual.segment) == list(expected.index)
    assert list(actual.avg_predicted_clv) == pytest.approx(list(expected))
    assert list(actual.segment[actual.is_top]) == list(expected.index[:2])
    assert list(actual.segment[actual.is_bottom]) == list(expected.index[-2:])


def test_days_between_orders_counts_full_days_not_calendar_days(spark):
    times = [datetime(2024, 1, 1, 10), datetime(2024, 1, 2, 9), datetime(2024, 1, 5, 9)]
    times += [datetime(2024, 1, 5, 9), datetime(2024, 1, 5, 17), None]
    df = samples.make_dataframe(
        spark, [samples.line(invoice_date=t) for t in times], schemas.CLEAN_LINES
    )
    features = lifetime_value.with_purchase_features(
        df.select("customer_id").distinct(), df
    ).first()
    assert features.avg_days_between_orders == (0 + 3 + 0) / 3


@pytest.mark.parametrize("size", [0, 1])
def test_empty_training_set_yields_no_predictions(spark, size):
    result = train_model(spark, [samples.line()] * size)
    tiers = result.with_tiers()
    assert [(row.predicted_clv, row.clv_tier) for row in tiers.collect()] == [
        (None, None)
    ] * size
    assert result.accuracy().first() == (0, None, None, None, None, None)
    assert result.importance().isEmpty() and result.residual_histogram().isEmpty()
    assert ("All", 0, 0, 0, size) in lifetime_value.tier_crosstab(tiers).collect()


@pytest.mark.parametrize("size", [2, 10])
def test_predictions_are_exact_for_identical_customers(spark, size):
    result = train_model(spark, [samples.line(customer_id=i) for i in range(size)])
    assert set(result.with_tiers().select("predicted_clv", "clv_tier").collect()) == {
        (5, "High")
    }
    assert result.accuracy().first().r2 is None
    assert [row.bin_count for row in result.residual_histogram().collect()] == [1]
