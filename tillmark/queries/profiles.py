"""Queries that combine the outputs of multiple models."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.models import backtest, churn, lifetime_value, profiles
from tillmark.operators import cleaning
from tillmark.plans import deliveries, modelling
from tillmark.queries.inputs import DataFolder
from tillmark.session import run_concurrently


def churn_risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the predicted CLV at risk from churn in each segment."""
    return profiles.risk_by_segment(
        *_predict_churn_and_clv(DataFolder(spark, data_dir))
    )


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three models on one segmentation and return a single profile per customer."""
    return modelling.build_profiles(DataFolder(spark, data_dir).segmented_warehouse())


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the three models, merge the raw batch, and score all customers without retraining."""
    data = DataFolder(spark, data_dir)
    warehouse = data.segmented_warehouse()
    modelling.save_models(warehouse)
    deliveries.merge(warehouse, data.raw())
    deliveries.refresh_segments(warehouse)
    return modelling.apply_saved_models(warehouse)


def prediction_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest segments and churn and CLV predictions against the purchases in the raw rows."""
    data = DataFolder(spark, data_dir)
    holdout_spend = backtest.compute_holdout_spend(
        data.lines(), cleaning.clean(data.raw())
    )
    return backtest.evaluate_by_segment(*_predict_churn_and_clv(data), holdout_spend)


def _predict_churn_and_clv(data: DataFolder) -> list[DataFrame]:
    """Train the churn and CLV models concurrently and return their predictions in that order."""
    segments = data.segments()
    return run_concurrently(
        data.spark,
        lambda: churn.train(segments).predictions,
        lambda: lifetime_value.train(segments, data.lines()).with_tiers(),
    )
