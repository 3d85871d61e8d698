"""Churn model predictions and evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.models import churn
from tillmark.operators.scoring import filter_scorable_customers
from tillmark.plans import modelling
from tillmark.queries.inputs import DataFolder
from tillmark.queries.segmentation import RFM_SCORES_SQL
from tillmark.queries.sql_helpers import rounded_division_sql


def churn_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn threshold, class balance and count of lapsed low-frequency customers."""
    return churn.label_summary(
        filter_scorable_customers(DataFolder(spark, data_dir).values())
    )


CHURN_LABEL_SUMMARY_SQL = f"""
SELECT count(*) AS total_customers, median(recency) AS median_recency,
       median(frequency) AS median_frequency, count(*) FILTER (lapsed) AS churned_count,
       count(*) FILTER (NOT lapsed) AS retained_count,
       {rounded_division_sql("100 * churned_count", "count(*)", "DECIMAL(5, 2)")} AS churn_percentage,
       count(*) FILTER (lapsed AND rare) AS lapsed_rare_count
FROM (SELECT *, recency > median(recency) OVER () AS lapsed,
             frequency < median(frequency) OVER () AS rare
      FROM ({RFM_SCORES_SQL}))"""


def churn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn label, probability and predicted class."""
    return modelling.predict_churn(DataFolder(spark, data_dir).segmented_warehouse())


def churn_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix, precision, recall, F1 and accuracy on the holdout set."""
    return _train(spark, data_dir).classification_report()


def churn_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC curve and AUC on the holdout set."""
    return _train(spark, data_dir).roc_curve()


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's signed coefficients, ranked by magnitude."""
    return _train(spark, data_dir).importance()


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the churn rate, accuracy, ROC AUC and top three features."""
    return _train(spark, data_dir).summary()


def _train(spark: SparkSession, data_dir: str) -> churn.ChurnResult:
    return churn.train(DataFolder(spark, data_dir).segments())
