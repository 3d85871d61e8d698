"""Customer lifetime value (CLV) features, predictions and model evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.models import lifetime_value
from tillmark.operators.scoring import METRICS, SCORE_COLUMNS
from tillmark.plans import modelling
from tillmark.queries.inputs import DataFolder
from tillmark.queries.segmentation import RFM_SCORES_SQL


def clv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build CLV features: RFM values and scores, line value, order interval and product count."""
    data = DataFolder(spark, data_dir)
    customers = data.segments().select("customer_id", *METRICS, *SCORE_COLUMNS)
    return lifetime_value.with_purchase_features(customers, data.lines())


CLV_FEATURES_SQL = f"""
WITH baskets AS (
    SELECT customer_id, avg(total_price::DOUBLE) AS avg_line_value,
           count(DISTINCT stock_code) AS unique_products
    FROM loaded_transactions GROUP BY customer_id
), gaps AS (
    SELECT customer_id,
           (moment - lag(moment) OVER (PARTITION BY customer_id ORDER BY moment)) // 86400000000 gap
    FROM (SELECT DISTINCT customer_id, epoch_us(invoice_date) AS moment FROM loaded_transactions)
)
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, avg_line_value,
       coalesce(mean_gap, 0) AS avg_days_between_orders, unique_products
FROM ({RFM_SCORES_SQL}) JOIN baskets USING (customer_id)
JOIN (SELECT customer_id, avg(gap) AS mean_gap FROM gaps GROUP BY ALL) USING (customer_id)"""


def clv_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's actual value, predicted CLV and value tier."""
    return modelling.predict_lifetime_value(
        DataFolder(spark, data_dir).segmented_warehouse()
    )


def clv_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout evaluation metrics and the axis range of the actual vs. predicted chart."""
    return _train(spark, data_dir).accuracy()


def clv_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout customer's actual value, prediction and residual for plotting."""
    return _train(spark, data_dir).holdout()


def clv_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the CLV model's signed coefficients by magnitude."""
    return _train(spark, data_dir).importance()


def clv_residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the CLV model's holdout residuals."""
    return _train(spark, data_dir).residual_histogram()


def clv_residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density curve to overlay on the residual histogram."""
    return _train(spark, data_dir).residual_density()


def clv_tier_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate predicted CLV tiers against the rule-based segments, with totals."""
    return lifetime_value.tier_crosstab(_train(spark, data_dir).with_tiers())


def clv_segment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segments by mean predicted CLV, flagging the top and bottom two."""
    return lifetime_value.segment_ranking(_train(spark, data_dir).predictions)


def _train(spark: SparkSession, data_dir: str) -> lifetime_value.LifetimeValueResult:
    data = DataFolder(spark, data_dir)
    return lifetime_value.train(data.segments(), data.lines())
