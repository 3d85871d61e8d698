"""Reports that combine the churn, lifetime value and clustering model outputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.money import total
from tillmark.operators.scoring import METRICS


def customer_profiles(
    segments: DataFrame, churn: DataFrame, clv: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Join the segment and each model's output into one row per customer."""
    return (
        segments.select("customer_id", *METRICS, "rfm_score", "segment")
        .join(
            churn.select("customer_id", "churned_actual", "churn_probability"),
            "customer_id",
        )
        .join(clv.select("customer_id", "predicted_clv", "clv_tier"), "customer_id")
        .join(
            clusters.select("customer_id", "cluster_id", "cluster_label"), "customer_id"
        )
    )


def risk_by_segment(churn: DataFrame, clv: DataFrame) -> DataFrame:
    """Compute the expected CLV lost to churn per segment, clipping negative predictions to 0."""
    expected_loss = "churn_probability * if(predicted_clv < 0, 0, predicted_clv)"
    return (
        clv.join(churn.drop("is_test"), "customer_id")
        .groupBy("segment")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("churned_actual").alias("churned_count"),
            total("actual_clv").alias("total_revenue"),
            F.avg("churn_probability").alias("avg_churn_probability"),
            F.expr(f"sum({expected_loss}) AS value_at_risk"),
            F.expr(
                "sum(int(clv_tier = 'High') * churned_predicted) AS high_value_at_risk"
            ),
        )
    )
