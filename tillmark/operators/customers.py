"""Customer reports that do not depend on segmentation: spend, loyalty and cohorts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.dates import year_month
from tillmark.functions.money import percentage, ratio, rounded_mean, total
from tillmark.operators import sales as S
from tillmark.operators.ranking import sort_summary, number_rows, summary_total, top
from tillmark.operators.scoring import METRICS


def summary(rfm_df: DataFrame) -> DataFrame:
    """Return the customer count and mean recency, frequency and monetary value."""
    return rfm_df.agg(
        F.count("*").alias("total_customers"),
        *(rounded_mean(metric).alias(f"avg_{metric}") for metric in METRICS),
    )


def top_customers(sales: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top customers by total spend, with their order counts."""
    customers = sales.groupBy("customer_id").agg(
        S.revenue("total_spend"), S.order_count()
    )
    return top(customers, limit, F.desc("total_spend"), "customer_id")


def top_spenders(customers: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top customers by `monetary`, with IDs cast to strings for chart labels."""
    ranked = top(customers, limit, F.desc("monetary"), "customer_id")
    return ranked.withColumn("customer_id", F.col("customer_id").cast("string"))


def count_returning_customers(sales: DataFrame) -> DataFrame:
    """Count one-time customers (exactly one order) and returning customers (all others)."""
    customer_type = F.expr(
        "if(order_count = 1, 'One-Time', 'Returning') AS customer_type"
    )
    type_counts = (
        sales.groupBy("customer_id")
        .agg(S.order_count())
        .groupBy(customer_type)
        .agg(F.count("*").alias("customer_count"))
    )
    share = percentage(F.col("customer_count"), summary_total("customer_count"))
    return type_counts.withColumn("percentage", share)


def retention_cohorts(sales: DataFrame) -> DataFrame:
    """Count active customers by cohort (month of first purchase) and order month."""
    # Deduplicating to one row per customer and month keeps every window partition small.
    active = S.filter_dated_sales(sales).select("customer_id", "order_month").distinct()
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    cohorts = active.withColumn("cohort_month", first_month).groupBy(
        "cohort_month", "order_month"
    )
    return sort_summary(cohorts.count(), "cohort_month", "order_month").selectExpr(
        "CAST(cohort_month AS STRING) AS cohort_month",
        "CAST(order_month AS STRING) AS order_month",
        "count AS customer_count",
    )


def purchase_history(sales: DataFrame) -> DataFrame:
    """Return each customer's revenue and order count for every month with a purchase."""
    monthly_sales = (
        S.filter_dated_sales(sales)
        .groupBy("customer_id", "order_month")
        .agg(S.revenue(), S.order_count())
    )
    return monthly_sales.select(
        "customer_id",
        year_month("order_month").alias("year_month"),
        "revenue",
        "order_count",
    )


def revenue_concentration(rfm_df: DataFrame) -> DataFrame:
    """Compute revenue and its cumulative share by customer percentile, highest spenders first."""
    spend = rfm_df.select("customer_id", "monetary")
    ranked = number_rows(spend, [F.desc("monetary"), "customer_id"])
    top_percent = F.expr(
        f"int((100 * row_no - 1) DIV {ranked.count} + 1) AS top_percent"
    )
    percentiles = ranked.rows.groupBy(top_percent).agg(
        F.count("*").alias("customer_count"),
        total("monetary").alias("revenue"),
        F.min("monetary").alias("min_monetary"),
    )
    running_total = F.sum("revenue").over(Window.orderBy("top_percent"))
    return percentiles.withColumn(
        "cumulative_share", ratio(running_total, summary_total("revenue"))
    )
