"""Recency, frequency and monetary (RFM) values and segmentation of customers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.segments import segment_name
from tillmark.operators import sales as S
from tillmark.operators.scoring import score
from tillmark.sources.scratch import stage_with_metrics


def customer_totals(sales_df: DataFrame) -> DataFrame:
    """Return order count, spend and last purchase date for every customer, regardless of spend."""
    return sales_df.groupBy("customer_id").agg(
        S.order_count("frequency"),
        S.revenue("monetary"),
        F.expr("max(order_date) AS last_purchase_date"),
    )


def values_as_of(totals_df: DataFrame, last_day: Column | date | None) -> DataFrame:
    """Add `recency` as of the day after `last_day`, keeping only customers with positive spend."""
    recency = F.datediff(F.lit(last_day), "last_purchase_date") + 1
    other_columns = [column for column in totals_df.columns if column != "customer_id"]
    return totals_df.filter("monetary > 0").select(
        "customer_id", recency.alias("recency"), *other_columns
    )


def customer_values(sales_df: DataFrame) -> DataFrame:
    """Compute RFM values per customer as of the day after the latest sale.

    Sales are scanned once, eagerly, and the totals are staged, so the result is cheap to reuse.
    """
    totals_df, metrics = stage_with_metrics(
        customer_totals(sales_df), last_day=F.expr("unix_date(max(last_purchase_date))")
    )
    return values_as_of(totals_df, F.date_from_unix_date(F.lit(metrics["last_day"])))


def with_segment(scores_df: DataFrame) -> DataFrame:
    """Add `segment`, derived from the three RFM scores."""
    return scores_df.withColumn("segment", segment_name())


def segment_customers(sales_df: DataFrame) -> DataFrame:
    """Return RFM values, scores and segment for customers with a dated sale and positive spend."""
    return with_segment(score(customer_values(sales_df)))
