"""Month-end segmentation snapshots, computed for all months at once."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.dates import year_month
from tillmark.functions.literals import literal
from tillmark.functions.money import from_cents, total
from tillmark.operators import sales as S
from tillmark.operators.rfm import values_as_of, with_segment
from tillmark.operators.scoring import score_by_period
from tillmark.sources.scratch import stage


def monthly_segments(sales: DataFrame) -> DataFrame:
    """Return customer count and cumulative revenue per segment for each month with sales.

    Sales are scanned once. Running totals are staged only for months in which they changed;
    snapshots for the months in between are generated during aggregation and never shuffled.
    """
    running_totals = stage(_running_totals(sales))
    months = (
        running_totals.groupBy("order_month").agg(F.max("last_purchase_date")).collect()
    )
    last_sale_dates = sorted(last_sale_date for _, last_sale_date in months)
    last_sale_date = F.get(literal(last_sale_dates, "ARRAY<DATE>"), "period")

    values = values_as_of(
        _expand_to_snapshots(running_totals, last_sale_dates), last_sale_date
    )
    return (
        with_segment(score_by_period(values, "period"))
        .groupBy("period", "segment")
        .agg(
            F.count("*").alias("customer_count"),
            total("monetary").alias("total_revenue"),
        )
        .withColumn("period", year_month(last_sale_date))
        .withColumnRenamed("period", "as_of_month")
    )


def _running_totals(sales: DataFrame) -> DataFrame:
    """Return running totals per customer and purchase month, with the next purchase month.

    Partitions of both windows contain at most one row per calendar month.
    """
    orders = S.filter_dated_sales(sales).groupBy(
        "customer_id", "invoice_no", "order_month"
    )
    invoice_window = Window.partitionBy("customer_id", "invoice_no")
    is_first_month = F.col("order_month") == F.min("order_month").over(invoice_window)
    monthly_totals = (
        orders.agg(
            F.sum("cents").alias("cents"), F.max("order_date").alias("order_date")
        )
        .withColumn("is_new_order", is_first_month & F.col("invoice_no").isNotNull())
        .groupBy("customer_id", "order_month")
        .agg(
            F.count_if("is_new_order").alias("orders"),
            F.sum("cents").alias("cents"),
            F.max("order_date").alias("last_purchase_date"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_month")
    return monthly_totals.select(
        "customer_id",
        "order_month",
        F.lead("order_month").over(customer_window).alias("next_month"),
        F.sum("orders").over(customer_window).alias("frequency"),
        F.sum("cents").over(customer_window).alias("cents"),
        "last_purchase_date",
    )


def _expand_to_snapshots(
    running_totals: DataFrame, last_sale_dates: list[date]
) -> DataFrame:
    """Forward-fill running totals across periods, which index the months that have sales."""
    months = literal([day.replace(day=1) for day in last_sale_dates], "ARRAY<DATE>")
    start = F.array_position(months, F.col("order_month")) - 1
    end = (
        F.coalesce(
            F.array_position(months, F.col("next_month")) - 1,
            F.lit(len(last_sale_dates)),
        )
        - 1
    )
    return running_totals.withColumn("monetary", from_cents("cents")).select(
        "customer_id",
        "frequency",
        "monetary",
        "last_purchase_date",
        F.explode(F.sequence(start.cast("int"), end.cast("int"))).alias("period"),
    )
