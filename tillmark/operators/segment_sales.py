"""Sales reports by customer segment.

Each report pre-aggregates the lines to a few rows per customer before joining to the segments.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.dates import year_month
from tillmark.functions.money import to_cents
from tillmark.functions.segments import coalesce_segment
from tillmark.operators import sales as S
from tillmark.operators.joins import lookup_join
from tillmark.operators.revenue import top_products
from tillmark.sources.scratch import stage


def with_buyer_segment(
    df: DataFrame, segments: DataFrame, how: str = "left", spread_by: str | None = None
) -> DataFrame:
    """Add each row's `segment`; an inner join drops the rows that would be `Unsegmented`.

    If `customer_id` may be skewed, set `spread_by` to a column that varies within a customer.
    """
    segment_lookup = segments.select("customer_id", "segment")
    if spread_by:
        joined = lookup_join(
            df, segment_lookup, "customer_id", how, spread_by=spread_by
        )
    else:
        joined = df.join(segment_lookup, "customer_id", how)
    return joined.withColumn("segment", coalesce_segment())


def monthly_revenue(orders: DataFrame, segments: DataFrame) -> DataFrame:
    """Return monthly revenue, order and customer counts by current segment from rolled-up sales."""
    return (
        with_buyer_segment(
            S.filter_dated_sales(orders), segments, spread_by="invoice_no"
        )
        .groupBy("segment", "order_month")
        .agg(S.revenue(), S.order_count(), S.customer_count())
        .withColumn("order_month", year_month("order_month"))
        .withColumnRenamed("order_month", "year_month")
    )


def top_countries(sales: DataFrame, segments: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top countries by revenue for each segment."""
    customer_totals = S.roll_up(
        sales.filter("country IS NOT NULL"), "customer_id", "country"
    )
    revenue_window = Window.partitionBy("segment").orderBy(F.desc("revenue"), "country")
    return (
        with_buyer_segment(customer_totals, segments, "inner")
        .groupBy("segment", "country")
        .agg(S.revenue(), F.count("*").alias("customer_count"))
        .withColumn("rank_no", F.row_number().over(revenue_window))
        .filter(F.col("rank_no") <= limit)
        .select("segment", "rank_no", "country", "revenue", "customer_count")
    )


def top_product_buyers(
    lines: DataFrame, segments: DataFrame, limit: int = 20
) -> DataFrame:
    """Return quantity, revenue and customer count by segment for each best-selling product."""
    products = stage(
        top_products(lines, limit).select("rank_no", "stock_code", "description")
    )
    top_codes = products.selectExpr("rank_no", "stock_code AS top_code")
    customer_totals = (
        lines.join(F.broadcast(top_codes), F.expr("stock_code <=> top_code"))
        .groupBy("rank_no", "customer_id")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum(to_cents("total_price")).alias("cents"),
        )
    )
    measures = {
        "total_quantity": F.sum("quantity"),
        "total_revenue": S.revenue(),
        "customer_count": F.count("*"),
    }
    return (
        with_buyer_segment(customer_totals, segments)
        .groupBy("rank_no", "segment")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(F.broadcast(products), "rank_no")
        .select("rank_no", "segment", "stock_code", "description", *measures)
    )
