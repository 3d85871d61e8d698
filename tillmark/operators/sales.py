"""Sales: invoice lines projected to the columns that revenue reports need.

A sales DataFrame has `customer_id`, `invoice_no`, `order_date`, `country`, `cents` and
`line_count`. A row may represent one line or many, so a job that runs several reports can
pre-aggregate the lines once and reuse the much smaller result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import month_start
from tillmark.functions.money import from_cents, to_cents
from tillmark.sources.scratch import stage


def from_lines(lines_df: DataFrame) -> DataFrame:
    """Convert each invoice line to a sales row."""
    return lines_df.select(
        "customer_id",
        "invoice_no",
        F.expr("to_date(invoice_date) AS order_date"),
        "country",
        to_cents("total_price").alias("cents"),
        F.expr("1L AS line_count"),
    )


def roll_up(sales_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Group sales by `keys`, summing `cents` and `line_count`."""
    return sales_df.groupBy(*keys).agg(F.expr("sum(cents) AS cents"), line_count())


def materialize_orders(lines_df: DataFrame) -> DataFrame:
    """Aggregate lines to one row per order and materialize the result for reuse."""
    return stage(
        roll_up(
            from_lines(lines_df), "customer_id", "invoice_no", "order_date", "country"
        )
    )


def filter_dated_sales(sales_df: DataFrame) -> DataFrame:
    """Drop sales with a null date and add the first day of the month as `order_month`."""
    dated_df = sales_df.filter("order_date IS NOT NULL")
    return dated_df.withColumn("order_month", month_start("order_date"))


def revenue(alias: str = "revenue") -> Column:
    """Sum a group's cents and convert the total to a money amount."""
    return from_cents("sum(cents)").alias(alias)


def line_count() -> Column:
    """Sum a group's line counts."""
    return F.expr("sum(line_count) AS line_count")


def order_count(alias: str = "order_count") -> Column:
    """Count a group's distinct invoices. Spark partitions this work by group and invoice."""
    return F.expr(f"count(DISTINCT invoice_no) AS {alias}")


def customer_count() -> Column:
    """Count a group's distinct customers."""
    return F.expr("count(DISTINCT customer_id) AS customer_count")


def revenue_orders_customers(sales_df: DataFrame, *keys: str) -> DataFrame:
    """Return revenue, order count and customer count per group.

    Two distinct counts make Spark triple every input row, so sales are pre-aggregated to orders.
    """
    orders_df = roll_up(sales_df, *keys, "customer_id", "invoice_no")
    return orders_df.groupBy(*keys).agg(revenue(), order_count(), customer_count())
