"""Customer queries: summary statistics, top spenders and retention."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import customers
from tillmark.queries.inputs import DataFolder
from tillmark.queries.segmentation import RFM_VALUES_SQL
from tillmark.queries.sql_helpers import rounded_division_sql


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and average recency, frequency and spend."""
    return customers.summary(DataFolder(spark, data_dir).values())


CUSTOMER_SUMMARY_SQL = f"""
SELECT count(*) AS total_customers,
       {rounded_division_sql("sum(recency)", "count(recency)", "DECIMAL(18, 2)")} AS avg_recency,
       {rounded_division_sql("sum(frequency)", "count(*)", "DECIMAL(18, 2)")} AS avg_frequency,
       {rounded_division_sql("sum(monetary)", "count(*)", "DECIMAL(18, 2)")} AS avg_monetary
FROM ({RFM_VALUES_SQL})"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by spend, with their order counts."""
    return customers.top_customers(DataFolder(spark, data_dir).sales())


TOP_CUSTOMERS_SQL = """
SELECT row_number() OVER (ORDER BY sum(total_price) DESC, customer_id)::INT AS rank_no,
       customer_id, sum(total_price)::DECIMAL(18, 2) AS total_spend,
       count(DISTINCT invoice_no) AS order_count
FROM loaded_transactions GROUP BY customer_id QUALIFY rank_no <= 20"""


def returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count one-time and returning customers."""
    return customers.count_returning_customers(DataFolder(spark, data_dir).sales())


RETURNING_CUSTOMERS_SQL = f"""
SELECT customer_type, count(*) AS customer_count,
       {rounded_division_sql("100 * count(*)", "sum(count(*)) OVER ()", "DECIMAL(5, 2)")} AS percentage
FROM (SELECT if(count(DISTINCT invoice_no) = 1, 'One-Time', 'Returning') AS customer_type
      FROM loaded_transactions GROUP BY customer_id)
GROUP BY customer_type"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers by cohort (first purchase month) and order month."""
    return customers.retention_cohorts(DataFolder(spark, data_dir).sales())


RETENTION_COHORTS_SQL = """
SELECT list_min(months) AS cohort_month, order_month, count(*) AS customer_count
FROM (SELECT months, unnest(months) AS order_month
      FROM (SELECT list(DISTINCT strftime(invoice_date, '%Y-%m-01')) AS months
            FROM loaded_transactions WHERE invoice_date IS NOT NULL GROUP BY customer_id))
GROUP BY ALL"""


def customer_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly revenue and order count for the tooltip chart."""
    return customers.purchase_history(DataFolder(spark, data_dir).sales())


CUSTOMER_PURCHASE_HISTORY_SQL = """
SELECT customer_id, strftime(invoice_date, '%Y-%m') AS year_month,
       sum(total_price)::DECIMAL(18, 2) AS revenue, count(DISTINCT invoice_no) AS order_count
FROM loaded_transactions WHERE invoice_date IS NOT NULL GROUP BY ALL"""


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative revenue share by customer spend percentile, highest spenders first."""
    return customers.revenue_concentration(DataFolder(spark, data_dir).values())


REVENUE_CONCENTRATION_SQL = f"""
SELECT top_percent, count(*) AS customer_count, sum(monetary)::DECIMAL(18, 2) AS revenue,
       min(monetary) AS min_monetary,
       sum(revenue) OVER (ORDER BY top_percent)::DOUBLE / sum(revenue) OVER () AS cumulative_share
FROM (SELECT monetary, ceil(100 * row_number() OVER (ORDER BY monetary DESC, customer_id)
                            / count(*) OVER ())::INT AS top_percent
      FROM ({RFM_VALUES_SQL}))
GROUP BY top_percent"""
