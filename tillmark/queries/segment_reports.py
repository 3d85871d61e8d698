"""Segment size and revenue reports, with breakdowns by month, country and product."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import rfm, sales, segment_reports, segment_sales
from tillmark.queries.inputs import DataFolder
from tillmark.queries.revenue import TOP_PRODUCTS_SQL
from tillmark.queries.segmentation import CUSTOMER_SEGMENTS_SQL
from tillmark.queries.sql_helpers import rounded_division_sql


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per segment as counts, percentages and stacked-bar positions."""
    return segment_reports.distribution(DataFolder(spark, data_dir).segments())


SEGMENT_DISTRIBUTION_SQL = f"""
SELECT segment, row_number() OVER by_size::INT AS rank_no, size AS customer_count,
       {rounded_division_sql("100 * size", "everyone", "DECIMAL(5, 2)")} AS percentage,
       size / everyone AS customer_share, (sum(size) OVER by_size - size) / everyone AS left_offset,
       20 * size > everyone AS show_label
FROM (SELECT segment, count(*) AS size, sum(count(*)) OVER () AS everyone
      FROM ({CUSTOMER_SEGMENTS_SQL}) GROUP BY segment)
WINDOW by_size AS (ORDER BY size DESC, segment)"""


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each segment's size, revenue and average recency, frequency and spend."""
    return segment_reports.summary(DataFolder(spark, data_dir).segments())


SEGMENT_SUMMARY_SQL = f"""
SELECT segment, count(*) AS customer_count, sum(monetary)::DECIMAL(18, 2) AS total_revenue,
       avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
       avg(monetary::DOUBLE) AS avg_monetary, count(*) / sum(count(*)) OVER () AS customer_share
FROM ({CUSTOMER_SEGMENTS_SQL}) GROUP BY segment"""


def segment_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's share of total revenue."""
    return segment_reports.revenue_share(DataFolder(spark, data_dir).segments())


SEGMENT_REVENUE_SHARE_SQL = f"""
SELECT segment, row_number() OVER (ORDER BY cents DESC, segment)::INT AS rank_no,
       (cents * 0.01)::DECIMAL(18, 2) AS total_revenue,
       {rounded_division_sql("100 * cents", "sum(cents) OVER ()", "DECIMAL(5, 2)")} AS revenue_percentage
FROM (SELECT segment, (100 * sum(monetary))::HUGEINT AS cents
      FROM ({CUSTOMER_SEGMENTS_SQL}) GROUP BY segment)"""


def kpi_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten BI measures, overall and per segment."""
    return segment_reports.kpi_measures(DataFolder(spark, data_dir).segments())


KPI_MEASURES_SQL = f"""
SELECT coalesce(name, 'All') AS segment, count(*) AS total_customers,
       coalesce(sum(monetary), 0)::DECIMAL(18, 2) AS total_revenue,
       total_revenue::DOUBLE / nullif(sum(frequency), 0) AS avg_order_value,
       avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
       avg(monetary::DOUBLE) AS revenue_per_customer,
       count(*) FILTER (name = 'Champions') AS champions_count,
       avg((name = 'Champions')::INT) AS champions_share,
       count(*) FILTER (name = 'At Risk') AS at_risk_count,
       avg((name = 'At Risk')::INT) AS at_risk_share
FROM (SELECT * RENAME (segment AS name) FROM ({CUSTOMER_SEGMENTS_SQL})) GROUP BY ROLLUP (name)"""


def segment_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by segment and month so the trend can be filtered by segment."""
    orders = sales.materialize_orders(DataFolder(spark, data_dir).lines())
    return segment_sales.monthly_revenue(orders, rfm.segment_customers(orders))


SEGMENT_MONTHLY_REVENUE_SQL = f"""
SELECT coalesce(segment, 'Unsegmented') AS segment, strftime(invoice_date, '%Y-%m') AS year_month,
       sum(total_price)::DECIMAL(18, 2) AS revenue, count(DISTINCT invoice_no) AS order_count,
       count(DISTINCT customer_id) AS customer_count
FROM loaded_transactions LEFT JOIN ({CUSTOMER_SEGMENTS_SQL}) USING (customer_id)
WHERE invoice_date IS NOT NULL GROUP BY ALL"""


def segment_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by revenue for each segment."""
    data = DataFolder(spark, data_dir)
    return segment_sales.top_countries(data.sales(), data.segments())


SEGMENT_TOP_COUNTRIES_SQL = f"""
SELECT segment, row_number() OVER by_revenue::INT AS rank_no, country,
       sum(total_price)::DECIMAL(18, 2) AS revenue, count(DISTINCT customer_id) AS customer_count
FROM loaded_transactions JOIN ({CUSTOMER_SEGMENTS_SQL}) USING (customer_id)
WHERE country IS NOT NULL GROUP BY segment, country
WINDOW by_revenue AS (PARTITION BY segment ORDER BY sum(total_price) DESC, country)
QUALIFY rank_no <= 10"""


def product_segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down sales of the best-selling products by segment."""
    data = DataFolder(spark, data_dir)
    return segment_sales.top_product_buyers(data.lines(), data.segments())


PRODUCT_SEGMENT_PERFORMANCE_SQL = f"""
SELECT rank_no, coalesce(segment, 'Unsegmented') AS segment, best.stock_code, best.description,
       sum(quantity)::BIGINT AS total_quantity, sum(total_price)::DECIMAL(18, 2) AS total_revenue,
       count(DISTINCT customer_id) AS customer_count
FROM ({TOP_PRODUCTS_SQL}) AS best
JOIN loaded_transactions AS sold ON best.stock_code IS NOT DISTINCT FROM sold.stock_code
LEFT JOIN ({CUSTOMER_SEGMENTS_SQL}) USING (customer_id)
GROUP BY ALL"""
