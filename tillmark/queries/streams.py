"""Streaming queries over raw transactions. Each returns its table once all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.queries.ingest import CLEAN_TRANSACTIONS_SQL
from tillmark.queries.inputs import DataFolder
from tillmark.queries.segmentation import CUSTOMER_SEGMENTS_SQL, RFM_VALUES_SQL
from tillmark.queries.sql_helpers import substitute_lines_source
from tillmark.streaming import jobs


def stream_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate incoming rows and append the valid lines."""
    data = DataFolder(spark, data_dir)
    return jobs.CleanIngestJob(data.empty_warehouse()).catch_up(
        data.path("raw_transactions")
    )


STREAM_CLEAN_INGEST_SQL = CLEAN_TRANSACTIONS_SQL


def stream_rfm_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each customer's RFM values as rows arrive."""
    data = DataFolder(spark, data_dir)
    return jobs.CustomerRfmJob(data.empty_warehouse()).catch_up(
        data.path("raw_transactions")
    )


STREAM_RFM_VALUES_SQL = substitute_lines_source(RFM_VALUES_SQL, CLEAN_TRANSACTIONS_SQL)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily revenue and order counts from the stream, including late-arriving rows."""
    data = DataFolder(spark, data_dir)
    return jobs.DailyRevenueJob(data.empty_warehouse()).catch_up(
        data.path("raw_transactions")
    )


STREAM_DAILY_REVENUE_SQL = f"""
SELECT invoice_date::DATE AS order_date, sum(total_price)::DECIMAL(18, 2) AS revenue,
       count(*) AS line_count, count(DISTINCT invoice_no) AS order_count
FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE invoice_date IS NOT NULL GROUP BY ALL"""


def stream_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming sales by published segment to track customer reactivation."""
    data = DataFolder(spark, data_dir)
    return jobs.SegmentRevenueJob(data.segmented_warehouse()).catch_up(
        data.path("raw_transactions")
    )


STREAM_SEGMENT_REVENUE_SQL = f"""
SELECT strftime(invoice_date, '%Y-%m') AS year_month, coalesce(segment, 'Unsegmented') AS segment,
       sum(total_price)::DECIMAL(18, 2) AS revenue, count(*) AS line_count,
       count(DISTINCT customer_id) AS customer_count
FROM ({CLEAN_TRANSACTIONS_SQL}) LEFT JOIN ({CUSTOMER_SEGMENTS_SQL}) USING (customer_id)
WHERE invoice_date IS NOT NULL GROUP BY ALL"""
