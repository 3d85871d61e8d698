"""Revenue aggregations by time period, geography and product."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import revenue
from tillmark.queries.inputs import DataFolder


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and order counts by day."""
    return revenue.by_day(DataFolder(spark, data_dir).sales())


DAILY_REVENUE_SQL = """
SELECT invoice_date::DATE AS order_date, sum(total_price)::DECIMAL(18, 2) AS revenue,
       count(DISTINCT invoice_no) AS order_count
FROM loaded_transactions WHERE invoice_date IS NOT NULL GROUP BY ALL"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, order counts and customer counts by calendar month."""
    return revenue.by_month(DataFolder(spark, data_dir).sales())


MONTHLY_REVENUE_SQL = """
SELECT strftime(invoice_date, '%Y-%m') AS year_month, year(invoice_date)::INT AS order_year,
       month(invoice_date)::INT AS order_month, sum(total_price)::DECIMAL(18, 2) AS revenue,
       count(DISTINCT invoice_no) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM loaded_transactions WHERE invoice_date IS NOT NULL GROUP BY ALL"""


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, line counts and order counts for all seven days of the week."""
    return revenue.by_weekday(DataFolder(spark, data_dir).sales())


WEEKDAY_REVENUE_SQL = """
WITH week AS (SELECT DATE '2000-01-01' + i::INT AS day FROM range(7) AS numbers(i))
SELECT dayofweek(day)::INT + 1 AS day_index, dayname(day) AS day_name,
       coalesce(sum(total_price), 0)::DECIMAL(18, 2) AS revenue, count(line_id) AS line_count,
       count(DISTINCT invoice_no) AS order_count
FROM week LEFT JOIN loaded_transactions ON dayofweek(invoice_date) = dayofweek(day) GROUP BY ALL"""


def revenue_trend_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue at day, week and month grain in one dataset for drilling up and down."""
    return revenue.trend(DataFolder(spark, data_dir).sales())


REVENUE_TREND_DRILL_SQL = """
SELECT grain, date_trunc(grain, invoice_date)::DATE AS period_start,
       sum(total_price)::DECIMAL(18, 2) AS revenue, count(*) AS line_count
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM loaded_transactions)
WHERE invoice_date IS NOT NULL GROUP BY ALL"""


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, order counts, customer counts and average order value by country."""
    return revenue.by_country(DataFolder(spark, data_dir).sales())


COUNTRY_REVENUE_SQL = """
SELECT country, sum(total_price)::DECIMAL(18, 2) AS revenue,
       count(DISTINCT invoice_no) AS order_count, count(DISTINCT customer_id) AS customer_count,
       revenue::DOUBLE / nullif(order_count, 0) AS avg_order_value
FROM loaded_transactions WHERE country IS NOT NULL GROUP BY country"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by revenue."""
    return revenue.top_countries(DataFolder(spark, data_dir).sales())


TOP_COUNTRIES_SQL = """
SELECT row_number() OVER (ORDER BY sum(total_price) DESC, country NULLS LAST)::INT AS rank_no,
       country, sum(total_price)::DECIMAL(18, 2) AS total_revenue
FROM loaded_transactions GROUP BY country QUALIFY rank_no <= 15"""


def top_foreign_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by revenue, excluding the domestic market."""
    return revenue.top_foreign_countries(DataFolder(spark, data_dir).sales())


TOP_FOREIGN_COUNTRIES_SQL = """
SELECT row_number() OVER (ORDER BY sum(total_price) DESC, country)::INT AS rank_no, country,
       sum(total_price)::DECIMAL(18, 2) AS revenue
FROM loaded_transactions WHERE country != 'United Kingdom'
GROUP BY country QUALIFY rank_no <= 10"""


def geo_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and customer counts by country, region and grand total for the map."""
    data = DataFolder(spark, data_dir)
    return revenue.by_geography(data.sales(), data.regions())


GEO_REVENUE_ROLLUP_SQL = """
SELECT ['country', 'region', 'total'][1 + grouping(region_name) + grouping(country)] AS grain,
       region_name, country, coalesce(sum(total_price), 0)::DECIMAL(18, 2) AS revenue,
       count(DISTINCT customer_id) AS customer_count
FROM (FROM loaded_transactions LEFT JOIN country_regions USING (country))
GROUP BY ROLLUP (region_name, country)"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by units sold, with their revenue."""
    return revenue.top_products(DataFolder(spark, data_dir).lines())


TOP_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY sum(quantity) DESC, stock_code NULLS LAST)::INT AS rank_no,
       stock_code, max(description) AS description, sum(quantity)::BIGINT AS total_quantity,
       sum(total_price)::DECIMAL(18, 2) AS total_revenue
FROM loaded_transactions GROUP BY stock_code QUALIFY rank_no <= 20"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and orders by month and country, with all subtotals."""
    return revenue.approximate_reach(DataFolder(spark, data_dir).sales())


# Exact baseline for validating the approximate counts.
EXACT_DISTINCT_COUNTS_SQL = """
SELECT ['month_country', 'month', 'country', 'total'][1 + grouping(year_month, country)] AS grain,
       year_month, country, sum(total_price), count(DISTINCT customer_id),
       count(DISTINCT invoice_no)
FROM (SELECT *, strftime(invoice_date, '%Y-%m') AS year_month FROM loaded_transactions)
WHERE year_month IS NOT NULL AND country IS NOT NULL
GROUP BY CUBE (year_month, country) HAVING count(*) > 0"""
