"""Published outputs: the report batch, SQL scripts, the BI export and the star schema."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tillmark.errors import IncompleteOutputError
from tillmark.operators import cleaning, line_ids, sampling, star
from tillmark.plans import bi, reports, sql_script
from tillmark.queries import customers, revenue, segment_reports
from tillmark.queries.ingest import CLEAN_TRANSACTIONS_SQL
from tillmark.queries.inputs import DataFolder
from tillmark.queries.segmentation import CUSTOMER_SEGMENTS_SQL, RFM_VALUES_SQL
from tillmark.queries.sql_helpers import substitute_lines_source
from tillmark.session import run_concurrently
from tillmark.sources.warehouse import VALUES

EXAMPLE_SCRIPT = resources.files(__package__) / "weekly_review.sql"
REFRESH_SCRIPT = resources.files(__package__) / "refresh_values.sql"


def analysis_report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the twelve standard reports and return the status of each."""
    return reports.run_reports(
        DataFolder(spark, data_dir).segmented_warehouse(with_values=True)
    )


ANALYSIS_REPORT_BATCH_SQL = " UNION ALL ".join(
    f"""
SELECT {report_no} AS report_no, '{name}' AS report_name, 'ok' AS status, count(*) AS row_count
FROM ({sql})"""
    for report_no, (name, sql) in enumerate(
        [
            ("customer_summary", customers.CUSTOMER_SUMMARY_SQL),
            ("top_countries", revenue.TOP_COUNTRIES_SQL),
            ("monthly_revenue", revenue.MONTHLY_REVENUE_SQL),
            ("top_customers", customers.TOP_CUSTOMERS_SQL),
            ("top_products", revenue.TOP_PRODUCTS_SQL),
            ("segment_distribution", segment_reports.SEGMENT_DISTRIBUTION_SQL),
            ("segment_summary", segment_reports.SEGMENT_SUMMARY_SQL),
            ("segment_revenue_share", segment_reports.SEGMENT_REVENUE_SHARE_SQL),
            ("daily_revenue", revenue.DAILY_REVENUE_SQL),
            ("retention_cohorts", customers.RETENTION_COHORTS_SQL),
            ("weekday_revenue", revenue.WEEKDAY_REVENUE_SQL),
            ("returning_customers", customers.RETURNING_CUSTOMERS_SQL),
        ],
        start=1,
    )
)


def run_sql_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the example script against the warehouse tables and return each statement's status."""
    warehouse = DataFolder(spark, data_dir).segmented_warehouse(with_values=True)
    return sql_script.run_script(warehouse, EXAMPLE_SCRIPT.read_text(encoding="utf-8"))


def sql_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stale RFM values from newly loaded lines using a truncate-and-insert script."""
    data = DataFolder(spark, data_dir)
    warehouse = data.empty_warehouse()
    raw = data.raw()
    run_concurrently(
        spark,
        lambda: warehouse.lines.replace(
            line_ids.assign_line_ids(cleaning.clean(raw), raw.count()), laid_out=True
        ),
        lambda: warehouse.replace(VALUES, data.values()),
    )
    results = sql_script.run_script(
        warehouse, REFRESH_SCRIPT.read_text(encoding="utf-8")
    )
    if failure := results.filter("status = 'failed'").first():
        raise IncompleteOutputError(failure.error)
    return warehouse.read(VALUES)


SQL_TABLE_REFRESH_SQL = substitute_lines_source(RFM_VALUES_SQL, CLEAN_TRANSACTIONS_SQL)


def transactions_sample(
    spark: SparkSession, data_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Draw a reproducible random sample of 50,000 lines, small enough for a BI tool to import."""
    return sampling.exact_sample(
        DataFolder(spark, data_dir).lines(), "line_id", seed=seed
    )


def bi_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven CSV datasets that a BI report imports, and return their manifest."""
    return bi.export(DataFolder(spark, data_dir).segmented_warehouse())


BI_EXPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS dataset_name, count(*) > 0 AS is_written, count(*) AS row_count,
       sum({revenue_expr})::DECIMAL(18, 2) AS revenue_total
FROM ({sql})"""
    for name, revenue_expr, sql in [
        ("transactions", "NULL", "FROM loaded_transactions LIMIT 50000"),
        ("rfm_scores", "monetary", CUSTOMER_SEGMENTS_SQL),
        ("customer_segments", "NULL", CUSTOMER_SEGMENTS_SQL),
        ("monthly_revenue", "revenue", revenue.MONTHLY_REVENUE_SQL),
        ("country_revenue", "revenue", revenue.COUNTRY_REVENUE_SQL),
        ("segment_summary", "total_revenue", segment_reports.SEGMENT_SUMMARY_SQL),
        ("daily_revenue", "revenue", revenue.DAILY_REVENUE_SQL),
    ]
)


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema's date dimension over a contiguous date range."""
    return star.date_dimension(DataFolder(spark, data_dir).lines())


DATE_DIMENSION_SQL = """
SELECT day::DATE AS calendar_date, year(day)::INT AS calendar_year,
       month(day)::INT AS calendar_month, strftime(day, '%Y-%m') AS year_month,
       date_trunc('week', day)::DATE AS week_start, dayofweek(day)::INT + 1 AS day_index,
       dayname(day) AS day_name
FROM (SELECT unnest(generate_series(min(invoice_date)::DATE, max(invoice_date)::DATE,
                                    INTERVAL 1 DAY)) AS day
      FROM loaded_transactions)"""


def geography_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension, mapping each country with sales to its region."""
    data = DataFolder(spark, data_dir)
    return star.geography_dimension(data.lines(), data.regions())


GEOGRAPHY_DIMENSION_SQL = """
SELECT DISTINCT sold.country, region_name, listed.country IS NOT NULL AS is_listed
FROM loaded_transactions AS sold LEFT JOIN country_regions AS listed USING (country)
WHERE sold.country IS NOT NULL"""


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and return the fact table joined to its dimensions."""
    data = DataFolder(spark, data_dir)
    return bi.build_star_schema(data.segmented_warehouse(), data.regions())


STAR_SCHEMA_BUILD_SQL = f"""
SELECT line_id, invoice_no, stock_code, quantity, total_price, customer_id::VARCHAR AS customer_key,
       segment, invoice_date::DATE AS calendar_date, strftime(invoice_date, '%Y-%m') AS year_month,
       country, region_name
FROM loaded_transactions LEFT JOIN ({CUSTOMER_SEGMENTS_SQL}) USING (customer_id)
LEFT JOIN country_regions USING (country)"""
