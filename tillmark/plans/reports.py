"""The twelve standard reports."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tillmark.errors import ConfigurationError
from tillmark.functions.literals import literal_frame
from tillmark.operators import customers, revenue, segment_reports
from tillmark.plans.batches import DatasetBuilder, Snapshot, store_datasets
from tillmark.sources.warehouse import Warehouse

FOLDER = "reports"

REPORTS: dict[str, DatasetBuilder] = {
    "customer_summary": lambda snapshot: customers.summary(snapshot.values()),
    "top_countries": lambda snapshot: revenue.top_countries(snapshot.orders()),
    "monthly_revenue": lambda snapshot: revenue.by_month(snapshot.orders()),
    "top_customers": lambda snapshot: customers.top_customers(snapshot.orders()),
    "top_products": lambda snapshot: revenue.top_products(snapshot.lines()),
    "segment_distribution": lambda snapshot: segment_reports.distribution(
        snapshot.segments()
    ),
    "segment_summary": lambda snapshot: segment_reports.summary(
        snapshot.segments(), rounded=True
    ),
    "segment_revenue_share": lambda snapshot: segment_reports.revenue_share(
        snapshot.segments()
    ),
    "daily_revenue": lambda snapshot: revenue.by_day(snapshot.orders()),
    "retention_cohorts": lambda snapshot: customers.retention_cohorts(
        snapshot.orders()
    ),
    "weekday_revenue": lambda snapshot: revenue.by_weekday(snapshot.orders()),
    "returning_customers": lambda snapshot: customers.count_returning_customers(
        snapshot.orders()
    ),
}


def run_reports(warehouse: Warehouse, names: Collection[str] = ()) -> DataFrame:
    """Write the named reports (default: all), continuing on failure, and return their statuses."""
    if unknown_names := sorted(set(names) - set(REPORTS)):
        raise ConfigurationError(
            f"no report {', '.join(unknown_names)}; there are {', '.join(REPORTS)}"
        )
    selected_reports = {
        name: builder for name, builder in REPORTS.items() if not names or name in names
    }
    rows = (
        {
            "report_no": list(REPORTS).index(name) + 1,
            "report_name": name,
            "status": "failed" if row_count is None else "ok",
            "row_count": row_count,
        }
        for name, row_count in store_datasets(
            Snapshot(warehouse), FOLDER, selected_reports
        ).items()
    )
    schema = "report_no INT, report_name STRING, status STRING, row_count BIGINT"
    return literal_frame(warehouse.spark, rows, schema)
