"""Build and reconcile the three customer tables: RFM values, scores and segments."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillmark.errors import EmptyInputError
from tillmark.functions.literals import literal_frame
from tillmark.operators import rfm, sales, segment_reports
from tillmark.operators.keys import (
    count_duplicate_keys,
    fail_on_duplicates,
    require_unique,
)
from tillmark.operators.quality import compute_control_totals
from tillmark.operators.scoring import score
from tillmark.plans.coverage import HighWaterMark
from tillmark.plans.reporting import report
from tillmark.session import run_concurrently
from tillmark.sources import catalog
from tillmark.sources.warehouse import LINES, SCORES, SEGMENTS, VALUES, Warehouse


def store_values(warehouse: Warehouse) -> DataFrame:
    """Run a full refresh of the RFM values table from all stored lines."""
    high_water_mark = HighWaterMark(warehouse, VALUES)
    rfm_values = high_water_mark.replace(
        rfm.customer_values(sales.from_lines(warehouse.read(LINES)))
    )
    require_unique(rfm_values, "customer_id", VALUES)
    return rfm_values


def store_scores(warehouse: Warehouse) -> DataFrame:
    """Publish scores for the stored RFM values. Raise on empty input, keeping existing scores."""
    rfm_values = warehouse.read(VALUES)
    if rfm_values.isEmpty():
        raise EmptyInputError(f"{VALUES} is empty, so no scores were written")
    return publish_scores(warehouse, score(rfm_values))


def store_segments(warehouse: Warehouse) -> DataFrame:
    """Assign a segment to each scored customer and publish the result."""
    return publish_segments(warehouse, rfm.with_segment(warehouse.read(SCORES)))


def publish_scores(warehouse: Warehouse, scores: DataFrame) -> DataFrame:
    """Overwrite the scores table and its CSV export, and log the score distribution."""
    summarize = segment_reports.score_distribution
    return _publish(warehouse, SCORES, scores, "Customers per score", summarize)


def publish_segments(warehouse: Warehouse, segments: DataFrame) -> DataFrame:
    """Overwrite the segments table and its CSV export, and log the size of each segment."""

    def compute_segment_sizes(df: DataFrame) -> DataFrame:
        distribution = segment_reports.distribution(df)
        return distribution.select("rank_no", "segment", "customer_count", "percentage")

    return _publish(
        warehouse, SEGMENTS, segments, "Customers per segment", compute_segment_sizes
    )


def _publish(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    title: str,
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    warehouse.replace(name, df)
    catalog.refresh_table(warehouse, name)
    stored_df = warehouse.read(name)
    run_concurrently(
        warehouse.spark,
        lambda: require_unique(stored_df, "customer_id", name),
        lambda: warehouse.replace_csv(f"csv/{name}", stored_df),
        lambda: report(title, summarize(stored_df)),
    )
    return stored_df


def reconcile(tables: dict[str, DataFrame]) -> DataFrame:
    """Return each table's control totals and the customers and amount dropped at each step.

    Each table must derive from the previous one. Duplicate keys raise an error naming the table.
    """

    def check_duplicate_keys(name: str, df: DataFrame) -> int:
        key = "line_id" if "line_id" in df.columns else "customer_id"
        duplicate_count = count_duplicate_keys(df, key)
        fail_on_duplicates(duplicate_count, key, name)
        return duplicate_count

    spark = next(iter(tables.values())).sparkSession
    check_tasks = [
        partial(check_duplicate_keys, name, df) for name, df in tables.items()
    ]
    totals_tasks = [
        compute_control_totals(df, name).drop("last_day").first
        for name, df in tables.items()
    ]
    results = run_concurrently(spark, *check_tasks, *totals_tasks)
    rows = [
        totals.asDict() | {"duplicate_keys": duplicate_count}
        for duplicate_count, totals in zip(results, results[len(check_tasks) :])
    ]
    for previous_row, row in zip(rows, rows[1:]):
        row["customers_dropped"] = (
            previous_row["customer_count"] - row["customer_count"]
        )
        row["amount_dropped"] = previous_row["total_amount"] - row["total_amount"]
    schema = (
        "table_name STRING, row_count BIGINT, customer_count BIGINT, duplicate_keys BIGINT, "
        "total_amount DECIMAL(18, 2), customers_dropped BIGINT, amount_dropped DECIMAL(18, 2)"
    )
    return literal_frame(spark, rows, schema)
