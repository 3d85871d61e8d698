"""Incremental ingestion: merge a new delivery's lines, then refresh the downstream tables.

Each job tracks which loads it has processed, so jobs can be run, stopped and retried
independently. A job writes its report under the latest load number before replacing its table,
so a restart cannot lose or overwrite that report.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark import schemas
from tillmark.functions.literals import empty_frame
from tillmark.operators import (
    cleaning,
    increments,
    line_ids,
    revenue,
    rfm,
    sales,
    segment_reports,
)
from tillmark.operators.keys import require_unique
from tillmark.operators.scoring import score
from tillmark.plans.coverage import HighWaterMark
from tillmark.plans.segmentation import publish_scores, publish_segments, store_values
from tillmark.session import run_concurrently
from tillmark.sources import catalog
from tillmark.sources.scratch import stage, stage_with_metrics
from tillmark.sources.warehouse import LINES, SEGMENTS, VALUES, Warehouse

log = logging.getLogger(__name__)

DAILY_REVENUE = "daily_revenue"
MIGRATION = "reports/segment_migration"
RESTATEMENT = "reports/daily_revenue_restatement"
VALUE_CHANGES = "reports/value_changes"


def get_latest_report_name(warehouse: Warehouse, report: str) -> str:
    """Return the dataset name of the given report for the latest load."""
    return f"{report}/load_{warehouse.lines.last_load()}"


def process_delivery(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Merge a delivery, refresh the downstream tables and return the segment migration report."""
    merge(warehouse, raw)
    restate_daily_revenue(warehouse)
    return refresh_segments(warehouse)


def merge(warehouse: Warehouse, raw: DataFrame) -> int:
    """Clean a delivery, append the lines not already stored and return the inserted row count."""
    lines = warehouse.lines
    delivery, metrics = stage_with_metrics(cleaning.clean(raw), count=F.count("*"))
    # Duplicates always share a date, so other months are pruned from the read.
    new_lines = increments.find_new_lines(
        delivery, lines.read_days(increments.collect_distinct_dates(delivery))
    )
    inserted = lines.append(
        line_ids.assign_line_ids(new_lines, metrics["count"], after=lines.highest_id())
    )
    catalog.refresh_table(warehouse, LINES)
    log.info(
        "%d lines inserted; %s now holds %d", inserted, LINES, lines.read().count()
    )
    return inserted


def update_values(warehouse: Warehouse) -> DataFrame:
    """Upsert the customer values table and return it with each customer's `change_type`."""
    high_water_mark = HighWaterMark(warehouse, VALUES)
    last_applied_load = high_water_mark.last_load()
    if last_applied_load is None:
        return store_values(warehouse).withColumn("change_type", F.lit("inserted"))
    if high_water_mark.is_current():
        return warehouse.read(VALUES).withColumn("change_type", F.lit("kept"))
    lines = warehouse.read(LINES)
    new_lines = warehouse.lines.read_after(last_applied_load)
    changes = stage(
        increments.upsert_customer_values(warehouse.read(VALUES), lines, new_lines)
    )
    require_unique(changes, "customer_id", VALUES)
    warehouse.replace(
        get_latest_report_name(warehouse, VALUE_CHANGES),
        changes.filter("change_type != 'kept'"),
    )
    high_water_mark.replace(changes.drop("change_type"))
    return changes


def store_daily_revenue(warehouse: Warehouse) -> None:
    """Rebuild the daily revenue table from all stored lines."""
    high_water_mark = HighWaterMark(warehouse, DAILY_REVENUE)
    high_water_mark.replace(revenue.by_day(sales.from_lines(warehouse.read(LINES))))


def restate_daily_revenue(warehouse: Warehouse) -> DataFrame:
    """Recompute days with new or late-arriving lines and return their old and new figures."""
    high_water_mark = HighWaterMark(warehouse, DAILY_REVENUE)
    if high_water_mark.last_load() is None:
        store_daily_revenue(warehouse)
    stored = warehouse.read(DAILY_REVENUE)
    new_lines = warehouse.lines.read_after(high_water_mark.last_load())
    day_lines = warehouse.lines.read_days(
        [day for day in increments.collect_distinct_dates(new_lines) if day]
    )
    restated = increments.build_daily_restatement(stored, day_lines, new_lines)
    if not high_water_mark.is_current():
        restated = HighWaterMark(
            warehouse, get_latest_report_name(warehouse, RESTATEMENT)
        ).replace(restated)
        unchanged = stored.join(restated, "order_date", "left_anti")
        high_water_mark.replace(unchanged.unionByName(restated.select(*stored.columns)))
    return restated


def refresh_segments(warehouse: Warehouse) -> DataFrame:
    """Update customer values, scores and segments, and return the segment migration report."""
    empty_segments = empty_frame(warehouse.spark, schemas.CUSTOMER_SEGMENTS)
    old_segments = (
        warehouse.read(SEGMENTS) if warehouse.has(SEGMENTS) else empty_segments
    )
    scores = score(update_values(warehouse).drop("change_type"))
    new_segments = rfm.with_segment(scores)
    report_name = get_latest_report_name(warehouse, MIGRATION)
    completion_marker = warehouse.note("segments_refreshed")
    high_water_mark = HighWaterMark(warehouse, report_name)
    if not high_water_mark.is_current():
        migration = high_water_mark.replace(
            segment_reports.migration(old_segments, new_segments)
        )
    elif completion_marker.read_text() != warehouse.lines.version():
        # Reuse the interrupted run's report, since that run may have already replaced the segments.
        migration = warehouse.read(report_name)
    else:
        migration = stage(segment_reports.migration(old_segments, new_segments))
    run_concurrently(
        warehouse.spark,
        lambda: publish_scores(warehouse, scores),
        lambda: publish_segments(warehouse, new_segments),
    )
    completion_marker.write_text(warehouse.lines.version())
    return migration
