"""Deduplicate lines that were loaded more than once and rebuild the affected downstream tables."""

import logging

from pyspark.sql import DataFrame

from tillmark.operators import quality, rfm
from tillmark.operators.keys import require_unique
from tillmark.operators.scoring import score
from tillmark.plans.segmentation import publish_scores, publish_segments, store_values
from tillmark.session import run_concurrently
from tillmark.sources import catalog
from tillmark.sources.warehouse import LINES, SEGMENTS, Warehouse

log = logging.getLogger(__name__)

REMOVED = "reports/double_load_repair"


def remove_double_loads(warehouse: Warehouse) -> DataFrame:
    """Deduplicate lines that differ only by ID, keeping the first, and return per-customer changes.

    An audit report of the removed duplicates and previous segments is written first. A rerun after
    an interruption reuses that report, since the lines may already have been overwritten.
    """
    lines = warehouse.read(LINES)
    segments = warehouse.read(SEGMENTS)
    in_progress_marker = warehouse.note("repair_unfinished")

    def validate_and_audit(deduplicated_lines: DataFrame) -> None:
        require_unique(deduplicated_lines, "line_id", LINES)
        if not in_progress_marker.read_text():
            previous_segments = segments.selectExpr(
                "customer_id", "segment AS previous_segment"
            )
            changes = quality.summarize_removed_duplicates(lines, deduplicated_lines)
            warehouse.replace(
                REMOVED, changes.join(previous_segments, "customer_id", "left")
            )
            in_progress_marker.write_text(REMOVED)

    row_counts = lines.count(), warehouse.lines.amend(
        quality.deduplicate_lines(lines), validate_and_audit
    )
    log.info("%s held %d lines and now holds %d", LINES, *row_counts)
    catalog.refresh_table(warehouse, LINES)

    scores = score(store_values(warehouse))
    _, updated_segments = run_concurrently(
        warehouse.spark,
        lambda: publish_scores(warehouse, scores),
        lambda: publish_segments(warehouse, rfm.with_segment(scores)),
    )
    in_progress_marker.write_text("")
    audit_report = warehouse.read(REMOVED)
    return audit_report.join(
        updated_segments.select("customer_id", "segment"), "customer_id", "left"
    )
