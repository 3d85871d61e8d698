"""Read, clean and load source files into the lines table."""

import logging
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillmark import schemas
from tillmark.operators import cleaning, line_ids
from tillmark.operators.quality import compute_control_totals
from tillmark.plans.segmentation import store_values
from tillmark.session import run_concurrently
from tillmark.sources import catalog, export_files
from tillmark.sources.warehouse import LINES, VALUES, Warehouse

log = logging.getLogger(__name__)

RAW = "raw_transactions"
CLEANED = "csv/cleaned_transactions"
MALFORMED = "quarantine/malformed_lines"
REJECTED = "quarantine/rejected_transactions"

_CLEANED_COUNT = "cleaned_line_count"


def read_delivery(
    warehouse: Warehouse, candidate_paths: Iterable[str | os.PathLike]
) -> DataFrame:
    """Read records from the first existing path and quarantine malformed lines."""
    delivery = export_files.open_export_source(warehouse.spark, candidate_paths)
    malformed_count = warehouse.replace(MALFORMED, delivery.malformed_lines())
    log.info(
        "%d malformed lines set aside in %s",
        malformed_count,
        warehouse.current_folder(MALFORMED),
    )
    return delivery.records()


def store_cleaned(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Clean raw rows, write them as CSV and return a DataFrame over the written files."""
    cleaned = cleaning.clean(raw)
    cleaned_count, (raw_count, with_customer_count) = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_csv(CLEANED, cleaned),
        raw.selectExpr("count(*)", "count(customer_id)").first,
    )
    warehouse.note(_CLEANED_COUNT).write_text(str(cleaned_count))
    log.info(
        "%d rows read, %d removed, %d of them without a customer; columns: %s",
        raw_count,
        raw_count - cleaned_count,
        raw_count - with_customer_count,
        ", ".join(f"{name} {dtype}" for name, dtype in cleaned.dtypes),
    )
    return warehouse.read_csv(CLEANED, schemas.CLEAN_LINES)


def store_rejected(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Quarantine the rows rejected by cleaning, with their rejection reason, for review."""
    warehouse.replace(REJECTED, cleaning.get_rejected_rows(raw))
    return warehouse.read(REJECTED)


def load(warehouse: Warehouse, discard_deliveries: bool = False) -> DataFrame:
    """Overwrite the lines from the cleaned CSVs, compute customer values and return control totals.

    Deliveries merged since the last full load are dropped only if `discard_deliveries` is set.
    Otherwise, identical cleaned input leaves the table unchanged and different input is rejected.
    """
    cleaned = warehouse.read_csv(CLEANED, schemas.CLEAN_LINES)
    lines = warehouse.lines
    if lines.has_later_work() and not discard_deliveries and lines.began_with(cleaned):
        log.info("these lines are loaded already; the deliveries merged since are kept")
    else:
        cleaned_count = int(
            warehouse.note(_CLEANED_COUNT).read_text() or cleaned.count()
        )
        lines_with_ids = line_ids.assign_line_ids(cleaned, cleaned_count)
        loaded_count = lines.replace(
            lines_with_ids, discard_deliveries=discard_deliveries, laid_out=True
        )
        log.info("%d lines loaded", loaded_count)
    values = store_values(warehouse)
    catalog.create_database(warehouse)
    return compute_control_totals(warehouse.read(LINES), LINES).union(
        compute_control_totals(values, VALUES)
    )
