"""Export data for BI tools as seven CSV datasets or as a star schema."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.literals import literal_frame
from tillmark.operators import revenue, segment_reports, star
from tillmark.operators.keys import require_unique
from tillmark.operators.sampling import exact_sample
from tillmark.plans.batches import DatasetBuilder, Snapshot
from tillmark.session import run_concurrently
from tillmark.sources.scratch import stage
from tillmark.sources.warehouse import LINES, SEGMENTS, Warehouse

EXPORT_FOLDER = "bi_export"
STAR_FOLDER = "star"

EXPORTS: dict[str, DatasetBuilder] = {
    "transactions": lambda snapshot: exact_sample(snapshot.lines(), "line_id"),
    "rfm_scores": lambda snapshot: snapshot.segments(),
    "customer_segments": lambda snapshot: snapshot.segments().select(
        "customer_id", "segment"
    ),
    "monthly_revenue": lambda snapshot: revenue.by_month(snapshot.orders()),
    "country_revenue": lambda snapshot: revenue.by_country(snapshot.orders()),
    "segment_summary": lambda snapshot: segment_reports.summary(snapshot.segments()),
    "daily_revenue": lambda snapshot: revenue.by_day(snapshot.orders()),
}

# All other datasets are staged before the emptiness check so they are computed only once.
_STORED_ALREADY = ("rfm_scores", "customer_segments")
_REVENUE_COLUMNS = ("monetary", "revenue", "total_revenue")


def export(warehouse: Warehouse) -> DataFrame:
    """Write one CSV folder per dataset and return a manifest of the exported data."""
    snapshot = Snapshot.of_segmented(warehouse)
    rows = run_concurrently(
        warehouse.spark, *(partial(_export_dataset, snapshot, name) for name in EXPORTS)
    )
    schema = "dataset_name STRING, is_written BOOLEAN, row_count BIGINT, revenue_total DECIMAL(18, 2)"
    return literal_frame(warehouse.spark, rows, schema)


def _export_dataset(snapshot: Snapshot, name: str) -> dict:
    warehouse = snapshot.warehouse
    folder = f"{EXPORT_FOLDER}/{name}"
    dataset = EXPORTS[name](snapshot)
    if name not in _STORED_ALREADY:
        dataset = stage(dataset)
    is_written = not dataset.isEmpty()
    # Skip empty datasets unless stale rows from a previous export must be overwritten.
    if is_written or warehouse.has(folder):
        warehouse.replace_csv(folder, dataset)
    entry = {"dataset_name": name, "is_written": is_written, "row_count": 0}
    if not is_written:
        return entry
    totals = (
        F.sum(c).alias("revenue_total")
        for c in _REVENUE_COLUMNS
        if c in dataset.columns
    )
    exported = warehouse.read_csv(folder, dataset.schema)
    return (
        entry | exported.agg(F.count("*").alias("row_count"), *totals).first().asDict()
    )


def build_star_schema(warehouse: Warehouse, regions: DataFrame) -> DataFrame:
    """Write the fact table and its three dimensions, and return the denormalized facts."""
    lines = warehouse.read(LINES)
    segments = warehouse.read(SEGMENTS)

    def write_table(
        name: str, df: DataFrame, unique_key: str | None = None
    ) -> DataFrame:
        warehouse.replace(f"{STAR_FOLDER}/{name}", df)
        stored = warehouse.read(f"{STAR_FOLDER}/{name}")
        if unique_key:
            require_unique(stored, unique_key, name)
        return stored

    tables = run_concurrently(
        warehouse.spark,
        lambda: write_table("facts", star.facts(lines)),
        lambda: write_table(SEGMENTS, segments, "customer_id"),
        lambda: write_table(
            "date_dimension", star.date_dimension(lines), "calendar_date"
        ),
        lambda: write_table(
            "geography_dimension", star.geography_dimension(lines, regions), "country"
        ),
    )
    return star.join_dimensions(*tables)
