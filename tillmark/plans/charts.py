"""Build the datasets for the ten exploratory charts. Rendering is left to downstream tools."""

from pyspark.sql import DataFrame

from tillmark.functions.literals import literal_frame
from tillmark.operators import customers, distributions, revenue, segment_reports
from tillmark.operators.scoring import METRICS, SCORE_COLUMNS
from tillmark.plans.batches import DatasetBuilder, Snapshot, store_datasets
from tillmark.sources.warehouse import Warehouse

FOLDER = "charts"
CORRELATION_COLUMNS = (*SCORE_COLUMNS, "rfm_total", *METRICS)

CHARTS: dict[str, DatasetBuilder] = {
    "monthly_revenue": lambda snapshot: revenue.by_month(snapshot.orders()),
    "top_foreign_countries": lambda snapshot: revenue.top_foreign_countries(
        snapshot.orders()
    ),
    "rfm_histograms": lambda snapshot: distributions.histograms(
        snapshot.segments(), METRICS
    ),
    "segment_counts": lambda snapshot: segment_reports.sizes(snapshot.segments()),
    "segment_distribution": lambda snapshot: segment_reports.distribution(
        snapshot.segments()
    ),
    "recency_frequency_points": lambda snapshot: distributions.scatter_points(
        snapshot.segments()
    ),
    "monetary_box_stats": lambda snapshot: distributions.spend_boxplot_stats(
        snapshot.segments()
    ),
    "rfm_correlations": lambda snapshot: distributions.correlations(
        snapshot.segments(), CORRELATION_COLUMNS
    ),
    "top_spenders": lambda snapshot: customers.top_spenders(snapshot.segments()),
    "weekday_revenue": lambda snapshot: revenue.by_weekday(snapshot.orders()),
}

# These datasets are overlaid on another chart rather than plotted separately.
OVERLAYS: dict[str, DatasetBuilder] = {
    "rfm_density_curves": lambda snapshot: distributions.density_curves(
        snapshot.segments(), METRICS
    ),
}


def store_charts(warehouse: Warehouse) -> DataFrame:
    """Write every chart dataset and return the row counts, with null for failures."""
    counts = store_datasets(Snapshot.of_segmented(warehouse), FOLDER, OVERLAYS | CHARTS)
    rows = (
        {"chart_no": chart_no, "dataset_name": name, "row_count": counts[name]}
        for chart_no, name in enumerate(CHARTS, start=1)
    )
    schema = "chart_no INT, dataset_name STRING, row_count BIGINT"
    return literal_frame(warehouse.spark, rows, schema)
