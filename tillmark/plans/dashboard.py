"""Precompute the web dashboard's datasets so that it never has to load customers or lines."""

from pyspark.sql import DataFrame

from tillmark.operators import dashboard
from tillmark.operators.search import get_first_page
from tillmark.session import run_concurrently
from tillmark.sources.warehouse import LINES, SEGMENTS, Warehouse

WIDGETS = "dashboard/widgets"
SEGMENT_OPTIONS = "dashboard/segment_options"
FIRST_PAGE = "dashboard/customer_table"


def refresh(warehouse: Warehouse) -> DataFrame:
    """Write the widgets, segment filter options and first customer page; return the widgets."""
    lines = warehouse.read(LINES)
    segments = warehouse.read(SEGMENTS)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(WIDGETS, dashboard.build_widgets(lines, segments)),
        lambda: warehouse.replace(SEGMENT_OPTIONS, dashboard.segment_options(segments)),
        lambda: warehouse.replace(FIRST_PAGE, get_first_page(segments)),
    )
    return warehouse.read(WIDGETS)
