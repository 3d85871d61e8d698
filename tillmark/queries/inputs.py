"""Input table readers and intermediate results shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from tillmark import schemas
from tillmark.operators import rfm, sales
from tillmark.operators.scoring import score
from tillmark.session import run_concurrently
from tillmark.sources.scratch import new_scratch_path
from tillmark.sources.tables import read_table
from tillmark.sources.warehouse import SEGMENTS, VALUES, Warehouse


class DataFolder:
    """A folder in which each table is a Parquet file or directory named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def deliveries(self) -> list[str]:
        """Return the candidate CSV export paths: a table of raw lines and a directory of files."""
        return [self.path("export_file_lines"), f"{self.data_dir}/export_files"]

    def raw(self) -> DataFrame:
        return read_table(self.spark, self.path("raw_transactions"), schemas.RAW_LINES)

    def lines(self) -> DataFrame:
        return read_table(
            self.spark, self.path("loaded_transactions"), schemas.STORED_LINES
        )

    def regions(self) -> DataFrame:
        return read_table(
            self.spark, self.path("country_regions"), schemas.COUNTRY_REGIONS
        )

    def search_requests(self) -> DataFrame:
        return read_table(
            self.spark, self.path("search_requests"), schemas.SEARCH_REQUESTS
        )

    def sales(self) -> DataFrame:
        return sales.from_lines(self.lines())

    def values(self) -> DataFrame:
        return rfm.customer_values(self.sales())

    def segments(self) -> DataFrame:
        return rfm.segment_customers(self.sales())

    def empty_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))

    def warehouse(self) -> Warehouse:
        """Create a scratch warehouse that reads this folder's loaded transactions in place."""
        history_path = self.path("loaded_transactions")
        return Warehouse(
            self.spark, new_scratch_path(self.spark, "warehouse"), history_path
        )

    def segmented_warehouse(self, *, with_values: bool = False) -> Warehouse:
        """Return a new `warehouse()` populated with segments and, optionally, RFM values."""
        warehouse = self.warehouse()
        rfm_values = self.values()
        tasks = [
            lambda: warehouse.replace(SEGMENTS, rfm.with_segment(score(rfm_values)))
        ]
        if with_values:
            tasks.append(lambda: warehouse.replace(VALUES, rfm_values))
        run_concurrently(self.spark, *tasks)
        return warehouse
