"""The four streaming jobs. On restart, each resumes from its checkpoint in the warehouse."""

import os
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillmark import schemas
from tillmark.functions.dates import year_month
from tillmark.functions.money import from_cents
from tillmark.operators.joins import prefilter_by_keys
from tillmark.operators.rfm import values_as_of
from tillmark.operators.segment_sales import with_buyer_segment
from tillmark.session import create_isolated_session
from tillmark.sources.warehouse import SEGMENTS, Warehouse
from tillmark.streaming import arrivals
from tillmark.streaming.sinks import AppendOnlyTable, RunningTotalsTable

# Streaming state grows too large for the heap, so use RocksDB unless the session overrides it.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for jobs that stream raw rows from an input directory into a warehouse table."""

    name: ClassVar[str]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.folder = f"streams/{self.name}"

    def start(
        self,
        input_dir: str | os.PathLike,
        interval: str | None = None,
        bytes_per_batch: int = arrivals.BYTES_PER_BATCH,
    ) -> StreamingQuery:
        """Start the streaming query, polling for new files every `interval` (e.g. `1 minute`).

        Without an interval, process the currently available files and then stop.
        """
        spark = self.warehouse.spark
        session = create_isolated_session(spark, STATE_DEFAULTS | spark.conf.getAll)
        raw_df = arrivals.read_raw_stream(session, input_dir, bytes_per_batch)
        checkpoint = self.warehouse.location(f"{self.folder}/checkpoint")
        return (
            self._select(raw_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint.uri)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self._write)
            .start()
        )

    def catch_up(
        self,
        input_dir: str | os.PathLike,
        bytes_per_batch: int = arrivals.BYTES_PER_BATCH,
    ) -> DataFrame:
        """Process all currently available files and return the output table."""
        self.start(input_dir, bytes_per_batch=bytes_per_batch).awaitTermination()
        return self.read()

    def publish(self) -> None:
        """Write a snapshot of the output table to the dataset `streams/<name>/current`."""
        self.warehouse.replace(f"{self.folder}/current", self.read())

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output table as of the latest completed micro-batch."""

    @abstractmethod
    def _select(self, raw_df: DataFrame) -> DataFrame:
        """Transform the raw stream into a stream of incremental updates."""

    @abstractmethod
    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""


class CleanIngestJob(StreamJob):
    """Appends valid, deduplicated line items."""

    name = "clean_transactions"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._table = AppendOnlyTable(
            warehouse, f"{self.folder}/lines", schemas.CLEAN_LINES
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _select(self, raw_df: DataFrame) -> DataFrame:
        return arrivals.rows_and_new_digests(raw_df)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.write(arrivals.new_lines(batch_df), batch_id)


class _SalesAggregationJob(StreamJob):
    """Aggregates revenue in cents, line count, latest date and an exact distinct count by `keys`.

    Small tables, whose size is bounded by the date range, are also published after every batch.
    """

    keys: ClassVar[dict[str, str]]
    distinct: ClassVar[tuple[str, ...]]
    is_small: ClassVar[bool] = True

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        keys_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in self.keys.items()
        )
        schema = StructType.fromDDL(
            f"{keys_ddl}, cents BIGINT, line_count BIGINT, first_count BIGINT, last_day DATE"
        )
        self._totals = RunningTotalsTable(
            warehouse,
            f"{self.folder}/totals",
            schema,
            lambda df: _aggregate_sales(df, *self.keys),
        )

    def read(self) -> DataFrame:
        return self._present(self._totals.read())

    def _select(self, raw_df: DataFrame) -> DataFrame:
        return arrivals.build_sales_increments(raw_df, self.distinct)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.write(
            batch_df.drop(*set(self.distinct) - set(self.keys)), batch_id
        )
        if self.is_small:
            self.publish()

    @abstractmethod
    def _present(self, totals_df: DataFrame) -> DataFrame:
        """Build the output table from the running totals."""


def _aggregate_sales(sales_df: DataFrame, *keys: str) -> DataFrame:
    sums = (
        F.sum(column).alias(column) for column in ("cents", "line_count", "first_count")
    )
    return sales_df.groupBy(*keys).agg(*sums, F.max("last_day").alias("last_day"))


class CustomerRfmJob(_SalesAggregationJob):
    """Maintains recency, frequency and monetary (RFM) values for each customer.

    Each batch writes totals only for the customers it contains; recency is computed at read time.
    """

    name = "rfm_values"
    is_small = False
    keys = {"customer_id": "BIGINT"}
    distinct = ("customer_id", "invoice_no")

    def _present(self, totals_df: DataFrame) -> DataFrame:
        customers_df = totals_df.select(
            "customer_id",
            F.col("first_count").alias("frequency"),
            from_cents("cents").alias("monetary"),
            F.col("last_day").alias("last_purchase_date"),
        )
        return values_as_of(customers_df, totals_df.agg(F.max("last_day")).scalar())


class DailyRevenueJob(_SalesAggregationJob):
    """Maintains daily revenue, line counts and order counts, with no cutoff for late data."""

    name = "daily_revenue"
    keys = {"order_date": "DATE"}
    distinct = ("order_date", "invoice_no")

    def _present(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.filter("order_date IS NOT NULL").select(
            "order_date",
            from_cents("cents").alias("revenue"),
            "line_count",
            F.col("first_count").alias("order_count"),
        )


class SegmentRevenueJob(_SalesAggregationJob):
    """Maintains monthly sales by customer segment, using segments as of the stream's first run."""

    name = "segment_revenue"
    keys = {"order_month": "DATE", "segment": "STRING"}
    distinct = ("order_month", "customer_id")

    def _present(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.filter("order_month IS NOT NULL").select(
            year_month("order_month").alias("year_month"),
            "segment",
            from_cents("cents").alias("revenue"),
            "line_count",
            F.col("first_count").alias("customer_count"),
        )

    def _select(self, raw_df: DataFrame) -> DataFrame:
        # Snapshot the segments so that a refresh cannot reassign customers mid-stream.
        if not self.warehouse.has(self._pinned_segments):
            segments_df = self.warehouse.read(SEGMENTS).select("customer_id", "segment")
            self.warehouse.replace(self._pinned_segments, segments_df)
        return super()._select(raw_df)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        buyer_sales_df = _aggregate_sales(batch_df, *self.distinct).persist()
        try:
            all_segments_df = self.warehouse.read(self._pinned_segments)
            segments_df = prefilter_by_keys(
                all_segments_df, buyer_sales_df.select("customer_id")
            )
            super()._write(with_buyer_segment(buyer_sales_df, segments_df), batch_id)
        finally:
            buyer_sales_df.unpersist()

    @property
    def _pinned_segments(self) -> str:
        return f"{self.folder}/{SEGMENTS}"


STREAM_JOBS = {
    job.name: job
    for job in (CleanIngestJob, CustomerRfmJob, DailyRevenueJob, SegmentRevenueJob)
}
