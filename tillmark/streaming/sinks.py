"""Idempotent streaming sinks: replaying a micro-batch after a restart gives the same result."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillmark.errors import MissingInputError
from tillmark.functions.literals import empty_frame
from tillmark.sources.locations import Location
from tillmark.sources.versions import read_version_label
from tillmark.sources.warehouse import Warehouse

BATCHES_PER_COMPACTION = 64


class AppendOnlyTable:
    """An append-only table partitioned by batch ID. Replaying a batch overwrites its partition."""

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType):
        self._spark = warehouse.spark
        self._folder = warehouse.location(name)
        self._schema = schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to its partition."""
        rows.write.parquet(
            (self._folder / f"batch_id={batch_id}").uri, mode="overwrite"
        )

    def read(self) -> DataFrame:
        """Return the rows from all micro-batches."""
        if not self._folder.exists():
            return empty_frame(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .parquet(self._folder.uri)
            .drop("batch_id")
        )


class RunningTotalsTable:
    """A merge-on-read table of running totals.

    Each batch writes only its own partial aggregates, which are merged with the latest compacted
    totals at read time. Replaying a batch writes a new version of it. Files are immutable, so
    later batches do not affect concurrent readers.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
    ):
        """`combine` must aggregate both increments and existing totals to one row per key."""
        self._warehouse = warehouse
        self._name = name
        self._schema = schema
        self._combine = combine
        self._compacted = f"{name}/compacted"

    def write(self, increments_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's totals, compacting every `BATCHES_PER_COMPACTION` batches."""
        self._warehouse.replace(self._batch(batch_id), self._combine(increments_df))
        start, end = self._open_batches()
        if end <= batch_id:
            raise MissingInputError(f"{self._name} lacks the totals of batch {end}")
        if end - start >= BATCHES_PER_COMPACTION:
            self._warehouse.replace(self._compacted, self.read(), label=str(end))

    def read(self) -> DataFrame:
        """Return the totals as of the latest completed micro-batch."""
        compacted_dir = self._warehouse.current_folder(self._compacted)
        start, end = self._open_batches(compacted_dir)
        batch_dirs = [
            self._warehouse.current_folder(self._batch(n)) for n in range(start, end)
        ]
        paths = [
            location.uri for location in ([compacted_dir] if start else []) + batch_dirs
        ]
        if not paths:
            return empty_frame(self._warehouse.spark, self._schema)
        partial_totals_df = self._warehouse.spark.read.schema(self._schema).parquet(
            *paths
        )
        return self._combine(partial_totals_df) if len(paths) > 1 else partial_totals_df

    def _open_batches(self, compacted_dir: Location | None = None) -> tuple[int, int]:
        """Return the uncompacted batch ID range [start, end), where end is the first missing ID."""
        compacted_dir = compacted_dir or self._warehouse.current_folder(self._compacted)
        start = int(read_version_label(compacted_dir) or 0)
        return start, next(
            n for n in count(start) if not self._warehouse.has(self._batch(n))
        )

    def _batch(self, batch_id: int) -> str:
        return f"{self._name}/batch_{batch_id}"
