"""The warehouse's invoice line table.

Data is partitioned as `load_no=N/order_month=M` and sorted by customer within each month, so date
filters prune partitions and customer filters skip row groups. Loads are immutable and become
visible only once their commit marker (`_receipt_N`) exists. A partial load is ignored by readers
and overwritten by the next one. A full reload creates a new version of the table.
"""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructType

from tillmark import schemas
from tillmark.errors import ConfigurationError, MissingInputError
from tillmark.functions.dates import timestamp_in_dates, date_in, month_start
from tillmark.operators.sizing import estimate_task_count
from tillmark.sources.locations import Location
from tillmark.sources.tables import read_table
from tillmark.sources.versions import VersionStore, read_version_label

PARTITIONS = StructType().add("load_no", IntegerType()).add("order_month", DateType())
SCHEMA = StructType([*schemas.STORED_LINES, *PARTITIONS])


class LineTable:
    """Invoice lines stored as an initial load (load 0) plus one load per merged delivery.

    `history` points to an existing line table to use in place as a read-only load 0.
    """

    def __init__(self, folder: Location, history: Location | None = None):
        self.history = history
        self._versions = VersionStore(folder)
        self._spark = folder.spark

    @property
    def folder(self) -> Location:
        """The folder containing the current version's loads."""
        return self._versions.current()

    def exists(self) -> bool:
        return self.history.exists() if self.history else self._versions.exists()

    def last_load(self) -> int:
        """Return the number of the latest committed load."""
        latest = len(self.folder.matching("_receipt_[1-9]*"))
        return (
            latest - 1 if latest and not self._receipt(latest).read_text() else latest
        )

    def origin(self) -> str:
        """Return a token that identifies load 0 and changes when the table is replaced."""
        self._require()
        initial_load = self.history or self._receipt(0)
        return f"{initial_load.absolute()}@{initial_load.modified_at()}"

    def version(self) -> str:
        """Return a token that changes whenever the table's data changes."""
        return f"{self.origin()}+{self.last_load()}"

    def read(self) -> DataFrame:
        """Read all committed lines."""
        return self._read_partitioned().drop(*PARTITIONS.names)

    def read_after(self, load_no: int) -> DataFrame:
        """Read the lines added by loads after `load_no`."""
        return (
            self._read_partitioned()
            .filter(f"load_no > {load_no}")
            .drop(*PARTITIONS.names)
        )

    def read_days(self, days: Collection[date | None]) -> DataFrame:
        """Read the lines for the given dates. None matches a null `invoice_date`."""
        months = {day and day.replace(day=1) for day in days}
        return (
            self._read_partitioned()
            .filter(date_in("order_month", months))
            .filter(timestamp_in_dates("invoice_date", days))
            .drop(*PARTITIONS.names)
        )

    def highest_id(self) -> int:
        """Return the `line_id` high-water mark, an upper bound on all stored ids."""
        if recorded_id := self._receipt(self.last_load()).read_text():
            return int(recorded_id)
        return self.read().agg(F.max("line_id")).first()[0] or 0

    def has_later_work(self) -> bool:
        """Return whether deliveries were merged or lines amended since the initial load."""
        return bool(self.last_load() or read_version_label(self.folder))

    def began_with(self, lines: DataFrame) -> bool:
        """Return whether `lines` matches the initial load, using an order-independent checksum."""
        return self._first_checksum() == _compute_checksum(lines)

    def replace(
        self,
        lines: DataFrame,
        *,
        discard_deliveries: bool = False,
        laid_out: bool = False,
    ) -> int:
        """Replace the table's contents with `lines` and return the row count.

        Fails if merged deliveries or amendments would be lost, unless `discard_deliveries` is set.
        Set `laid_out` to skip the shuffle when `lines` is already partitioned for writing, such
        as the output of `line_ids.assign_line_ids`.
        """
        if self.has_later_work() and not (discard_deliveries or self.history):
            raise ConfigurationError(
                "loading other lines would lose the deliveries and repairs since the last load; "
                "merge the new files instead, or pass --discard-deliveries"
            )
        return self._start_version(
            _with_order_month(lines) if laid_out else _partition_by_range(lines)
        )

    def amend(
        self, lines: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> int:
        """Replace all loads with corrected, pre-partitioned `lines` and return the row count.

        `validate` receives the written lines before the commit. If it raises, the previous
        version stays current.
        """
        return self._start_version(
            _with_order_month(lines), self._first_checksum(), validate
        )

    def append(self, lines: DataFrame) -> int:
        """Append `lines` as a new load and return the row count. Ids must exceed `highest_id`."""
        load_no = self.last_load() + 1
        folder = self.folder / f"load_no={load_no}"
        row_count, max_id = _write(_with_order_month(lines), folder, ["order_month"])
        if row_count:
            self._receipt(load_no).write_text(str(max_id))
        return row_count

    def _start_version(
        self,
        lines: DataFrame,
        label: str = "",
        validate: Callable[[DataFrame], None] | None = None,
    ) -> int:
        if self.history:
            raise ConfigurationError(f"the lines in {self.history} are read-only")
        initial_load = lines.withColumn("load_no", F.lit(0))
        with self._versions.writing(label) as folder:
            row_count, max_id = _write(initial_load, folder, PARTITIONS.names)
            if validate:
                validate(
                    self._spark.read.schema(SCHEMA)
                    .parquet(folder.uri)
                    .drop(*PARTITIONS.names)
                )
            (folder / "_receipt_0").write_text(str(max_id or 0))
        return row_count

    def _first_checksum(self) -> str:
        """Return the original checksum of load 0. Amended versions preserve it as their label."""
        return read_version_label(self.folder) or _compute_checksum(
            self._read_partitioned().filter("load_no = 0")
        )

    def _receipt(self, load_no: int) -> Location:
        """Return the location of a load's commit marker, which stores its maximum line id."""
        return self.folder / f"_receipt_{load_no}"

    def _require(self) -> None:
        if not self.exists():
            location = self.history or self.folder
            raise MissingInputError(
                f"the lines are missing at {location}; load them first"
            )

    def _read_partitioned(self) -> DataFrame:
        self._require()
        last_load = self.last_load()
        if not self.history:
            return self._read_loads(last_load)
        history = read_table(self._spark, self.history.uri, schemas.STORED_LINES)
        lines = _with_order_month(history).withColumn("load_no", F.lit(0))
        return lines.unionByName(self._read_loads(last_load)) if last_load else lines

    def _read_loads(self, last_load: int) -> DataFrame:
        loads = self._spark.read.schema(SCHEMA).parquet(self.folder.uri)
        return loads.filter(f"load_no <= {last_load}")


def _compute_checksum(lines: DataFrame) -> str:
    # JSON preserves nulls and column boundaries, but truncates timestamps to milliseconds.
    row_hash = F.xxhash64(
        F.to_json(F.struct(*schemas.CLEAN_LINES.names)), "invoice_date"
    )
    return "{} lines, sum {}".format(
        *lines.agg(F.count("*"), F.sum(row_hash.cast("dec(38)"))).first()
    )


def _with_order_month(lines: DataFrame) -> DataFrame:
    month = month_start(F.to_date("invoice_date")).alias("order_month")
    return lines.select(*schemas.STORED_LINES.names, month)


def _partition_by_range(lines: DataFrame) -> DataFrame:
    """Range-partition into partitions small enough to sort, even for a skewed month or customer."""
    sort_keys = ("order_month", "customer_id", "line_id")
    return _with_order_month(lines).repartitionByRange(
        estimate_task_count(lines), *sort_keys
    )


def _write(
    lines: DataFrame, folder: Location, partition_cols: list[str]
) -> tuple[int, int | None]:
    """Write lines as sorted, partitioned Parquet and return the row count and maximum line id."""
    observation = Observation()
    (
        lines.observe(
            observation,
            F.count("*").alias("count"),
            F.max("line_id").alias("highest_id"),
        )
        .sortWithinPartitions(*partition_cols, "customer_id", "line_id")
        .write.partitionBy(*partition_cols)
        .option("partitionOverwriteMode", "static")
        .parquet(folder.uri, mode="overwrite")
    )
    metrics = observation.get
    return metrics["count"], metrics["highest_id"]
