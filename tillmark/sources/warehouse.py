"""The warehouse: a root folder that stores all job outputs as named datasets."""

import logging
import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmark import schemas
from tillmark.errors import ConfigurationError, MissingInputError
from tillmark.sources.csv_files import csv_writer, read_csv
from tillmark.sources.line_table import LineTable
from tillmark.sources.locations import Location
from tillmark.sources.versions import VersionStore, read_version_label

log = logging.getLogger(__name__)

LINES = "transactions"
VALUES = "rfm_values"
SCORES = "rfm_scores"
SEGMENTS = "customer_segments"
CUSTOMER_TABLES = {
    VALUES: schemas.RFM_VALUES,
    SCORES: schemas.RFM_SCORES,
    SEGMENTS: schemas.CUSTOMER_SEGMENTS,
}

_MARK = "_WAREHOUSE"
# Some clusters disable `_SUCCESS` markers, but they are needed to detect complete CSV outputs.
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_DATASET_NAME = re.compile(r"[a-z]\w*(/[a-z]\w*)*")


class Warehouse:
    """Manages the invoice line table and named Parquet and CSV datasets under `root`.

    A Parquet dataset is replaced by writing a new version, so the previous one stays intact and
    readable even if the job fails. A CSV dataset is an export for other tools and is overwritten
    at a fixed path. `history` points to an existing Parquet line table to use in place, instead of
    loading a copy of it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | os.PathLike,
        history: str | os.PathLike | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.lines = LineTable(
            self.location(LINES), history and Location(spark, history)
        )
        self._claim_root()

    def in_session(self, spark: SparkSession) -> "Warehouse":
        """Return the same warehouse bound to another SparkSession."""
        return Warehouse(
            spark, self.root.uri, self.lines.history and self.lines.history.uri
        )

    def location(self, name: str) -> Location:
        """Return the folder of a dataset such as `rfm_values` or `reports/top_countries`."""
        if not _DATASET_NAME.fullmatch(name):
            raise ConfigurationError(f"{name!r} is not a dataset name")
        return self.root / name

    def current_folder(self, name: str) -> Location:
        """Return the folder of a Parquet dataset's current version."""
        return self._versions(name).current()

    def has(self, name: str) -> bool:
        """Return whether the dataset has been fully written."""
        if name == LINES:
            return self.lines.exists()
        return self._versions(name).exists() or self._csv_mark(name).exists()

    def label(self, name: str) -> str:
        """Return a Parquet dataset's current version label, or an empty string if it has none."""
        return read_version_label(self.current_folder(name))

    def origin(self, name: str) -> str:
        """Return a token that changes whenever the dataset is replaced."""
        if name == LINES:
            return self.lines.origin()
        self._require(name)
        marker = self._csv_mark(name)
        return f"{name}@{marker.modified_at() if marker.exists() else self.current_folder(name).name}"

    def version(self, name: str) -> str:
        """Return a token that changes whenever the dataset is replaced or appended to."""
        return self.lines.version() if name == LINES else self.origin(name)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a Parquet dataset."""
        if name == LINES:
            return self.lines.read()
        self._require(name)
        reader = self.spark.read
        if name in CUSTOMER_TABLES:
            reader = reader.schema(CUSTOMER_TABLES[name])
        return reader.parquet(self.current_folder(name).uri)

    def read_csv(self, name: str, schema: StructType) -> DataFrame:
        """Read a CSV dataset with the given schema."""
        self._require(name)
        return read_csv(self.spark, self.location(name).uri, schema)

    def replace(self, name: str, frame: DataFrame, label: str = "") -> int:
        """Write `frame` as a new version of a Parquet dataset and return the row count."""
        with self._versions(name).writing(label) as folder:
            return _write(name, frame, lambda df: df.write.parquet(folder.uri))

    def replace_csv(self, name: str, frame: DataFrame) -> int:
        """Overwrite a CSV dataset with `frame` and return the row count."""

        def save(df: DataFrame) -> None:
            writer = csv_writer(df).option(_MARK_SUCCESS, True)
            writer.save(self.location(name).uri, mode="overwrite")

        return _write(name, frame, save)

    def note(self, name: str) -> Location:
        """Return the location of a small text file in which a job records its progress."""
        return self.location(f"progress/{name}")

    def _claim_root(self) -> None:
        """Mark a new or empty folder as a warehouse.

        A non-empty folder without the marker is rejected because it may contain unrelated files.
        """
        marker = self.root / _MARK
        if not marker.exists():
            if self.root.matching("*"):
                raise ConfigurationError(
                    f"{self.root} is neither a warehouse nor an empty folder"
                )
            marker.write_text("")

    def _versions(self, name: str) -> VersionStore:
        return VersionStore(self.location(name))

    def _csv_mark(self, name: str) -> Location:
        return self.location(name) / "_SUCCESS"

    def _require(self, name: str) -> None:
        if not self.has(name):
            raise MissingInputError(
                f"{name} is missing at {self.location(name)}; run the job that writes it first"
            )


def _write(name: str, frame: DataFrame, save: Callable[[DataFrame], None]) -> int:
    # Count rows in the job's final stage, where task retries are not double-counted.
    observation = Observation()
    save(frame.observe(observation, F.expr("count(*) AS rows")))
    row_count = observation.get["rows"]
    log.info("%s: %d rows stored", name, row_count)
    return row_count
