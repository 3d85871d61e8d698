"""Read and audit exports delivered as CSV files or as a table of raw file lines."""

import os
from abc import ABC, abstractmethod
from collections.abc import Iterable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmark import schemas
from tillmark.functions.literals import literal_frame
from tillmark.sources.export_format import HEADER, classify_lines, parse_records
from tillmark.sources.locations import Location, find_first_existing
from tillmark.sources.scratch import new_scratch_path, stage
from tillmark.sources.tables import read_table

# Spark skips files whose names start with `_` or `.`, so they are copied under a prefixed name.
_HIDDEN_CSV_GLOB = "[_.]*.[cC][sS][vV]"
_VISIBLE_PREFIX = "shown"


class ExportSource(ABC):
    """Base class for export readers.

    The first line of each file is its header. The rest are empty, malformed or well-formed.
    """

    @abstractmethod
    def records(self) -> DataFrame:
        """Return the well-formed lines as typed raw rows, with their source file name."""

    @abstractmethod
    def _tally(self) -> DataFrame:
        """Return line counts. Each row covers `count` lines of one `kind`, the first at `line_no`.

        Each malformed line gets its own row, which includes its `text`.
        """

    def malformed_lines(self) -> DataFrame:
        """Return the malformed lines with their file name, line number and original text."""
        malformed_df = self._tally().filter(
            "kind = 'malformed' AND line_no IS DISTINCT FROM 1"
        )
        return malformed_df.select("file_name", "line_no", "text")

    def audit(self) -> DataFrame:
        """Return the header validity and line counts by `kind` for each file."""
        data_lines_sql = "count - int(line_no <=> 1)"
        by_file = self._tally().groupBy("file_name")
        return by_file.agg(
            F.expr(f"bool_or(line_no <=> 1 AND text <=> '{HEADER}') AS header_ok"),
            F.expr(f"sum({data_lines_sql}) AS data_lines"),
            *(
                F.expr(f"sum(if(kind = '{kind}', {data_lines_sql}, 0)) AS {kind}_lines")
                for kind in ("empty", "malformed", "well_formed")
            ),
        )


class TableExportSource(ExportSource):
    """An export backed by a table of `file_name`, `line_no` and `line_bytes`."""

    def __init__(self, file_lines: DataFrame):
        self._lines = file_lines

    def records(self) -> DataFrame:
        return parse_records(self._lines.filter("line_no IS DISTINCT FROM 1"))

    def _tally(self) -> DataFrame:
        return classify_lines(self._lines).withColumn("count", F.lit(1))


class CsvExportSource(ExportSource):
    """An export backed by a CSV file or a folder of CSV files, with LF or CRLF line endings.

    Text files have no line numbers, so malformed lines are numbered from per-split line counts
    computed in one pass. Records are read directly from the files, without a join or a shuffle.
    """

    def __init__(self, location: Location):
        self._spark = location.spark
        self._sources = {"": self._read(location)}
        if hidden_files := location.matching(_HIDDEN_CSV_GLOB):
            staging_folder = Location(
                self._spark, new_scratch_path(self._spark, "hidden_files")
            )
            for file in hidden_files:
                file.copy_to(staging_folder / f"{_VISIBLE_PREFIX}{file.name}")
            self._sources[_VISIBLE_PREFIX] = self._read(staging_folder)

    def records(self) -> DataFrame:
        # A valid header never parses as a record, so line numbers are only needed to drop the
        # first line of files that start with a well-formed record.
        first_lines = (
            self._tally().filter("line_no = 1 AND kind = 'well_formed'").select("path")
        )
        if not (paths := [row.path for row in first_lines.collect()]):
            return parse_records(self._lines())
        is_headerless = F.col("path").isin(paths)
        lines = _with_row_id(self._lines().filter(is_headerless)).withColumn(
            "count", F.lit(1)
        )
        numbered_source = TableExportSource(_with_line_numbers(stage(lines)))
        return parse_records(self._lines().filter(~is_headerless)).union(
            numbered_source.records()
        )

    def _tally(self) -> DataFrame:
        return _with_line_numbers(self._tallied_splits).unionByName(self._files(), True)

    @cached_property
    def _tallied_splits(self) -> DataFrame:
        malformed_keys = (
            F.expr(f"if(kind = 'malformed', {c}, NULL) AS own_{c}")
            for c in ("id", "text")
        )
        return stage(
            classify_lines(_with_row_id(self._lines()))
            .groupBy("path", "file_name", "split", "kind", *malformed_keys)
            .agg(F.count("*").alias("count"), F.min("id").alias("id"))
            .withColumnRenamed("own_text", "text")
        )

    def _read(self, location: Location) -> DataFrame:
        return self._spark.read.text(location.uri, lineSep="\n")

    def _lines(self) -> DataFrame:
        bytes_sql = "CAST(value AS BINARY)"
        length_sql = f"length({bytes_sql}) - int(endswith({bytes_sql}, X'0D'))"
        dfs = (
            text_df.selectExpr(
                "_metadata.file_path AS path",
                _file_name_sql("_metadata.file_path", prefix),
                "_metadata.file_block_start AS split",
                f"substring({bytes_sql}, 1, {length_sql}) AS line_bytes",
            )
            for prefix, text_df in self._sources.items()
        )
        return reduce(DataFrame.union, dfs)

    def _files(self) -> DataFrame:
        """Return a zero-count row per file so that empty files appear in the audit."""
        dfs = (
            literal_frame(
                self._spark, ({"path": p} for p in text_df.inputFiles()), "path STRING"
            ).selectExpr(_file_name_sql("path", prefix), "0L AS count")
            for prefix, text_df in self._sources.items()
        )
        return reduce(DataFrame.union, dfs)


def open_export_source(
    spark: SparkSession, candidates: Iterable[str | os.PathLike]
) -> ExportSource:
    """Open the first existing candidate: a CSV file, a CSV folder or a `.parquet` table."""
    location = find_first_existing(spark, candidates)
    if location.name.endswith(".parquet"):
        return TableExportSource(read_table(spark, location.uri, schemas.FILE_LINES))
    return CsvExportSource(location)


def _file_name_sql(uri_col: str, prefix: str) -> str:
    name_sql = f"substring(substring_index({uri_col}, '/', -1), {len(prefix) + 1})"
    return f"url_decode(replace({name_sql}, '+', '%2B')) AS file_name"


def _with_row_id(lines: DataFrame) -> DataFrame:
    """Add an `id` that is consecutive within each file split."""
    return lines.withColumn("id", F.monotonically_increasing_id())


def _with_line_numbers(line_counts: DataFrame) -> DataFrame:
    """Derive `line_no` from row ids, offsetting each split by the line count of earlier splits."""
    splits = line_counts.groupBy("path", "split").agg(
        F.sum("count").alias("size"), F.min("id").alias("first_id")
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("path").orderBy("split")
    ) - F.col("size")
    offsets = splits.select(
        "path", "split", (lines_before + 1 - F.col("first_id")).alias("shift")
    )
    return line_counts.join(offsets, ["path", "split"]).withColumn(
        "line_no", F.expr("id + shift")
    )
