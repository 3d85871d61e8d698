"""Streaming ingestion and deduplication of raw rows.

Duplicates can arrive weeks after the original and late data must not be dropped, so there is no
watermark. The state store keeps one digest per distinct row on the executors' disks.
"""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark import schemas
from tillmark.functions.dates import month_start
from tillmark.functions.money import to_cents
from tillmark.operators import cleaning
from tillmark.sources.locations import escape_glob, find_first_existing

BYTES_PER_BATCH = 64 * 2**30


def read_raw_stream(
    spark: SparkSession,
    input_path: str | os.PathLike,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream raw rows from the Parquet files arriving in a folder, or from a single file."""
    location = find_first_existing(spark, [input_path])
    path = escape_glob(location.absolute())
    if location.is_file():
        # The file source requires a folder or a glob, so wrap the file name in a glob pattern.
        path = "{}/{{{}}}".format(*path.rsplit("/", 1))
    reader = spark.readStream.schema(schemas.RAW_LINES)
    # The default `maxFileAge` would skip a file that is moved in a week after it was written.
    return reader.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    ).parquet(path)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first micro-batch. Requires the `update` output mode.

    `dropDuplicates` would send all duplicates of a row to the same task, whereas an aggregation
    combines them before the shuffle. A row is new if its first and latest batch times are equal.
    """
    return (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def rows_and_new_digests(raw_df: DataFrame) -> DataFrame:
    """Stream every valid `row` with its `digest`, plus each new digest with a null `row`.

    Only digests enter the state store. `new_lines` matches them to their rows in each micro-batch.
    """
    rows = _with_digest(raw_df).select(
        "digest", F.struct(*schemas.RAW_LINES.names).alias("row")
    )
    return rows.unionByName(
        deduplicate_stream(rows.select("digest")), allowMissingColumns=True
    )


def new_lines(batch_df: DataFrame) -> DataFrame:
    """Return the cleaned, previously unseen lines in a micro-batch of `rows_and_new_digests`."""
    deduped_df = batch_df.groupBy("digest").agg(
        F.first("row", ignorenulls=True).alias("row"),
        F.bool_or(F.isnull("row")).alias("is_new"),
    )
    return cleaning.parse_lines(deduped_df.filter("is_new").select("row.*"))


def build_sales_increments(
    raw_df: DataFrame, distinct_cols: Sequence[str]
) -> DataFrame:
    """Build additive increments that sum to sales totals and exact distinct counts.

    Each new line emits a row with its `cents`, its `last_day` and a `line_count` of 1. Each new
    combination of `distinct_cols` emits a row with a `first_count` of 1, or 0 if the last of
    these columns (the one being counted) is null.
    """
    day = F.to_date("invoice_date")
    lines = cleaning.parse_lines(_with_digest(raw_df)).withColumns(
        {
            "order_date": day,
            "order_month": month_start(day),
            "cents": to_cents("total_price"),
        }
    )
    increments = lines.selectExpr(
        "*", "explode(array(true, false)) AS is_line"
    ).selectExpr(
        *distinct_cols,
        "if(is_line, digest, NULL) AS digest",
        "if(is_line, cents, 0) AS cents",
        "if(is_line, order_date, NULL) AS last_day",
        "bigint(is_line) AS line_count",
        f"bigint(NOT is_line AND {distinct_cols[-1]} IS NOT NULL) AS first_count",
    )
    return deduplicate_stream(increments).drop("digest")


def _with_digest(raw_df: DataFrame) -> DataFrame:
    """Filter to valid rows and add a SHA-256 `digest`, which is kept in state instead of the row."""
    digest = F.unhex(F.sha2(F.to_json(F.struct(*schemas.RAW_LINES.names)), 256))
    return cleaning.filter_valid_rows(raw_df).withColumn("digest", digest)
