"""Ranks and running totals for full tables, top-N rows and small summaries."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.literals import literal
from tillmark.sources.scratch import stage

# `monotonically_increasing_id` stores a row's number within its partition in the low 33 bits.
_ROWS_PER_PARTITION = 2**33


def summary_rank(*order_by: Column | str) -> Column:
    """Return a 1-based `rank_no`. Runs in a single partition, so use only on small summaries."""
    return F.row_number().over(Window.orderBy(*order_by)).alias("rank_no")


def summary_total(column: Column | str) -> Column:
    """Return a column's grand total on every row. Like `summary_rank`, for small summaries only."""
    return F.sum(column).over(Window.partitionBy())


def sort_summary(summary_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a small per-date or per-segment summary in one partition, for a single output file."""
    return summary_df.coalesce(1).sortWithinPartitions(*order_by)


def top(df: DataFrame, limit: int, *order_by: Column | str) -> DataFrame:
    """Return the top rows with a leading `rank_no` column. Each task keeps only `limit` rows."""
    return df.orderBy(*order_by).limit(limit).select(summary_rank(*order_by), "*")


class NumberedRows(NamedTuple):
    """Numbered rows, their count, and the final value of each running total."""

    rows: DataFrame
    count: int
    totals: dict[str, int]


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str] = (), running: Sequence[str] = ()
) -> NumberedRows:
    """Add a 1-based `row_no`, and `running_<column>` for integer columns, to a table of any size.

    Rows are range-partitioned and sorted in parallel; only one row of sums per partition is
    collected, to compute the partition offsets. Ties are distributed by source partition id.
    Without `order_by`, rows are numbered in their existing order. The DataFrame is materialized
    eagerly and read back from storage.
    """
    if order_by:
        tagged_df = df.withColumn("part", F.spark_partition_id())
        df = tagged_df.repartitionByRange(*order_by, "part").sortWithinPartitions(
            *order_by
        )
    position_columns = {
        "part": F.spark_partition_id(),
        "row_no": F.monotonically_increasing_id(),
    }
    staged_df = stage(df.withColumns(position_columns))
    subtotals_df = staged_df.groupBy("part").agg(
        F.count("*").alias("row_no"),
        *(F.sum(column).alias(column) for column in running),
    )
    subtotals = {row.part: row for row in subtotals_df.collect()}

    def get_offsets(column: str) -> list[int]:
        partitions = range(max(subtotals, default=0) + 1)
        return [
            *accumulate(
                (subtotals[p][column] if p in subtotals else 0 for p in partitions),
                initial=0,
            )
        ]

    def lookup_offset(column: str) -> Column:
        return literal(get_offsets(column), "ARRAY<BIGINT>")[F.col("part")]

    window = Window.partitionBy("part").orderBy("row_no")
    new_columns = {
        f"running_{name}": lookup_offset(name) + F.sum(name).over(window)
        for name in running
    }
    new_columns["row_no"] = lookup_offset("row_no") + F.expr(
        f"row_no % {_ROWS_PER_PARTITION} + 1"
    )
    totals = {column: get_offsets(column)[-1] for column in running}
    return NumberedRows(
        staged_df.withColumns(new_columns).drop("part"),
        get_offsets("row_no")[-1],
        totals,
    )
