"""Assign `line_id` to cleaned lines in a single shuffle that also partitions them for writing."""

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark import schemas

LINES_PER_CELL = 2**22

# One index per month of the years 1 to 9999, plus index 0 for undated lines.
_MONTH_COUNT = 12 * 9999 + 1
# Ids are allocated in contiguous blocks of this size, which keeps them cheap to store and validate.
_ID_BLOCK_SIZE = 64


def assign_line_ids(
    lines_df: DataFrame,
    approx_count: int,
    after: int = 0,
    lines_per_cell: int = LINES_PER_CELL,
) -> DataFrame:
    """Assign unique, non-contiguous ids greater than `after` to about `approx_count` lines.

    Lines are partitioned into cells by month, customer hash bucket and a content-based salt, which
    splits skewed customers. Each cell numbers its lines in content order, so ids are deterministic
    regardless of input order or partitioning, and samples stay reproducible.
    """
    content_columns = sorted(
        schemas.CLEAN_LINES.names, key=lambda name: name != "customer_id"
    )
    num_buckets = isqrt(approx_count // lines_per_cell) + 1
    month = F.expr("nvl(12L * (year(invoice_date) - 1) + month(invoice_date), 0)")
    bucket, salt = (
        F.pmod(F.xxhash64(*key), F.lit(num_buckets))
        for key in (content_columns[:1], content_columns)
    )
    rank = F.row_number().over(Window.partitionBy("cell").orderBy(*content_columns))
    block_sql = f"(rank DIV {_ID_BLOCK_SIZE}) * {_MONTH_COUNT * num_buckets**2} + cell"
    return (
        lines_df.withColumn(
            "cell",
            (F.pmod(month, F.lit(_MONTH_COUNT)) * num_buckets + bucket) * num_buckets
            + salt,
        )
        .withColumn("rank", rank)
        .selectExpr(
            f"{after} + ({block_sql}) * {_ID_BLOCK_SIZE} + rank % {_ID_BLOCK_SIZE} AS line_id",
            *lines_df.columns,
        )
    )
