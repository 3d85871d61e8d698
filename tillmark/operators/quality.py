"""Data quality audits of raw rows and of stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark import schemas
from tillmark.functions.dates import month_start
from tillmark.functions.money import total
from tillmark.operators.sizing import find_skewed_keys, estimate_task_count


def profile_columns(df: DataFrame) -> DataFrame:
    """Return missing and exact distinct counts for every column. NaN counts as missing."""
    aggs, stack_rows = ["count(*) AS row_count"], []
    for index, (name, dtype) in enumerate(df.dtypes):
        # Adding zero normalizes -0.0 to 0.0.
        value_sql = (
            f"nanvl(`{name}`, NULL) + 0D"
            if dtype in ("float", "double")
            else f"`{name}`"
        )
        aggs.append(f"count({value_sql}) AS filled_{index}")
        aggs.append(f"count(DISTINCT {value_sql}) AS distinct_{index}")
        stack_rows.append(
            f"'{name}', row_count, row_count - filled_{index}, distinct_{index}"
        )
    return df.selectExpr(*aggs).selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) "
        "AS (column_name, row_count, missing_count, distinct_count)"
    )


def find_duplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Return groups of stored lines that differ only by id, with the revenue they overstate."""
    return (
        _group_duplicates(lines_df)
        .filter("copies > 1")
        .select(
            "first_line_id",
            "last_line_id",
            "customer_id",
            "invoice_no",
            "copies",
            F.expr("(copies - 1) * total_price")
            .cast(schemas.MONEY)
            .alias("excess_revenue"),
        )
    )


def deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Deduplicate lines that differ only by id, keeping the lowest id and a count of `copies`.

    The result is range-partitioned by month and customer, so writing it needs no further shuffle.
    """
    groups_df = _group_duplicates(lines_df, in_ranges=True)
    return groups_df.selectExpr(
        *schemas.CLEAN_LINES.names, "first_line_id AS line_id", "copies"
    )


def _group_duplicates(lines_df: DataFrame, *, in_ranges: bool = False) -> DataFrame:
    """Return one row per distinct line, with `first_line_id`, `last_line_id` and `copies`.

    Nearly all lines are unique, so map-side aggregation would hold a task's whole input in memory
    for no benefit. Lines are first repartitioned into bounded partitions instead. Only heavily
    duplicated lines are aggregated map-side, so that they do not skew a single task.
    """
    content_columns = schemas.CLEAN_LINES.names
    row_hash = F.xxhash64(*content_columns)
    month = month_start(F.to_date("invoice_date"))
    range_columns = {"month": month, "digest": row_hash} if in_ranges else {}

    def aggregate_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*range_columns, *content_columns).agg(
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            F.count("*").alias("copies"),
        )

    is_skewed = row_hash.isin(find_skewed_keys(lines_df, row_hash))
    num_partitions = estimate_task_count(lines_df)
    skewed_df, unskewed_df = (
        lines_df.filter(cond).withColumns(range_columns)
        for cond in (is_skewed, ~is_skewed)
    )
    if in_ranges:
        partitioned_df = unskewed_df.repartitionByRange(
            num_partitions, "month", "customer_id", "digest"
        )
    else:
        partitioned_df = unskewed_df.repartition(num_partitions, *content_columns)
    return aggregate_duplicates(partitioned_df).unionByName(
        aggregate_duplicates(skewed_df)
    )


def summarize_removed_duplicates(
    original_df: DataFrame, deduplicated_df: DataFrame
) -> DataFrame:
    """Summarize the lines and amounts kept and removed by deduplication, per customer."""
    lines_df = original_df.selectExpr(
        "customer_id", "total_price", "false AS is_kept"
    ).union(deduplicated_df.selectExpr("customer_id", "total_price", "true"))
    return lines_df.groupBy("customer_id").agg(
        F.expr("count_if(is_kept) AS lines_kept"),
        F.expr("sum(if(is_kept, -1, 1)) AS lines_removed"),
        total("if(is_kept, total_price, NULL)").alias("amount_kept"),
        total("if(is_kept, -total_price, total_price)").alias("amount_removed"),
    )


def compute_control_totals(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row of control totals for a line or customer table."""
    is_line_table = "total_price" in df.columns
    amount_column = "total_price" if is_line_table else "monetary"
    date_column = "invoice_date" if is_line_table else "last_purchase_date"
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        total(amount_column).alias("total_amount"),
        F.to_date(F.max(date_column)).alias("last_day"),
    )
