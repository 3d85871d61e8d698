"""Incremental loads: detect new lines and update the affected customer values and daily totals."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark import schemas
from tillmark.functions.dates import date_in
from tillmark.operators import revenue, rfm
from tillmark.operators import sales as S
from tillmark.operators.joins import prefilter_by_keys

_TOTAL_COLUMNS = ("frequency", "monetary", "last_purchase_date")


def collect_distinct_dates(lines_df: DataFrame) -> list[date | None]:
    """Collect distinct invoice dates, None for undated lines. One row per day keeps this small."""
    return [
        day
        for (day,) in lines_df.select(F.to_date("invoice_date")).distinct().collect()
    ]


def find_new_lines(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return batch lines not yet stored, using a null-safe match on all columns except the id."""
    # Most of a batch falls on dates with no stored lines and can skip the comparison.
    has_stored_date = date_in(
        "to_date(invoice_date)", collect_distinct_dates(stored_df)
    )
    # Struct equality is null-safe, and leading the join key with a hash makes the sort cheap.
    line_struct = F.struct(*schemas.CLEAN_LINES.names)
    join_keys = F.xxhash64(line_struct).alias("hash"), line_struct.alias("line")
    candidates_df = batch_df.filter(has_stored_date).select(*join_keys)
    # Only stored lines whose hash occurs in the batch are shuffled. The distinct deduplicates
    # heavily repeated lines map-side and produces the partitioning that the join needs.
    existing_df = prefilter_by_keys(
        stored_df.select(*join_keys), candidates_df.select("hash")
    ).distinct()
    unmatched_df = candidates_df.join(
        existing_df, existing_df.columns, "left_anti"
    ).select("line.*")
    return batch_df.filter(~has_stored_date).unionByName(unmatched_df)


def upsert_customer_values(
    values_df: DataFrame, lines_df: DataFrame, new_lines_df: DataFrame
) -> DataFrame:
    """Upsert the values of customers with new lines and tag each row with its `change_type`.

    `lines_df` must already include `new_lines_df`. Affected customers are recomputed from all their
    lines rather than incremented, so an existing invoice or a rerun is never double-counted. For
    all other customers, only recency changes.
    """
    affected_lines_df = prefilter_by_keys(
        lines_df, new_lines_df.select("customer_id").distinct()
    )
    updates_df = rfm.customer_totals(S.from_lines(affected_lines_df))
    change_type_sql = """CASE WHEN old IS NULL THEN 'inserted' WHEN new != old THEN 'updated'
                ELSE 'kept' END AS change_type"""
    totals_df = (
        values_df.select("customer_id", F.struct(*_TOTAL_COLUMNS).alias("old"))
        .join(
            updates_df.select("customer_id", F.struct(*_TOTAL_COLUMNS).alias("new")),
            "customer_id",
            "full",
        )
        .selectExpr("customer_id", "coalesce(new, old) AS totals", change_type_sql)
        .select("customer_id", "totals.*", "change_type")
    )
    return rfm.values_as_of(
        totals_df, lines_df.select(F.to_date(F.max("invoice_date"))).scalar()
    )


def build_daily_restatement(
    report_df: DataFrame, day_lines_df: DataFrame, new_lines_df: DataFrame
) -> DataFrame:
    """Return previous and restated totals for days with new lines, given all their lines."""
    affected_days_df = S.roll_up(
        S.filter_dated_sales(S.from_lines(new_lines_df)), "order_date"
    )
    previous_df = report_df.selectExpr(
        "order_date",
        "revenue AS previous_revenue",
        "order_count AS previous_order_count",
    )
    return (
        affected_days_df.selectExpr("order_date", "line_count AS new_lines")
        .join(previous_df, "order_date", "left")
        .join(revenue.by_day(S.from_lines(day_lines_df)), "order_date")
    )
