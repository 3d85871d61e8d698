"""Summaries of the segments table. Each has at most one row per segment, score or score cell."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.literals import literal_frame
from tillmark.functions.money import mean, percentage, ratio, rounded_mean, total
from tillmark.functions.segments import (
    ALL_SEGMENT,
    coalesce_segment,
    score_digits,
    segment_name,
)
from tillmark.operators.ranking import summary_rank, summary_total
from tillmark.operators.scoring import METRICS, SCORE_COLUMNS, SCORE_RANGE

# A stacked bar slice must exceed this share to fit its label.
LABEL_SHARE = 0.05

# Segments with dedicated KPI measures, keyed by the measures' column prefix.
WATCHED_SEGMENTS = {"champions": "Champions", "at_risk": "At Risk"}


def sizes(segments: DataFrame) -> DataFrame:
    """Customers per segment."""
    return segments.groupBy("segment").agg(F.count("*").alias("customer_count"))


def distribution(segments: DataFrame) -> DataFrame:
    """Customers per segment, largest first, with each segment's place in a stacked bar."""
    size = F.col("customer_count")
    total_customers = summary_total("customer_count")
    sort_order = (size.desc(), "segment")
    preceding_count = F.sum(size).over(Window.orderBy(*sort_order)) - size
    return sizes(segments).select(
        "segment",
        summary_rank(*sort_order),
        size,
        percentage(size, total_customers).alias("percentage"),
        ratio(size, total_customers).alias("customer_share"),
        ratio(preceding_count, total_customers).alias("left_offset"),
        (ratio(size, total_customers) > LABEL_SHARE).alias("show_label"),
    )


def summary(segments: DataFrame, *, rounded: bool = False) -> DataFrame:
    """Return size, revenue and RFM means per segment; `rounded` rounds means to two decimals."""
    mean_func = rounded_mean if rounded else mean
    segment_stats = segments.groupBy("segment").agg(
        F.count("*").alias("customer_count"),
        total("monetary").alias("total_revenue"),
        *(mean_func(metric).alias(f"avg_{metric}") for metric in METRICS),
    )
    share = ratio(F.col("customer_count"), summary_total("customer_count"))
    return segment_stats.withColumn("customer_share", share)


def revenue_share(segments: DataFrame) -> DataFrame:
    """Return each segment's revenue and percentage of total revenue, ranked highest first."""
    revenue = F.col("total_revenue")
    segment_revenue = segments.groupBy("segment").agg(
        total("monetary").alias("total_revenue")
    )
    return segment_revenue.select(
        "segment",
        summary_rank(revenue.desc(), "segment"),
        revenue,
        percentage(revenue, summary_total(revenue)).alias("revenue_percentage"),
    )


def kpi_measures(segments: DataFrame) -> DataFrame:
    """Return the ten KPIs per segment, plus a grand total row even if the input is empty."""
    customer_count = F.count("*")
    revenue = total("monetary")
    measures = [
        customer_count.alias("total_customers"),
        revenue.alias("total_revenue"),
        ratio(revenue, F.sum("frequency")).alias("avg_order_value"),
        mean("recency").alias("avg_recency"),
        mean("frequency").alias("avg_frequency"),
        ratio(revenue, customer_count).alias("revenue_per_customer"),
    ]
    for prefix, name in WATCHED_SEGMENTS.items():
        segment_size = F.count_if(F.col("segment") == name)
        measures.append(segment_size.alias(f"{prefix}_count"))
        measures.append(ratio(segment_size, customer_count).alias(f"{prefix}_share"))
    grand_total = segments.agg(*measures).withColumn("segment", F.lit(ALL_SEGMENT))
    return segments.groupBy("segment").agg(*measures).unionByName(grand_total)


def score_distribution(scores: DataFrame) -> DataFrame:
    """Count customers at each score from 1 to 5 for recency, frequency and monetary value."""
    stack_args = ", ".join(
        ", ".join(
            [str(value), *(f"count_if({column} = {value})" for column in SCORE_COLUMNS)]
        )
        for value in SCORE_RANGE
    )
    return scores.selectExpr(
        f"stack({len(SCORE_RANGE)}, {stack_args}) AS (score, r_customers, f_customers, m_customers)"
    )


def cell_summary(scores: DataFrame) -> DataFrame:
    """Return size, revenue and segment for all 125 score combinations, including empty ones."""
    cells = literal_frame(
        scores.sparkSession,
        (dict(zip(SCORE_COLUMNS, cell)) for cell in product(SCORE_RANGE, repeat=3)),
        ", ".join(f"{column} INT" for column in SCORE_COLUMNS),
    )
    cell_totals = scores.groupBy(*SCORE_COLUMNS).agg(
        F.count("*").alias("customer_count"), total("monetary").alias("total_revenue")
    )
    return (
        cells.join(F.broadcast(cell_totals), list(SCORE_COLUMNS), "left")
        .fillna(0)
        .select(
            score_digits().alias("rfm_score"),
            *SCORE_COLUMNS,
            segment_name().alias("segment"),
            "customer_count",
            "total_revenue",
        )
    )


def migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the customer count and the spend before and after for each segment transition."""
    old = before.selectExpr(
        "customer_id", "segment AS from_segment", "monetary AS old_monetary"
    )
    new = after.selectExpr(
        "customer_id", "segment AS to_segment", "monetary AS new_monetary"
    )
    return (
        old.join(new, "customer_id", "full")
        .groupBy(coalesce_segment("from_segment"), coalesce_segment("to_segment"))
        .agg(
            F.count("*").alias("customer_count"),
            total("old_monetary").alias("monetary_before"),
            total("new_monetary").alias("monetary_after"),
        )
    )
