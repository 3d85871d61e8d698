"""Data for the dashboard's KPI cards and charts, in long format: widget, label and value."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import month_start, year_month
from tillmark.functions.display import format_count, format_days, format_dollars
from tillmark.functions.money import mean, ratio, rounded_mean, rounded_ratio, total
from tillmark.operators import sales as S
from tillmark.operators.revenue import top_countries
from tillmark.operators.scoring import SCORE_COLUMNS
from tillmark.operators.segment_reports import score_distribution
from tillmark.sources.scratch import stage

TOP_COUNTRIES_LIMIT = 10


def build_widgets(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Union the data for all widgets. `display_text` is populated only for KPI cards."""
    widgets = (
        _build_kpi_cards(segments),
        _build_segment_charts(segments),
        _build_score_chart(segments),
        *_build_sales_charts(lines),
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), widgets
    )


def segment_options(segments: DataFrame) -> DataFrame:
    """Return the segment filter options in alphabetical order."""
    return segments.select("segment").distinct().orderBy("segment")


def _build_kpi_cards(segments: DataFrame) -> DataFrame:
    def build_card(label: str, value: Column, display_text: Column) -> Column:
        return F.struct(
            F.lit("kpi").alias("widget"),
            F.lit(label).alias("label"),
            value.cast("double").alias("value"),
            display_text.alias("display_text"),
        )

    totals = segments.agg(
        F.count("*").alias("customers"),
        total("monetary").alias("revenue"),
        F.sum("frequency").alias("orders"),
        F.zeroifnull(rounded_mean("recency", places=0)).alias("days"),
    )
    customer_count, revenue, order_count, avg_recency = map(F.col, totals.columns)
    cards = F.array(
        build_card("customers", customer_count, format_count(customer_count)),
        build_card("revenue", revenue, format_dollars(revenue)),
        build_card(
            "avg_order_value",
            F.zeroifnull(ratio(revenue, order_count)),
            format_dollars(F.zeroifnull(rounded_ratio(revenue, order_count))),
        ),
        build_card("avg_recency", avg_recency, format_days(avg_recency)),
    )
    return totals.select(F.inline(cards))


def _build_segment_charts(segments: DataFrame) -> DataFrame:
    segment_stats = segments.groupBy(F.col("segment").alias("label")).agg(
        F.count("*").alias("segment_customers"),
        mean("monetary").alias("segment_avg_monetary"),
    )
    return segment_stats.unpivot("label", None, "widget", "value")


def _build_score_chart(segments: DataFrame) -> DataFrame:
    counts = score_distribution(segments).toDF("score", *SCORE_COLUMNS)
    return counts.unpivot("score", None, "widget", "value").selectExpr(
        "widget", "string(score) AS label", "double(value) AS value"
    )


def _build_sales_charts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the monthly revenue and top countries charts from a single scan of the lines."""
    nonzero_sales = S.from_lines(lines.filter("total_price != 0"))
    sales_rollup = stage(
        S.roll_up(
            nonzero_sales, month_start("order_date").alias("order_date"), "country"
        )
    )
    monthly_revenue = (
        S.filter_dated_sales(sales_rollup)
        .groupBy(year_month("order_month").alias("label"))
        .agg(S.revenue())
    )
    country_revenue = top_countries(
        sales_rollup.filter("country != ''"), TOP_COUNTRIES_LIMIT
    )
    return (
        monthly_revenue.selectExpr(
            "'monthly_revenue' AS widget", "label", "double(revenue) AS value"
        ),
        country_revenue.selectExpr(
            "'top_countries' AS widget",
            "country AS label",
            "double(total_revenue) AS value",
        ),
    )
