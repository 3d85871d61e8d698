"""Revenue by period, geography and product. All but the product report take a sales DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import WEEKDAYS, month_start, week_start, year_month
from tillmark.functions.literals import literal_frame
from tillmark.functions.money import from_cents, ratio, to_cents
from tillmark.operators import sales as S
from tillmark.operators.joins import lookup_join
from tillmark.operators.ranking import sort_summary, top

HOME_COUNTRY = "United Kingdom"

# HyperLogLog sketches have 2^14 registers, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def by_day(sales_df: DataFrame) -> DataFrame:
    """Return revenue and order count for each day with sales."""
    daily_df = (
        S.filter_dated_sales(sales_df)
        .groupBy("order_date")
        .agg(S.revenue(), S.order_count())
    )
    return sort_summary(daily_df, "order_date")


def by_month(sales_df: DataFrame) -> DataFrame:
    """Return revenue, order count and customer count for each month with sales."""
    monthly_df = S.revenue_orders_customers(
        S.filter_dated_sales(sales_df), "order_month"
    )
    return sort_summary(monthly_df, "order_month").select(
        year_month("order_month").alias("year_month"),
        F.year("order_month").alias("order_year"),
        F.month("order_month").alias("order_month"),
        "revenue",
        "order_count",
        "customer_count",
    )


def by_weekday(sales_df: DataFrame) -> DataFrame:
    """Return revenue, line count and order count for all seven weekdays, zero-filling gaps."""
    totals_df = (
        S.filter_dated_sales(sales_df)
        .groupBy(F.dayofweek("order_date").alias("day_index"))
        .agg(S.revenue(), S.line_count(), S.order_count())
    )
    weekdays_df = literal_frame(
        sales_df.sparkSession,
        (
            {"day_index": index, "day_name": name}
            for index, name in enumerate(WEEKDAYS, start=1)
        ),
        "day_index INT, day_name STRING",
    )
    return weekdays_df.join(F.broadcast(totals_df), "day_index", "left").fillna(0)


def trend(sales_df: DataFrame) -> DataFrame:
    """Return revenue and line count by day, week and month, rolled up from daily totals."""
    period_starts = {
        "day": F.col("order_date"),
        "week": week_start("order_date"),
        "month": month_start("order_date"),
    }
    daily_df = S.roll_up(S.filter_dated_sales(sales_df), "order_date").withColumns(
        period_starts
    )
    periods_df = daily_df.unpivot(
        ["cents", "line_count"], list(period_starts), "grain", "period_start"
    )
    totals_df = periods_df.groupBy("grain", "period_start").agg(
        S.revenue(), S.line_count()
    )
    return sort_summary(totals_df, "grain", "period_start")


def by_country(sales_df: DataFrame) -> DataFrame:
    """Return revenue, order and customer counts, and average order value per non-null country."""
    totals_df = S.revenue_orders_customers(
        sales_df.filter("country IS NOT NULL"), "country"
    )
    return totals_df.withColumn(
        "avg_order_value", ratio(F.col("revenue"), F.col("order_count"))
    )


def top_countries(sales_df: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top countries by revenue. A null country is ranked as its own group."""
    totals_df = sales_df.groupBy("country").agg(S.revenue("total_revenue"))
    return top(totals_df, limit, F.desc("total_revenue"), F.asc_nulls_last("country"))


def top_foreign_countries(
    sales_df: DataFrame, limit: int = 10, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Return the top countries by revenue, excluding the home market that would dominate charts."""
    foreign_df = sales_df.filter(F.col("country") != home_country)
    return top_countries(foreign_df, limit).withColumnRenamed(
        "total_revenue", "revenue"
    )


def top_products(lines_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top products by quantity, each with its lexicographically greatest description."""
    # `max` on a string column needs a sort, so pre-aggregate to distinct descriptions first.
    descriptions_df = lines_df.groupBy("stock_code", "description").agg(
        F.sum("quantity").alias("quantity"),
        F.sum(to_cents("total_price")).alias("cents"),
    )
    products_df = descriptions_df.groupBy("stock_code").agg(
        F.max("description").alias("description"),
        F.sum("quantity").alias("total_quantity"),
        S.revenue("total_revenue"),
    )
    return top(
        products_df, limit, F.desc("total_quantity"), F.asc_nulls_last("stock_code")
    )


def by_geography(sales_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Return revenue and exact customer counts per country, per region and in total."""
    customers_df = S.roll_up(sales_df, "country", "customer_id")
    enriched_df = lookup_join(
        customers_df, regions_df, "country", spread_by="customer_id"
    )
    grain = _grouping_set_name({0: "country", 1: "region", 3: "total"})
    rollup_df = enriched_df.rollup("region_name", "country").agg(
        grain, F.sum("cents").alias("cents"), S.customer_count()
    )
    # A rollup of empty input returns no rows, but the grand total must always be reported.
    zero_row = {"grain": "total", "cents": 0, "customer_count": 0}
    zero_df = literal_frame(
        sales_df.sparkSession, [zero_row], rollup_df.schema.toNullable().toDDL()
    )
    return (
        rollup_df.unionByName(zero_df)
        .groupBy("grain", "region_name", "country")
        .agg(S.revenue(), F.sum("customer_count").alias("customer_count"))
    )


def approximate_reach(
    sales_df: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Return revenue and approximate customer and order counts, cubed by month and country.

    Each sale is added to one customer HLL sketch and one order sketch; subtotals are sketch unions.
    """
    # Sketches ignore empty strings, so hash the invoice numbers first.
    invoice_hash = F.expr("nvl2(invoice_no, xxhash64(invoice_no), NULL)")
    sketches_df = (
        S.filter_dated_sales(sales_df.filter("country IS NOT NULL"))
        .groupBy("order_month", "country")
        .agg(
            F.sum("cents").alias("cents"),
            F.hll_sketch_agg("customer_id", precision).alias("customers"),
            F.hll_sketch_agg(invoice_hash, precision).alias("orders"),
        )
    )
    cube_df = sketches_df.cube("order_month", "country").agg(
        _grouping_set_name({0: "month_country", 1: "month", 2: "country", 3: "total"}),
        F.sum("cents").alias("cents"),
        F.hll_union_agg("customers").alias("customers"),
        F.hll_union_agg("orders").alias("orders"),
    )
    return cube_df.select(
        "grain",
        year_month("order_month").alias("year_month"),
        "country",
        from_cents("cents").alias("revenue"),
        F.hll_sketch_estimate("customers").alias("approx_customers"),
        F.hll_sketch_estimate("orders").alias("approx_orders"),
    )


def _grouping_set_name(names: dict[int, str]) -> Column:
    """Label each row's grouping set, to distinguish subtotals from groups with a null key."""
    cases = " ".join(
        f"WHEN {grouping_id} THEN '{name}'" for grouping_id, name in names.items()
    )
    return F.expr(f"CASE grouping_id() {cases} END AS grain")
