"""The star schema of the BI model: line facts with segment, date and geography dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import WEEKDAYS, week_start, year_month
from tillmark.functions.literals import literal
from tillmark.operators.joins import lookup_join


def facts(lines: DataFrame) -> DataFrame:
    """Build the line-level fact table with its measures and three dimension keys."""
    return lines.select(
        "line_id",
        "invoice_no",
        "stock_code",
        "quantity",
        "unit_price",
        "total_price",
        "customer_id",
        F.to_date("invoice_date").alias("calendar_date"),
        "country",
    )


def date_dimension(lines: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per day from the first invoice to the last."""
    days = lines.selectExpr(
        "min(invoice_date) AS first", "max(invoice_date) AS last"
    ).selectExpr("explode(sequence(to_date(first), to_date(last))) AS calendar_date")
    day_index = F.dayofweek("calendar_date")
    return days.select(
        "calendar_date",
        F.year("calendar_date").alias("calendar_year"),
        F.month("calendar_date").alias("calendar_month"),
        year_month("calendar_date").alias("year_month"),
        week_start("calendar_date").alias("week_start"),
        day_index.alias("day_index"),
        F.element_at(literal(list(WEEKDAYS), "ARRAY<STRING>"), day_index).alias(
            "day_name"
        ),
    )


def geography_dimension(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Return each distinct country as spelled in the lines, with its region if one is listed."""
    countries = lines.select("country").dropna().distinct()
    region_lookup = regions.select(
        "country", "region_name", F.lit(True).alias("is_listed")
    )
    return countries.join(region_lookup, "country", "left").fillna({"is_listed": False})


def join_dimensions(
    fact_rows: DataFrame, segments: DataFrame, dates: DataFrame, geography: DataFrame
) -> DataFrame:
    """Join facts to their dimensions. The customer key is a string so BI tools do not sum it."""
    dimensions = {
        "customer_id": segments.select("customer_id", "segment"),
        "calendar_date": dates.select("calendar_date", "year_month"),
        "country": geography.select("country", "region_name"),
    }
    for join_key, dimension in dimensions.items():
        fact_rows = lookup_join(fact_rows, dimension, join_key, spread_by="line_id")
    return fact_rows.select(
        "line_id",
        "invoice_no",
        "stock_code",
        "quantity",
        "total_price",
        F.col("customer_id").cast("string").alias("customer_key"),
        "segment",
        "calendar_date",
        "year_month",
        "country",
        "region_name",
    )
