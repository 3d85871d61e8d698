"""Validate, deduplicate and parse raw invoice rows, and report on the rejected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark import schemas
from tillmark.functions.dates import parse_invoice_time

# Compute amounts from the price at six decimal places, before it is rounded to cents.
_PRICE = "try_cast(unit_price AS DECIMAL(18, 6))"
_UNIT_PRICE = f"try_cast({_PRICE} AS DECIMAL(10, 2))"
_TOTAL_PRICE = f"try_cast(quantity * {_PRICE} AS DECIMAL(12, 2))"

# Maps each rejection reason to the predicate a valid row must satisfy, in evaluation order.
VALIDATION_RULES = {
    "no_customer": "customer_id IS NOT NULL",
    "cancelled": "invoice_no IS NULL OR NOT startswith(invoice_no, 'C')",
    "not_positive": "quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)",
    # The first condition short-circuits the decimal casts for typical amounts.
    "too_large": "quantity * unit_price < 1e7 "
    f"OR {_UNIT_PRICE} IS NOT NULL AND {_TOTAL_PRICE} IS NOT NULL",
}
DUPLICATE = "duplicate"


def filter_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that pass every validation rule, including duplicates."""
    return _conform_to_raw_schema(raw_df).filter(
        " AND ".join(f"({rule})" for rule in VALIDATION_RULES.values())
    )


def parse_lines(valid_df: DataFrame) -> DataFrame:
    """Parse the invoice date and compute the unit and total prices of valid raw rows."""
    return valid_df.withColumns(
        {
            "invoice_date": parse_invoice_time(F.col("invoice_date")),
            "unit_price": F.expr(_UNIT_PRICE),
            "total_price": F.expr(_TOTAL_PRICE),
        }
    )


def clean(raw_df: DataFrame) -> DataFrame:
    """Return one typed line per distinct valid raw row. Deduplication runs before date parsing."""
    return parse_lines(filter_valid_rows(raw_df).distinct())


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return each distinct invalid or duplicated row with its reason and removed row count."""
    return (
        _conform_to_raw_schema(raw_df)
        .groupBy(*schemas.RAW_LINES.names)
        .count()
        .withColumn("reason", _first_failed_rule())
        .filter("reason IS NOT NULL OR count > 1")
        .selectExpr(
            *schemas.RAW_LINES.names,
            f"coalesce(reason, '{DUPLICATE}') AS reason",
            "if(reason IS NULL, count - 1, count) AS removed_rows",
        )
    )


def build_cleaning_funnel(raw_df: DataFrame) -> DataFrame:
    """Count the input, removed and output rows of each cleaning step in a single pass."""
    # Rejected rows only need counting, so null out their columns to reduce the shuffle size.
    masked_cols = (
        F.expr(f"if(reason IS NULL, {name}, NULL)") for name in schemas.RAW_LINES.names
    )
    grouped = (
        _conform_to_raw_schema(raw_df)
        .withColumn("reason", _first_failed_rule())
        .groupBy("reason", *masked_cols)
    )
    removed_exprs = {
        name: f"if(reason = '{name}', count, 0)" for name in VALIDATION_RULES
    }
    removed_exprs[DUPLICATE] = "if(reason IS NULL, count - 1, 0)"
    counts = grouped.count().selectExpr(
        "coalesce(sum(count), 0) AS raw_rows",
        *(
            f"coalesce(sum({expr}), 0) AS {name}"
            for name, expr in removed_exprs.items()
        ),
    )
    steps, remaining = [], "raw_rows"
    for step_no, name in enumerate(removed_exprs, start=1):
        steps.append(f"{step_no}, '{name}', {remaining}, {name}, {remaining} - {name}")
        remaining += f" - {name}"
    return counts.selectExpr(
        f"stack({len(steps)}, {', '.join(steps)}) "
        "AS (step_no, step_name, rows_in, rows_removed, rows_out)"
    )


def _conform_to_raw_schema(raw_df: DataFrame) -> DataFrame:
    return schemas.conform_to_schema(raw_df, schemas.RAW_LINES, "the raw input")


def _first_failed_rule() -> Column:
    cases = (
        f"WHEN ({rule}) IS NOT TRUE THEN '{name}'"
        for name, rule in VALIDATION_RULES.items()
    )
    return F.expr(f"CASE {' '.join(cases)} END")
