"""Exact arithmetic for monetary amounts, counts and ratios."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmark.schemas import MONEY


def to_cents(amount: str) -> Column:
    """Convert an amount to integer cents, which Spark sums about twice as fast as wide decimals."""
    return F.expr(f"CAST({amount} * 100L AS BIGINT)")


def from_cents(cents: str) -> Column:
    """Convert the SQL expression `cents` to a decimal monetary amount."""
    return F.expr(f"CAST({cents} AS DECIMAL(18, 0)) * 0.01").cast(MONEY.simpleString())


def total(amount: str) -> Column:
    """Sum a money column, returning 0 if it has no non-null values."""
    return F.expr(f"coalesce(sum({amount}), 0)").cast(MONEY.simpleString())


def mean(column: str) -> Column:
    """Return the unrounded mean. Spark's built-in `avg` rounds a decimal mean to six places."""
    return F.expr(f"try_divide(CAST(sum({column}) AS DOUBLE), count({column}))")


def ratio(dividend: Column, divisor: Column) -> Column:
    """Return the quotient as a double, or null if the divisor is 0."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def rounded_ratio(dividend: Column, divisor: Column, places: int = 2) -> Column:
    """Return a non-negative quotient rounded half up exactly once, or null if the divisor is 0.

    Dividing decimals and then rounding would cause double rounding, turning 0.1249996 into 0.13.
    """
    scaled = dividend.cast("decimal(30, 2)") * (2 * 10**places) + divisor
    units = F.call_function("div", scaled, F.nullifzero(divisor) * 2)
    return (units * Decimal(1).scaleb(-places)).cast(f"decimal(18, {places})")


def rounded_mean(column: str, places: int = 2) -> Column:
    """Return the mean of a column's non-null values, rounded half up."""
    return rounded_ratio(F.sum(column), F.count(column), places)


def percentage(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, rounded half up to two decimal places."""
    return rounded_ratio(part * 100, whole).cast("decimal(5, 2)")
