"""Number formatting for dashboard cards."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_count(count: Column) -> Column:
    """Format a count with thousands separators, such as `1,234`."""
    return F.format_number(count, 0)


def format_dollars(amount: Column) -> Column:
    """Format an amount in dollars, such as `$1,234.50`."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def format_days(days: Column) -> Column:
    """Format a duration in days, such as `92 days`."""
    return F.concat(format_count(days), F.lit(" days"))
