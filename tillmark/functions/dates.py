"""Date parsing, filtering and formatting.

Invoice timestamps are timezone-naive. Nothing here converts them through the session time zone,
so results are the same wherever the cluster runs.
"""

from collections.abc import Collection
from datetime import date
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported invoice timestamp formats: `3/14/2025 9:05` and `2025-03-14 09:05:00`.
_MONTH_FIRST_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4}) (\d{1,2}:\d{2})\z"
_ISO_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Ordered to match Spark's `dayofweek`, which is 1-based.
WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def parse_invoice_time(text: Column) -> Column:
    """Parse an invoice timestamp, returning null for unsupported formats and invalid dates."""
    iso_text = F.when(
        text.rlike(_MONTH_FIRST_PATTERN),
        F.regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2 $4:00"),
    ).when(text.rlike(_ISO_PATTERN), text)
    return iso_text.try_cast("timestamp_ntz")


def date_in(date_expr: str, dates: Collection[date | None]) -> Column:
    """Check whether the SQL expression `date_expr` is in `dates`. None matches null."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates if day)
    predicates = (
        [f"{date_expr} IS NOT NULL AND {date_expr} IN ({date_literals})"]
        if date_literals
        else []
    )
    if None in dates:
        predicates.append(f"{date_expr} IS NULL")
    return F.expr(" OR ".join(predicates) or "false")


def timestamp_in_dates(column: str, dates: Collection[date | None]) -> Column:
    """Check whether a timestamp column falls on one of `dates`. None matches null.

    Consecutive dates become range predicates on the raw column, which allows Parquet predicate
    pushdown to skip files.
    """
    indexed_dates = enumerate(sorted({day for day in dates if day}))
    predicates = [f"{column} IS NULL"] if None in dates else []
    for _, run in groupby(indexed_dates, lambda entry: entry[1].toordinal() - entry[0]):
        run_dates = [day for _, day in run]
        first = f"TIMESTAMP_NTZ '{run_dates[0]}'"
        last = f"TIMESTAMP_NTZ '{run_dates[-1]}'"
        predicates.append(f"{column} >= {first} AND {column} < {last} + INTERVAL 1 DAY")
    return F.expr(" OR ".join(predicates) or "false")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the start of its week (Monday)."""
    return F.trunc(date_col, "week")


def year_month(date_col: Column | str) -> Column:
    """Format a date as a year-month string, such as `2025-03`."""
    return F.date_format(date_col, "yyyy-MM")
