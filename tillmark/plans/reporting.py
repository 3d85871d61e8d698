"""Write summary tables to the job log."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


def report(title: str, summary: DataFrame) -> None:
    """Collect a small summary DataFrame and log it as an aligned table."""
    rows = [
        summary.columns,
        *([_format_value(value) for value in row] for row in summary.collect()),
    ]
    widths = [max(map(len, column)) for column in zip(*rows)]
    lines = ("  ".join(map(str.ljust, row, widths)).rstrip() for row in rows)
    log.info("%s\n%s", title, "\n".join(lines))


def _format_value(value: object) -> str:
    if value is None:
        return "-"
    return f"{value:.4f}" if isinstance(value, float) else str(value)
