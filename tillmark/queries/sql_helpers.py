"""Helpers for building the reference SQL that the tests compare query results against."""


def substitute_lines_source(sql: str, lines_sql: str) -> str:
    """Replace references to `loaded_transactions` in `sql` with the subquery `lines_sql`."""
    return sql.replace("loaded_transactions", f"({lines_sql})")


def rounded_division_sql(dividend: str, divisor: str, dtype: str) -> str:
    """Build SQL that divides and rounds half up to two decimals using integer arithmetic."""
    return f"((({dividend} * 1000)::HUGEINT // nullif({divisor}, 0) + 5) // 10 * 0.01)::{dtype}"
