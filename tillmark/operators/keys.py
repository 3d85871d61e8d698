"""Uniqueness checks for key columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.errors import DuplicateKeyError


def count_duplicate_keys(df: DataFrame, key: str) -> int:
    """Count the values of `key` that appear in more than one row."""
    if dict(df.dtypes)[key] == "bigint" and _all_ids_unique(df, key):
        return 0
    return df.groupBy(key).count().filter("count > 1").count()


def require_unique(df: DataFrame, key: str, table_name: str) -> None:
    """Raise a `DuplicateKeyError` naming the table if `key` is not unique."""
    fail_on_duplicates(count_duplicate_keys(df, key), key, table_name)


def fail_on_duplicates(duplicate_count: int, key: str, table_name: str) -> None:
    if duplicate_count:
        raise DuplicateKeyError(
            f"{table_name} holds {duplicate_count} values of {key} more than once"
        )


def _all_ids_unique(df: DataFrame, key: str) -> bool:
    """Check uniqueness exactly, shuffling one bitmask per 64 adjacent ids instead of every id."""
    bitmask_sql = f"bit_or(shiftleft(1L, int(nvl({key}, 0) & 63)))"
    duplicate_count = F.expr(f"count(*) - bit_count({bitmask_sql}) AS surplus")
    blocks_df = df.groupBy(F.shiftright(key, 6)).agg(duplicate_count)
    return not blocks_df.agg(F.max("surplus")).first()[0]
