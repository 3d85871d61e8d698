"""Row-based task sizing, so that larger tables produce more tasks rather than larger ones."""

from math import ceil

from pyspark.sql import Column, DataFrame

ROWS_PER_TASK = 400_000

# A key is skewed if it occurs at least _FREQUENT times when sampling _DRAWN_PER_TASK rows per task.
_DRAWN_PER_TASK = 100
_FREQUENT = 20


def estimate_task_count(df: DataFrame) -> int:
    """Return a task count targeting at most `ROWS_PER_TASK` rows each and at least one per core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, ceil(df.count() / ROWS_PER_TASK))


def find_skewed_keys(df: DataFrame, key: Column) -> list:
    """Return the values of `key` that would fill a large share of a task (at most a few per task).

    The keys are estimated from a sample, so they may guide partitioning but must not affect results.
    """
    sample = df.sample(min(1.0, _DRAWN_PER_TASK / ROWS_PER_TASK), seed=0)
    skewed_keys = sample.groupBy(key).count().filter(f"count >= {_FREQUENT}")
    return [value for value, _ in skewed_keys.collect()]
