"""Exact quantiles and ranks of large datasets, without a full sort or shuffle.

Spark's exact `percentile` holds all distinct values of a group in one task. Here each pass only
counts rows per value bucket, with map-side aggregation, and the next pass subdivides the buckets
that contain a requested position. Once small enough, those are sorted. A bucket that consists of
one repeated value is split on the tiebreak instead, so ties cannot cause skew.
"""

from collections import defaultdict
from collections.abc import Collection, Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import chain
from math import ceil, floor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillmark.functions.literals import join_literals

# Maximum rows sorted per task, and approximate maximum buckets collected per refinement pass.
SORT_LIMIT = 100_000
BUCKETS_PER_PASS = 32_768

# Initial buckets are log-scaled, so they need no statistics: each is about 6% wider than the last.
_INITIAL_BUCKET_SQL = "floor(16 * signum(value) * log1p(abs(double(value))))"

QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))
MEDIAN = Fraction(1, 2)


class SortKey(NamedTuple):
    """The value and tiebreak that determine a row's sort order."""

    value: int | float
    tiebreak: int


class Extent(NamedTuple):
    """The row count, minimum and maximum of a series."""

    size: int
    low: int | float
    high: int | float


class Bucket(NamedTuple):
    """Consecutive rows of a sorted series, bounded by a value range and a tiebreak range."""

    series: Hashable
    start: int
    size: int
    low: int | float
    high: int | float
    low_tie: int
    high_tie: int
    wanted: Sequence[int] = ()

    @property
    def end(self) -> int:
        return self.start + self.size


# Sorted buckets, keyed by the series and start position of their parent bucket.
Buckets = dict[tuple[Hashable, int], list[Bucket]]


class OrderStatistics:
    """Exact order statistics for a small number of series.

    `rows` has the columns `series` (low cardinality, such as metrics or segments), `value`
    (bigint or double, not null) and optionally `tiebreak` (bigint). It is scanned several times,
    so it should be materialized in storage.
    """

    def __init__(self, rows: DataFrame, sort_limit: int = SORT_LIMIT):
        tiebreak_sql = "tiebreak" if "tiebreak" in rows.columns else "0L AS tiebreak"
        self._rows = rows.selectExpr("series", "value", tiebreak_sql)
        self._kind = dict(self._rows.dtypes)["value"]
        self._sort_limit = sort_limit
        self._first_slots = _count_buckets(
            self._rows.withColumn("start", F.lit(0)), _INITIAL_BUCKET_SQL
        )
        self.series = {
            series: Extent(
                sum(bucket.size for bucket in buckets), buckets[0].low, buckets[-1].high
            )
            for (series, _), buckets in self._first_slots.items()
        }

    def at(
        self, positions: Mapping[Hashable, Collection[int]]
    ) -> dict[Hashable, dict[int, SortKey]]:
        """Return the sort keys at the given zero-based positions of each series."""
        sort_keys = {series: {} for series in positions}
        buckets, sortable = self._first_slots, []
        while buckets:
            oversized = []
            for bucket in chain.from_iterable(buckets.values()):
                requested = set(positions.get(bucket.series, ()))
                targets = [pos for pos in requested if bucket.start <= pos < bucket.end]
                if not targets:
                    continue
                if (bucket.low, bucket.low_tie) == (bucket.high, bucket.high_tie):
                    sort_keys[bucket.series] |= dict.fromkeys(
                        targets, SortKey(bucket.low, bucket.low_tie)
                    )
                elif bucket.size > self._sort_limit:
                    oversized.append(bucket)
                else:
                    sortable.append(bucket._replace(wanted=targets))
            buckets = self._narrow(oversized) if oversized else {}
        for row in self._sort(sortable) if sortable else ():
            sort_keys[row.series][row.position] = SortKey(row.value, row.tiebreak)
        return sort_keys

    def around(self, levels: Sequence[Fraction]) -> dict[Hashable, dict[int, SortKey]]:
        """Return the sort keys that bracket the given quantile levels in each series."""
        return self.at(
            {
                series: [
                    round_fn(p * (extent.size - 1))
                    for p in levels
                    for round_fn in (floor, ceil)
                ]
                for series, extent in self.series.items()
            }
        )

    def quantiles(self, levels: Sequence[Fraction]) -> dict[Hashable, list[Fraction]]:
        """Return linearly interpolated quantiles of each series, without rounding error."""
        return {
            series: [
                interpolate(sort_keys, p * (self.series[series].size - 1))
                for p in levels
            ]
            for series, sort_keys in self.around(levels).items()
        }

    def _rows_within(self, buckets: list[Bucket]) -> DataFrame:
        """Join rows to their bucket. There is at most one bucket per requested position."""
        schema = (
            f"low {self._kind}, high {self._kind}, low_tie BIGINT, high_tie BIGINT, "
            "start BIGINT, wanted ARRAY<BIGINT>"
        )
        return join_literals(
            self._rows, "series", map(Bucket._asdict, buckets), schema
        ).filter("value BETWEEN low AND high AND tiebreak BETWEEN low_tie AND high_tie")

    def _narrow(self, buckets: list[Bucket]) -> Buckets:
        """Split buckets into equal-width ranges by value, or by tiebreak if all values tie."""
        target_splits = 64 * max(bucket.size for bucket in buckets) // self._sort_limit
        num_splits = max(16, min(target_splits, BUCKETS_PER_PASS // len(buckets)))
        by_value = _part("value", "low", "high", num_splits, self._kind)
        by_tiebreak = _part("tiebreak", "low_tie", "high_tie", num_splits, "bigint")
        return _count_buckets(
            self._rows_within(buckets), f"if(low < high, {by_value}, {by_tiebreak})"
        )

    def _sort(self, buckets: list[Bucket]) -> list[Row]:
        rank = "row_number() OVER (PARTITION BY series, start ORDER BY value, tiebreak)"
        return (
            self._rows_within(buckets)
            .selectExpr(
                "series",
                "value",
                "tiebreak",
                "wanted",
                f"start + {rank} - 1 AS position",
            )
            .filter("array_contains(wanted, position)")
            .collect()
        )


def _part(column: str, low: str, high: str, num_splits: int, dtype: str) -> str:
    """Build SQL for a bucket index that is non-decreasing in `column` and differs at its bounds."""
    if dtype == "double":
        return f"floor(({column} - {low}) / ({high} - {low}) * {num_splits})"
    return f"{column} DIV greatest({high} DIV {num_splits} - {low} DIV {num_splits}, 1)"


def _count_buckets(rows: DataFrame, bucket_sql: str) -> Buckets:
    stats_df = rows.groupBy("series", "start", F.expr(bucket_sql)).agg(
        F.expr("struct(count(*), min(value), max(value), min(tiebreak), max(tiebreak))")
    )
    buckets = defaultdict(list)
    for series, start, _, stats in sorted(stats_df.collect()):
        siblings = buckets[series, start]
        siblings.append(Bucket(series, siblings[-1].end if siblings else start, *stats))
    return buckets


def interpolate(sort_keys: Mapping[int, SortKey], position: Fraction) -> Fraction:
    """Linearly interpolate the value at a position that may lie between two rows."""
    lower, upper = (
        Fraction(sort_keys[round_fn(position)].value) for round_fn in (floor, ceil)
    )
    return lower + (upper - lower) * (position % 1)


def unpivot_to_series(**columns: Column) -> Column:
    """Return a generator expression that unpivots named columns into `series` and `value`."""
    stack_args = (
        arg for name, column in columns.items() for arg in (F.lit(name), column)
    )
    return F.stack(F.lit(len(columns)), *stack_args).alias("series", "value")
