"""Distributions of customer metrics: histograms, density curves, box plots and scatter points."""

from bisect import bisect_left
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from math import ceil, floor, pi, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.literals import join_literals, literal_frame
from tillmark.functions.money import to_cents, total
from tillmark.functions.segments import ALL_SEGMENT, explode_segment_with_all
from tillmark.operators.order_statistics import (
    QUARTILES,
    OrderStatistics,
    unpivot_to_series,
)
from tillmark.operators.ranking import summary_rank
from tillmark.operators.scaling import Scaler

GRID_POINTS = 200
WHISKER_IQR_MULTIPLIER = Fraction(3, 2)
AXIS_LIMIT_QUANTILE = Fraction(95, 100)

# Values are pre-binned at 1/64 of the bandwidth, which changes a density by less than 0.2%.
_BINS_PER_BANDWIDTH = 64
_GRID_AGGREGATES = {
    "size": "double(count(*))",
    "low": "min(value)",
    "step": f"(max(value) - min(value)) / {GRID_POINTS - 1}",
    "bandwidth": "stddev_samp(value) * pow(count(*), -0.2)",
}


def automatic_bin_count(row_count: int, value_range: Fraction, iqr: Fraction) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts, computed exactly."""
    if not value_range:
        return 1
    sturges_bins = 1 + (row_count - 1).bit_length()
    if not iqr:
        return sturges_bins
    fd_bins_cubed = row_count * (value_range / (2 * iqr)) ** 3
    return max(
        sturges_bins, bisect_left(range(2**62), fd_bins_cubed, key=lambda bins: bins**3)
    )


def histograms(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-empty histogram bins of each column, with the column name as `metric`.

    Integer and money columns are binned with integer arithmetic, so a value on a bin edge always
    falls into the upper bin.
    """
    dtypes = dict(df.dtypes)
    if any(dtypes[column] == "double" for column in columns):
        sql_type, scale, to_value = "DOUBLE", 1, _as_double
        bin_index = "floor((value - low) / (high - low) * bin_count)"
    else:
        sql_type, scale, to_value = "BIGINT", 100, to_cents
        bin_index = "CAST(value - low AS DECIMAL(19, 0)) * bin_count DIV (high - low)"
    series_df = df.select(
        unpivot_to_series(**{column: to_value(column) for column in columns})
    )

    order_stats = OrderStatistics(series_df)
    bin_specs = []
    for series, (q1, _, q3) in order_stats.quantiles(QUARTILES).items():
        row_count, low, high = order_stats.series[series]
        bin_count = automatic_bin_count(
            row_count, Fraction(high) - Fraction(low), q3 - q1
        )
        bin_specs.append(
            {"series": series, "low": low, "high": high, "bin_count": bin_count}
        )

    bin_no = F.expr(
        f"if(value = high, bin_count, least({bin_index} + 1, bin_count)) AS bin_no"
    )
    edge_template = f"(low + double(high - low) * ({{}}) / bin_count) / {scale}"
    return (
        join_literals(
            series_df,
            "series",
            bin_specs,
            f"low {sql_type}, high {sql_type}, bin_count BIGINT",
        )
        .groupBy("series", "low", "high", "bin_count", bin_no)
        .count()
        .selectExpr(
            "series AS metric",
            "bin_no",
            "bin_count",
            f"{edge_template.format('bin_no - 1')} AS bin_lower",
            f"{edge_template.format('bin_no')} AS bin_upper",
            "count AS customer_count",
        )
    )


def density_curves(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate Gaussian kernel densities with Scott's bandwidth on a grid over each column's range.

    Constant columns are omitted.
    """
    series_df = df.select(
        unpivot_to_series(**{column: _as_double(column) for column in columns})
    )
    aggs = (F.expr(f"{sql} AS {name}") for name, sql in _GRID_AGGREGATES.items())
    grids = [
        row.asDict()
        for row in series_df.groupBy("series").agg(*aggs).collect()
        if row.step
    ]
    grid_schema = ", ".join(f"{name} DOUBLE" for name in _GRID_AGGREGATES)
    densities_df = _kernel_sums(join_literals(series_df, "series", grids, grid_schema))
    return (
        literal_frame(df.sparkSession, grids, f"series STRING, {grid_schema}")
        .selectExpr("*", f"explode(sequence(0L, {GRID_POINTS - 1})) AS point")
        .join(F.broadcast(densities_df), ["series", "point"], "left")
        .selectExpr(
            "series AS metric",
            "int(point + 1) AS point_no",
            "low + point * step AS grid_value",
            "bandwidth",
            "coalesce(density, 0) AS density",
        )
    )


def _as_double(column: str) -> Column:
    return F.col(column).cast("double")


def _kernel_sums(values_with_grid_df: DataFrame) -> DataFrame:
    """Aggregate values into narrow bins and sum their weighted kernels at each grid point."""
    bin_index = F.expr(f"floor((value - low) / bandwidth * {_BINS_PER_BANDWIDTH})")
    bins_df = values_with_grid_df.groupBy("series", *_GRID_AGGREGATES, bin_index).agg(
        F.count("*").alias("weight"), F.avg("value").alias("value")
    )
    kernel_sql = (
        f"exp(-pow((low + point * step - value) / bandwidth, 2) / 2) / {sqrt(2 * pi)}D"
    )
    return (
        bins_df.selectExpr("*", f"explode(sequence(0L, {GRID_POINTS - 1})) AS point")
        .groupBy("series", "point")
        .agg(F.expr(f"sum(weight / size * {kernel_sql} / bandwidth) AS density"))
    )


def spend_boxplot_stats(segments_df: DataFrame) -> DataFrame:
    """Compute spend box plot statistics per segment, ranked by median, with the axis limit."""
    cents = to_cents("monetary")
    spend_df = segments_df.select(
        explode_segment_with_all().alias("series"), cents.alias("value")
    )
    quantiles = OrderStatistics(spend_df).quantiles((*QUARTILES, AXIS_LIMIT_QUANTILE))
    box_stats = [
        {
            "segment": segment,
            "q1": _cents_to_amount(q1),
            "q2": _cents_to_amount(q2),
            "q3": _cents_to_amount(q3),
            "axis_limit": _cents_to_amount(quantiles[ALL_SEGMENT][-1]),
            "low_fence": ceil(q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1)),
            "high_fence": floor(q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)),
        }
        for segment, (q1, q2, q3, _) in quantiles.items()
        if segment != ALL_SEGMENT
    ]
    amount_columns = ("q1", "q2", "q3", "axis_limit")
    fields = [
        *(f"{name} DECIMAL(20, 4)" for name in amount_columns),
        "low_fence LONG, high_fence LONG",
    ]

    inlier_spend = F.when(
        cents.between(F.col("low_fence"), F.col("high_fence")), F.col("monetary")
    )
    stats_df = (
        join_literals(segments_df, "segment", box_stats, ", ".join(fields))
        .groupBy("segment", *amount_columns)
        .agg(
            F.count("*").alias("customer_count"),
            F.min(inlier_spend).alias("lowest"),
            F.max(inlier_spend).alias("highest"),
            F.count_if(inlier_spend.isNull()).alias("outlier_count"),
        )
    )
    return stats_df.select(
        "segment",
        summary_rank("q2", "segment"),
        "customer_count",
        "q1",
        "q2",
        "q3",
        F.least("lowest", "q1").alias("whisker_low"),
        F.greatest("highest", "q3").alias("whisker_high"),
        "outlier_count",
        "axis_limit",
    )


def _cents_to_amount(cents: Fraction) -> Decimal:
    """Convert interpolated cents to an amount with four decimal places."""
    return Decimal(int(cents * 100)).scaleb(-4)


def scatter_points(segments_df: DataFrame) -> DataFrame:
    """Aggregate customers by segment, recency and frequency for the scatter and bubble charts."""
    return segments_df.groupBy("segment", "recency", "frequency").agg(
        F.count("*").alias("customer_count"), total("monetary").alias("total_monetary")
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair; null if either is constant."""
    standardized_df = Scaler.fit(df, columns).transform(df)
    product_sums_df = standardized_df.selectExpr(
        *(
            f"sum(z_{a} * z_{b}) AS {a}_by_{b}"
            for a in columns
            for b in columns
            if a <= b
        )
    )
    # A constant column standardizes to all zeros, which makes the denominator zero.
    stack_rows = [
        f"'{a}', '{b}', {min(a, b)}_by_{max(a, b)}, {a}_by_{a}, {b}_by_{b}"
        for a in columns
        for b in columns
    ]
    return product_sums_df.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (metric_a, metric_b, ab, aa, bb)"
    ).selectExpr(
        "metric_a",
        "metric_b",
        "try_divide(ab, greatest(sqrt(aa * bb), abs(ab))) AS correlation",
    )
