"""Customer lifetime value (CLV): predict total spend from purchase behaviour.

The `m_score` feature is derived from the target. Because of this target leakage, the model
describes existing customers better than it would forecast new ones.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil, floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.money import mean, to_cents
from tillmark.functions.segments import ALL_SEGMENT
from tillmark.models import linear, metrics
from tillmark.operators.distributions import density_curves, histograms
from tillmark.operators.order_statistics import OrderStatistics
from tillmark.operators.ranking import summary_rank, summary_total
from tillmark.operators.sampling import SEED, with_holdout
from tillmark.operators.scoring import SCORE_COLUMNS
from tillmark.sources.scratch import stage

HABITS = ("avg_line_value", "avg_days_between_orders", "unique_products")
FEATURES = ("recency", "frequency", *SCORE_COLUMNS, *HABITS)
TIERS = ("High", "Medium", "Low")
LOW_LEVEL = Fraction(1, 4)
HIGH_LEVEL = Fraction(3, 4)
SEGMENTS_MARKED = 2


def with_purchase_features(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each customer's mean line value, days between purchases and distinct product count.

    Days between purchases is the mean gap, in whole 24-hour periods, between distinct invoice
    timestamps. Same-day gaps are 0, so only each day's first and last timestamp and timestamp count
    are needed. This bounds the window to one row per calendar day, even for high-volume customers.
    """
    previous_time = F.lag("last_time").over(
        Window.partitionBy("customer_id").orderBy("first_time")
    )
    purchase_features = (
        _aggregate_customer_days(lines)
        .withColumn("gap", F.extract(F.lit("DAY"), F.col("first_time") - previous_time))
        .groupBy("customer_id")
        .agg(
            F.expr("sum(cents) / (100 * sum(lines)) AS avg_line_value"),
            F.expr(
                "nvl(try_divide(sum(gap), sum(times) - 1), 0) AS avg_days_between_orders"
            ),
            F.expr("sum(products) AS unique_products"),
        )
    )
    return customers.join(purchase_features, "customer_id").select(
        *customers.columns, *HABITS
    )


def _aggregate_customer_days(lines: DataFrame) -> DataFrame:
    """Aggregate invoice timestamps per customer and day, and products per customer, in one scan.

    The product count is in each customer's null-date row. Every line is counted in both grouping
    sets, which doubles `cents` and `lines` but leaves their ratio unchanged.
    """
    grouping_sets = [["customer_id", "invoice_date"], ["customer_id", "stock_code"]]
    return (
        lines.withColumn("cents", to_cents("total_price"))
        .groupingSets(grouping_sets, "customer_id", "invoice_date", "stock_code")
        .agg(F.expr("sum(cents) AS cents"), F.expr("count(*) AS lines"))
        .groupBy("customer_id", F.to_date("invoice_date"))
        .agg(
            F.expr("min(invoice_date) AS first_time"),
            F.expr("max(invoice_date) AS last_time"),
            F.expr("count(invoice_date) AS times"),
            F.expr("count(stock_code) AS products"),
            F.expr("sum(cents) AS cents"),
            F.expr("sum(lines) AS lines"),
        )
    )


@dataclass(frozen=True)
class LifetimeValueResult:
    """A trained model (None if the training set is empty) and its per-customer predictions."""

    model: linear.LinearModel | None
    predictions: DataFrame

    def with_tiers(self) -> DataFrame:
        """Return predictions with `clv_tier`: High for the top quartile, Low for the bottom."""
        tier_col = (
            _quantile_tier(self.predictions) if self.model else F.expr("string(NULL)")
        )
        return self.predictions.withColumn("clv_tier", tier_col).select(
            "customer_id",
            "is_test",
            "actual_clv",
            "predicted_clv",
            "clv_tier",
            "segment",
        )

    def tier_limits(self) -> list[float]:
        """Return the two quantiles bounding the Medium tier, or an empty list without a model."""
        if not self.model:
            return []
        thresholds = _build_order_statistics(self.predictions).quantiles(
            [LOW_LEVEL, HIGH_LEVEL]
        )[0]
        return [float(threshold) for threshold in thresholds]

    def holdout(self) -> DataFrame:
        """Return the actual value, prediction and residual for each holdout customer."""
        return self.predictions.filter(
            "is_test AND predicted_clv IS NOT NULL"
        ).selectExpr(
            "customer_id",
            "actual_clv",
            "predicted_clv",
            "actual_clv - predicted_clv AS residual",
        )

    def accuracy(self) -> DataFrame:
        """Return one row of regression metrics for the holdout set."""
        return metrics.regression_metrics(self.holdout(), "actual_clv", "predicted_clv")

    def residual_histogram(self) -> DataFrame:
        """Return a histogram of the holdout residuals with automatic binning."""
        return histograms(self.holdout(), ["residual"]).drop("metric")

    def residual_density(self) -> DataFrame:
        """Return the density curve of the holdout residuals."""
        return density_curves(self.holdout(), ["residual"]).drop("metric")

    def importance(self) -> DataFrame:
        """Return the signed coefficients, ranked by magnitude."""
        return linear.importance(self.predictions.sparkSession, self.model)


def train(
    segments: DataFrame, lines: DataFrame, seed: int = SEED
) -> LifetimeValueResult:
    """Fit a ridge regression on an 80% training split and predict CLV for all customers."""
    split_df = with_holdout(segments, "customer_id", seed=seed)
    select_exprs = (
        "customer_id",
        "is_test",
        "monetary AS actual_clv",
        "segment",
        *FEATURES,
    )
    customers = stage(with_purchase_features(split_df, lines).selectExpr(*select_exprs))
    model = linear.fit_ridge(customers.filter("NOT is_test"), FEATURES, "actual_clv")
    predicted = model.value() if model else F.expr("double(NULL)")
    return LifetimeValueResult(
        model, customers.withColumn("predicted_clv", predicted).drop(*FEATURES)
    )


def tier(value: Column, low: float, high: float) -> Column:
    """Map a prediction to its tier. Thresholds belong to the outer tiers; High takes precedence."""
    high_tier, medium_tier, low_tier = TIERS
    return (
        F.when(value >= high, high_tier)
        .when(value <= low, low_tier)
        .otherwise(medium_tier)
    )


def _build_order_statistics(predictions: DataFrame) -> OrderStatistics:
    return OrderStatistics(
        predictions.selectExpr("0 AS series", "predicted_clv AS value")
    )


def _quantile_tier(predictions: DataFrame) -> Column:
    """Build the tier expression, using observed predictions as the quartile thresholds.

    Rounding the quartile ranks outwards gives the same tiers as using interpolated quantiles.
    """
    order_stats = _build_order_statistics(predictions)
    max_rank = order_stats.series[0].size - 1
    low = floor(LOW_LEVEL * max_rank)
    high = ceil(HIGH_LEVEL * max_rank)
    keys = order_stats.at({0: [low, high]})[0]
    return tier(F.col("predicted_clv"), keys[low].value, keys[high].value)


def tier_crosstab(tiers: DataFrame) -> DataFrame:
    """Count customers by segment and tier, with a grand total row even for empty input."""
    counts = [F.expr(f"count_if(clv_tier = '{t}') AS {t.lower()}_count") for t in TIERS]
    counts.append(F.count("*").alias("total_count"))
    grand_total = tiers.agg(*counts).withColumn("segment", F.lit(ALL_SEGMENT))
    return tiers.groupBy("segment").agg(*counts).unionByName(grand_total)


def segment_ranking(predictions: DataFrame, marked: int = SEGMENTS_MARKED) -> DataFrame:
    """Rank segments by mean predicted CLV and flag the top and bottom `marked` segments."""
    means = predictions.groupBy("segment").agg(
        F.count("*").alias("customer_count"),
        mean("actual_clv").alias("avg_actual_clv"),
        F.avg("predicted_clv").alias("avg_predicted_clv"),
    )
    ranked = means.select("*", summary_rank(F.desc("avg_predicted_clv"), "segment"))
    return ranked.withColumns(
        {
            "is_top": F.col("rank_no") <= marked,
            "is_bottom": F.col("rank_no") > summary_total(F.lit(1)) - marked,
        }
    )
