"""Backtest segments and predictions against the same customers' later purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.money import from_cents, to_cents
from tillmark.functions.segments import explode_segment_with_all
from tillmark.operators.joins import lookup_join
from tillmark.operators.ranking import number_rows
from tillmark.sources.scratch import stage

_RANK_EXPRESSIONS = {
    "risk": "churn_probability",
    "predicted": "predicted_clv",
    "spent": "double(cents)",
}


def compute_holdout_spend(lines: DataFrame, holdout_lines: DataFrame) -> DataFrame:
    """Sum each customer's spend in `cents` over holdout lines after the last day of `lines`."""
    cutoff_date = lines.select(F.to_date(F.max("invoice_date"))).scalar()
    by_customer = holdout_lines.filter(F.to_date("invoice_date") > cutoff_date).groupBy(
        "customer_id"
    )
    return by_customer.agg(F.sum(to_cents("total_price")).alias("cents"))


def evaluate_by_segment(
    churn: DataFrame, clv: DataFrame, holdout_spend: DataFrame
) -> DataFrame:
    """Compute actual churn, holdout revenue and prediction quality, per segment and overall.

    ROC AUC is derived from the mean ranks of the two classes, which avoids pairwise comparisons.
    """
    customers = stage(
        clv.select("customer_id", "segment", "predicted_clv")
        .join(churn.select("customer_id", "churn_probability"), "customer_id")
        .join(holdout_spend, "customer_id", "left")
        .withColumns({"lapsed": F.isnull("cents"), "cents": F.zeroifnull("cents")})
    ).withColumn("segment", explode_segment_with_all())
    mean_rank_diff = (
        "avg(risk) FILTER (WHERE lapsed) - avg(risk) FILTER (WHERE NOT lapsed)"
    )
    has_variance = "min(predicted) < max(predicted) AND min(spent) < max(spent)"
    correlation = (
        "covar_pop(predicted, spent) / stddev_pop(predicted) / stddev_pop(spent)"
    )
    by_segment = _with_ranks(customers).groupBy("segment")
    return by_segment.agg(
        F.count("*").alias("customer_count"),
        F.count_if("lapsed").alias("lapsed_count"),
        from_cents("sum(cents)").alias("later_revenue"),
        F.avg("churn_probability").alias("avg_churn_probability"),
        F.expr(f"0.5D + ({mean_rank_diff}) / count(*) AS churn_auc"),
        F.expr(f"if({has_variance}, {correlation}, NULL) AS clv_rank_correlation"),
    )


def _with_ranks(customers: DataFrame) -> DataFrame:
    """Add average ranks per segment, offset by a constant that affects neither AUC nor correlation.

    The distinct values of all segments are ranked in one distributed sort, so no task has to hold
    an entire segment.
    """
    stack_args = ", ".join(
        f"'{name}', {expr}" for name, expr in _RANK_EXPRESSIONS.items()
    )
    unpivoted = customers.selectExpr(
        "*", f"stack({len(_RANK_EXPRESSIONS)}, {stack_args}) AS (measure, value)"
    )
    sort_columns = ["segment", "measure", "value"]
    join_key = F.concat_ws("|", *sort_columns).alias("key")
    value_counts = unpivoted.filter("value IS NOT NULL").groupBy(*sort_columns).count()
    ranks = number_rows(value_counts, sort_columns, running=["count"]).rows
    ranks = stage(ranks.select(join_key, F.expr("running_count - count / 2 AS rank")))
    ranked = lookup_join(
        unpivoted.select("*", join_key), ranks, "key", spread_by="customer_id"
    )
    rank_columns = (
        F.expr(f"max(if(measure = '{name}', rank, NULL)) AS {name}")
        for name in _RANK_EXPRESSIONS
    )
    return ranked.groupBy(*customers.columns).agg(*rank_columns)
