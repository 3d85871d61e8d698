"""Quintile scores from 1 to 5 for recency, frequency and monetary value.

Each score depends only on how a customer compares with four cut points. The cut points are computed
by exact selection and broadcast to every task, so scoring does not sort or shuffle the customers.
All three metrics are scaled by 100 and stored as integers so that comparisons are exact.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from math import floor
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.literals import literal_frame
from tillmark.functions.money import to_cents
from tillmark.functions.segments import score_digits
from tillmark.operators.order_statistics import (
    Extent,
    SortKey,
    OrderStatistics,
    interpolate,
)

METRICS = ("recency", "frequency", "monetary")
SCORE_COLUMNS = ("r_score", "f_score", "m_score")
SCORE_RANGE = range(1, 6)

# Maximum rank error of an approximate edge, as a fraction of the customer count.
RANK_ERROR = 0.0002

_QUINTILE_LEVELS = tuple(Fraction(i, 5) for i in range(1, 5))
_MAX_TIEBREAK = 2**63 - 1
# Used when there are no customers to compute cut points from, so the values are arbitrary.
_PLACEHOLDER_CUTS = (SortKey(0, 0),) * len(_QUINTILE_LEVELS)


class Quintiles(NamedTuple):
    """Quintile bins for one metric. Each cut is a bin's inclusive (value, customer) upper bound."""

    customer_count: int
    edges: list[Fraction]
    uses_rank: bool
    cuts: list[SortKey]

    @classmethod
    def of(cls, extent: Extent, keys: Mapping[int, SortKey]) -> "Quintiles":
        """Bin by value if all six edges are distinct; otherwise by rank, breaking ties by ID."""
        size, low, high = extent
        positions = [level * (size - 1) for level in _QUINTILE_LEVELS]
        edges = [
            Fraction(low),
            *(interpolate(keys, p) for p in positions),
            Fraction(high),
        ]
        uses_rank = len(set(edges)) < len(edges)
        cuts = [keys[floor(position)] for position in positions]
        if not uses_rank:
            cuts = [SortKey(cut.value, _MAX_TIEBREAK) for cut in cuts]
        return cls(size, edges, uses_rank, cuts)


def filter_scorable_customers(values: DataFrame) -> DataFrame:
    """Return the customers with at least one dated purchase."""
    return values.filter("recency IS NOT NULL")


def score(values: DataFrame) -> DataFrame:
    """Add the R, F and M scores, the combined RFM score and the score total to customer values."""
    cuts = _get_cuts_by_metric(_find_quintiles(values)[0])
    return _with_scores(_with_constant_cuts(values, cuts), values.columns)


def score_by_period(values: DataFrame, period_column: str) -> DataFrame:
    """Score each period independently. `period_column` holds a zero-based integer period index."""
    rows = (
        {period_column: period_no, **_cut_columns(_get_cuts_by_metric(quintiles))}
        for period_no, quintiles in _find_quintiles(values, period_column).items()
    )
    schema = ", ".join(
        [f"{period_column} INT", *(f"{name} BIGINT" for name in _cut_columns({}))]
    )
    cuts = literal_frame(values.sparkSession, rows, schema)
    return _with_scores(values.join(F.broadcast(cuts), period_column), values.columns)


def score_approximately(values: DataFrame, rank_error: float = RANK_ERROR) -> DataFrame:
    """Add scores using single-pass approximate quantiles. Equal values get the same score."""
    scaled_metrics = filter_scorable_customers(values).select(
        *(to_cents(metric).alias(metric) for metric in METRICS)
    )
    # Unlike the SQL function, approxQuantile merges sketches by tree aggregation, not in one task.
    quantiles = scaled_metrics.approxQuantile(
        METRICS, [float(level) for level in _QUINTILE_LEVELS], rank_error
    )
    cuts = {
        metric: [SortKey(int(edge), _MAX_TIEBREAK) for edge in edges]
        for metric, edges in zip(METRICS, quantiles)
        if edges
    }
    return _with_scores(_with_constant_cuts(values, cuts), values.columns)


def quintile_edges(values: DataFrame) -> DataFrame:
    """Return each metric's six bin edges and whether ties forced rank-based binning."""
    rows = [
        {
            "metric": metric,
            "customer_count": quintiles.customer_count,
            **{
                f"edge_{i}": Decimal(int(edge * 10)) / 1000
                for i, edge in enumerate(quintiles.edges)
            },
            "uses_rank": quintiles.uses_rank,
        }
        for metric, quintiles in _find_quintiles(values)[0].items()
    ]
    edge_fields = ", ".join(
        f"edge_{i} DECIMAL(19, 3)" for i in range(len(_QUINTILE_LEVELS) + 2)
    )
    schema = f"metric STRING, customer_count BIGINT, {edge_fields}, uses_rank BOOLEAN"
    return literal_frame(values.sparkSession, rows, schema)


def _find_quintiles(
    values: DataFrame, period_expr: str = "0"
) -> dict[int, dict[str, Quintiles]]:
    """Compute the quintiles for every period and metric in a few shared passes."""
    metrics = F.posexplode(F.array(*map(to_cents, METRICS))).alias("metric_no", "value")
    series_expr = f"{period_expr} * {len(METRICS)} + metric_no AS series"
    statistics = OrderStatistics(
        filter_scorable_customers(values)
        .select("*", metrics)
        .selectExpr(series_expr, "value", "customer_id AS tiebreak")
    )
    quintiles = defaultdict(dict)
    for series_no, keys in statistics.around(_QUINTILE_LEVELS).items():
        period_no, metric_no = divmod(series_no, len(METRICS))
        quintiles[period_no][METRICS[metric_no]] = Quintiles.of(
            statistics.series[series_no], keys
        )
    return quintiles


def _get_cuts_by_metric(
    quintiles_by_metric: Mapping[str, Quintiles],
) -> dict[str, list[SortKey]]:
    return {metric: quintiles.cuts for metric, quintiles in quintiles_by_metric.items()}


def _cut_columns(cuts: Mapping[str, Sequence[SortKey]]) -> dict[str, int]:
    """Flatten the cut points into columns such as `recency_0_value` and `recency_0_tiebreak`."""
    return {
        f"{metric}_{index}_{field}": value
        for metric in METRICS
        for index, cut in enumerate(cuts.get(metric, _PLACEHOLDER_CUTS))
        for field, value in cut._asdict().items()
    }


def _with_constant_cuts(
    values: DataFrame, cuts: Mapping[str, Sequence[SortKey]]
) -> DataFrame:
    constants = (f"{value}L AS {name}" for name, value in _cut_columns(cuts).items())
    return values.selectExpr("*", *constants)


def _with_scores(
    values_with_cuts: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return `passthrough_columns` plus scores from the cut columns. Low recency scores high."""
    scaled_metrics = {f"{metric}_value": to_cents(metric) for metric in METRICS}
    score_exprs = (
        f"5 - ({_count_cuts_below_sql('recency')}) AS r_score",
        f"1 + {_count_cuts_below_sql('frequency')} AS f_score",
        f"1 + {_count_cuts_below_sql('monetary')} AS m_score",
    )
    return (
        filter_scorable_customers(values_with_cuts)
        .withColumns(scaled_metrics)
        .selectExpr(*passthrough_columns, *score_exprs)
        .withColumns(
            {
                "rfm_score": score_digits(),
                "rfm_total": F.expr(" + ".join(SCORE_COLUMNS)),
            }
        )
    )


def _count_cuts_below_sql(metric: str) -> str:
    return " + ".join(
        f"if({metric}_value > {metric}_{i}_value "
        f"OR {metric}_value = {metric}_{i}_value AND customer_id > {metric}_{i}_tiebreak, 1, 0)"
        for i in range(len(_QUINTILE_LEVELS))
    )
