"""Rules that map RFM scores to customer segments."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class SegmentRule(NamedTuple):
    """A segment defined by inclusive recency, frequency and monetary score ranges."""

    name: str
    r: tuple[int, int] = (1, 5)
    f: tuple[int, int] = (1, 5)
    m: tuple[int, int] = (1, 5)

    def matches(self) -> Column:
        """Check whether a row's RFM scores all fall within this rule's ranges."""
        ranges = {"r_score": self.r, "f_score": self.f, "m_score": self.m}
        predicates = (
            f"{score} BETWEEN {low} AND {high}" for score, (low, high) in ranges.items()
        )
        return F.expr(" AND ".join(predicates))


# Rules are evaluated in priority order; the first match wins.
SEGMENT_RULES = (
    SegmentRule("Lost", r=(1, 1), f=(1, 1), m=(1, 1)),
    SegmentRule("Can't Lose Them", r=(1, 2), f=(4, 5), m=(4, 5)),
    SegmentRule("Champions", r=(4, 5), f=(4, 5), m=(4, 5)),
    SegmentRule("Recent Customers", r=(4, 5), f=(1, 1), m=(1, 1)),
    SegmentRule("Loyal Customers", r=(3, 5), f=(3, 5), m=(3, 5)),
    SegmentRule("Promising", r=(3, 5), f=(1, 2), m=(1, 2)),
    SegmentRule("Potential Loyalists", r=(3, 5)),
    SegmentRule("Need Attention", r=(2, 2), f=(2, 3), m=(2, 3)),
    SegmentRule("About to Sleep", r=(2, 2), f=(1, 2), m=(1, 2)),
    SegmentRule("At Risk", f=(3, 5), m=(3, 5)),
    SegmentRule("Hibernating", f=(1, 2), m=(1, 2)),
)
OTHER = "Other"
SEGMENT_NAMES = (*(rule.name for rule in SEGMENT_RULES), OTHER)

# Special segment labels for the all-customers rollup and for customers without a segment.
ALL_SEGMENT = "All"
UNSEGMENTED = "Unsegmented"


def segment_name() -> Column:
    """Derive the segment name from `r_score`, `f_score` and `m_score`."""
    first_rule, *remaining_rules = SEGMENT_RULES
    case_expr = F.when(first_rule.matches(), first_rule.name)
    for rule in remaining_rules:
        case_expr = case_expr.when(rule.matches(), rule.name)
    return case_expr.otherwise(OTHER)


def score_digits() -> Column:
    """Combine the RFM scores into a three-digit string, such as `545`."""
    return F.expr("CAST(r_score * 100 + f_score * 10 + m_score AS STRING)")


def explode_segment_with_all() -> Column:
    """Explode each row into one for its own segment and one for the `All` rollup."""
    return F.explode(F.array("segment", F.lit(ALL_SEGMENT)))


def coalesce_segment(column: str = "segment") -> Column:
    """Replace null segments left by an outer join with `Unsegmented`."""
    return F.coalesce(column, F.lit(UNSEGMENTED)).alias(column)
