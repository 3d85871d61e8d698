from collections import Counter

import pandas as pd
import pytest

from tests import samples
from tests.comparison import as_pandas
from tillmark.operators import scoring, segment_reports
from tillmark.queries.segmentation import approx_rfm_scores


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([1, 3, 4, 8, 9, 12, 20, 21, 35, 50], [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]),
        ([1, 2, 2, 2, 3, 4, 5, 6, 7, 8, 9], [1, 1, 1, 1, 2, 3, 3, 4, 4, 5, 5]),
        ([1, 1, 1, 1, 2, 2, 3, 4, 9, 30], [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]),
        ([4] * 7, [1, 1, 2, 3, 4, 5, 5]),
        ([4, 9], [1, 5]),
        ([4], [1]),
    ],
)
def test_scores_use_quintile_edges_or_fall_back_to_rank(spark, values, bins):
    scores = as_pandas(
        scoring.score(samples.values(spark, values, values, values)), "customer_id"
    )
    assert (
        list(scores.f_score) == list(scores.m_score) == list(6 - scores.r_score) == bins
    )


def test_scores_match_pandas(spark):
    scores = as_pandas(samples.skewed_segments(spark, 2002), "customer_id")
    assert list(scores.r_score) == list(5 - pd.qcut(scores.recency, 5, labels=False))
    assert list(scores.m_score) == list(
        1 + pd.qcut(scores.monetary.astype(float), 5, labels=False)
    )
    ranks = scores.frequency.rank(method="first")
    assert list(scores.f_score) == list(1 + pd.qcut(ranks, 5, labels=False))


def test_segment_rules_cover_all_score_combinations(spark):
    cells = segment_reports.cell_summary(samples.segments(spark, [], [], [])).collect()
    segment_by_score = {cell.rfm_score: cell.segment for cell in cells}
    assert Counter(segment_by_score.values()) == {
        "Potential Loyalists": 36,
        "Other": 22,
        "Loyal Customers": 19,
        "Promising": 10,
        "At Risk": 9,
        "Can't Lose Them": 8,
        "Champions": 8,
        "Need Attention": 4,
        "Hibernating": 3,
        "About to Sleep": 3,
        "Recent Customers": 2,
        "Lost": 1,
    }
    assert [
        segment_by_score[cell] for cell in ("511", "311", "222", "221", "244", "243")
    ] == [
        "Recent Customers",
        "Promising",
        "Need Attention",
        "About to Sleep",
        "Can't Lose Them",
        "At Risk",
    ]


def assert_edges_are_near_the_quintiles(scores: pd.DataFrame):
    row_count = len(scores)
    tolerance = 0.001 * len(scores) + 1
    for metric, bins in zip(
        scoring.METRICS, (6 - scores.r_score, scores.f_score, scores.m_score)
    ):
        values = scores[metric].astype(float)
        for quintile in range(1, 5):
            edge = values[bins <= quintile].max()
            assert ((values <= edge) == (bins <= quintile)).all()
            lower_rank = (values < edge).sum()
            upper_rank = (values <= edge).sum()
            assert (
                lower_rank - tolerance
                < quintile * row_count / 5
                <= upper_rank + tolerance
            )


def test_approximate_scores(spark, medium_data):
    assert_edges_are_near_the_quintiles(
        approx_rfm_scores(spark, medium_data).toPandas()
    )


def test_approximate_scores_beyond_sketch_capacity(spark):
    values = samples.skewed_segments(spark, 60_000).select(
        "customer_id", *scoring.METRICS
    )
    scores = scoring.score_approximately(values.repartition(5))
    assert_edges_are_near_the_quintiles(as_pandas(scores, "customer_id"))
