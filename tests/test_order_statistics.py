from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tillmark.operators.order_statistics import QUARTILES, OrderStatistics
from tillmark.sources.scratch import stage

SIZE = 3000


def series_table(
    series: dict[str, np.ndarray], tiebreaks: np.ndarray | None = None
) -> pa.Table:
    values = np.concatenate(list(series.values()))
    columns = {"series": np.repeat(list(series), SIZE), "value": values}
    if tiebreaks is not None:
        columns["tiebreak"] = np.tile(tiebreaks, len(series))
    return pa.table(columns)


@pytest.mark.parametrize("sort_limit", [1, 40, SIZE])
def test_order_statistics_match_full_sort(spark, sort_limit):
    rng = np.random.default_rng(0)
    ids = rng.integers(-(2**63), 2**63 - 1, SIZE)
    series = {
        "any": np.append(ids[2:], [-(2**63), 2**63 - 1]),
        "constant": np.full(SIZE, 7),
        "mostly_one": np.ceil(rng.pareto(1, SIZE)).astype(np.int64),
        "around_zero": rng.integers(-1500, 1500, SIZE),
        "one_giant": np.append(rng.integers(0, 50, SIZE - 1), 10**17),
    }
    df = stage(spark.createDataFrame(series_table(series, ids)))
    positions = [0, 1, 599, 600, 1500, SIZE - 2, SIZE - 1]
    actual = OrderStatistics(df, sort_limit).at(dict.fromkeys(series, positions))
    for name, values in series.items():
        sorted_pairs = sorted(zip(values.tolist(), ids.tolist()))
        assert actual[name] == {
            position: sorted_pairs[position] for position in positions
        }, name


@pytest.mark.parametrize("sort_limit", [1, SIZE])
def test_quantiles_of_doubles_match_numpy(spark, sort_limit):
    rng = np.random.default_rng(1)
    series = {
        "wide": rng.standard_cauchy(SIZE) ** 3,
        "neighbours": rng.choice([1.0, np.nextafter(1.0, 2)], SIZE),
        "zeros": rng.choice([-0.0, 0.0, 0.1], SIZE),
    }
    df = stage(spark.createDataFrame(series_table(series)))
    for name, actual in OrderStatistics(df, sort_limit).quantiles(QUARTILES).items():
        expected = np.quantile(series[name], [0.25, 0.5, 0.75])
        assert [float(value) for value in actual] == pytest.approx(
            expected, rel=1e-12, abs=0
        )


def test_interpolation_is_exact(spark):
    df = spark.sql("SELECT 0 AS series, explode(array(1L, 2L, 4L)) AS value")
    assert OrderStatistics(df).quantiles([Fraction(3, 5)]) == {0: [Fraction(12, 5)]}


def test_empty_input_returns_no_quantiles(spark):
    df = spark.range(0).selectExpr("0 AS series", "id AS value")
    assert OrderStatistics(df).quantiles(QUARTILES) == {}
