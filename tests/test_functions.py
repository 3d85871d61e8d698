from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillmark.functions import dates, display, money
from tillmark.functions.literals import join_literals, literal_frame


@pytest.fixture
def value_of(spark):
    return lambda column: spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("dividend", "divisor", "expected"),
    [
        (1, 8, Decimal("0.13")),
        (10**15 - 1, 8 * 10**15, Decimal("0.12")),
        (Decimal("9999999999999999.99"), 3, Decimal("3333333333333333.33")),
        (1, 0, None),
    ],
)
def test_rounded_ratio_avoids_double_rounding(value_of, dividend, divisor, expected):
    assert value_of(money.rounded_ratio(F.lit(dividend), F.lit(divisor))) == expected


def test_max_amount_round_trips_through_cents(spark):
    amounts_df = spark.sql("SELECT 9999999999999999.99 AS amount")
    cents_df = amounts_df.select(money.to_cents("amount").alias("cents"))
    assert (
        cents_df.select(money.from_cents("cents")).first()[0]
        == amounts_df.first().amount
    )


def test_display_formats_use_thousands_separators(value_of):
    assert (
        value_of(display.format_dollars(F.lit(Decimal("1234567.5")))) == "$1,234,567.50"
    )
    assert value_of(display.format_days(F.lit(1092))) == "1,092 days"


@pytest.mark.parametrize(
    ("days", "expected"), [([], False), ([date(2025, 1, 1)], False), ([None], True)]
)
def test_date_in_is_null_safe(value_of, days, expected):
    assert value_of(dates.date_in("date(NULL)", days)) is expected


def test_literals_preserve_precision_and_special_characters(spark):
    row = {
        "whole": -(2**63),
        "double": 0.1 + 0.2,
        "amount": Decimal("1E+3"),
        "text": "é'\"\\\n",
    }
    schema = (
        "whole BIGINT, double DOUBLE, amount DECIMAL(9, 2), text STRING, absent DATE"
    )
    assert literal_frame(spark, [row], schema).first().asDict() == row | {
        "absent": None
    }


def test_join_literals_has_inner_join_semantics(spark):
    rows = [{"id": 1, "name": "a"}, {"id": 1, "name": "b"}, {"id": 7, "name": "c"}]
    joined_df = join_literals(spark.range(3), "id", rows, "name STRING")
    assert joined_df.collect() == [(1, "a"), (1, "b")]
