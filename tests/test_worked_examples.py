"""Compare queries with hand-calculated results on a small synthetic dataset."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests import samples
from tillmark.queries import customers, deliveries, exploration, revenue, segmentation

# Stored lines: customer, invoice, (month, day) in 2025, amount and country.
LINES = [
    (1, "a", (1, 10), 10, "Oravelle"),
    (2, "b", (1, 20), 30, "Oravelle"),
    (2, "c", (1, 25), 20, "Tavoria"),
    (1, "d", (3, 5), 90, "Østrevik"),
    (3, "e", (3, 14), 5, "Oravelle"),
]
# An already loaded line, a late-arriving line for a known invoice, and a new customer's line twice.
DELIVERY = [
    (3, "e", "3/14/2025 0:00", 5),
    (2, "c", "1/25/2025 0:00", 150),
    (4, "f", "4/1/2025 0:00", 7),
    (4, "f", "4/1/2025 0:00", 7),
]


def make_stored_line(
    customer_id: int, invoice_no: str, month_day: tuple, amount: int, country: str
) -> dict:
    prices = {
        "quantity": 1,
        "unit_price": Decimal(amount),
        "total_price": Decimal(amount),
    }
    keys = {"customer_id": customer_id, "invoice_no": invoice_no, "country": country}
    return samples.line(**prices, **keys, invoice_date=datetime(2025, *month_day))


def delivered(
    customer_id: int, invoice_no: str, invoice_date: str, amount: int
) -> dict:
    keys = {"customer_id": customer_id, "invoice_no": invoice_no}
    return samples.raw_row(
        **keys, invoice_date=invoice_date, quantity=1, unit_price=float(amount)
    )


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    data_dir = samples.write_data_dir(
        tmp_path_factory.mktemp("shop"),
        loaded_transactions=samples.add_line_ids(
            [make_stored_line(*line) for line in LINES]
        ),
        raw_transactions=[delivered(*row) for row in DELIVERY],
        country_regions=[
            {"country": c, "region_name": "Far"} for c in ("Oravelle", "Tavoria")
        ],
    )
    return lambda query: sorted(map(tuple, query(spark, data_dir).collect()), key=str)


def test_monthly_segment_history(rows_of):
    # In January customer 2 leads on all three RFM metrics. By March recency is 10, 49 and 1, and
    # frequency (2, 2 and 1) is scored by rank because of the tie, giving 335, 153 and 511.
    assert rows_of(segmentation.monthly_segment_history) == [
        ("2025-01", "Champions", 1, 50),
        ("2025-01", "Lost", 1, 10),
        ("2025-03", "At Risk", 1, 50),
        ("2025-03", "Loyal Customers", 1, 100),
        ("2025-03", "Recent Customers", 1, 5),
    ]


def test_segment_migration(rows_of):
    # Four customers fall into the bins 1, 2, 4 and 5; their scores become 244, 155, 411 and 522.
    assert rows_of(deliveries.segment_migration) == [
        ("At Risk", "Can't Lose Them", 1, 50, 200),
        ("Loyal Customers", "Can't Lose Them", 1, 100, 100),
        ("Recent Customers", "Recent Customers", 1, 5, 5),
        ("Unsegmented", "Promising", 1, 0, 7),
    ]


def test_daily_revenue_restatement(rows_of):
    assert rows_of(deliveries.daily_revenue_restatement) == [
        (date(2025, 1, 25), 1, 20, 1, 170, 1),
        (date(2025, 4, 1), 1, None, None, 7, 1),
    ]


def test_geo_revenue_rollup(rows_of):
    assert rows_of(revenue.geo_revenue_rollup) == [
        ("country", "Far", "Oravelle", 45, 3),
        ("country", "Far", "Tavoria", 20, 1),
        ("country", None, "Østrevik", 90, 1),
        ("region", "Far", None, 65, 3),
        ("region", None, None, 90, 1),
        ("total", None, None, 155, 3),
    ]


def test_revenue_concentration(rows_of):
    assert sorted(rows_of(customers.revenue_concentration)) == [
        (34, 1, 100, 100, pytest.approx(100 / 155)),
        (67, 1, 50, 50, pytest.approx(150 / 155)),
        (100, 1, 5, 5, 1),
    ]


def test_monetary_box_stats(spark, tmp_path):
    # Each of 25 customers bought later and spent more than the previous one, so the quintiles score
    # 111 to 555 and the top two are Champions. The last customer is an outlier: 1,000, not 25.
    lines = [
        make_stored_line(n, str(n), (1, n), n if n < 25 else 1000, "Oravelle")
        for n in range(1, 26)
    ]
    data_dir = samples.write_data_dir(
        tmp_path, loaded_transactions=samples.add_line_ids(lines)
    )
    limit = Decimal("23.8")
    assert exploration.monetary_box_stats(spark, data_dir).orderBy(
        "rank_no"
    ).collect() == [
        ("Lost", 1, 5, 2, 3, 4, 1, 5, 0, limit),
        ("Need Attention", 2, 5, 7, 8, 9, 6, 10, 0, limit),
        ("Loyal Customers", 3, 5, 12, 13, 14, 11, 15, 0, limit),
        ("Champions", 4, 10, 18.25, 20.5, 22.75, 16, 24, 1, limit),
    ]
