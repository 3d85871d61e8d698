"""Small synthetic test datasets. Much of the text is deliberately malformed."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmark import schemas
from tillmark.operators.rfm import with_segment
from tillmark.operators.scoring import score
from tillmark.sources.export_format import HEADER
from tillmark.sources.scratch import stage

SCHEMAS = {
    "loaded_transactions": schemas.STORED_LINES,
    "raw_transactions": schemas.RAW_LINES,
    "export_file_lines": schemas.FILE_LINES,
    "country_regions": schemas.COUNTRY_REGIONS,
    "search_requests": schemas.SEARCH_REQUESTS,
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " mug ",
    "a,b",
    '7" pot',
    '"',
    "\\",
    "a\nb",
    "c\r\nd",
    "é™",
    "#",
]
FOREIGN_COUNTRIES = ["united kingdom", "Oravelle", "Østrevik", "Tavoria", "", None]
COUNTRIES = ["United Kingdom"] * 6 + FOREIGN_COUNTRIES


def table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema), schema)


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table as Parquet and return the directory path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def raw_row(**overrides) -> dict:
    defaults = {
        "invoice_no": "9001",
        "stock_code": "MUG",
        "description": "Blue mug",
        "quantity": 2,
        "invoice_date": "3/14/2025 9:05",
        "unit_price": 2.5,
        "customer_id": 1,
        "country": "Oravelle",
    }
    return defaults | overrides


def line(**overrides) -> dict:
    """Return the default raw row in its typed, stored form, with any overrides applied."""
    typed_fields = {
        "invoice_date": datetime(2025, 3, 14, 9, 5),
        "unit_price": Decimal("2.50"),
        "total_price": Decimal("5.00"),
    }
    return raw_row() | typed_fields | overrides


def add_line_ids(lines: list[dict]) -> list[dict]:
    return [row | {"line_id": 3 * index - 30} for index, row in enumerate(lines)]


def values(spark: SparkSession, recency, frequency, monetary) -> DataFrame:
    """Build an RFM DataFrame from three equal-length sequences, with customer IDs starting at 1."""
    rows = [
        {
            "customer_id": i,
            "recency": int(r),
            "frequency": int(f),
            "monetary": Decimal(f"{m:.2f}"),
        }
        for i, (r, f, m) in enumerate(
            zip(recency, frequency, monetary, strict=True), start=1
        )
    ]
    return make_dataframe(spark, rows, schemas.RFM_VALUES)


def segments(spark: SparkSession, recency, frequency, monetary) -> DataFrame:
    return with_segment(score(stage(values(spark, recency, frequency, monetary))))


def skewed_segments(spark: SparkSession, num_customers: int) -> DataFrame:
    """Build heavy-tailed RFM segments in which one customer has a third of all orders and spend."""
    rng = np.random.default_rng(num_customers)
    frequency = np.ceil(rng.pareto(1.5, num_customers))
    recency = 1 + 700 * rng.random(num_customers) ** frequency.clip(max=5)
    monetary = frequency * rng.lognormal(4, 1, num_customers)
    frequency[0], monetary[0] = frequency.sum() // 2, monetary.sum() / 2
    return segments(spark, recency, frequency, monetary)


def edge_case_lines() -> list[dict]:
    """Return edge-case line items for about 100 customers, one of whom has a third of the rows."""
    rng, lines = random.Random(1), []
    for order_id in range(400):
        customer_id = (
            7 if order_id % 3 == 0 else rng.choice([-5, 2**40, *range(100, 200)])
        )
        timestamp = datetime(2024, 9, 1) + timedelta(hours=rng.randrange(24 * 190))
        country = rng.choice(COUNTRIES)
        for _ in range(rng.randint(1, 3)):
            quantity = rng.choice([1, 1, 2, 12])
            price = Decimal(rng.choice([0, 85, 250])) / 100
            lines.append(
                line(
                    invoice_no=rng.choice([str(order_id)] * 20 + [None, "", "shared"]),
                    stock_code=rng.choice([None, "a", "A", "A ", *map(str, range(25))]),
                    description=rng.choice(EDGE_CASE_TEXTS),
                    quantity=quantity,
                    invoice_date=rng.choice(
                        [timestamp] * 20 + [None, timestamp + timedelta(days=1)]
                    ),
                    unit_price=price,
                    customer_id=customer_id,
                    country=country,
                    total_price=quantity * price,
                )
            )
    lines += lines[:15] + lines[:5]
    lines += [
        line(),
        line(invoice_no=None, description=None, invoice_date=None, country=None),
        line(customer_id=2, invoice_date=None),
        line(customer_id=3, invoice_no=None),
        line(
            customer_id=4,
            total_price=Decimal("0.00"),
            invoice_date=datetime(2025, 3, 20),
        ),
        line(customer_id=5, total_price=Decimal("-3.00")),
        line(customer_id=6, quantity=2**31 - 1, total_price=Decimal("9999999999.99")),
        line(
            customer_id=6,
            quantity=2**31 - 1,
            invoice_date=datetime(2023, 12, 31, 23, 59, 59),
        ),
        line(customer_id=8, invoice_date=datetime(2025, 3, 8, 2, 45)),
        line(customer_id=8, invoice_date=datetime(2025, 3, 9, 2, 30)),
        line(customer_id=9, invoice_date=datetime(2024, 10, 1)),
        line(
            customer_id=9,
            invoice_date=datetime(2024, 12, 1),
            total_price=Decimal("-5.00"),
        ),
    ]
    return add_line_ids(lines)


def edge_case_raw_rows() -> list[dict]:
    dates = [
        "03/14/2025 09:05",
        "2025-03-14 09:05:00",
        "3/9/2025 2:30",
        "11/2/2024 23:59",
        "4/1/2025 0:00",
        "2/30/2025 1:00",
        "31/5/2025 9:40",
        "3/14/2025 24:00",
        "3/14/2025 9:5",
        "3/14/25 9:05",
        " 3/14/2025 9:05",
        "3/14/2025 9:05\n",
        "2025-3-14 09:05:00",
        "2025-03-14T09:05:00",
        "0000-00-00 00:00:00",
        "",
        None,
    ]
    prices = [None, float("nan"), float("inf"), -0.0, 0.0, -1.0, 1e-9, 0.001]
    prices += [
        1.005,
        1.0049995,
        2.675,
        99999999.994,
        99999999.995,
        5012345678900.0,
        1e300,
    ]
    rows = [raw_row(invoice_date=text) for text in dates]
    rows += [raw_row(unit_price=price, customer_id=20) for price in prices]
    rows += [
        raw_row(quantity=quantity, unit_price=4.66)
        for quantity in (None, 0, -3, 2**31 - 1)
    ]
    rows += [
        raw_row(invoice_no=invoice_no)
        for invoice_no in (None, "", "C1", "c1", " C1", "A1")
    ]
    rows += [raw_row(description=text, customer_id=21) for text in EDGE_CASE_TEXTS]
    rows += [
        raw_row(customer_id=customer_id) for customer_id in (None, 2, 3, 4, 5, 7, 2**40)
    ]
    rows += [
        raw_row(customer_id=None, invoice_no="C2", quantity=-1),
        raw_row(customer_id=22, unit_price=0.001),
        raw_row(customer_id=23, invoice_date="unknown"),
        raw_row(customer_id=8, unit_price=0.001, invoice_date="1/1/2025 8:00"),
        raw_row(invoice_no=None, description=None, invoice_date=None, country=None),
    ]
    return rows + rows[::3] + [raw_row()] * 40


EDGE_CASE_FILE_LINES = [
    b"1,A,plain,2,7/1/2025 9:00,1.50,100.0,Oravelle",
    b"1,A,plain,2,7/1/2025 9:00,1.50,100.0,Oravelle",
    b'"2","B","all, quoted","3","7/2/2025 9:00","2","101","Pe\xf1alura"',
    b'3,B,"7"" pot",007,7/3/2025 9:00,0.001,-4,\\',
    b'4,B,7" pot \\",1,never,3.25,102.0, \x85',
    b'5,"","""",-1,"",-0.5,"",',
    b",,,,,,,",
    b"6,A,largest,2147483647,7/4/2025 9:00,1,9223372036854775807.0,x",
    b"",
    b"   ",
    b"7,A,too many,2147483648,7/4/2025 9:00,1,100,x",
    b"8,A,too long,1,7/4/2025 9:00,1,9223372036854775808,x",
    b"9,A,short,1",
    b"10,A,extra,1,7/4/2025 9:00,1,100,x,y",
    b'11,A,"cut short,1,7/4/2025 9:00,1,100,x',
    b'12,A,"closed" early,1,7/4/2025 9:00,1,100,x',
    b"13,A,words,six,7/4/2025 9:00,1,100,x",
    b'14,A,comma,1,7/4/2025 9:00,"3,75",100,x',
    b"15,A,exponent,1,7/4/2025 9:00,1e3,100,x",
    b"16,A,bare point,1,7/4/2025 9:00,1.,100,x",
    b"17,A,fraction,1,7/4/2025 9:00,1,100.00,x",
    b"18,A,padded, 1,7/4/2025 9:00,1,100,x",
    b"19,A,signed,+1,7/4/2025 9:00,1,100,x",
    HEADER.encode(),
]


def edge_case_files() -> dict[str, list[bytes]]:
    rng = random.Random(2)
    valid_lines = [
        f"{rng.randrange(90)},M,mug,{rng.randint(1, 9)},8/{rng.randint(1, 28)}/2025 9:00,"
        f"1.25,{rng.randrange(100, 140)}.0,Tavoria".encode()
        for _ in range(150)
    ]
    return {
        "week 1+.csv": [HEADER.encode(), *EDGE_CASE_FILE_LINES],
        "week2.csv": [HEADER.encode(), *EDGE_CASE_FILE_LINES[:3], *valid_lines],
        "header_only.csv": [HEADER.encode()],
        "no_header.csv": EDGE_CASE_FILE_LINES[:4],
    }


def file_lines(files: dict[str, list[bytes]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_bytes": content}
        for name, lines in files.items()
        for line_no, content in enumerate(lines, start=1)
    ]


def write_files(
    output_dir: Path, files: dict[str, list[bytes]], line_ending: bytes = b"\n"
) -> Path:
    output_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        (output_dir / name).write_bytes(
            b"".join(content + line_ending for content in lines)
        )
    return output_dir


def edge_case_requests() -> list[dict]:
    sort_columns = [
        None,
        "Monetary",
        "customer_id",
        "recency",
        "frequency",
        "m_score",
        "segment",
    ]
    requests = [
        ("", "All", column, ascending)
        for column in sort_columns
        for ascending in (True, False, None)
    ]
    requests += [
        (text, None, "customer_id", True) for text in (None, "1", "-", "%", "_", " 1")
    ]
    requests += [
        ("", segment, "r_score", False) for segment in ("Champions", "champions", "")
    ]
    field_names = schemas.SEARCH_REQUESTS.names
    return [
        dict(zip(field_names, (request_id, *request)))
        for request_id, request in enumerate(requests)
    ]


def edge_case_tables() -> dict[str, list[dict]]:
    regions = {
        "United Kingdom": "Home",
        "Oravelle": "Far",
        "Tavoria": None,
        "Unsold": "Far",
    }
    return {
        "loaded_transactions": edge_case_lines(),
        "raw_transactions": edge_case_raw_rows(),
        "export_file_lines": file_lines(edge_case_files()),
        "country_regions": [
            {"country": c, "region_name": r} for c, r in regions.items()
        ],
        "search_requests": edge_case_requests(),
    }
