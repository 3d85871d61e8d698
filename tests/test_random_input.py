"""Fuzz tests comparing parsing and cleaning with pure Python reference implementations."""

import random
import re
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from tests import samples
from tillmark import schemas
from tillmark.operators import cleaning
from tillmark.sources import export_files

CASES = 20_000


def corrupt_text(text: str, rng: random.Random, alphabet: str) -> str:
    for _ in range(rng.randrange(3)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice([*alphabet, ""]) + text[pos + rng.randrange(2) :]
    return text


def reference_split_line(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closing" if character == '"' else state
            fields[-1] += character.replace('"', "")
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closing" else ""
            state = "quoted"
        elif state == "closing":
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None if state == "quoted" else fields


def read_by_hand(line: str) -> tuple | None:
    fields = [field or None for field in reference_split_line(line) or []]
    if len(fields) != 8:
        return None
    numeric_fields = {
        3: (r"(-?\d+)", 31),
        5: (r"(-?\d+(\.\d+)?)", 0),
        6: (r"(-?\d+)(\.0)?", 63),
    }
    for index, (pattern, bits) in numeric_fields.items():
        if fields[index]:
            match = re.fullmatch(pattern, fields[index])
            if not match or bits and not -(2**bits) <= int(match[1]) < 2**bits:
                return None
            fields[index] = int(match[1]) if bits else float(match[1])
    return tuple(fields)


def test_parsing_corrupted_lines_matches_reference_parser(spark):
    rng = random.Random(4)
    originals = [line.decode("latin-1") for line in samples.EDGE_CASE_FILE_LINES]
    lines = [
        corrupt_text(rng.choice(originals), rng, '"",,-.09 \\\xff\n')
        for _ in range(CASES)
    ]
    rows = samples.file_lines(
        {"a.csv": [b"", *(line.encode("latin-1") for line in lines)]}
    )
    source = export_files.TableExportSource(
        samples.make_dataframe(spark, rows, schemas.FILE_LINES)
    )
    actual = source.records().collect()
    assert CASES / 10 < len(actual) < CASES / 2
    assert Counter(row[1:] for row in actual) == Counter(
        filter(None, map(read_by_hand, lines))
    )


def reference_parse_date(text: str) -> datetime | None:
    date_formats = {
        r"\d\d?/\d\d?/\d{4} \d\d?:\d\d": "%m/%d/%Y %H:%M",
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
    }
    for pattern, date_format in date_formats.items():
        if re.fullmatch(pattern, text):
            try:
                return datetime.strptime(text, date_format)
            except ValueError:
                break
    return None


def test_cleaned_dates_and_amounts_match_python_reference(spark):
    rng = random.Random(5)
    dates = [
        "2/29/2024 23:59",
        "12/31/2025 0:00",
        "2025-03-09 02:30:00",
        "2024-02-29 23:59:50",
    ]
    rows = [
        samples.raw_row(
            customer_id=customer_id,
            invoice_date=corrupt_text(rng.choice(dates), rng, "01234569/:- T"),
            quantity=rng.randint(1, 5000),
            unit_price=rng.randint(1, 10**6) / 10 ** rng.randint(0, 9),
        )
        for customer_id in range(CASES)
    ]
    lines = (
        cleaning.clean(samples.make_dataframe(spark, rows, schemas.RAW_LINES))
        .toArrow()
        .to_pylist()
    )
    assert len(lines) == CASES
    for line in lines:
        raw = rows[line["customer_id"]]
        cent = Decimal("0.01")
        price = Decimal(repr(raw["unit_price"])).quantize(
            Decimal("1e-6"), ROUND_HALF_UP
        )
        assert line["invoice_date"] == reference_parse_date(raw["invoice_date"]), raw
        assert line["unit_price"] == price.quantize(cent, ROUND_HALF_UP), raw
        assert line["total_price"] == (raw["quantity"] * price).quantize(
            cent, ROUND_HALF_UP
        ), raw
