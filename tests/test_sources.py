import csv
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests import samples
from tests.comparison import assert_same_rows
from tillmark import schemas
from tillmark.errors import ConfigurationError, MissingInputError, SchemaError
from tillmark.operators import cleaning
from tillmark.session import create_isolated_session
from tillmark.sources import export_files, scratch, versions
from tillmark.sources.tables import read_table
from tillmark.sources.warehouse import LINES, Warehouse


@pytest.mark.parametrize("line_end", [b"\n", b"\r\n"])
def test_file_source_matches_table_source_across_input_splits(
    spark, tmp_path, line_end
):
    files = samples.edge_case_files() | {
        "_site.csv": samples.EDGE_CASE_FILE_LINES[1:],
        "blank_start.csv": [
            b"",
            b'1,A,"two\rlines",1,,1,1,x',
            *samples.EDGE_CASE_FILE_LINES * 3,
        ],
    }
    folder = samples.write_files(tmp_path / "delivery", files, line_end)
    session = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": "700"}
    )
    actual = export_files.open_export_source(session, [tmp_path / "absent", folder])
    lines_df = samples.make_dataframe(
        spark, samples.file_lines(files), schemas.FILE_LINES
    )
    expected = export_files.TableExportSource(lines_df)
    assert_same_rows(actual.records(), expected.records())
    assert_same_rows(actual.malformed_lines(), expected.malformed_lines())
    assert_same_rows(actual.audit(), expected.audit())
    assert expected.records().filter("description = 'two\rlines'").count() == 1


def test_audit_includes_empty_files(spark, tmp_path):
    folder = samples.write_files(
        tmp_path / "delivery", {"50% a+b.csv": [], "_hidden.csv": []}
    )
    assert sorted(
        export_files.open_export_source(spark, [folder]).audit().collect()
    ) == [
        ("50% a+b.csv", False, 0, 0, 0, 0),
        ("_hidden.csv", False, 0, 0, 0, 0),
    ]


def test_missing_input_error_lists_searched_paths(spark, tmp_path):
    with pytest.raises(MissingInputError, match="first.*second"):
        export_files.open_export_source(
            spark, [tmp_path / "first", tmp_path / "second"]
        )


def records(spark, lines: list[bytes]):
    rows = samples.file_lines({"a.csv": [b"header", *lines]})
    return export_files.TableExportSource(
        samples.make_dataframe(spark, rows, schemas.FILE_LINES)
    ).records()


def test_fields_are_unquoted_and_typed(spark):
    actual = records(spark, samples.EDGE_CASE_FILE_LINES[2:6])
    assert sorted(row[1:] for row in actual.collect()) == [
        ("2", "B", "all, quoted", 3, "7/2/2025 9:00", 2.0, 101, "Peñalura"),
        ("3", "B", '7" pot', 7, "7/3/2025 9:00", 0.001, -4, "\\"),
        ("4", "B", '7" pot \\"', 1, "never", 3.25, 102, " \x85"),
        ("5", None, '"', -1, None, -0.5, None, None),
    ]


def test_long_quoted_field_is_not_truncated(spark):
    line = b'1,A,"' + b'x"",' * 50_000 + b'",1,,1,1,'
    assert records(spark, [line]).first().description == 'x",' * 50_000


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        (
            {"unit_price": 0.001, "quantity": 5},
            {"unit_price": 0, "total_price": Decimal("0.01")},
        ),
        ({"unit_price": 1.0049995}, {"unit_price": Decimal("1.01")}),
        ({"unit_price": 1.0049995}, {"total_price": Decimal("2.01")}),
        (
            {"invoice_date": "3/9/2025 2:30"},
            {"invoice_date": datetime(2025, 3, 9, 2, 30)},
        ),
        ({"invoice_date": "2/29/2025 2:30"}, {"invoice_date": None}),
        ({"invoice_no": " C1"}, {"invoice_no": " C1"}),
    ],
)
def test_cleaning_edge_cases(spark, changes, expected):
    raw_df = samples.make_dataframe(
        spark, [samples.raw_row(**changes)], schemas.RAW_LINES
    )
    assert cleaning.clean(raw_df).select(*expected).first().asDict() == expected


def test_schema_error_lists_missing_columns(spark, tmp_path):
    spark.range(1).selectExpr("'x' AS country").write.parquet(str(tmp_path / "narrow"))
    with pytest.raises(SchemaError, match="lacks the columns region_name"):
        read_table(spark, tmp_path / "narrow", schemas.COUNTRY_REGIONS)
    with pytest.raises(SchemaError, match="invoice_no"):
        cleaning.clean(spark.range(1))


def test_csv_round_trips_through_spark_and_python_readers(spark, warehouse):
    microsecond_row = samples.line(
        line_id=-99, invoice_date=datetime(2025, 1, 2, 3, 4, 5, 678901)
    )
    rows = [*samples.edge_case_lines(), microsecond_row]
    lines_df = samples.make_dataframe(spark, rows, schemas.STORED_LINES)
    assert warehouse.replace_csv("lines", lines_df) == len(rows)
    assert_same_rows(warehouse.read_csv("lines", lines_df.schema), lines_df)
    descriptions = {}
    for part_file in Path(warehouse.location("lines").uri).glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as file:
            descriptions |= {
                int(r["line_id"]): r["description"] for r in csv.DictReader(file)
            }
    assert descriptions == {row["line_id"]: row["description"] or "" for row in rows}


@pytest.mark.parametrize("name", ["", ".", "..", "a/../b", "/a", "a/"])
def test_warehouse_rejects_unsafe_dataset_paths(spark, warehouse, name):
    with pytest.raises(ConfigurationError):
        warehouse.replace(name, spark.range(1))


def test_warehouse_rejects_unrelated_non_empty_directory(spark, tmp_path):
    (tmp_path / LINES).mkdir()
    with pytest.raises(
        ConfigurationError, match="neither a warehouse nor an empty folder"
    ):
        Warehouse(spark, tmp_path)


def test_partially_written_dataset_is_treated_as_missing(spark, warehouse):
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace(
            "numbers", spark.range(9).filter("id < 8 OR raise_error('stopped')")
        )
    with pytest.raises(MissingInputError, match="numbers is missing"):
        warehouse.read("numbers")


def test_failed_overwrite_preserves_dataset_and_label(spark, warehouse):
    warehouse.replace("numbers", spark.range(3), label="first")
    failing_df = spark.range(9).filter("id < 8 OR raise_error('stopped')")
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace("numbers", failing_df, label="second")
    assert (warehouse.read("numbers").count(), warehouse.label("numbers")) == (
        3,
        "first",
    )


def test_cleanup_deletes_only_old_versions_from_current_run(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    versions._written_by_this_run.clear()
    for size in range(2, 7):
        warehouse.replace("numbers", spark.range(size))
    retained_versions = sorted(
        int(folder.name[1:]) for folder in warehouse.location("numbers").matching("v*")
    )
    assert retained_versions == [1, 4, 5, 6] and warehouse.read("numbers").count() == 6


def test_read_days_prunes_month_partitions(spark, warehouse):
    rows = samples.edge_case_lines()
    warehouse.lines.replace(samples.make_dataframe(spark, rows, schemas.STORED_LINES))
    days = [date(2025, 3, 14), None]
    # Corrupt other months' files so the read fails unless their partitions are pruned.
    other_files = list(
        Path(warehouse.lines.folder.uri).glob("*/order_month=2024*/*.parquet")
    )
    assert other_files
    for part_file in other_files:
        part_file.write_bytes(b"unreadable")
    expected = [
        row
        for row in rows
        if (row["invoice_date"] and row["invoice_date"].date()) in days
    ]
    assert_same_rows(
        warehouse.lines.read_days(days), samples.table(expected, schemas.STORED_LINES)
    )


def test_history_is_read_only(spark, tmp_path, awkward_data):
    warehouse = Warehouse(
        spark, tmp_path, f"{awkward_data}/loaded_transactions.parquet"
    )
    with pytest.raises(ConfigurationError, match="read-only"):
        warehouse.lines.replace(warehouse.read(LINES))


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_shared_checkpoint_directory():
    conf = {scratch.CHECKPOINT_SETTING: "hdfs:///shared"}
    assert (
        scratch.get_shared_folder(make_stub_session("yarn", conf)) == "hdfs:///shared"
    )
    assert (
        scratch.get_shared_folder(make_stub_session("local[2]", conf))
        == "hdfs:///shared"
    )
    assert Path(scratch.get_shared_folder(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(ConfigurationError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_folder(make_stub_session("yarn", {}))
