"""Tests for the physical plan properties that let queries scale to very large tables."""

import re
from datetime import date

import pytest

from tests import samples
from tillmark.operators import cleaning, line_ids
from tillmark.queries.inputs import DataFolder
from tillmark.queries.registry import discover_queries
from tillmark.sources.export_files import open_export_source


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(spark, small_data):
    return DataFolder(spark, small_data)


def run(name: str, data: DataFolder):
    return discover_queries()[name].run(data.spark, data.data_dir)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_countries", {"country", "total_price"}),
        ("daily_revenue", {"invoice_no", "invoice_date", "total_price"}),
        ("revenue_trend_drill", {"invoice_date", "total_price"}),
        ("retention_cohorts", {"invoice_date", "customer_id"}),
        ("returning_customers", {"invoice_no", "customer_id"}),
    ],
)
def test_report_uses_single_scan_with_column_pruning(plan_of, data, name, columns):
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of(run(name, data)))
    assert set(re.findall(r"(\w+):", read_schema)) == columns


def test_cleaning_pushes_down_filters_and_shuffles_once(plan_of, data):
    plan = plan_of(cleaning.clean(data.raw()))
    (filters,) = re.findall(r"PushedFilters: (.*)", plan)
    assert "IsNotNull(customer_id)" in filters and "GreaterThan(quantity,0)" in filters
    assert plan.count("hashpartitioning") == 1


def test_scoring_and_segmentation_do_not_shuffle(plan_of, data):
    assert not re.search("Exchange|Sort|Join|Window|Python", plan_of(data.segments()))


def test_clv_features_scan_transactions_once(plan_of, data):
    scans = re.findall(r"Location: (.*)", plan_of(run("clv_features", data)))
    assert sum("loaded_transactions" in scan for scan in scans) == 1


def test_search_applies_page_limit_before_shuffle_and_avoids_cross_join(plan_of, data):
    plan = plan_of(run("customer_search", data))
    assert re.search(r"row_number\(\), 100, Partial", plan)
    assert not re.search("Cartesian|NestedLoop", plan)


def test_read_days_pushes_down_date_ranges_to_history_table(plan_of, data):
    days = [date(2024, 3, 1), date(2024, 2, 29), date(2024, 12, 31), None]
    (filters,) = re.findall(
        r"PushedFilters: (.*)", plan_of(data.warehouse().lines.read_days(days))
    )
    assert "IsNull(invoice_date)" in filters
    assert re.findall(r"(\w+)\(invoice_date,([\d-]+)T00:00\)", filters) == [
        ("GreaterThanOrEqual", "2024-02-29"),
        ("LessThan", "2024-03-02"),
        ("GreaterThanOrEqual", "2024-12-31"),
        ("LessThan", "2025-01-01"),
    ]


def test_assign_line_ids_uses_one_scan_and_one_shuffle(plan_of, data):
    plan = plan_of(line_ids.assign_line_ids(data.lines().drop("line_id"), 1000))
    assert re.findall(r"Arguments: (\w+)partitioning", plan) == ["hash"]
    assert plan.count("ReadSchema") == 1 and "loaded_transactions" in plan


def test_records_are_read_directly_from_source_files(plan_of, spark, tmp_path):
    files = {
        name: lines
        for name, lines in samples.edge_case_files().items()
        if "week" in name
    }
    plan = plan_of(
        open_export_source(spark, [samples.write_files(tmp_path, files)]).records()
    )
    assert "Scan text" in plan and not re.search("Join|Exchange|parquet", plan)
