"""Tests for delivery merges and derived table updates, including idempotency and crash recovery."""

import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.comparison import assert_same_rows, run_sql
from tillmark import schemas
from tillmark.operators import joins, line_ids
from tillmark.plans import deliveries, repair, segmentation
from tillmark.queries import deliveries as queries
from tillmark.queries.deliveries import MERGE_NEW_TRANSACTIONS_SQL
from tillmark.queries.ingest import DOUBLE_LOAD_REPAIR_SQL
from tillmark.queries.inputs import DataFolder
from tillmark.queries.revenue import DAILY_REVENUE_SQL
from tillmark.queries.segmentation import CUSTOMER_SEGMENTS_SQL, RFM_VALUES_SQL
from tillmark.queries.sql_helpers import substitute_lines_source
from tillmark.sources import warehouse as warehouse_module
from tillmark.sources.locations import Location
from tillmark.sources.warehouse import LINES, SEGMENTS, VALUES, Warehouse

DERIVED_TABLE_SQL = {
    VALUES: RFM_VALUES_SQL,
    SEGMENTS: CUSTOMER_SEGMENTS_SQL,
    deliveries.DAILY_REVENUE: DAILY_REVENUE_SQL,
}


@pytest.fixture
def data(spark, awkward_data):
    return DataFolder(spark, awkward_data)


@pytest.fixture
def loaded(warehouse, data):
    warehouse.lines.replace(data.lines())
    segmentation.store_values(warehouse)
    deliveries.store_daily_revenue(warehouse)
    return warehouse


def assert_warehouse_matches_merge(warehouse: Warehouse, data: DataFolder):
    lines_df = warehouse.read(LINES)
    expected = run_sql(MERGE_NEW_TRANSACTIONS_SQL, data.data_dir).select(
        schemas.CLEAN_LINES.names
    )
    assert_same_rows(lines_df.drop("line_id"), expected)
    assert lines_df.select("line_id").distinct().count() == expected.num_rows
    for name, sql in DERIVED_TABLE_SQL.items():
        expected = run_sql(
            substitute_lines_source(sql, MERGE_NEW_TRANSACTIONS_SQL), data.data_dir
        )
        assert_same_rows(warehouse.read(name), expected)


def test_delivery_processing_is_idempotent(loaded, data):
    deliveries.process_delivery(loaded, data.raw())
    versions = [
        loaded.version(name) for name in (LINES, VALUES, deliveries.DAILY_REVENUE)
    ]
    assert deliveries.merge(loaded, data.raw()) == 0
    assert deliveries.restate_daily_revenue(loaded).isEmpty()
    assert {row.change_type for row in deliveries.update_values(loaded).collect()} == {
        "kept"
    }
    assert (
        deliveries.refresh_segments(loaded)
        .filter("from_segment != to_segment")
        .isEmpty()
    )
    assert versions == [
        loaded.version(name) for name in (LINES, VALUES, deliveries.DAILY_REVENUE)
    ]
    assert_warehouse_matches_merge(loaded, data)


def test_derived_tables_catch_up_after_overlapping_deliveries(loaded, data):
    assert deliveries.merge(loaded, data.raw().filter("customer_id < 10")) > 0
    deliveries.process_delivery(loaded, data.raw().filter("customer_id > 3"))
    assert loaded.lines.last_load() == 2
    assert_warehouse_matches_merge(loaded, data)


def test_uncommitted_load_is_not_visible_and_can_be_retried(loaded, data, monkeypatch):
    original_write_text = Location.write_text

    def interrupt_write(location, _):
        original_write_text(location, "")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "write_text", interrupt_write)
        deliveries.merge(loaded, data.raw())
    assert_same_rows(loaded.read(LINES), data.lines())
    deliveries.process_delivery(loaded, data.raw())
    assert_warehouse_matches_merge(loaded, data)


def test_reports_are_correct_after_each_write_fails_once(loaded, data, monkeypatch):
    loaded.replace(SEGMENTS, data.segments())
    original_write = warehouse_module._write
    failed_tables = []

    def fail_first_write(name, df, save):
        if name not in failed_tables:
            failed_tables.append(name)
            df = df.filter(
                "monotonically_increasing_id() = 0 OR raise_error('stopped')"
            )
        return original_write(name, df, save)

    monkeypatch.setattr(warehouse_module, "_write", fail_first_write)
    deliveries.merge(loaded, data.raw())
    migration_df = None
    while migration_df is None:
        try:
            deliveries.restate_daily_revenue(loaded)
            migration_df = deliveries.refresh_segments(loaded)
        except Exception as error:
            assert "stopped" in str(error)

    def read_latest_report(report: str):
        return loaded.read(deliveries.get_latest_report_name(loaded, report))

    changes_sql = (
        f"SELECT * FROM ({queries.RFM_VALUES_UPSERT_SQL}) WHERE change_type != 'kept'"
    )
    assert len(failed_tables) == 9
    assert_same_rows(
        migration_df, run_sql(queries.SEGMENT_MIGRATION_SQL, data.data_dir)
    )
    deliveries.process_delivery(loaded, data.raw())
    assert_same_rows(read_latest_report(deliveries.MIGRATION), migration_df)
    assert_same_rows(
        read_latest_report(deliveries.VALUE_CHANGES),
        run_sql(changes_sql, data.data_dir),
    )
    expected_restatement = run_sql(queries.DAILY_REVENUE_RESTATEMENT_SQL, data.data_dir)
    assert_same_rows(read_latest_report(deliveries.RESTATEMENT), expected_restatement)
    assert_warehouse_matches_merge(loaded, data)


def test_upsert_is_correct_when_delivery_exceeds_broadcast_limit(
    loaded, data, monkeypatch, caplog
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with caplog.at_level(logging.INFO, "tillmark"):
        deliveries.merge(loaded, data.raw())
        changes_df = deliveries.update_values(loaded)
    assert caplog.text.count("to broadcast") == 2
    assert_same_rows(changes_df, run_sql(queries.RFM_VALUES_UPSERT_SQL, data.data_dir))


def test_small_load_writes_one_file_per_month_partition(loaded, data):
    deliveries.merge(loaded, data.raw().repartition(3))
    partitions = list(Path(loaded.lines.folder.uri).glob("load_no=1/order_month=*"))
    assert len(partitions) > 3 and all(
        len(list(p.glob("*.parquet"))) == 1 for p in partitions
    )


def test_line_ids_are_unique_and_deterministic_and_split_skewed_customer(data):
    lines_df = (
        data.lines()
        .drop("line_id")
        .withColumn("invoice_date", F.lit(None).cast("date"))
    )
    first, second = (
        line_ids.assign_line_ids(
            lines_df.repartition(num_partitions), 900, after=5, lines_per_cell=10
        )
        for num_partitions in (1, 3)
    )
    assert_same_rows(first, second)
    ids = [row.line_id for row in first.collect()]
    assert len(set(ids)) == lines_df.count() and min(ids) > 5
    buckets_df = (
        first.filter("customer_id = 7").groupBy(F.expr("(line_id - 5) DIV 64")).count()
    )
    assert buckets_df.count() == 10


def test_full_reload_rebuilds_derived_tables(spark, loaded):
    lines_df = samples.make_dataframe(
        spark, samples.add_line_ids([samples.line()]), schemas.STORED_LINES
    )
    loaded.lines.replace(lines_df)
    deliveries.process_delivery(
        loaded, samples.make_dataframe(spark, [samples.raw_row()], schemas.RAW_LINES)
    )
    assert [loaded.read(name).count() for name in (LINES, *DERIVED_TABLE_SQL)] == [
        1,
        1,
        1,
        1,
    ]


def test_resumed_repair_matches_uninterrupted_run(loaded, data, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    loaded.replace(SEGMENTS, data.segments())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(repair, "publish_scores", interrupt)
        repair.remove_double_loads(loaded)
    expected = run_sql(DOUBLE_LOAD_REPAIR_SQL, data.data_dir)
    assert_same_rows(repair.remove_double_loads(loaded), expected)
    assert loaded.read(LINES).exceptAll(data.lines()).isEmpty()
    assert loaded.read(LINES).count() == sum(expected["lines_kept"].to_pylist())
    assert repair.remove_double_loads(loaded).filter("lines_removed > 0").isEmpty()
    assert loaded.lines.has_later_work() and loaded.lines.began_with(data.lines())
