"""Test that steps holding full rows in memory scale by adding tasks, keeping task size bounded."""

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.comparison import assert_same_rows, run_sql
from tillmark import schemas
from tillmark.errors import DuplicateKeyError
from tillmark.operators import quality, sizing
from tillmark.plans import repair
from tillmark.queries import ingest
from tillmark.queries.inputs import DataFolder
from tillmark.sources.warehouse import LINES, SEGMENTS

ROWS_PER_TASK = 200


@pytest.fixture
def data(spark, tmp_path_factory, monkeypatch):
    """Build lines for one customer and month: 3,000 distinct, 10 duplicates, 1,000 identical."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    lines = [samples.line(invoice_no=str(number)) for number in range(3000)]
    lines += lines[:10] + [samples.line(invoice_no=None)] * 1000
    data_dir = tmp_path_factory.mktemp("lines")
    samples.write_data_dir(data_dir, loaded_transactions=samples.add_line_ids(lines))
    return DataFolder(spark, str(data_dir))


def test_deduplication_bounds_partition_size(data):
    deduplicated_df = quality.deduplicate_lines(data.lines())
    sizes = [
        size
        for _, size in deduplicated_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 3001 and max(sizes) <= 1.5 * ROWS_PER_TASK


def test_duplicate_audit_bounds_partition_size(data):
    duplicates_df = quality.find_duplicate_lines(data.lines().union(data.lines()))
    sizes = [
        size
        for _, size in duplicates_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 3001 and 2 * max(sizes) <= 1.5 * ROWS_PER_TASK


def test_skewed_key_is_detected_and_counted_exactly(data):
    assert sizing.find_skewed_keys(data.lines(), F.col("invoice_no")) == [None]
    expected = run_sql(ingest.DOUBLE_LOAD_AUDIT_SQL, data.data_dir)
    assert_same_rows(quality.find_duplicate_lines(data.lines()), expected)


def test_write_and_repair_bound_file_size_for_large_month(warehouse, data):
    def assert_row_count_and_file_sizes(line_count: int):
        files = (
            warehouse.read(LINES)
            .select(F.input_file_name().alias("file"))
            .groupBy("file")
        )
        sizes = [size for _, size in files.count().collect()]
        assert sum(sizes) == line_count and max(sizes) <= 1.5 * ROWS_PER_TASK

    warehouse.lines.replace(data.lines())
    assert_row_count_and_file_sizes(4010)
    warehouse.replace(SEGMENTS, data.segments())
    expected = run_sql(ingest.DOUBLE_LOAD_REPAIR_SQL, data.data_dir)
    assert_same_rows(repair.remove_double_loads(warehouse), expected)
    assert_row_count_and_file_sizes(3001)


def test_repair_is_not_committed_when_validation_fails(spark, warehouse, data):
    rows = [samples.line(line_id=1, invoice_no=invoice_no) for invoice_no in "aab"]
    warehouse.lines.replace(samples.make_dataframe(spark, rows, schemas.STORED_LINES))
    warehouse.replace(SEGMENTS, data.segments())
    with pytest.raises(DuplicateKeyError, match="line_id"):
        repair.remove_double_loads(warehouse)
    assert warehouse.read(LINES).count() == 3 and not warehouse.lines.has_later_work()
