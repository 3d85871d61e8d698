"""Test that streaming matches the batch result regardless of micro-batch boundaries or restarts."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.comparison import assert_same_rows, run_sql
from tillmark import schemas
from tillmark.queries import streams
from tillmark.queries.inputs import DataFolder
from tillmark.sources.warehouse import SEGMENTS
from tillmark.streaming import jobs, sinks

EXPECTED = {
    jobs.CleanIngestJob: streams.STREAM_CLEAN_INGEST_SQL,
    jobs.CustomerRfmJob: streams.STREAM_RFM_VALUES_SQL,
    jobs.DailyRevenueJob: streams.STREAM_DAILY_REVENUE_SQL,
    jobs.SegmentRevenueJob: streams.STREAM_SEGMENT_REVENUE_SQL,
}
NUM_FILES = 4


def write_input_files(input_dir, *file_indices: int):
    rows = samples.edge_case_raw_rows()
    random.Random(3).shuffle(rows)
    for index in file_indices:
        table = samples.table(rows[index::NUM_FILES], schemas.RAW_LINES)
        path = input_dir / f"arrival_{index}.parquet"
        pq.write_table(table, path)
        # Backdate each file's modification time to a month before the previous file's.
        os.utime(path, (0, time.time() - index * 30 * 24 * 3600))


@pytest.mark.parametrize("job", EXPECTED)
def test_replayed_batch_and_late_files_are_counted_exactly_once(
    spark, awkward_data, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(sinks, "BATCHES_PER_COMPACTION", 3)

    class FailingJob(job):
        def _write(self, batch, batch_id):
            super()._write(batch, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped between the table and the checkpoint")

    warehouse = DataFolder(spark, awkward_data).segmented_warehouse()
    assert job(warehouse).read().isEmpty()
    write_input_files(tmp_path, 0, 1)
    with pytest.raises(StreamingQueryException, match="stopped between"):
        FailingJob(warehouse).catch_up(tmp_path, bytes_per_batch=1)

    warehouse.replace(SEGMENTS, samples.segments(spark, [], [], []))
    write_input_files(tmp_path, 2, 3)
    result = job(warehouse).catch_up(tmp_path, bytes_per_batch=1)
    assert_same_rows(result, run_sql(EXPECTED[job], awkward_data))


def test_running_stream_ingests_new_files(warehouse, awkward_data, tmp_path):
    input_dir = tmp_path / "in [box]"
    input_dir.mkdir()
    job = jobs.DailyRevenueJob(warehouse)
    stream = job.start(input_dir, interval="100 milliseconds")
    try:
        for file_indices in ([0], [1, 2, 3]):
            write_input_files(tmp_path, *file_indices)
            for staged_file in tmp_path.glob("*.parquet"):
                staged_file.rename(input_dir / staged_file.name)
            stream.processAllAvailable()
    finally:
        stream.stop()
    assert_same_rows(
        job.read(), run_sql(streams.STREAM_DAILY_REVENUE_SQL, awkward_data)
    )


def test_batch_writes_only_updated_customers_and_preserves_snapshots(
    warehouse, tmp_path
):
    def count_stored_rows() -> int:
        files = Path(warehouse.root.uri).rglob("*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    input_dir = tmp_path / "inbox"
    job = jobs.CustomerRfmJob(warehouse)
    input_dir.mkdir()
    initial_rows = [
        samples.raw_row(customer_id=customer_id) for customer_id in range(50)
    ]
    pq.write_table(
        samples.table(initial_rows, schemas.RAW_LINES), input_dir / "first.parquet"
    )
    before_df = job.catch_up(input_dir)
    job.publish()
    published_df = warehouse.read(f"{job.folder}/current")
    initial_count = count_stored_rows()

    new_rows = [samples.raw_row(invoice_no="9002", invoice_date="3/20/2025 9:05")]
    pq.write_table(
        samples.table(new_rows, schemas.RAW_LINES), input_dir / "second.parquet"
    )
    after_df = job.catch_up(input_dir).groupBy("recency", "frequency").count()
    assert count_stored_rows() == initial_count + 1 and sorted(after_df.collect()) == [
        (1, 2, 1),
        (7, 1, 49),
    ]
    job.publish()
    assert_same_rows(before_df, published_df)
    assert {row.recency for row in published_df.collect()} == {1}


def test_state_store_is_keyed_by_digest_and_has_no_string_columns(
    spark, warehouse, awkward_data
):
    job = jobs.CleanIngestJob(warehouse)
    job.catch_up(f"{awkward_data}/raw_transactions.parquet")
    state = spark.read.format("statestore").load(
        warehouse.location(f"{job.folder}/checkpoint").uri
    )
    assert state.schema["key"].dataType.names == ["digest"]
    assert "string" not in state.schema.simpleString()
