"""End-to-end pipeline tests, from input files to exports, covering outputs and crash recovery."""

import logging
import os

import pytest

from tests import samples
from tests.comparison import assert_same_rows, run_sql
from tillmark import schemas
from tillmark.errors import ConfigurationError, EmptyInputError, MissingInputError
from tillmark.plans import deliveries, full_run, ingest, segmentation
from tillmark.queries.ingest import FILES_TO_SEGMENTS_RUN_SQL
from tillmark.sources import catalog
from tillmark.sources.warehouse import LINES, SCORES, SEGMENTS, VALUES, Warehouse


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    return samples.write_files(
        tmp_path_factory.mktemp("delivery"), samples.edge_case_files()
    )


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory, delivery):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("shop") / "my shop")
    full_run.run_all(warehouse, [delivery])
    return warehouse


def run_pending_stages(warehouse, delivery) -> list[str]:
    return [
        s for s in full_run.STAGE_NAMES if full_run.run_stage(warehouse, s, [delivery])
    ]


def test_segments_from_input_files_match_reference_sql(finished, awkward_data):
    expected = run_sql(FILES_TO_SEGMENTS_RUN_SQL, awkward_data)
    assert_same_rows(finished.read(SEGMENTS), expected)
    assert_same_rows(
        finished.read_csv(f"csv/{SEGMENTS}", schemas.CUSTOMER_SEGMENTS), expected
    )
    assert_same_rows(
        finished.read_csv(f"csv/{SCORES}", schemas.RFM_SCORES), expected.drop("segment")
    )


def test_malformed_lines_are_quarantined_with_raw_text(finished):
    malformed_rows = finished.read(ingest.MALFORMED).orderBy("line_no").collect()
    assert [
        row.text.encode("latin-1") for row in malformed_rows
    ] == samples.EDGE_CASE_FILE_LINES[9:]
    assert {row.file_name for row in malformed_rows} == {"week 1+.csv"}


def test_typed_tables_are_registered_in_catalog(spark, finished):
    database = catalog.get_database_name(finished)
    for name in (LINES, VALUES, SCORES, SEGMENTS):
        stored_df = finished.read(name)
        assert_same_rows(
            spark.table(f"{database}.{name}").select(stored_df.columns), stored_df
        )


def test_rerun_skips_completed_stages(finished, delivery):
    assert run_pending_stages(finished, delivery) == []


def test_interrupted_run_resumes_from_load_stage(
    warehouse, finished, delivery, monkeypatch, caplog
):
    def interrupt(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "store_values", interrupt)
        full_run.run_all(warehouse, [delivery])
    with caplog.at_level(logging.INFO, "tillmark"):
        assert run_pending_stages(warehouse, delivery) == list(full_run.STAGE_NAMES[2:])
    assert f"{SEGMENTS}: {finished.read(SEGMENTS).count()} rows stored" in caplog.text
    assert (
        "Customers per score" in caplog.text and "Customers per segment" in caplog.text
    )
    for name in (LINES, SEGMENTS, full_run.CHART_MANIFEST, full_run.EXPORT_MANIFEST):
        assert_same_rows(warehouse.read(name), finished.read(name))


def test_rerun_preserves_merged_deliveries(spark, warehouse, delivery):
    ingest_stages = full_run.STAGE_NAMES[:3]
    assert all(
        full_run.run_stage(warehouse, stage, [delivery]) for stage in ingest_stages
    )
    initial_count = warehouse.read(LINES).count()
    deliveries.merge(
        warehouse, samples.make_dataframe(spark, [samples.raw_row()], schemas.RAW_LINES)
    )
    deliveries.update_values(warehouse)
    assert not any(
        full_run.run_stage(warehouse, stage, [delivery]) for stage in ingest_stages
    )
    assert warehouse.read(LINES).count() == initial_count + 1


def test_modified_files_do_not_implicitly_discard_merged_deliveries(
    spark, warehouse, tmp_path
):
    input_dir = samples.write_files(
        tmp_path / "in", {"a.csv": samples.EDGE_CASE_FILE_LINES[:3]}
    )

    def load_and_count_lines(**options) -> int:
        for stage in full_run.STAGE_NAMES[:3]:
            full_run.run_stage(warehouse, stage, [input_dir], **options)
        return spark.table(f"{catalog.get_database_name(warehouse)}.{LINES}").count()

    assert load_and_count_lines() == 2
    deliveries.merge(
        warehouse, samples.make_dataframe(spark, [samples.raw_row()], schemas.RAW_LINES)
    )
    os.utime(input_dir / "a.csv", (0, 0))
    assert load_and_count_lines() == 3

    samples.write_files(input_dir, {"a.csv": samples.EDGE_CASE_FILE_LINES[:2]})
    with pytest.raises(ConfigurationError, match="--discard-deliveries"):
        load_and_count_lines()
    assert warehouse.read(LINES).count() == 3
    assert load_and_count_lines(discard_deliveries=True) == 1


def test_changed_delivery_is_reprocessed(warehouse, tmp_path):
    input_dir = samples.write_files(
        tmp_path / "in", {"a.csv": samples.EDGE_CASE_FILE_LINES[:2]}
    )
    for should_run in (True, False):
        assert [
            full_run.run_stage(warehouse, s, [input_dir]) for s in ("read", "clean")
        ] == [should_run] * 2
    samples.write_files(input_dir, {"b.csv": samples.EDGE_CASE_FILE_LINES[:3]})
    assert all(
        full_run.run_stage(warehouse, stage, [input_dir]) for stage in ("read", "clean")
    )
    assert warehouse.read_csv(ingest.CLEANED, schemas.CLEAN_LINES).count() == 2


@pytest.mark.parametrize("stage", full_run.STAGE_NAMES)
def test_stage_raises_on_missing_input(warehouse, tmp_path, stage):
    with pytest.raises(MissingInputError, match="missing|no input"):
        full_run.run_stage(warehouse, stage, [tmp_path / "absent"])


def test_empty_rfm_values_raise_without_writing_scores(spark, warehouse):
    warehouse.replace(VALUES, samples.values(spark, [], [], []))
    with pytest.raises(EmptyInputError):
        segmentation.store_scores(warehouse)
    assert not warehouse.has(SCORES)


def test_rebuilding_segments_removes_stale_customers(spark, warehouse):
    for num_customers in (5, 2):
        warehouse.replace(
            VALUES, samples.values(spark, *[range(1, num_customers + 1)] * 3)
        )
        segmentation.store_scores(warehouse)
        assert segmentation.store_segments(warehouse).count() == num_customers
