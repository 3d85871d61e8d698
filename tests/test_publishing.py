"""Tests for the warehouse outputs of the report, chart, export, dashboard and SQL jobs."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.comparison import assert_same_rows, run_sql
from tillmark import schemas
from tillmark.errors import ConfigurationError, DuplicateKeyError, MissingInputError
from tillmark.operators import search
from tillmark.plans import (
    bi,
    charts,
    dashboard,
    modelling,
    reports,
    segmentation,
    sql_script,
)
from tillmark.queries.inputs import DataFolder
from tillmark.queries.publishing import run_sql_script
from tillmark.queries.registry import discover_queries
from tillmark.sources import catalog
from tillmark.sources.warehouse import LINES, SEGMENTS, VALUES


@pytest.fixture(scope="module")
def data(spark, awkward_data):
    return DataFolder(spark, awkward_data)


@pytest.fixture(scope="module")
def shop(data):
    return data.segmented_warehouse(with_values=True)


def run_reference_sql(query_name: str, data: DataFolder):
    return run_sql(discover_queries()[query_name].sql, data.data_dir)


def test_stored_reports_match_reference_sql(shop, data):
    reports.run_reports(shop)
    for name in reports.REPORTS.keys() - {"segment_summary"}:
        assert_same_rows(shop.read(f"reports/{name}"), run_reference_sql(name, data))
    expected = {
        row["segment"]: row
        for row in run_reference_sql("segment_summary", data).to_pylist()
    }
    for row in shop.read("reports/segment_summary").collect():
        assert row.avg_recency.as_tuple().exponent == -2
        assert (
            abs(float(row.avg_recency) - expected[row.segment]["avg_recency"])
            <= 0.00501
        )


def test_failed_report_is_logged_and_does_not_block_others(shop, monkeypatch, caplog):
    monkeypatch.setitem(
        reports.REPORTS, "top_countries", lambda data: data.lines().select("typo")
    )
    outcomes = reports.run_reports(shop, ["weekday_revenue", "top_countries"]).collect()
    assert outcomes == [
        (2, "top_countries", "failed", None),
        (11, "weekday_revenue", "ok", 7),
    ]
    assert "reports/top_countries failed" in caplog.text
    with pytest.raises(ConfigurationError, match="no report sales"):
        reports.run_reports(shop, ["sales"])


def test_stored_charts_match_reference_sql(shop, data):
    charts.store_charts(shop)
    for name in charts.CHARTS.keys() - {"segment_counts"}:
        assert_same_rows(shop.read(f"charts/{name}"), run_reference_sql(name, data))
    counts = run_reference_sql("segment_distribution", data).select(
        ["segment", "customer_count"]
    )
    assert_same_rows(shop.read("charts/segment_counts"), counts)
    assert shop.read("charts/rfm_density_curves").count() == 600


def test_csv_export_uses_plain_decimals_and_iso_dates(shop, data):
    bi.export(shop)
    assert_same_rows(
        shop.read_csv("bi_export/transactions", schemas.STORED_LINES), data.lines()
    )
    part_files = Path(shop.location("bi_export/daily_revenue").uri).glob("*.csv")
    records = [
        record for path in part_files for record in path.read_text().splitlines()[1:]
    ]
    assert len(records) == run_reference_sql("daily_revenue", data).num_rows
    assert all(
        re.fullmatch(r"\d{4}-\d\d-\d\d,-?\d+\.\d\d,\d+", record) for record in records
    )


def test_exported_dataset_is_computed_once(spark, shop, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda _: call_count.add(1) or "row")
    df = spark.range(1, numPartitions=1).select(counting_udf("id").alias("text"))
    monkeypatch.setattr(bi, "EXPORTS", {"counted": lambda _: df})
    assert bi.export(shop).first().row_count == call_count.value == 1


def test_export_skips_empty_dataset_and_clears_stale_rows(spark, data):
    warehouse = data.warehouse()
    warehouse.replace_csv(
        "bi_export/rfm_scores", samples.segments(spark, [1], [1], [1])
    )
    warehouse.replace(SEGMENTS, samples.segments(spark, [], [], []))
    manifest = {row.dataset_name: row[1:] for row in bi.export(warehouse).collect()}
    assert manifest["rfm_scores"] == manifest["segment_summary"] == (False, 0, None)
    assert warehouse.read_csv(
        "bi_export/rfm_scores", schemas.CUSTOMER_SEGMENTS
    ).isEmpty()
    assert not warehouse.location("bi_export/segment_summary").exists()


def test_star_schema_writes_dimensions_and_rejects_duplicate_keys(shop, data):
    bi.build_star_schema(shop, data.regions())
    for name in ("customer_segments", "date_dimension", "geography_dimension"):
        assert_same_rows(shop.read(f"star/{name}"), run_reference_sql(name, data))
    with pytest.raises(DuplicateKeyError, match="geography_dimension"):
        bi.build_star_schema(shop, data.regions().union(data.regions()))


def test_dashboard_writes_filter_options_and_first_page(shop, data):
    dashboard.refresh(shop)
    customers = run_reference_sql("customer_segments", data).to_pylist()
    options = [row.segment for row in shop.read(dashboard.SEGMENT_OPTIONS).collect()]
    assert options == sorted({customer["segment"] for customer in customers})
    customers.sort(
        key=lambda customer: (-customer["monetary"], customer["customer_id"])
    )
    page = shop.read(dashboard.FIRST_PAGE).orderBy("rank_no").collect()
    assert [row.customer_id for row in page] == [
        customer["customer_id"] for customer in customers[:100]
    ]


def test_single_search_matches_batch_search_for_same_request(spark, shop):
    search_args = ("1", "Champions", "recency", True)
    request = dict(zip(schemas.SEARCH_REQUESTS.names, (1, *search_args)))
    requests_df = samples.make_dataframe(spark, [request], schemas.SEARCH_REQUESTS)
    expected = search.get_first_page_per_request(
        shop.read(SEGMENTS), requests_df, size=4
    ).drop("request_id")
    assert expected.count() == 4
    assert_same_rows(
        search.get_first_page(shop.read(SEGMENTS), *search_args, size=4), expected
    )


def test_reconciliation_reports_table_with_duplicate_key(shop):
    values = shop.read(VALUES)
    with pytest.raises(DuplicateKeyError, match=VALUES):
        segmentation.reconcile(
            {LINES: shop.read(LINES), VALUES: values.union(values.limit(1))}
        )


@pytest.mark.parametrize(
    "job",
    [
        charts.store_charts,
        bi.export,
        dashboard.refresh,
        modelling.predict_churn,
        modelling.predict_lifetime_value,
        modelling.cluster_customers,
        modelling.build_profiles,
    ],
)
def test_job_raises_when_segments_are_missing(data, job):
    with pytest.raises(MissingInputError, match="customer_segments is missing"):
        job(data.warehouse())


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = "-- it's; x\nSELECT 'a;\\'', `b;` /* c; */ FROM t;;\n/* d; */ SELECT \"e;\"; -- end;"
    assert sql_script.split_statements(script) == [
        "SELECT 'a;\\'', `b;` /* c; */ FROM t",
        'SELECT "e;"',
    ]


def test_split_statements_matches_spark_on_nested_comments_and_raw_strings(spark):
    expected = [
        "SELECT /* a /* b */ ; */ 1",
        "SELECT r'\\'",
        "SELECT 1 > 2 or'\\';' = ''",
    ]
    assert sql_script.split_statements(";".join(expected)) == expected
    assert [spark.sql(sql).first()[0] for sql in expected] == [1, "\\", False]


def test_truncate_and_reload_keeps_one_row_per_customer(data):
    warehouse = data.warehouse()
    customer_count = segmentation.store_values(warehouse).count()
    insert_sql = """INSERT INTO `RFM_values` (customer_id, monetary) SELECT customer_id, sum(total_price)
              FROM transactions GROUP BY customer_id HAVING sum(total_price) > 0;"""
    script = (
        f"TRUNCATE TABLE rfm_values; {insert_sql} {insert_sql} SELECT * FROM rfm_values"
    )
    for _ in range(2):
        outcomes = sql_script.run_script(warehouse, script).collect()
        assert [row.status for row in outcomes] == ["ok", "ok", "failed", "ok"]
        assert "customer_id more than once" in outcomes[2].error
        assert outcomes[3].row_count == warehouse.read(VALUES).count() == customer_count
    null_key_result = sql_script.run_script(
        warehouse, "INSERT INTO rfm_values (monetary) VALUES (1)"
    )
    assert "without a customer_id" in null_key_result.first().error
    assert warehouse.read(VALUES).count() == customer_count


def test_script_cannot_write_transactions_via_qualified_name(warehouse):
    script = f"INSERT INTO {catalog.get_database_name(warehouse)}.{LINES} (line_id) VALUES (1)"
    assert "read-only" in sql_script.run_script(warehouse, script).first().error


def test_failed_statement_does_not_return_stale_results(warehouse):
    assert sql_script.run_script(warehouse, "SELECT 1").first().dataset_name
    assert (
        sql_script.run_script(warehouse, "SELECT nothing").first().dataset_name is None
    )
    assert [warehouse.has(f"sql_results/run_{run}/statement_1") for run in (1, 2)] == [
        True,
        False,
    ]


def test_script_continues_after_failures_and_can_write_tables(spark, data, caplog):
    warehouse = data.warehouse()
    outcomes = sql_script.run_script(
        warehouse,
        """
        SELEKT 1;
        SELECT nothing FROM transactions;
        INSERT OVERWRITE transactions SELECT * FROM transactions LIMIT 0;
        SELECT raise_error('while running') = 1 FROM transactions;
        SET spark.sql.shuffle.partitions = 3;
        INSERT OVERWRITE rfm_values SELECT DISTINCT customer_id, 1, 1, 1, NULL FROM transactions;
        SELECT recency, recency, NULL AS remark FROM rfm_values WHERE customer_id = 7
        """,
    ).collect()
    assert [row.status for row in outcomes] == ["failed"] * 4 + ["ok"] * 3
    assert all(f"statement {number} failed" in caplog.text for number in (1, 2, 3, 4))
    assert warehouse.read(outcomes[6].dataset_name).collect() == [(1, 1, None)]
    assert (
        warehouse.read(VALUES).count()
        == data.lines().select("customer_id").distinct().count()
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") != "3"
    assert spark.catalog.currentDatabase() == "default"


def test_example_script_runs(spark, awkward_data):
    outcomes = run_sql_script(spark, awkward_data).collect()
    assert [row.status for row in outcomes] == ["ok"] * 5
    assert all(row.row_count > 0 for row in outcomes[1:])
