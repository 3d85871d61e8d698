import pytest

from tests import samples
from tillmark.cli import main
from tillmark.queries.inputs import DataFolder
from tillmark.sources.warehouse import LINES, SEGMENTS

pytestmark = pytest.mark.usefixtures("spark")


def test_commands_build_warehouse_and_merge_delivery(
    warehouse, awkward_data, tmp_path, capsys
):
    root = warehouse.root.uri
    input_dir = samples.write_files(tmp_path / "delivery", samples.edge_case_files())
    assert main(["clean", root, str(input_dir)]) == 0
    for command in ("load", "score", "segment"):
        assert main([command, root]) == 0
    initial_counts = {name: warehouse.read(name).count() for name in (LINES, SEGMENTS)}

    assert main(["merge", root, f"{awkward_data}/raw_transactions.parquet"]) == 0
    assert all(
        warehouse.read(name).count() > count for name, count in initial_counts.items()
    )
    assert main(["reconcile", root]) == 0
    assert main(["reports", root, "top_products"]) == 0
    capsys.readouterr()
    assert main(["search", root, "--text", "10995"]) == 0
    assert str(2**40) in capsys.readouterr().out
    assert main(["path", root, SEGMENTS]) == 0
    assert capsys.readouterr().out == f"{root}/{SEGMENTS}/v000002\n"
    assert main(["load", root, "--discard-deliveries"]) == 0
    assert warehouse.read(LINES).count() == initial_counts[LINES]


def test_missing_input_logs_error_and_exits_nonzero(warehouse, caplog):
    assert main(["segment", warehouse.root.uri]) == 1
    assert "rfm_scores is missing" in caplog.text


def test_sql_command_continues_after_failed_statement_and_exits_nonzero(
    warehouse, tmp_path
):
    script = tmp_path / "script.sql"
    script.write_text("SELECT nothing; SELECT 1 AS one")
    assert main(["sql", warehouse.root.uri, str(script)]) == 1
    assert warehouse.has("sql_results/run_1/statement_2")


def test_lists_and_runs_queries(small_data, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "weekday_revenue" in capsys.readouterr().out
    assert (
        main(
            ["query", "weekday_revenue", small_data, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert "7,Saturday,0.00,0,0" in "".join(
        p.read_text() for p in (tmp_path / "out").glob("*.csv")
    )


def test_diagnostics_flag_writes_model_chart_data(spark, awkward_data):
    warehouse = DataFolder(spark, awkward_data).segmented_warehouse()
    args = [
        warehouse.root.uri,
        "--history",
        warehouse.lines.history.uri,
        "--diagnostics",
    ]
    assert main(["profiles", *args]) == 0
    for name in ("churn_roc_curve", "clv_residual_density", "kmeans_cluster_map"):
        assert not warehouse.read(f"diagnostics/{name}").isEmpty()
