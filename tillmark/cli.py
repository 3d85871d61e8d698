"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillmark import schemas
from tillmark.errors import IncompleteOutputError, TillmarkError
from tillmark.functions.segments import ALL_SEGMENT, SEGMENT_NAMES
from tillmark.operators import search
from tillmark.operators.sampling import SEED
from tillmark.plans import (
    bi,
    charts,
    dashboard,
    deliveries,
    full_run,
    ingest,
    modelling,
    repair,
    reports,
    segmentation,
    sql_script,
)
from tillmark.queries.registry import discover_queries
from tillmark.session import build_session
from tillmark.sources import scratch
from tillmark.sources.csv_files import csv_writer
from tillmark.sources.locations import find_first_existing
from tillmark.sources.tables import read_table
from tillmark.sources.warehouse import CUSTOMER_TABLES, LINES, SEGMENTS, Warehouse
from tillmark.streaming.jobs import STREAM_JOBS

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 150

Options = argparse.Namespace
Job = Callable[..., DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.handler(options)
    except TillmarkError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillmark", description="Customer analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = _SubcommandBuilder(parser)
    _add_load_commands(commands)
    _add_publish_commands(commands)
    _add_model_commands(commands)
    _add_query_commands(commands)
    return parser


class _SubcommandBuilder:
    """Adds subcommands to a parser."""

    def __init__(self, parser: argparse.ArgumentParser):
        self._parsers = parser.add_subparsers(
            title="commands", metavar="COMMAND", required=True
        )

    def add(
        self, name: str, help_text: str, handler: Callable[[Options], None]
    ) -> argparse.ArgumentParser:
        command = self._parsers.add_parser(name, help=help_text, description=help_text)
        command.set_defaults(handler=handler)
        return command

    def job(
        self, name: str, help_text: str, func: Job, show: bool = False
    ) -> argparse.ArgumentParser:
        """Add a warehouse subcommand. Extra arguments are passed to `func` by keyword."""
        command = self.add(name, help_text, partial(_run_job, func, show))
        command.add_argument("warehouse", help="the folder of the warehouse")
        command.add_argument(
            "--history", help="a Parquet table of lines to read in place"
        )
        return command


def _add_load_commands(commands: _SubcommandBuilder) -> None:
    run = commands.job(
        "run", "go from CSV files to segments, charts and exports", _run_pipeline
    )
    run.add_argument(
        "inputs", nargs="*", help="places of the files; the first that exists is read"
    )
    run.add_argument(
        "--stage", choices=full_run.STAGE_NAMES, help="run only this stage, afresh"
    )

    for name, help_text, job in (
        ("clean", "clean a delivery, and keep the rejected rows for review", _clean),
        (
            "merge",
            "add a delivery, then update values, daily revenue and segments",
            _merge,
        ),
    ):
        command = commands.job(name, help_text, job, show=True)
        command.add_argument(
            "delivery", help="CSV files, or a .parquet table of raw rows"
        )

    load = commands.job(
        "load", "load the cleaned lines and compute values", ingest.load, show=True
    )
    for command in (run, load):
        help_text = (
            "load changed lines even though the deliveries merged so far are lost"
        )
        command.add_argument(
            "--discard-deliveries", action="store_true", help=help_text
        )
    commands.job("values", "recompute the customer values", segmentation.store_values)
    commands.job("score", "score the customer values", segmentation.store_scores)
    commands.job("segment", "assign the segments", segmentation.store_segments)
    commands.job(
        "reconcile", "check keys and totals across the tables", _reconcile, show=True
    )
    commands.job(
        "repair", "remove lines that were loaded twice", repair.remove_double_loads
    )

    stream = commands.job(
        "stream", "keep a table current as raw rows arrive", _run_stream
    )
    stream.add_argument("table", choices=STREAM_JOBS)
    stream.add_argument(
        "inbox", help="the folder in which Parquet files of raw rows arrive"
    )
    stream.add_argument(
        "--every", help="an interval such as '1 minute'; else stop when caught up"
    )
    snapshot = commands.job(
        "snapshot", "store a stream's table as it now stands", _publish_snapshot
    )
    snapshot.add_argument("table", choices=STREAM_JOBS)


def _add_publish_commands(commands: _SubcommandBuilder) -> None:
    reports_cmd = commands.job("reports", "store the standard reports", _run_reports)
    reports_cmd.add_argument(
        "names", nargs="*", help="the reports to run; all by default"
    )
    commands.job("sql", "run a file of SQL statements", _run_sql_script).add_argument(
        "script"
    )
    commands.job("charts", "store the data of the exploration charts", _store_charts)
    commands.job("export", "write the CSV datasets for a BI tool", bi.export, show=True)
    star_cmd = commands.job("star", "store the star schema", _build_star_schema)
    star_cmd.add_argument("regions", help="a Parquet table of country and region_name")
    commands.job("dashboard", "precompute the dashboard", dashboard.refresh)
    path_cmd = commands.job(
        "path", "show the folder of a dataset's current version", _path
    )
    path_cmd.add_argument("dataset")

    search_cmd = commands.job(
        "search", "show a page of the customer table", _search, show=True
    )
    search_cmd.add_argument("--text", default="", help="part of a customer number")
    search_cmd.add_argument(
        "--segment", default=ALL_SEGMENT, choices=(ALL_SEGMENT, *SEGMENT_NAMES)
    )
    search_cmd.add_argument(
        "--sort", default=search.DEFAULT_SORT, choices=search.TABLE_COLUMNS
    )
    search_cmd.add_argument("--ascending", action="store_true")


def _add_model_commands(commands: _SubcommandBuilder) -> None:
    for name, help_text, job in (
        (
            "churn",
            "train the churn model and score every customer",
            modelling.predict_churn,
        ),
        (
            "lifetime-value",
            "predict values and tiers",
            modelling.predict_lifetime_value,
        ),
        ("clusters", "cluster the customers", modelling.cluster_customers),
        (
            "profiles",
            "run the three models and store one profile each",
            modelling.build_profiles,
        ),
    ):
        command = commands.job(name, help_text, job)
        command.add_argument("--seed", type=int, default=SEED)
        command.add_argument(
            "--diagnostics", action="store_true", help="also store chart data"
        )
    save = commands.job(
        "save-models", "train and keep the three models", modelling.save_models
    )
    save.add_argument("--seed", type=int, default=SEED)
    commands.job(
        "predict", "score everyone with the saved models", modelling.apply_saved_models
    )


def _add_query_commands(commands: _SubcommandBuilder) -> None:
    commands.add("queries", "list the queries", _list_queries)
    query = commands.add("query", "run one query on a folder of Parquet tables", _query)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="a new folder for the result as CSV; else it is shown"
    )


def _get_or_create_session(options: Options) -> SparkSession:
    spark_conf = dict(setting.partition("=")[::2] for setting in options.conf)
    return SparkSession.getActiveSession() or build_session(options.master, spark_conf)


def _run_job(job: Job, show: bool, options: Options) -> None:
    warehouse = Warehouse(
        _get_or_create_session(options), options.warehouse, options.history
    )
    common_args = ("master", "conf", "handler", "warehouse", "history")
    result_df = job(
        warehouse, **{k: v for k, v in vars(options).items() if k not in common_args}
    )
    if show:
        _show(result_df)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _show_outcomes(outcomes_df: DataFrame, failure_condition: str) -> None:
    """Show the outcome of each job step and raise if any step failed."""
    _show(outcomes_df)
    if failures := outcomes_df.filter(failure_condition).count():
        raise IncompleteOutputError(
            f"{failures} of {outcomes_df.count()} failed; see the log above"
        )


def _run_pipeline(
    warehouse: Warehouse, inputs: list[str], stage: str | None, **options: bool
) -> None:
    if stage:
        full_run.run_stage(warehouse, stage, inputs, again=True, **options)
    else:
        full_run.run_all(warehouse, inputs, **options)


def _stage_raw_rows(warehouse: Warehouse, delivery: str) -> DataFrame:
    if delivery.rstrip("/").endswith(".parquet"):
        return read_table(warehouse.spark, delivery, schemas.RAW_LINES)
    return scratch.stage(ingest.read_delivery(warehouse, [delivery]))


def _clean(warehouse: Warehouse, delivery: str) -> DataFrame:
    raw_df = _stage_raw_rows(warehouse, delivery)
    ingest.store_cleaned(warehouse, raw_df)
    rejected_df = ingest.store_rejected(warehouse, raw_df)
    return (
        rejected_df.groupBy("reason").sum("removed_rows").toDF("reason", "removed_rows")
    )


def _merge(warehouse: Warehouse, delivery: str) -> DataFrame:
    return deliveries.process_delivery(warehouse, _stage_raw_rows(warehouse, delivery))


def _reconcile(warehouse: Warehouse) -> DataFrame:
    tables = {name: warehouse.read(name) for name in (LINES, *CUSTOMER_TABLES)}
    return segmentation.reconcile(tables)


def _run_stream(
    warehouse: Warehouse, table: str, inbox: str, every: str | None
) -> None:
    STREAM_JOBS[table](warehouse).start(inbox, every).awaitTermination()


def _publish_snapshot(warehouse: Warehouse, table: str) -> None:
    STREAM_JOBS[table](warehouse).publish()


def _path(warehouse: Warehouse, dataset: str) -> None:
    warehouse.read(dataset)
    print(warehouse.current_folder(dataset))


def _run_reports(warehouse: Warehouse, names: list[str]) -> None:
    _show_outcomes(reports.run_reports(warehouse, names), "status = 'failed'")


def _run_sql_script(warehouse: Warehouse, script: str) -> None:
    sql_text = find_first_existing(warehouse.spark, [script]).read_text()
    _show_outcomes(sql_script.run_script(warehouse, sql_text), "status = 'failed'")


def _store_charts(warehouse: Warehouse) -> None:
    _show_outcomes(charts.store_charts(warehouse), "row_count IS NULL")


def _build_star_schema(warehouse: Warehouse, regions: str) -> None:
    bi.build_star_schema(
        warehouse, read_table(warehouse.spark, regions, schemas.COUNTRY_REGIONS)
    )


def _search(
    warehouse: Warehouse, text: str, segment: str, sort: str, ascending: bool
) -> DataFrame:
    return search.get_first_page(
        warehouse.read(SEGMENTS), text, segment, sort, ascending
    )


def _list_queries(_: Options) -> None:
    for name, query in sorted(discover_queries().items()):
        print(f"{name:<30}{query.purpose}")


def _query(options: Options) -> None:
    df = discover_queries()[options.name].run(
        _get_or_create_session(options), options.data_dir
    )
    if options.output:
        csv_writer(df).save(options.output)
    else:
        _show(df)
