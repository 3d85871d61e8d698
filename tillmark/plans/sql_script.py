"""Run a Spark SQL script against the warehouse tables."""

import logging
import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tillmark.errors import ConfigurationError, SchemaError, TillmarkError
from tillmark.functions.literals import empty_frame, literal_frame
from tillmark.operators.keys import require_unique
from tillmark.session import create_isolated_session
from tillmark.sources import catalog
from tillmark.sources.scratch import new_scratch_path
from tillmark.sources.warehouse import CUSTOMER_TABLES, LINES, VALUES, Warehouse

log = logging.getLogger(__name__)

FOLDER = "sql_results"

# Semicolons and keywords are ignored inside comments, raw strings, strings and quoted identifiers.
_COMMENT_OR_QUOTED_PATTERN = re.compile(
    r"""--[^\n]*|/\*|\b[rR](?:'[^']*'|"[^"]*")|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`""",
    re.DOTALL,
)
_COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")
_OUTCOME_SCHEMA = (
    "statement_no INT, statement STRING, status STRING, row_count BIGINT, error STRING, "
    "dataset_name STRING"
)


def split_statements(script: str) -> list[str]:
    """Split a script into statements, stripping their leading comments."""
    matches = re.finditer(r"[^;\s][^;]*", _mask_comments_and_literals(script))
    return [script[match.start() : match.end()].strip() for match in matches]


def run_script(warehouse: Warehouse, script: str) -> DataFrame:
    """Run the statements in order and return their statuses. Failures are logged and skipped.

    The script can query `transactions` (read-only), `rfm_values`, `rfm_scores` and
    `customer_segments`. It may truncate or insert into the last three, but `customer_id` must stay
    unique and non-null. For the warehouse's Rth script run, the result of statement N is written
    to `sql_results/run_R/statement_N`.
    """
    script_warehouse = warehouse.in_session(create_isolated_session(warehouse.spark))
    script_warehouse.spark.catalog.setCurrentDatabase(
        catalog.create_database(script_warehouse)
    )
    if script_warehouse.has(LINES):
        script_warehouse.read(LINES).createOrReplaceTempView(LINES)
    run_numbers = [
        int(run.name[len("run_") :])
        for run in script_warehouse.location(FOLDER).matching("run_[0-9]*")
    ]
    run_dir = f"{FOLDER}/run_{max(run_numbers, default=0) + 1}"
    script_warehouse.location(run_dir).make_folder()
    outcomes = [
        _run(script_warehouse, run_dir, *statement)
        for statement in enumerate(split_statements(script), start=1)
    ]
    for name in CUSTOMER_TABLES:
        catalog.refresh_table(warehouse, name)
    for name in filter(warehouse.has, (LINES, VALUES)):
        log.info("%s holds %d rows", name, warehouse.read(name).count())
    return literal_frame(warehouse.spark, outcomes, _OUTCOME_SCHEMA)


def _mask_comments_and_literals(sql: str) -> str:
    """Blank out comments and mask strings and non-word quoted identifiers, preserving offsets."""
    parts, offset = [], 0
    while match := _COMMENT_OR_QUOTED_PATTERN.search(sql, offset):
        end = match.end()
        mask_char = " " if match[0].startswith(("--", "/*")) else "?"
        if match[0] == "/*":
            depth = 1
            while depth and (delimiter := _COMMENT_DELIMITER_PATTERN.search(sql, end)):
                end = delimiter.end()
                depth = depth + (1 if delimiter[0] == "/*" else -1)
            if depth:
                # Keep an unterminated comment in the statement so that Spark rejects it.
                end, mask_char = len(sql), "?"
        is_simple_identifier = re.fullmatch(r"`\w+`", match[0])
        parts.append(sql[offset : match.start()])
        parts.append(
            match[0] if is_simple_identifier else mask_char * (end - match.start())
        )
        offset = end
    return "".join([*parts, sql[offset:]])


def _run(warehouse: Warehouse, run_dir: str, statement_no: int, sql: str) -> dict:
    outcome = {"statement_no": statement_no, "statement": sql, "status": "ok"}
    try:
        result = _execute(warehouse, sql)
        if result is not None and result.columns:
            name = f"{run_dir}/statement_{statement_no}"
            outcome |= {
                "row_count": warehouse.replace(name, _with_unique_column_names(result)),
                "dataset_name": name,
            }
    except (PySparkException, Py4JJavaError, TillmarkError) as error:
        log.error(
            "statement %d failed; going on with the rest\n%s\n%s",
            statement_no,
            sql,
            error,
        )
        outcome |= {"status": "failed", "error": str(error).strip().splitlines()[0]}
    return outcome


def _execute(warehouse: Warehouse, sql: str) -> DataFrame | None:
    """Run one statement. Customer table writes are validated, then published as a new version."""
    spark = warehouse.spark
    masked_sql = _mask_comments_and_literals(sql)
    database_pattern = (
        rf"(?:(?:spark_catalog\.)?`?{catalog.get_database_name(warehouse)}`?\.)?"
    )
    table_pattern = (
        rf"(?P<target>{database_pattern}`?(?P<name>{'|'.join(catalog.TABLES)})\b`?)"
    )
    command_pattern = (
        r"(?P<truncate>TRUNCATE)|INSERT\s+(?:INTO|(?P<overwrite>OVERWRITE))"
    )
    write_matches = list(
        re.finditer(
            rf"(?i)\b(?:{command_pattern})\s+(?:TABLE\s+)?{table_pattern}", masked_sql
        )
    )

    # Redirect each insert to an empty staging table so that it cannot modify existing data files.
    staged_writes = []
    for match in reversed(write_matches):
        name = match["name"].lower()
        staging_path = new_scratch_path(spark, "draft")
        if name == LINES:
            raise ConfigurationError(
                f"{LINES} is read-only here; load or merge lines instead"
            )
        empty_df = empty_frame(spark, CUSTOMER_TABLES[name])
        if match["truncate"] and match[0] == masked_sql.strip():
            _publish(warehouse, name, empty_df)
            return None
        empty_df.write.parquet(staging_path)
        staging_view = f"draft_{len(staged_writes)}_of_{name}"
        spark.read.parquet(staging_path).createOrReplaceTempView(staging_view)
        sql = (
            f"{sql[: match.start('target')]}{staging_view}{sql[match.end('target') :]}"
        )
        staged_writes.append((name, staging_path, bool(match["overwrite"])))
    result = spark.sql(sql)
    for name, staging_path, is_overwrite in reversed(staged_writes):
        staged_df = spark.read.parquet(staging_path)
        is_append = warehouse.has(name) and not is_overwrite
        _publish(
            warehouse,
            name,
            warehouse.read(name).union(staged_df) if is_append else staged_df,
        )
    return result


def _publish(warehouse: Warehouse, name: str, df: DataFrame) -> None:
    if not df.filter("customer_id IS NULL").isEmpty():
        raise SchemaError(f"{name} cannot hold a row without a customer_id")
    require_unique(df, "customer_id", name)
    warehouse.replace(name, df)
    catalog.refresh_table(warehouse, name)


def _with_unique_column_names(df: DataFrame) -> DataFrame:
    """Suffix duplicate column names with their position, since stored tables need unique names."""
    lowercase_names = [name.lower() for name in df.columns]
    return df.toDF(
        *(
            (
                f"{name}_{position}"
                if name.lower() in lowercase_names[: position - 1]
                else name
            )
            for position, name in enumerate(df.columns, start=1)
        )
    )
