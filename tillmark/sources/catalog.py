"""Register warehouse tables in the Spark catalog for SQL access."""

import re
from urllib.parse import unquote

from tillmark.errors import ConfigurationError
from tillmark.sources import line_table
from tillmark.sources.warehouse import CUSTOMER_TABLES, LINES, Warehouse

TABLES = {LINES: line_table.SCHEMA, **CUSTOMER_TABLES}


def get_database_name(warehouse: Warehouse) -> str:
    """Derive the database name from the warehouse's root folder name."""
    return re.sub(
        r"[^a-z0-9]", "_", warehouse.root.absolute().rsplit("/", 1)[-1].lower()
    )


def create_database(warehouse: Warehouse) -> str:
    """Create the database if needed, register its four tables, and return its name.

    The tables are external, so dropping one from the catalog does not delete its files.
    """
    database = get_database_name(warehouse)
    root = warehouse.root.absolute()
    warehouse.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote_sql_literal(root)}"
    )
    if (actual_location := _get_database_location(warehouse)) != root:
        raise ConfigurationError(
            f"the database {database} already lies in {actual_location}"
        )
    for table in TABLES:
        _register_table(warehouse, table)
    return database


def refresh_table(warehouse: Warehouse, name: str) -> None:
    """Point the dataset's catalog table, if it has one, at the current version."""
    if (
        name in TABLES
        and _get_database_location(warehouse) == warehouse.root.absolute()
    ):
        _register_table(warehouse, name)


def _quote_sql_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _get_database_location(warehouse: Warehouse) -> str | None:
    spark = warehouse.spark
    database = f"`{get_database_name(warehouse)}`"
    if not spark.catalog.databaseExists(database):
        return None
    return unquote(spark.catalog.getDatabase(database).locationUri)


def _register_table(warehouse: Warehouse, name: str) -> None:
    spark = warehouse.spark
    table = f"`{get_database_name(warehouse)}`.{name}"
    folder = warehouse.current_folder(name)
    folder.make_folder()
    ddl = f"CREATE TABLE {table} ({TABLES[name].toDDL()}) USING PARQUET"
    location = f"LOCATION {_quote_sql_literal(folder.absolute())}"
    if name == LINES:
        # Each partition stores its own location, which changing the table's would not update.
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(
            f"{ddl} PARTITIONED BY ({', '.join(line_table.PARTITIONS.names)}) {location}"
        )
        spark.sql(f"MSCK REPAIR TABLE {table}")
    elif spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET {location}")
    else:
        spark.sql(f"{ddl} {location}")
