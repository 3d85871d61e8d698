import os
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest

from tests import samples
from tillmark.queries.registry import discover_queries
from tillmark.session import build_session, run_concurrently
from tillmark.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to catch results that depend on the session zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folders() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_folders) -> str:
    return str(data_folders / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_folders) -> str:
    return str(data_folders / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return samples.write_data_dir(
        tmp_path_factory.mktemp("awkward"), **samples.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return samples.write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def results_of(spark, medium_data):
    """Provide a function that runs a module's queries concurrently and returns results by name."""

    def run_queries(module) -> dict[str, pa.Table]:
        def run_query(name: str) -> pa.Table:
            return getattr(module, name)(spark, medium_data).toArrow()

        names = [name for name in discover_queries() if hasattr(module, name)]
        return dict(
            zip(
                names,
                run_concurrently(spark, *(partial(run_query, name) for name in names)),
            )
        )

    return run_queries


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / tmp_path.name)
