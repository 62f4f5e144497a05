"""Shared Spark session and warehouse fixtures."""

import os
from pathlib import Path

import pytest

from tests.odd_warehouse import generate_edge_case_tables
from tests.rows import write_warehouse
from wardline import TableStore, Warehouse, start_session


@pytest.fixture(scope="session")
def spark():
    """Spark session in a DST time zone, to expose results that depend on the session time zone."""
    session = start_session(
        "wardline-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Duser.timezone=UTC",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_dir) -> str:
    """Path to a realistic sample dataset of about 2,800 visits."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Path to a small warehouse of edge cases: ties, nulls, duplicates and boundary values."""
    return write_warehouse(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_warehouse(spark, odd_folder) -> Warehouse:
    return Warehouse.in_folder(spark, odd_folder)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, tmp_path / "store")
