"""Shared pytest fixtures for the Spark session and input data folders."""

import os

import pytest

from policymart.session import build_session
from policymart.sources.tables import ParquetFolder
from policymart.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(folder / "catalog"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={folder}",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("policymart tests", "local[*]", settings)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def awkward(spark, awkward_dir):
    return ParquetFolder(spark, awkward_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "warehouse"))
