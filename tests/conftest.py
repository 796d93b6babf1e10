"""Shared fixtures for the local Spark session and input datasets."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sheetmill.schemas import INPUT_SCHEMAS
from sheetmill.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import write_inputs
from tests.support.oracle import Oracle


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="check whole jobs on a folder of TEST_DATA_DIR, 'awkward-SEED', 'empty' or a sum like 'sf0.01+awkward-1'",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--tables", None) or ["sf0.01+awkward-1"]
        metafunc.parametrize("data_dir", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of a sample dataset large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def data_dir(request, spark, tmp_path_factory) -> str:
    """Write the selected input tables for end-to-end job tests and return their directory."""
    datasets = [
        _read_table_rows(dataset_name)
        for dataset_name in request.param.split("+")
        if dataset_name != "empty"
    ]
    tables = {
        name: [row for dataset in datasets for row in dataset.get(name, [])]
        for name in INPUT_SCHEMAS
    }
    return write_inputs(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture(scope="session")
def oracle(data_dir) -> Oracle:
    return Oracle(data_dir)


def _read_table_rows(dataset_name: str) -> dict[str, list[tuple]]:
    if dataset_name.startswith("awkward-"):
        return generate_edge_case_tables(int(dataset_name.removeprefix("awkward-")))
    files = {
        name: Path(os.environ["TEST_DATA_DIR"], dataset_name, f"{name}.parquet")
        for name in INPUT_SCHEMAS
    }
    return {
        name: [tuple(row.values()) for row in pq.read_table(file).to_pylist()]
        for name, file in files.items()
    }
