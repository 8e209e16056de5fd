"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from pixelspark.session import build_session
from tests.made_up import awkward_tables, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        default=[],
        help="check results on this folder of tables instead",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        metafunc.parametrize(
            "data",
            metafunc.config.getoption("--tables") or ["awkward"],
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests run many tiny jobs, for which the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small():
    """Return the path to the provided dataset with about 500 pixels."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium():
    """Return the path to the provided dataset with about 5,000 pixels, enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables())


@pytest.fixture(scope="session")
def data(request):
    """Return the dataset path for result checks: the edge-case tables, or a directory passed via ``--tables``."""
    return (
        request.getfixturevalue("awkward")
        if request.param == "awkward"
        else request.param
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def changed(tmp_path_factory):
    """Return a factory that writes transformed edge-case tables: ``changed(pixels=lambda table: ...)``."""

    def make_dataset(**transforms):
        tables = awkward_tables()
        return write_tables(
            tmp_path_factory.mktemp("changed"),
            tables
            | {name: transform(tables[name]) for name, transform in transforms.items()},
        )

    return make_dataset
