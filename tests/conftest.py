"""Shared fixtures: a local Spark session and sample tables for end-to-end job tests."""

import os

import pytest

from courtcast.operators.timeline import SLICE_ROWS_SETTING
from courtcast.session import build_session
from tests import made_up


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="the subfolder of TEST_DATA_DIR to run on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("tables", "sf0.01")
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def configure(spark):
    """Yield a setter for Spark config values and restore the originals after the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_slices(configure):
    """Lower the slice size so that a few dozen rows trigger the slicing used for skewed groups."""
    configure(SLICE_ROWS_SETTING, "12")
