"""Shared pytest fixtures. Datasets are read from the folder set in the TEST_DATA_DIR environment variable."""

import os

import pytest

from civicframe.session import build_session
from tests.support.data import DataFolder, DataSet


def pytest_addoption(parser):
    parser.addoption(
        "--data-set",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR that whole-table tests read",
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data(request):
    """Return the dataset selected with ``--data-set``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return DataSet(
        os.path.join(
            os.environ["TEST_DATA_DIR"], request.config.getoption("--data-set")
        )
    )


@pytest.fixture
def tables(spark, tmp_path):
    """Return an empty data folder for the test's input tables."""
    return DataFolder(tmp_path / "input")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings, and restore them after the test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
