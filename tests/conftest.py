"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from shelfcast.session import session_builder
from tests.messy_data import messy_tables
from tests.small_data import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("shelfcast-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return the path to a sample dataset with enough series to evaluate accuracy."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Write a small dataset in which nearly every row is an edge case, and return its path."""
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_tables())


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample data set {name}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
