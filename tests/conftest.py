"""Fixtures for the shared Spark session and the input data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables
from tickloom.operators.adaptive import MIN_BLOCK_ROWS_SETTING
from tickloom.operators.spans import MIN_SPAN_ROWS_SETTING
from tickloom.scratch import CHECKPOINT_DIR_SETTING
from tickloom.session import build_session


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("tests", "local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override session settings for one test and restore them afterwards."""
    previous = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            previous.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in previous.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def short_spans(configure: Callable[[dict], None]) -> None:
    """Lower the minimum span and block sizes so that small series exercise the large-scale code paths."""
    configure({MIN_SPAN_ROWS_SETTING: "1", MIN_BLOCK_ROWS_SETTING: "1"})


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
