"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starledger.operators.skew import TASK_ROWS_SETTING
from starledger.session import build_session, default_settings
from tests.odd_tables import write_edge_case_tables

# Use a time zone with daylight saving time for Spark and the JVM: no result may depend on either.
_SESSION_TIME_ZONE = "America/New_York"

# Retry failed tasks, as a cluster would.
_TASK_ATTEMPTS = 2


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "starledger tests",
        {
            "spark.master": f"local[*,{_TASK_ATTEMPTS}]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Duser.timezone={_SESSION_TIME_ZONE}",
            "spark.sql.session.timeZone": _SESSION_TIME_ZONE,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Force the large-data code paths: disable auto-broadcast joins and lower the skew threshold."""
    settings = {TASK_ROWS_SETTING: "20", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with default_settings(spark, settings):
        yield


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), like=small_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir) -> str:
    return write_edge_case_tables(
        tmp_path_factory.mktemp("empty"), like=small_dir, empty=True
    )
