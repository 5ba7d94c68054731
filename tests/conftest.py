"""Spark session and data directory fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.folders import create_data_folder
from tests.support.hostile import AdversarialDataGenerator
from tests.support.sessions import start_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_session()


@pytest.fixture(scope="session")
def large_scale_spark(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, so that jobs use their cluster-scale plans.

    Its time zone enters daylight saving time during the weeks the feeds cover, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return create_data_folder(
        tmp_path_factory.mktemp("hostile"), **AdversarialDataGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return create_data_folder(tmp_path_factory.mktemp("empty"))
