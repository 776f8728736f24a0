"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clickrank.plans.sizes import BROADCAST_LIMIT_KEY
from tests import awkward_tables
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(tables_root) -> str:
    return str(tables_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(tables_root) -> str:
    return str(tables_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir) -> str:
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), models_from=Path(small_dir)
    )


@pytest.fixture(scope="session", params=["awkward", "medium"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcasts by treating every table as over the broadcast threshold."""
    with settings(
        spark, {BROADCAST_LIMIT_KEY: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield
