from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cabstand.operators.joins import BROADCAST_THRESHOLD_KEY
from cabstand.session import build_session, default_settings
from tests.building import write_data
from tests.odd_tables import make_edge_case_tables

TASK_ATTEMPTS = 2


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session(
        "cabstand-tests", f"local[*,{TASK_ATTEMPTS}]", spark_conf
    ) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def usual_data() -> str:
    """Return a data directory with one year of realistic trips."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small data directory with nulls, duplicates, skewed keys and malformed values."""
    return write_data(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory with a model but no trips."""
    return write_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["usual_data", "odd_data", "empty_data"])
def any_data(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable size-based broadcast joins for the duration of the test."""
    with default_settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        yield
