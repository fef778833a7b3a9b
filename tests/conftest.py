"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import write_edge_case_tables
from tillhouse.session import build_session, temporary_setting
from tillhouse.sources.warehouse import Warehouse

SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "2",
    "spark.buffer.pageSize": "2m",
    "spark.ui.showConsoleProgress": "false",
    "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
    # Use a time zone with DST to expose results that depend on the session time zone.
    "spark.sql.session.timeZone": "Europe/London",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("tillhouse tests", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that groups span partitions as they do at scale."""
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", False
    ):
        yield


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(small_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(small_data, data_dir)
    return data_dir
