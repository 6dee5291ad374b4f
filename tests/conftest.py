"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from windlass.session import local_session
from windlass.sinks.ledger import Ledger
from windlass.sinks.tables import ParquetTable


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session in a DST time zone. Results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = local_session(
        "windlass-tests",
        settings={
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.session.timeZone": "America/New_York",
        },
        task_attempts=2,
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext._jvm.System.setProperty(
        "derby.stream.error.file", str(base_dir / "derby")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def table(spark: SparkSession, tmp_path) -> ParquetTable:
    return ParquetTable(spark, str(tmp_path / "table"))


@pytest.fixture
def ledger(spark: SparkSession, tmp_path) -> Ledger:
    return Ledger(spark, str(tmp_path / "ledger"))


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so joins are planned as if both sides were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
