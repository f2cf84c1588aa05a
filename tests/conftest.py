"""Shared fixtures: a session-scoped SparkSession, test data directories and a fresh warehouse per test."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tillhouse import Run, Warehouse, build_session


@pytest.fixture(scope="session")
def spark_folder(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return tmp_path_factory.mktemp("spark")


@pytest.fixture(scope="session")
def spark(spark_folder: Path) -> Iterator[SparkSession]:
    (spark_folder / "events").mkdir()
    spark_conf = {
        "spark.checkpoint.dir": str(spark_folder / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_folder / "catalog"),
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, which finish faster with only the C1 JIT compiler enabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "2",
        # Use a time zone with daylight saving time, which must not shift any TIMESTAMP_NTZ values.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(spark_folder / "events"),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    # Allow four attempts per task, matching the cluster default.
    session = build_session("local[*,4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(
    test_data: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return the paths of three complete datasets: ``sample`` (realistic), ``awkward`` (edge cases) and ``empty``."""
    tables = awkward.tables()
    return {
        "sample": str(test_data / "sf0.01"),
        "awkward": awkward.save(tables, tmp_path_factory.mktemp("awkward")),
        "empty": awkward.save(
            {name: table[:0] for name, table in tables.items()},
            tmp_path_factory.mktemp("empty"),
        ),
    }


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    # Path handling must support characters that require URI escaping.
    return Warehouse(spark, str(tmp_path / "ware house+100%"))


@pytest.fixture
def run(warehouse: Warehouse) -> Run:
    return Run(warehouse)
