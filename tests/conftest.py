"""Shared fixtures for the Spark session and test input directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from navforge.session import get_session
from navforge.sources.schemas import TABLE_SCHEMAS
from tests import odd_rows
from tests.builders import write_table


def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample inputs sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = get_session("navforge tests", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample extracts of about 200 funds, large enough to train models on."""
    return str(samples() / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Sample extracts of about 20 funds, plus a few thousand synthetic edge-case rows."""
    data_dir = tmp_path_factory.mktemp("awkward")
    edge_case_rows = odd_rows.tables()
    for table_name in TABLE_SCHEMAS:
        sample = pq.read_table(samples() / "sf0.001" / f"{table_name}.parquet")
        write_table(data_dir, table_name, sample.to_pylist())
        write_table(data_dir, table_name, edge_case_rows[table_name])
    return str(data_dir)
