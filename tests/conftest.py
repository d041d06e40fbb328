import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cadencia.session import build_session
from cadencia.sources.tables import ALL_TABLES
from tests.awkward import generate_edge_case_tables
from tests.support import append_parquet_file, settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset with daylight saving to catch time zone dependencies.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cluster_like(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins to simulate large tables."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, awkward_rows: dict) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for table in ALL_TABLES:
        for file_index in range(3):
            append_parquet_file(
                data_dir, table, awkward_rows[table.name][file_index::3]
            )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in ALL_TABLES:
        append_parquet_file(data_dir, table, [])
    return str(data_dir)


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
