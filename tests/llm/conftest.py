import pytest
from pyspark.sql import SparkSession

from cadencia.llm.batches import configure_python_workers


@pytest.fixture(scope="session", autouse=True)
def prepared_workers(spark: SparkSession) -> None:
    configure_python_workers(spark)
