"""Partition sizing based on the expected number of intermediate rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def repartition_for_workload(
    df: DataFrame, keys: Sequence[str], expected_rows: int
) -> DataFrame:
    """Hash-partition `df` into enough partitions for the `expected_rows` produced downstream.

    AQE sizes partitions by compressed input bytes, which overloads tasks that explode their rows
    before sorting them. It does not override an explicit partition count.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(parallelism, math.ceil(expected_rows / ROWS_PER_TASK)), *keys
    )
