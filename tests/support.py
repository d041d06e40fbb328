"""Test helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, Row, SparkSession

from cadencia.sources.output import Draft
from cadencia.sources.tables import ALL_TABLES, Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

ID_COLUMNS = (
    "event_id",
    "impression_id",
    "request_id",
    "revision_id",
    "video_id",
    "assignment_id",
)


def create_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. IDs and `received_at` get defaults; other omitted fields are null."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    rows_with_defaults = [
        {**dict.fromkeys(ID_COLUMNS, index), "received_at": datetime(2025, 1, 1), **row}
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(rows_with_defaults, schema)


def create_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.ddl)


def append_parquet_file(data_dir: Path, table: Table, rows: Iterable[Mapping]) -> Path:
    """Append rows to a table in `data_dir` as a new Parquet file and return its path."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(create_arrow_table(table, rows), path)
    return path


def backdate_file(path: Path, days: int) -> None:
    mtime = path.stat().st_mtime - days * 86_400
    os.utime(path, (mtime, mtime))


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def run_sql(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [name for name, *_ in result.description], result.fetchall()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""

    def sort_key(row: tuple) -> tuple:
        exact = [repr(value) for value in row if not isinstance(value, float)]
        return (
            exact,
            [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
            repr(row),
        )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return type(left) is type(right) and left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert result.columns == columns
    assert_same_rows(collect_rows(result), rows)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator incremented each time a row is read."""
    spark = df.sparkSession
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(row: Row) -> Row:
        rows_read.add(1)
        return row

    return spark.createDataFrame(df.rdd.map(count_row), df.schema), rows_read


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_after(table: str) -> Iterator[None]:
    """Simulate a job crash immediately after the given table is written."""

    def inject_failure(write: Callable) -> Callable:
        def write_then_fail(
            draft: Draft, name: str, *args, **kwargs
        ) -> DataFrame | None:
            result = write(draft, name, *args, **kwargs)
            if name == table:
                raise Stopped(table)
            return result

        return write_then_fail

    writers = {
        name: inject_failure(getattr(Draft, name))
        for name in ("write", "append", "rewrite")
    }
    with patch.multiple(Draft, **writers):
        yield
