"""Output folders of plain Parquet tables with atomic multi-table commits.

A run writes only to new folders, named `run_id=<id>`, and commits by adding a numbered marker to
`<root>/_done` that records its id and the table schemas. Uncommitted folders are never read, so a
failed run leaves the previous tables readable, and nothing is ever overwritten or deleted. To
update rows, a job writes a new version of their table or partition.

An output folder supports one writer at a time. If two jobs overlap, the second to commit fails.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cadencia.functions.columns import verbatim
from cadencia.session import run_concurrently
from cadencia.sources.files import (
    count_numbered_files,
    create_file,
    create_folders,
    glob_paths,
    read_file,
)

# Write modes: a table holds one run's output, all runs' output, or the latest output per partition.
WHOLE = "whole"
APPENDED = "appended"
BY_PARTITION = "by partition"


class TableMetadata(NamedTuple):
    """A table's write mode (`kind`), schema and partition column, and the run that created it."""

    kind: str
    schema: dict
    partition_by: str | None
    first_run: str


class OutputFolder:
    """The tables that one job maintains under `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def replace(self, label: str = "run") -> AbstractContextManager["Draft"]:
        """Replace all tables with a new set, committing when the block exits without error."""
        return self._publish(label, keep_tables=False)

    def update(self, label: str) -> AbstractContextManager["Draft"]:
        """Update some tables and keep the rest, committing when the block exits without error."""
        return self._publish(label, keep_tables=True)

    def snapshot(self) -> "Snapshot":
        """Return the latest committed snapshot, for consistent reads across tables."""
        return _load_snapshot(self.spark, self.root, self._runs())

    def tables(self) -> list[str]:
        return self.snapshot().tables()

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def labels(self) -> list[str]:
        """Return the load history as the labels of all committed runs, oldest first."""
        return [
            _load_snapshot(self.spark, self.root, run + 1).label
            for run in range(self._runs())
        ]

    @contextmanager
    def _publish(self, label: str, keep_tables: bool) -> Iterator["Draft"]:
        latest = self.snapshot()
        run_id = f"{latest.number + 1}_{uuid.uuid4().hex}"
        draft = Draft(
            self.spark, self.root, run_id, label, latest.declared if keep_tables else {}
        )
        yield draft
        marker = json.dumps(
            {"run_id": run_id, "label": label, "tables": draft.declared}
        )
        create_file(self.spark, f"{self.root}/_done/{draft.number}", marker)

    def _runs(self) -> int:
        return count_numbered_files(self.spark, f"{self.root}/_done")


class Snapshot:
    """The state of an output folder as of one run, with that run's 1-based `number` and `label`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run_id: str,
        label: str,
        declared: dict[str, TableMetadata],
    ) -> None:
        self.spark = spark
        self.root = root
        self.run_id = run_id
        self.label = label
        self.number = _parse_run_number(run_id)
        self.declared = declared

    def tables(self) -> list[str]:
        return sorted(self.declared)

    def read(self, table: str, partitions: Iterable[str] = ("*",)) -> DataFrame:
        """Read a table. For incremental tables, only the given `partitions` are listed and read."""
        if table not in self.declared:
            raise FileNotFoundError(
                f"{self.root} holds no finished table named {table}."
            )
        mode, _, _, first_run = self.declared[table]
        if mode == WHOLE:
            return self._scan(table, [f"{self.root}/{table}/run_id={first_run}"])

        @cache
        def is_visible(run_id: str) -> bool:
            if _parse_run_number(first_run) <= _parse_run_number(run_id) < self.number:
                return (
                    _load_snapshot(
                        self.spark, self.root, _parse_run_number(run_id)
                    ).run_id
                    == run_id
                )
            return run_id == self.run_id

        run_folders = [
            path.rpartition("=") for path in self._folders(table, partitions, "*")
        ]
        run_folders = sorted(
            (x for x in run_folders if is_visible(x[-1])),
            key=lambda x: _parse_run_number(x[-1]),
        )
        if mode == BY_PARTITION:
            run_folders = {folder[0]: folder for folder in run_folders}.values()
        return self._scan(table, map("".join, run_folders))

    def read_or_empty(
        self, table: str, template: DataFrame, partitions: Iterable[str] = ("*",)
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame with `template`'s schema if it is missing."""
        return (
            self.read(table, partitions)
            if table in self.declared
            else template.limit(0)
        )

    def _folders(self, table: str, partitions: Iterable[str], run_id: str) -> list[str]:
        column = self.declared[table].partition_by
        parents = (
            [f"{table}/{column}={value}" for value in partitions] if column else [table]
        )
        return glob_paths(
            self.spark, [f"{self.root}/{x}/run_id={run_id}" for x in parents]
        )

    def _scan(self, table: str, folders: Iterable[str]) -> DataFrame:
        mode, schema, *_ = self.declared[table]
        schema = StructType.fromJson(schema)
        options = {} if mode == WHOLE else {"basePath": f"{self.root}/{table}"}
        rows = self.spark.read.schema(schema).options(**options).parquet(*folders)
        return rows.select(*map(verbatim, schema.names))


class Draft(Snapshot):
    """An uncommitted run that writes each table once. Only its own reads see its changes."""

    def write(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with `rows`, and return them as read back."""
        rows.write.partitionBy(*partition_by).parquet(
            f"{self.root}/{table}/run_id={self.run_id}"
        )
        self.declared[table] = TableMetadata(
            WHOLE, rows.schema.jsonValue(), None, self.run_id
        )
        return self.read(table)

    def write_all(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Build and write independent tables concurrently."""

        def make_writer(table: str) -> Callable[[], DataFrame]:
            return lambda: self.write(table, builders[table]())

        run_concurrently(self.spark, map(make_writer, builders))

    def append(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None = None,
        apart: Sequence[str] = (),
    ) -> DataFrame:
        """Add rows to an append-only table, and return them as read back.

        `apart` lists columns to cluster by within each partition. With enough rows for many tasks,
        different values mostly go to different files, so filters on these columns can skip files.
        """
        self._add_folders(table, rows, APPENDED, partition_by, apart)
        return self._scan(table, self._folders(table, ["*"], self.run_id))

    def rewrite(
        self, table: str, rows: DataFrame, partition_by: str, partitions: Iterable[str]
    ) -> None:
        """Replace the given `partitions` of a table with `rows`, leaving the others unchanged."""
        self._add_folders(table, rows, BY_PARTITION, partition_by)
        parents = [
            f"{self.root}/{table}/{partition_by}={value}" for value in partitions
        ]
        create_folders(
            self.spark, [f"{parent}/run_id={self.run_id}" for parent in parents]
        )

    def _add_folders(
        self,
        table: str,
        rows: DataFrame,
        mode: str,
        column: str | None,
        apart: Sequence[str] = (),
    ) -> None:
        metadata = TableMetadata(mode, rows.schema.jsonValue(), column, self.run_id)
        registered = self.declared.setdefault(table, metadata)
        if (registered.kind, registered.partition_by) != (mode, column):
            raise ValueError(f"{table} has been written in another way before.")
        partition_columns = [column] if column else []
        rebalanced = rows.hint("rebalance", column, *apart) if column else rows
        writer = rebalanced.withColumn("run_id", lit(self.run_id)).write.mode("append")
        writer.partitionBy(*partition_columns, "run_id").parquet(f"{self.root}/{table}")


def partitions_of(rows: DataFrame, column: str) -> list[str]:
    """Collect a partition column's distinct values, which must be dates, numbers or plain words."""
    return [
        value
        for (value,) in rows.select(col(column).cast("string")).distinct().collect()
    ]


def publish_table(rows: DataFrame, output_dir: str, table: str) -> DataFrame:
    """Replace the single table of an output folder, and return it as stored."""
    with OutputFolder(rows.sparkSession, output_dir).replace() as draft:
        return draft.write(table, rows)


def _parse_run_number(run_id: str) -> int:
    return int(run_id.partition("_")[0])


def _load_snapshot(spark: SparkSession, root: str, run_number: int) -> Snapshot:
    if not run_number:
        return Snapshot(spark, root, "0", "", {})
    marker = json.loads(read_file(spark, f"{root}/_done/{run_number}"))
    declared = {
        table: TableMetadata(*fields) for table, fields in marker["tables"].items()
    }
    return Snapshot(spark, root, marker["run_id"], marker["label"], declared)
