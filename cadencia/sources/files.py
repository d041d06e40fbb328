"""Helpers for small marker files and file streams, on any file system that Spark can access."""

import uuid
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.streaming import DataStreamReader


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Build a stream reader that picks up every unseen file, regardless of modification time.

    By default Spark ignores files over a week older than the newest one, which can skip moved or
    restored files. The trade-off is that the stream must track every file name it has seen.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def _to_hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _to_hadoop_path(spark, path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark would use, for readers and writers outside Spark."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path for Spark's catalog, which resolves relative paths against its own location."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, patterns: Sequence[str]) -> list[str]:
    """List files and folders matching any of the glob patterns, which must share a file system."""
    if not patterns:
        return []
    file_system, _ = _get_filesystem_and_path(spark, patterns[0])
    matches = (
        file_system.globStatus(_to_hadoop_path(spark, pattern)) or ()
        for pattern in patterns
    )
    return [status.getPath().toString() for statuses in matches for status in statuses]


def create_folders(spark: SparkSession, paths: Sequence[str]) -> None:
    """Create any of the folders that do not exist yet. All paths must share a file system."""
    if paths:
        file_system, _ = _get_filesystem_and_path(spark, paths[0])
        for path in paths:
            file_system.mkdirs(_to_hadoop_path(spark, path))


def count_numbered_files(spark: SparkSession, folder: str) -> int:
    """Count the files named 1, 2, 3, ... by exponential search, without listing the folder."""
    file_system, _ = _get_filesystem_and_path(spark, folder)

    def is_missing(number: int) -> bool:
        return not file_system.exists(_to_hadoop_path(spark, f"{folder}/{number}"))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing)


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically, raising `FileExistsError` rather than overwriting one."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = _to_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.unfinished")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"Another job has written {path}.")


def read_file(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def compute_files_checksum(df: DataFrame) -> str:
    """Hash a table's file metadata to detect added, removed or rewritten files.

    No data columns are read.
    """
    file_metadata = [
        col("_metadata")[f"file_{field}"]
        for field in ("path", "size", "modification_time")
    ]
    return str(df.agg(F.sum(xxhash64(*file_metadata).cast("decimal(28)"))).first()[0])
