"""Spark session configuration and scratch storage that survives executor loss."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SCRATCH_SETTING = "cadencia.scratch.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE choose broadcast joins and split skewed join partitions from runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE adjust the partition count of a cached table to its size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("cadencia")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, as named in `spark.checkpoint.dir`.

    Only a local session may fall back to a temporary folder. On a cluster that folder would
    be a different one on every machine, so an unset setting is an error there.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder shared by all executors."
            )
        shared_dir = tempfile.mkdtemp(prefix="cadencia-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    parent = spark.conf.get(SCRATCH_SETTING, None) or get_shared_dir(spark)
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_under(spark: SparkSession, folder: str) -> Iterator[None]:
    """Temporarily place scratch tables under the shared directory `folder` to simplify cleanup."""
    previous_dir = spark.conf.get(SCRATCH_SETTING, "")
    spark.conf.set(SCRATCH_SETTING, folder)
    try:
        yield
    finally:
        spark.conf.set(SCRATCH_SETTING, previous_dir)


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory and return the checkpointed DataFrame."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to a new path and read it back.

    Use this instead of a checkpoint for iterative self-joins. A checkpoint inherits its plan's
    size estimate, which is squared on every iteration and soon stalls the planner.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of a block. Lost partitions are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def register_pickle_by_value(module: str) -> None:
    """Pickle a module's functions by value, so executors don't need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently, so straggler tasks don't idle the cluster."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
