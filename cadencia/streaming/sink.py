"""A streaming sink that commits each micro-batch to an output folder exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cadencia.sources.output import Draft, OutputFolder

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload a changelog instead of a full state snapshot after every batch.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting rows for the progress metrics costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    stream: DataFrame,
    output: str,
    write_batch: Callable[[DataFrame, Draft], object],
    output_mode: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch as one run in `output`, using `write_batch`.

    With a trigger `interval` such as '1 minute', it runs until stopped; otherwise it stops after
    processing all available data. Restarting with the same `output` resumes from the checkpoint.
    """
    folder = OutputFolder(stream.sparkSession, output)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch {batch_id}"
        if folder.snapshot().label == label:
            # Replay of a batch committed before a crash. It must still run to rebuild its state.
            batch.write.format("noop").mode("append").save()
            return
        with folder.update(label) as draft:
            write_batch(batch, draft)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with _temporary_defaults(stream.sparkSession, STATE_SETTINGS):
        return writer.start(checkpointLocation=f"{folder.root}/_checkpoint")


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults to unset config keys. A query keeps the config it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
