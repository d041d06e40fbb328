"""Helpers for running vectorised Python over texts on the executors, a few megabytes at a time."""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from cadencia.llm.frames import with_struct_fields

BLOCK_BYTES = 2**18
# Larger blocks improve partial aggregation, so fewer rows are returned to Spark.
COUNTING_BLOCK_BYTES = 2**20
# Added to the size of each text, to bound the row count of blocks with short texts.
ROW_OVERHEAD_BYTES = 512

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20

BatchIterator = Iterator[pa.RecordBatch]


def sanitize_text(column: str = "text") -> Column:
    """Alias a column as `text`, replacing null with '' and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit(""))).alias("text")


def compute_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES, row_bytes: int = ROW_OVERHEAD_BYTES
) -> list[slice]:
    """Return slices that group texts into blocks of about `block_bytes`, never splitting a text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + row_bytes
    block_ids = (np.cumsum(sizes) - sizes) // block_bytes
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(texts)])]


def coalesce_batches(blocks: BatchIterator, size: int) -> BatchIterator:
    """Concatenate consecutive blocks into batches, flushing at `size` bytes or end of input."""
    buffer, buffered_bytes = [], 0
    for block in blocks:
        buffer.append(block)
        buffered_bytes += block.nbytes
        if buffered_bytes >= size:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def with_text_columns(
    docs: DataFrame,
    func: Callable[[pa.Array], dict],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in `schema`. `func` maps each block of texts to a dict of those columns."""

    def compute_text_results(texts: pa.Array) -> pa.Array:
        blocks = compute_block_slices(texts, block_bytes)
        results = [pa.record_batch(func(texts[block])) for block in blocks]
        return pa.concat_arrays([result.to_struct_array() for result in results])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    text_udf = arrow_udf(compute_text_results, schema).asNondeterministic()
    return with_struct_fields(docs, text_udf(sanitize_text()))


def map_blocks(
    df: DataFrame,
    func: Callable[[BatchIterator], BatchIterator],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Pass each partition to `func` in small blocks. `df` must include `sanitize_text()`."""

    def apply_in_blocks(batches: BatchIterator) -> BatchIterator:
        return func(
            batch[block]
            for batch in batches
            for block in compute_block_slices(batch["text"], block_bytes)
        )

    return map_batches(df, apply_in_blocks, schema)


def map_partial_counts(
    df: DataFrame, func: Callable[[BatchIterator], BatchIterator], schema: str
) -> DataFrame:
    """Run `map_blocks` with larger blocks, for a function that returns partial counts."""
    return map_blocks(df, func, schema, COUNTING_BLOCK_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[BatchIterator], BatchIterator], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, releasing unused Arrow memory after each partition."""

    def apply_and_release_memory(batches: BatchIterator) -> BatchIterator:
        yield from func(batches)
        # Release memory because the Python worker is reused across tasks.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_and_release_memory, schema)


def configure_python_workers(spark: SparkSession) -> None:
    """Set low-memory defaults for the Python workers, without overriding session settings.

    Call this once, before the first operator. The built-in queries and pipeline stages already do.

    Spark's default 64 MB batch is held in several copies outside the JVM heap, and Arrow's default
    allocator retains memory that NumPy could reuse. This also adds the package to the workers'
    PYTHONPATH, so it can run from a checkout without being installed.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    environment = spark.sparkContext.environment
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
